"""K-means, density-based and hierarchical clustering for DataFrames."""
