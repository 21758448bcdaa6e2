"""Distributed model training. Tasks process shards of rows; only aggregates and weights reach the driver."""
