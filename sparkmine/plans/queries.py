"""Registry of queries that require only a SparkSession and an input folder, keyed by function name."""

from sparkmine.plans import (
    churn_risk,
    click_features,
    clicks,
    documents,
    specimens,
    training_logs,
)

QUERIES = {
    query.__name__: query
    for query in (
        clicks.click_input_audit,
        clicks.click_group_stats,
        clicks.first_click_per_creative,
        clicks.user_roster,
        clicks.stratified_user_folds,
        click_features.user_feature_table,
        click_features.user_activity_profile,
        click_features.user_click_sequences,
        click_features.oof_target_table,
        click_features.oof_token_sequences,
        click_features.oof_token_vectors,
        click_features.token_vocabulary,
        click_features.padded_model_inputs,
        click_features.padded_audience_inputs,
        click_features.pooled_sequence_vectors,
        click_features.embedding_text_exchange,
        click_features.sequence_embeddings,
        churn_risk.churn_risk_scoring,
        training_logs.loss_curve_comparison,
        training_logs.running_batch_metrics,
        training_logs.best_checkpoints,
        training_logs.early_stopping_epochs,
        documents.document_tokens,
        documents.document_tfidf,
        documents.corpus_dendrogram,
        specimens.pairwise_distances,
        specimens.custom_metric_pairs,
        specimens.radius_neighbours,
        specimens.nearest_centroid,
        specimens.kmeans_clusters,
        specimens.site_sequential_kmeans,
        specimens.site_kmeans_comparison,
        specimens.dbscan_cluster_summary,
        specimens.measurement_neighbours,
        specimens.embedding_neighbours,
        specimens.measurement_density_clusters,
        specimens.embedding_density_clusters,
    )
}
