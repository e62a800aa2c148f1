"""Tests for every query expressible in SQL against its reference statement in DuckDB."""

import pytest

from tests.helpers import assert_same_rows
from topicmill.queries import (
    evaluation,
    features,
    fitting,
    ingest,
    scoring,
    streams,
    summaries,
    text,
)

BATCH_QUERIES = {
    ingest.ingest_posts: ingest.DUMP_POSTS_WITH_AUTHORS_SQL,
    ingest.scan_documents_csv: ingest.CSV_DOCUMENTS_SQL,
    ingest.scan_json_inferred: ingest.JSON_FIELD_PROFILE_SQL,
    ingest.audit_ingest_join: ingest.AUTHOR_AUDIT_SQL,
    ingest.assign_doc_ids: ingest.NUMBERED_POSTS_SQL,
    ingest.join_posts_users: ingest.POSTS_WITH_AUTHORS_SQL,
    text.tokenize_posts: text.POST_TOKENS_SQL,
    text.tokenize_hashtags: text.POST_HASHTAGS_SQL,
    text.stem_corpus: text.STEM_DICTIONARY_SQL,
    text.remove_stop_words: text.FILTERED_TERMS_SQL,
    text.rank_corpus_terms: text.EXTREME_WORDS_SQL,
    features.build_vocabulary: features.VOCABULARY_SQL,
    features.extend_vocabulary: features.EXTENDED_VOCABULARY_SQL,
    features.vocabulary_coverage: features.VOCABULARY_COVERAGE_SQL,
    features.term_count_vectors: features.TERM_COUNT_VECTORS_SQL,
    features.featurize_documents: features.DOCUMENT_VECTORS_SQL,
    features.append_features: features.POST_VECTORS_SQL,
    features.scan_features_parquet: features.VECTOR_ENTRIES_SQL,
    features.compact_feature_store: features.STORE_REPAIR_SQL,
    features.convert_vectors: features.UNIT_EMBEDDING_ENTRIES_SQL,
    features.migrate_feature_store: features.MIGRATED_VECTORS_SQL,
    features.l2_normalize: features.POST_VECTORS_SQL,
    fitting.sample_seed_centroids: fitting.SEED_ENTRIES_SQL,
    scoring.score_documents_centroids: scoring.CENTROID_SCORES_SQL,
    scoring.assign_nearest_centroid: scoring.NEAREST_CENTROIDS_SQL,
    scoring.kmeans_step: scoring.ONE_STEP_REPORT_SQL,
    scoring.label_new_posts: scoring.POST_LABELS_SQL,
    scoring.upsert_post_labels: scoring.CURRENT_POST_LABELS_SQL,
    scoring.cluster_exemplars: scoring.EXEMPLARS_SQL,
    summaries.audit_labels: summaries.LABEL_AUDIT_SQL,
    summaries.describe_clusters: summaries.TOP_TERMS_SQL,
    summaries.cluster_term_counts: summaries.CLUSTER_TERM_COUNTS_SQL,
    summaries.readable_top_terms: summaries.READABLE_TOP_TERMS_SQL,
    summaries.distinctive_terms: summaries.DISTINCTIVE_TERMS_SQL,
    summaries.stop_word_candidates: summaries.STOP_WORD_CANDIDATES_SQL,
    summaries.top_hashtags_per_cluster: summaries.TOP_HASHTAGS_SQL,
    summaries.topics_by_author: summaries.AUTHOR_TOPICS_SQL,
    summaries.topic_share_by_month: summaries.MONTHLY_TOPIC_SHARES_SQL,
    summaries.join_assignments_documents: summaries.MEMBER_TERMS_SQL,
    summaries.explode_cluster_tokens: summaries.TERM_OCCURRENCES_SQL,
    summaries.top_terms_per_cluster: summaries.TOP_TERMS_SQL,
    summaries.topic_coherence: summaries.COHERENCE_SQL,
    summaries.topic_bursts: summaries.TOPIC_BURSTS_SQL,
    evaluation.sink_assignments_by_k: evaluation.COMPLETE_LABELS_SQL,
    evaluation.cluster_sizes: evaluation.CLUSTER_SIZES_SQL,
    evaluation.update_centroids: evaluation.CENTROIDS_SQL,
    evaluation.cluster_sse: evaluation.CLUSTER_ERRORS_SQL,
    evaluation.select_best_k: evaluation.ERROR_CURVE_SQL,
    evaluation.cluster_outliers: evaluation.OUTLIERS_SQL,
    evaluation.centroid_similarity: evaluation.CENTROID_SIMILARITY_SQL,
    evaluation.cluster_flows: evaluation.CLUSTER_FLOWS_SQL,
    evaluation.run_agreement: evaluation.RUN_AGREEMENT_SQL,
    evaluation.describe_vector_clusters: evaluation.TOP_CENTROID_TERMS_SQL,
    evaluation.total_sse: evaluation.RUN_ERRORS_SQL,
    evaluation.run_convergence: evaluation.PENDING_REASSIGNMENTS_SQL,
}
STREAMING_QUERIES = {
    streams.stream_vocabulary_counts: streams.CORPUS_TERM_COUNTS_SQL,
    streams.stream_topic_daily_counts: streams.DAILY_TOPIC_COUNTS_SQL,
    streams.stream_centroid_means: streams.NEXT_CENTROIDS_SQL,
    streams.stream_ingest_posts: ingest.DUMP_POSTS_WITH_AUTHORS_SQL,
    streams.stream_label_posts: scoring.POST_LABELS_SQL,
    streams.stream_cluster_top_terms: summaries.TOP_TERMS_SQL,
}


def assert_matches_sql(result, expected):
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.also_on_given_tables
@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query(spark, folder, database, query):
    assert_matches_sql(query(spark, folder), database.sql(BATCH_QUERIES[query]))


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_streaming_query(spark, folder, database, query):
    assert_matches_sql(query(spark, folder), database.sql(STREAMING_QUERIES[query]))


@pytest.mark.parametrize(
    "query",
    [
        ingest.join_posts_users,
        features.compact_feature_store,
        features.migrate_feature_store,
        scoring.label_new_posts,
        summaries.cluster_term_counts,
        summaries.join_assignments_documents,
        evaluation.cluster_outliers,
        evaluation.run_convergence,
    ],
)
def test_batch_query_with_salted_joins(
    spark, folder, database, nothing_is_small, query
):
    assert_matches_sql(query(spark, folder), database.sql(BATCH_QUERIES[query]))


@pytest.mark.parametrize(
    "query", [streams.stream_centroid_means, streams.stream_topic_daily_counts]
)
def test_streaming_query_above_broadcast_threshold(
    spark, folder, database, nothing_is_small, query
):
    assert_matches_sql(query(spark, folder), database.sql(STREAMING_QUERIES[query]))


def test_corpus_metadata_join_returns_one_row_per_post_account_pair(
    spark, folder, fetch
):
    result = ingest.ingest_corpus_metadata(spark, folder)
    expected = fetch(
        "SELECT text, created_at, user_id, name FROM posts JOIN accounts ON user_id = id"
    )
    assert_same_rows(result.drop("doc_id"), expected)
    assert len({row.doc_id for row in result.collect()} - {None}) == len(expected)
