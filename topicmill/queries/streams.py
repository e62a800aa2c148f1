"""Queries that backfill the streaming jobs from the input tables and return their final results.

Unless order matters, rows are batched by hash rather than by event time, so many arrive late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering.topics import Topics
from topicmill.functions.periods import quarter_start
from topicmill.plans.ingest import ACCOUNT_FIELDS, parse_json_fields
from topicmill.queries.shared_sql import (
    CSV_DOCUMENTS_CTE,
    NEXT_MEANS_CTE,
    SCORED_POSTS_CTE,
    TERMS_CTE,
)
from topicmill.queries.tables import Tables
from topicmill.sources import json_lines
from topicmill.sources.folders import scratch_folder
from topicmill.streaming import online, posts, summaries, totals
from topicmill.streaming.backfill import BackfillSource, backfill
from topicmill.streaming.files import read_current

N_INPUT_BATCHES = 2


def stream_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of JSON post files, adding author names and quarantining malformed lines."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    account_lines = json_lines.read_objects(spark, tables.as_files("account_lines"))
    accounts = parse_json_fields(account_lines, ACCOUNT_FIELDS, infer_schema=False)
    source = BackfillSource(
        tables["post_lines"], ["line"], _batch_id_by_hash("line_id"), as_lines=True
    )
    backfill(posts.ingest(source.stream, accounts, output), source)
    return posts.read_ingested(spark, output)


def stream_label_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Label posts with the saved topics as they arrive."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    source = BackfillSource(
        tables["posts"], ["post_id", "text"], _batch_id_by_hash("collected_at")
    )
    backfill(posts.label(source.stream, tables.topics, output), source)
    return posts.read_labels(spark, output)


def stream_vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update corpus-wide term counts as CSV files arrive."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    source = BackfillSource(
        tables["corpus_lines"], ["line"], _batch_id_by_hash("line_id"), as_lines=True
    )
    backfill(totals.stream_term_counts(source.stream, tables.analyzer, output), source)
    return read_current(spark, output, totals.TERM_COUNT_SCHEMA)


CORPUS_TERM_COUNTS_SQL = f"""
WITH {CSV_DOCUMENTS_CTE}, {TERMS_CTE}
SELECT term, count(*) AS term_count, count(DISTINCT doc_no) AS doc_count FROM terms GROUP BY term
"""


def stream_topic_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by saved topic and creation date, handling late and duplicate records."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    source = BackfillSource(
        tables["posts"],
        ["post_id", "created_at", "text"],
        _batch_id_by_hash("collected_at"),
    )
    backfill(totals.stream_daily_counts(source.stream, tables.topics, output), source)
    return read_current(spark, output, totals.DAILY_COUNT_SCHEMA)


DAILY_TOPIC_COUNTS_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT created_at::DATE AS post_day, cluster_id, count(DISTINCT post_id) AS n_posts
FROM labelled WHERE created_at IS NOT NULL GROUP BY ALL
"""


def stream_cluster_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Update each cluster's top terms as posts and labels arrive on separate streams."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    documents = tables["posts"].withColumnRenamed("post_id", "doc_id")
    text_source = BackfillSource(
        documents, ["doc_id", "text"], _batch_id_by_hash("collected_at")
    )
    label_source = BackfillSource(
        tables["post_labels"], ["cluster_id", "doc_id"], _batch_id_by_hash("doc_id")
    )
    job = summaries.top_terms(
        text_source.stream, label_source.stream, tables.analyzer.for_summaries(), output
    )
    backfill(job, text_source, label_source)
    return read_current(spark, output, summaries.SUMMARY_SCHEMA)


def stream_centroid_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute updated centroids incrementally from incoming vectors labelled by the saved model."""
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    source = BackfillSource(
        tables.vectors(), ["indices", "weights"], _batch_id_by_hash("doc_id")
    )
    backfill(totals.centroid_means(source.stream, tables.model, output), source)
    return read_current(spark, output, totals.MEAN_SCHEMA)


NEXT_CENTROIDS_SQL = f"""
WITH {NEXT_MEANS_CTE} SELECT cluster_id, term_index, mean AS weight, n_docs FROM means
"""


def stream_online_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Update the saved centroids with online cosine k-means and a decay factor of 0.5 per quarter.

    Returns the final centroids with their terms and ``mass`` (the decayed post count).
    """
    tables = Tables(spark, folder)
    output = scratch_folder(spark, "stream")
    source = BackfillSource(tables["posts"], ["text"], quarter_start("collected_at"))
    topics = Topics(tables.vectorizer, tables.model, "cosine")
    backfill(
        online.update_topics_online(source.stream, topics, output, decay=0.5), source
    )
    centroids = read_current(spark, output, online.ONLINE_CENTROID_SCHEMA)
    centroids_with_terms = tables.vectorizer.name_terms(centroids)
    return centroids_with_terms.select(
        "cluster_id", "term_index", "term", "weight", "mass"
    )


def _batch_id_by_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(N_INPUT_BATCHES))
