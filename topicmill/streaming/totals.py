"""Streaming aggregations in which each micro-batch rewrites only the partitions it changes.

No watermarks are used, because rows must be counted however late they arrive. Read a job's output
with ``read_current`` and the matching schema constant in this module. The number or size of
partitions must not change for an existing output directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.clustering.model import Model
from topicmill.clustering.topics import Topics
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer
from topicmill.operators.cluster_stats import compute_cluster_means, aggregate_term_sums
from topicmill.operators.term_counts import count_terms
from topicmill.sources.csv_files import parse_documents
from topicmill.sources.folders import IterationCheckpointer, join_path
from topicmill.sources.versioned import VersionedTable
from topicmill.streaming.files import current_table, for_each_batch
from topicmill.streaming.state import (
    HistoryTable,
    RunningTotals,
    hash_partition,
    collect_partition_ids,
)

TERM_COUNT_SCHEMA = "term string, term_count bigint, doc_count bigint"
DAILY_COUNT_SCHEMA = "post_day date, cluster_id bigint, n_posts bigint"
MEAN_SCHEMA = "cluster_id bigint, term_index bigint, weight double, n_docs bigint"

_POST_ASSIGNMENT_SCHEMA = "post_day date, cluster_id bigint, post_id bigint"


def stream_term_counts(
    lines: DataFrame, analyzer: Analyzer, output_path: str, n_parts: int = 32
) -> DataStreamWriter:
    """Maintain running term counts over a stream of CSV documents."""
    table = current_table(lines.sparkSession, output_path)
    counts = RunningTotals(table, ["term"], hash_partition("term", n_parts))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(lambda: count_terms(batch_df, analyzer), batch_id)

    return for_each_batch(parse_documents(lines), output_path, process_batch)


def stream_daily_counts(
    posts: DataFrame, topics: Topics, output_path: str, days_per_partition: int = 14
) -> DataStreamWriter:
    """Count distinct posts by creation date and topic, updating past days as late data arrives.

    Each batch is deduplicated only against previously seen posts in the same date partitions.
    """
    spark = posts.sparkSession
    partition_expr = F.floor(F.unix_date("post_day") / days_per_partition)
    counts = RunningTotals(
        current_table(spark, output_path), ["post_day", "cluster_id"], partition_expr
    )
    history = HistoryTable(
        spark, join_path(output_path, "seen"), _POST_ASSIGNMENT_SCHEMA, partition_expr
    )
    checkpointer = IterationCheckpointer(spark)

    def count_new_posts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        post_day = F.col("created_at").cast("date").alias("post_day")
        labelled_df = topics.label(batch_df).select(post_day, "cluster_id", "post_id")
        assignments_df = checkpointer.store(labelled_df.distinct())
        seen_df = history.before(
            batch_id, collect_partition_ids(assignments_df, partition_expr)
        )
        new_df = checkpointer.store(
            assignments_df.join(seen_df, assignments_df.columns, "anti")
        )
        history.add(new_df, batch_id)
        return new_df.groupBy("post_day", "cluster_id").agg(
            F.count("*").alias("n_posts")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(lambda: count_new_posts(batch_df, batch_id), batch_id)
        checkpointer.clear()

    valid_df = drop_nulls(posts.select("post_id", "created_at", "text"))
    return for_each_batch(valid_df, output_path, process_batch)


def centroid_means(
    vectors: DataFrame, model: Model, output_path: str, n_parts: int = 32
) -> DataStreamWriter:
    """Compute the next centroids by averaging streamed vectors per cluster under a fixed model."""
    spark = vectors.sparkSession
    partition_expr = F.pmod("cluster_id", F.lit(n_parts))
    sums_table = VersionedTable(spark, join_path(output_path, "sums"))
    sums = RunningTotals(sums_table, ["cluster_id", "term_index"], partition_expr)
    means_table = current_table(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_sums_df = sums.add(
            lambda: aggregate_term_sums(model.label(batch_df, keep_vectors=True)),
            batch_id,
        )
        means_table.commit(
            drop_nulls(compute_cluster_means(updated_sums_df)), partition_expr
        )

    return for_each_batch(
        vectors.select("indices", "weights"), output_path, process_batch
    )
