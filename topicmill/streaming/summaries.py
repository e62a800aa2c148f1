"""Incremental cluster summaries over separate streams of documents and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer
from topicmill.operators.joins import join_distinct_labels
from topicmill.operators.partitioning import estimate_id_range_bits, id_range_partition
from topicmill.operators.summaries import TOP_N, cluster_term_counts, rank_terms
from topicmill.sources.csv_files import DOCUMENT_SCHEMA, LABEL_SCHEMA
from topicmill.sources.folders import Location, join_path
from topicmill.sources.versioned import VersionedTable
from topicmill.streaming.files import current_table, for_each_batch
from topicmill.streaming.state import (
    HistoryTable,
    RunningTotals,
    hash_partition,
    collect_partition_ids,
)

SUMMARY_SCHEMA = "cluster_id bigint, term_rank int, term string, freq bigint"


def top_terms(
    documents: DataFrame,
    labels: DataFrame,
    analyzer: Analyzer,
    output_path: str,
    n: int = TOP_N,
    n_partitions: int = 32,
) -> DataStreamWriter:
    """Incrementally maintain each cluster's ``n`` most frequent terms.

    A label may arrive any time before or after its document, so both sides are retained
    indefinitely, range-partitioned by id. Each batch reads only the partitions for its own ids,
    counts terms in the newly joined pairs, and adds them to the stored counts. Since counts never
    decrease, only the previous top terms and the rewritten counts need to be ranked.
    """
    spark = documents.sparkSession
    counts_table = VersionedTable(spark, join_path(output_path, "counts"))
    counts = RunningTotals(
        counts_table, ["cluster_id", "term"], hash_partition("term", n_partitions)
    )
    summary = current_table(spark, output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_increments() -> DataFrame:
            joined_df = _store_and_join_batch(
                batch_df, batch_id, Location(spark, output_path)
            )
            return cluster_term_counts(joined_df, analyzer).drop("n_docs")

        candidates = counts.add(compute_increments, batch_id)
        if (previous_top_terms := summary.read()) is not None:
            combined_df = rank_terms(candidates, n).unionByName(previous_top_terms)
            candidates = combined_df.groupBy("cluster_id", "term").agg(
                F.max("freq").alias("freq")
            )
        summary.commit(rank_terms(candidates, n))

    combined_stream = drop_nulls(documents.select("doc_id", "text")).unionByName(
        drop_nulls(labels.select("cluster_id", "doc_id")), allowMissingColumns=True
    )
    return for_each_batch(combined_stream, output_path, process_batch)


def _store_and_join_batch(
    batch_df: DataFrame, batch_id: int, output: Location
) -> DataFrame:
    """Store a batch, then join its documents to all labels and its labels to earlier documents."""
    if (range_config := (output / "_RANGES").read_note()) is None:
        (output / "_RANGES").write_note(
            range_config := {"bits": estimate_id_range_bits(batch_df, "doc_id")}
        )
    partition_expr = id_range_partition("doc_id", range_config["bits"])
    documents = HistoryTable(
        output.spark,
        join_path(output.path, "documents"),
        DOCUMENT_SCHEMA,
        partition_expr,
    )
    labels = HistoryTable(
        output.spark, join_path(output.path, "labels"), LABEL_SCHEMA, partition_expr
    )

    new_documents = drop_nulls(batch_df.select("doc_id", "text"))
    new_labels = drop_nulls(batch_df.select("cluster_id", "doc_id"))
    documents.add(new_documents, batch_id)
    labels.add(new_labels, batch_id)
    all_labels = labels.before(
        batch_id + 1, collect_partition_ids(new_documents, partition_expr)
    )
    older_documents = documents.before(
        batch_id, collect_partition_ids(new_labels, partition_expr)
    )
    late_label_matches = join_distinct_labels(older_documents, new_labels)
    return join_distinct_labels(new_documents, all_labels).union(late_label_matches)
