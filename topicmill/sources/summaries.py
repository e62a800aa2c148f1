"""Cluster summaries as JSON Lines: one record per cluster with its ranked terms and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "cluster_id bigint, terms array<struct<term: string, freq: bigint>>"


def write_summary(
    top_terms: DataFrame, path: str, by_k: bool = False, mode: str = "errorifexists"
) -> None:
    """Write ``(cluster_id, term_rank, term, freq)`` rows, prefiltered to the top N per cluster."""
    partition_cols = ["k"] if by_k else []
    ranked = F.sort_array(F.collect_list(F.struct("term_rank", "term", "freq")))
    terms = F.transform(ranked, lambda entry: entry.dropFields("term_rank"))
    records = top_terms.groupBy(*partition_cols, "cluster_id").agg(terms.alias("terms"))
    writer = records.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode(mode).json(path)


def read_summary_records(
    spark: SparkSession, path: str, by_k: bool = False
) -> DataFrame:
    """Read a stored summary as one record per cluster."""
    return spark.read.schema(f"{RECORD_SCHEMA}, k int" if by_k else RECORD_SCHEMA).json(
        path
    )


def read_summary(spark: SparkSession, path: str, by_k: bool = False) -> DataFrame:
    """Read a stored summary as ``(cluster_id, term_rank, term, freq)`` rows."""
    key_cols = ["k", "cluster_id"] if by_k else ["cluster_id"]
    entries = read_summary_records(spark, path, by_k).select(
        *key_cols, F.posexplode("terms")
    )
    return entries.select(*key_cols, (F.col("pos") + 1).alias("term_rank"), "col.*")
