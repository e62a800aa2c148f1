"""Compare clustering runs using only their ``(k, cluster_id, doc_id)`` labels.

Rows with nulls are ignored. Within a run, each document counts once, under its lowest cluster id.
"""

from collections.abc import Callable, Iterable
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.predicates import drop_nulls
from topicmill.sources.small_tables import collect_setting


def compute_cluster_flows(labels: DataFrame) -> DataFrame:
    """Compute how each cluster's documents are split across the clusters of the next larger k."""
    overlaps = _count_overlaps(labels, pairwise)
    return overlaps.select(
        F.col("k_a").alias("k_from"),
        F.col("k_b").alias("k_to"),
        F.col("cluster_a").alias("cluster_from"),
        F.col("cluster_b").alias("cluster_to"),
        "n_docs",
        (F.col("n_docs") / _marginal_doc_count("cluster_a")).alias("share"),
    )


def compute_run_agreement(labels: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index and normalized mutual information for every pair of runs.

    Only documents labelled in both runs are counted. Each metric is 1 when its denominator is 0.
    """
    return compute_agreement_from_overlaps(
        _count_overlaps(labels, lambda runs: combinations(runs, 2))
    )


def compute_agreement_from_overlaps(overlaps: DataFrame) -> DataFrame:
    """Like :func:`compute_run_agreement`, for ``(k_a, k_b, cluster_a, cluster_b, n_docs)`` rows."""
    contingency = overlaps.withColumns(
        {
            "a": _marginal_doc_count("cluster_a"),
            "b": _marginal_doc_count("cluster_b"),
            "n": _marginal_doc_count(),
        }
    )
    n_docs, a, b, n = (F.col(name) for name in ("n_docs", "a", "b", "n"))

    def count_pairs(group_size: Column) -> Column:
        """Count ordered in-group pairs as a decimal; a long overflows above 3 billion documents."""
        return F.sum(
            n_docs.cast("decimal(18,0)") * (group_size - 1).cast("decimal(18,0)")
        )

    pairs_both, pairs_a, pairs_b, pairs_total = map(count_pairs, (n_docs, a, b, n))
    both, only_a, only_b, neither = (
        pairs.cast("double")
        for pairs in (
            pairs_both,
            pairs_a - pairs_both,
            pairs_b - pairs_both,
            pairs_total - pairs_a - pairs_b + pairs_both,
        )
    )
    adjusted_rand = _ratio_or_one(
        2 * (both * neither - only_a * only_b),
        (both + only_a) * (only_a + neither) + (both + only_b) * (only_b + neither),
    )
    nmi = _ratio_or_one(
        F.sum(n_docs * F.ln((n_docs / a) * (n / b))),
        F.sum(n_docs * (F.ln(n / a) + F.ln(n / b))) / 2,
    )
    agreement = contingency.groupBy("k_a", "k_b").agg(
        F.sum(n_docs).alias("n_docs"),
        adjusted_rand.alias("adjusted_rand"),
        nmi.alias("mutual_info"),
    )
    return agreement.filter(F.col("n_docs") >= 2)


def _count_overlaps(
    labels: DataFrame, make_pairs: Callable[[range], Iterable[tuple]]
) -> DataFrame:
    """Count the ``n_docs`` shared by each pair of clusters in the runs paired by ``make_pairs``."""
    labels = drop_nulls(labels)
    ks = sorted(row.k for row in collect_setting(labels.select("k").distinct(), "runs"))
    min_cluster_ids = [F.min(F.when(F.col("k") == k, F.col("cluster_id"))) for k in ks]
    # Pre-aggregate documents that share a label in every run before exploding the run pairs.
    pattern_counts = (
        labels.groupBy("doc_id")
        .agg(F.array(*min_cluster_ids).cast("array<bigint>").alias("clusters"))
        .groupBy("clusters")
        .count()
    )
    run_pairs = F.lit([list(pair) for pair in make_pairs(range(len(ks)))]).cast(
        "array<array<int>>"
    )
    k_by_run = F.lit(ks).cast("array<int>")
    cluster_by_run = F.col("clusters")
    a, b = F.col("pair")[0], F.col("pair")[1]
    paired = pattern_counts.withColumn("pair", F.explode(run_pairs)).withColumns(
        {
            "k_a": k_by_run[a],
            "k_b": k_by_run[b],
            "cluster_a": cluster_by_run[a],
            "cluster_b": cluster_by_run[b],
        }
    )
    return (
        drop_nulls(paired, "cluster_a", "cluster_b")
        .groupBy("k_a", "k_b", "cluster_a", "cluster_b")
        .agg(F.sum("count").alias("n_docs"))
    )


def _marginal_doc_count(*cluster_cols: str) -> Column:
    return F.sum("n_docs").over(Window.partitionBy("k_a", "k_b", *cluster_cols))


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(1.0))
