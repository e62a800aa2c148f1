"""Estimate the sum of squared errors (SSE) of saved runs from a sample of document ids.

Both tables are filtered on read by the same hash of the id, so only the sample is joined. For
non-negative unit vectors, a sample with SSE ``e`` and ``m`` members per id has a relative standard
error of at most ``sqrt(m / e)``. Its ``c`` cluster means overfit the sample, biasing the SSE down
by about ``2 * c``. The sample grows until both the sampling error and the bias are small enough.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.seeds import DEFAULT_SEED, seeded_uniform
from topicmill.functions.predicates import drop_nulls
from topicmill.operators.cluster_stats import compute_run_sse
from topicmill.operators.joins import join_distinct_labels
from topicmill.sources.folders import IterationCheckpointer
from topicmill.sources.small_tables import collect_setting, small_table

# The error tolerance must cover _Z_SCORE standard errors and _BIAS_MARGIN times the overfit bias.
_Z_SCORE = 5
_BIAS_MARGIN = 10
_SAMPLE_GROWTH_FACTOR = 4


def estimate_run_errors(
    vectors: DataFrame,
    labels: DataFrame,
    relative_error: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each run's estimated SSE over stored entries (``est_sse``) and its sampling ``rate``.

    The sample size depends on ``relative_error`` and the run's actual cluster count, not on table
    size. Runs with too few rows or too little error to sample fall back to a rate of 1.
    """
    labels = drop_nulls(labels)
    run_counts = labels.groupBy("k").agg(F.count("*"), F.count_distinct("cluster_id"))
    counts_by_k = {k: counts for k, *counts in collect_setting(run_counts, "runs")}

    def min_sample_sse(k: int, members_per_id: float = 1.0) -> float:
        noise_threshold = members_per_id * (_Z_SCORE / relative_error) ** 2
        return max(
            noise_threshold, _BIAS_MARGIN * 2 * counts_by_k[k][1] / relative_error
        )

    rates = {
        k: min(1.0, 2 * min_sample_sse(k) / n_labels)
        for k, (n_labels, _) in counts_by_k.items()
    }
    min_labels = min(
        (counts_by_k[k][0] for k in counts_by_k if rates[k] < 1), default=None
    )
    skewed_ids = (
        _find_skewed_ids([vectors, labels], min_labels, relative_error)
        if min_labels
        else []
    )
    estimates = []
    while rates:
        sample_estimates = _estimate_errors_from_sample(
            vectors, labels, rates, skewed_ids, seed
        )
        for k, rate in list(rates.items()):
            sse, members_per_id = sample_estimates.get(k, (0.0, 1.0))
            if rate < 1 and rate * sse < min_sample_sse(k, members_per_id):
                rates[k] = min(1.0, _SAMPLE_GROWTH_FACTOR * rate)
                continue
            del rates[k]
            if k in sample_estimates:
                estimates.append((k, sse, rate))
    return small_table(
        vectors.sparkSession, estimates, "k int, est_sse double, rate double"
    )


def _find_skewed_ids(
    dfs: list[DataFrame], n_labels: int, relative_error: float
) -> list[int]:
    """Find ids that could each make up a significant share of a run and must always be sampled.

    An id that produces ``n`` joined rows has at least ``sqrt(n)`` rows in one of the tables, so a
    small row sample is enough to detect it.
    """
    min_share, expected_hits = relative_error / 20, 30
    fraction = min(1.0, expected_hits / math.sqrt(min_share * n_labels))
    sampled_ids = DataFrame.union(
        *(df.select("doc_id").sample(fraction, 0) for df in dfs)
    )
    min_count = max(2, fraction * math.sqrt(min_share * n_labels) / 3)
    skewed = sampled_ids.groupBy("doc_id").count().filter(F.col("count") >= min_count)
    return [
        row.doc_id
        for row in skewed.orderBy(F.desc("count"), "doc_id").take(int(1 / min_share))
    ]


def _estimate_errors_from_sample(
    vectors: DataFrame,
    labels: DataFrame,
    rates: dict[int, float],
    skewed_ids: list[int],
    seed: int,
) -> dict[int, tuple[float, float]]:
    """Return the estimated SSE and size-weighted mean members per id for each run in the sample."""

    def inclusion_prob(rate: Column) -> Column:
        return F.when(F.col("doc_id").isin(skewed_ids), 1.0).otherwise(rate)

    def sample_by_id(df: DataFrame, rate: Column) -> DataFrame:
        return df.filter(seeded_uniform(seed, "doc_id") < inclusion_prob(rate))

    run_rate = F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
        F.col("k")
    ]
    checkpointer = IterationCheckpointer(vectors.sparkSession)
    members = checkpointer.store(
        join_distinct_labels(
            sample_by_id(vectors, F.lit(max(rates.values()))),
            sample_by_id(labels.filter(F.col("k").isin(list(rates))), run_rate),
        )
    )
    errors = compute_run_sse(
        members.withColumn("copies", F.col("copies") / inclusion_prob(run_rate)), ["k"]
    )
    id_counts = (
        members.filter(inclusion_prob(run_rate) < 1)
        .groupBy("k", "doc_id")
        .agg(F.sum("copies").alias("n"))
    )
    members_per_id = id_counts.groupBy("k").agg(
        (F.sum(F.pow("n", 2)) / F.sum("n")).alias("crowding")
    )
    rows = errors.join(members_per_id, "k", "left").collect()
    checkpointer.clear()
    return {row.k: (row.sse, row.crowding or 1.0) for row in rows}
