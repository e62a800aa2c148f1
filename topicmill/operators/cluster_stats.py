"""Cluster sizes, means and sums of squared errors (SSE) for vectors already assigned to clusters.

``members`` has the columns ``indices``, ``weights``, ``cluster_id`` and optionally ``copies``.
``run_cols`` names the columns, such as ``k``, that identify each clustering run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.operators.joins import copies


def compute_cluster_sizes(
    members: DataFrame, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_docs``, ``n_empty``, run ``share`` and the run's ``n_clusters`` per cluster."""
    weight = copies(members)
    sizes = members.groupBy(*run_cols, "cluster_id").agg(
        F.sum(weight).alias("n_docs"),
        F.sum(F.when(F.size("indices") == 0, weight).otherwise(0)).alias("n_empty"),
    )
    run_window = Window.partitionBy(*run_cols)
    return sizes.withColumns(
        {
            "share": F.col("n_docs") / F.sum("n_docs").over(run_window),
            "n_clusters": F.count("*").over(run_window).cast("int"),
        }
    )


def aggregate_term_sums(members: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Compute sufficient statistics for means and SSE in one aggregation; supports streaming.

    For each cluster and ``term_index``, ``total`` and ``squares`` are the sum and sum of squares
    of the weights, ``n_stored`` counts the members that store the index, and ``n_first`` counts
    those whose vector starts with it. ``n_first`` sums to the cluster size. Empty vectors are
    counted under a null index.
    """
    entries = members.select(
        *run_cols,
        "cluster_id",
        copies(members).alias("copies"),
        F.posexplode_outer(F.arrays_zip("indices", "weights")).alias("place", "entry"),
    )
    count = F.col("copies")
    weight = F.coalesce("entry.weights", F.lit(0.0))
    term_index = F.col("entry.indices").cast("long").alias("term_index")
    return entries.groupBy(*run_cols, "cluster_id", term_index).agg(
        F.sum(count * weight).alias("total"),
        F.sum(count * weight * weight).alias("squares"),
        F.sum(count).alias("n_stored"),
        F.sum(F.when(F.col("place") > 0, 0).otherwise(count)).alias("n_first"),
    )


def merge_term_sums(term_sums: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate :func:`aggregate_term_sums` output after remapping it to coarser clusters."""
    totals = [
        F.sum(name).alias(name) for name in ("total", "squares", "n_stored", "n_first")
    ]
    return term_sums.groupBy(*run_cols, "cluster_id", "term_index").agg(*totals)


def compute_cluster_means(
    term_sums: DataFrame, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute centroid entries and each cluster's ``n_docs`` from :func:`aggregate_term_sums`.

    Missing entries count as zero and the mean is not normalized. A cluster with empty vectors has
    an extra row with a null ``term_index``. Each window partition has at most one row per index.
    """
    n_docs = F.sum("n_first").over(Window.partitionBy(*run_cols, "cluster_id"))
    weight = F.col("total") / n_docs
    return term_sums.select(
        *run_cols,
        "cluster_id",
        "term_index",
        weight.alias("weight"),
        n_docs.alias("n_docs"),
    )


def compute_cluster_sse(
    term_sums: DataFrame, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each cluster's ``n_docs`` and SSE around its mean from :func:`aggregate_term_sums`.

    ``sse`` covers only the entries stored in each member; ``full_sse`` covers all dimensions.
    """
    n_docs = F.sum("n_first")
    sum_of_squares = F.sum("squares")
    total_squared = F.col("total") * F.col("total")
    full_sse = F.greatest(sum_of_squares - F.sum(total_squared) / n_docs, F.lit(0.0))
    stored_mean_squares = F.sum(total_squared * F.col("n_stored")) / n_docs / n_docs
    missing_entry_sse = F.greatest(
        F.sum(total_squared) / n_docs - stored_mean_squares, F.lit(0.0)
    )
    return term_sums.groupBy(*run_cols, "cluster_id").agg(
        n_docs.alias("n_docs"),
        F.greatest(full_sse - missing_entry_sse, F.lit(0.0)).alias("sse"),
        full_sse.alias("full_sse"),
    )


def compute_run_sse(members: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Sum the :func:`compute_cluster_sse` metrics over the clusters of each run."""
    cluster_sse = compute_cluster_sse(aggregate_term_sums(members, run_cols), run_cols)
    totals = [F.sum(name).alias(name) for name in ("n_docs", "sse", "full_sse")]
    return cluster_sse.groupBy(*run_cols).agg(*totals)


def compute_run_gains(members: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Compute each run's ``gain``: its reduction in ``full_sse`` relative to a single cluster."""
    rollup_cluster_id = F.explode(F.array("cluster_id", F.lit(None)))
    term_sums = merge_term_sums(
        aggregate_term_sums(members, run_cols).withColumn(
            "cluster_id", rollup_cluster_id
        ),
        run_cols,
    )
    gain = F.sum(F.when(F.isnull("cluster_id"), 1).otherwise(-1) * F.col("full_sse"))
    return (
        compute_cluster_sse(term_sums, run_cols)
        .groupBy(*run_cols)
        .agg(F.greatest(gain, F.lit(0.0)).alias("gain"))
    )


def compute_centroid_shifts(
    old_centroids: DataFrame, new_centroids: DataFrame
) -> DataFrame:
    """Compute each cluster's ``shift``: the Euclidean distance from its old to its new centroid."""
    negated = old_centroids.select(
        "cluster_id", "term_index", (-F.col("weight")).alias("weight")
    )
    combined = negated.unionByName(new_centroids.select(negated.columns))
    deltas = combined.groupBy("cluster_id", "term_index").agg(
        F.sum("weight").alias("move")
    )
    return deltas.groupBy("cluster_id").agg(
        F.sqrt(F.sum(F.col("move") ** 2)).alias("shift")
    )
