"""Clustering evaluation. Members are vectors with ``k``, ``cluster_id`` and optional ``copies``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.clustering.model import Model
from topicmill.operators.cluster_stats import (
    compute_cluster_sse,
    compute_cluster_means,
    aggregate_term_sums,
)
from topicmill.operators.joins import copies, join_skewed
from topicmill.operators.ranking import top_n_per_group
from topicmill.operators.vector_forms import from_entries
from topicmill.session import max_broadcast_bytes
from topicmill.sources.folders import materialize

# Squared distances below this are floating-point noise and are treated as zero.
_ZERO_DISTANCE_TOLERANCE = 1e-12
_BYTES_PER_CLUSTER = 48


def find_outliers(members: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` members per cluster with the highest squared error over stored entries."""
    members = materialize(_select_member_columns(members, "doc_id"))
    model = Model.from_entries(
        compute_cluster_means(aggregate_term_sums(members, ["k"]), ["k"]), "k"
    )
    errors = model.measure(members)
    group_cols = ["k", "cluster_id"]
    order_by = [F.round("squared_error", 9).desc(), "doc_id"]
    outliers = top_n_per_group(errors, group_cols, n, order_by, "outlier_rank")
    exploded = outliers.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n))))
    )
    ranked = top_n_per_group(exploded, group_cols, n, order_by, "outlier_rank")
    return ranked.select(*group_cols, "outlier_rank", "doc_id", "squared_error")


def count_pending_reassignments(members: DataFrame) -> DataFrame:
    """Count the members per cluster that another iteration would reassign (zero once converged)."""
    members = materialize(_select_member_columns(members))
    model = Model.from_entries(
        compute_cluster_means(aggregate_term_sums(members, ["k"]), ["k"]), "k"
    )
    relabelled = model.label(members.withColumnRenamed("cluster_id", "own"))
    n_reassigned = F.when(
        F.col("cluster_id") != F.col("own"), F.col("copies")
    ).otherwise(0)
    cluster_counts = relabelled.groupBy("k", "own").agg(
        F.sum("copies").alias("n_docs"), F.sum(n_reassigned).alias("n_leaving")
    )
    return cluster_counts.withColumnRenamed("own", "cluster_id")


def compute_silhouettes(members: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per cluster and per run using squared Euclidean distance.

    A vector's mean distance to a cluster's members is its distance to the centroid plus the
    cluster's variance, which avoids pairwise document comparisons.
    """
    members = materialize(_select_member_columns(members))
    term_sums = materialize(aggregate_term_sums(members, ["k"]))
    model = Model.from_entries(compute_cluster_means(term_sums, ["k"]), "k")
    variance = (F.col("full_sse") / F.col("n_docs")).alias("variance")
    sorted_stats = F.sort_array(
        F.collect_list(F.struct("cluster_id", "n_docs", variance))
    )
    run_stats = (
        compute_cluster_sse(term_sums, ["k"])
        .groupBy("k")
        .agg(sorted_stats.alias("clusters"))
    )

    scored = model.score_all(members, "euclidean")
    n_clusters = sum(shape.clusters for shape in model.shapes.values())
    if n_clusters * _BYTES_PER_CLUSTER <= max_broadcast_bytes(model.spark):
        scored = scored.join(F.broadcast(run_stats), "k")
    else:
        scored = join_skewed(scored, run_stats, ["k"])

    cluster_totals = (
        _with_silhouette(scored)
        .groupBy("k", "cluster_id")
        .agg(
            F.sum("copies").alias("n_docs"),
            F.sum(F.col("copies") * F.col("silhouette")).alias("total"),
        )
    )
    run_window = Window.partitionBy("k")
    return cluster_totals.select(
        "k",
        "cluster_id",
        "n_docs",
        (F.col("total") / F.col("n_docs")).alias("silhouette"),
        (F.sum("total").over(run_window) / F.sum("n_docs").over(run_window)).alias(
            "run_silhouette"
        ),
    )


def centroid_similarity(centroids: DataFrame) -> DataFrame:
    """Compute the shared term count and cosine similarity for each pair of centroids in a run.

    ``centroids`` has ``(k, cluster_id, term_index, weight)`` rows. Each centroid is scored against
    its own run like any other vector.
    """

    def score_pairs(model: Model, metric: str, score_col: str) -> DataFrame:
        entries = model.entries().withColumnRenamed("cluster_id", "cluster_a")
        scores = model.score(from_entries(entries, "k", "cluster_a"), metric)
        scores = scores.withColumnsRenamed(
            {"cluster_id": "cluster_b", "score": score_col}
        )
        return scores.filter(F.col("cluster_a") < F.col("cluster_b"))

    weighted_model = Model.from_entries(centroids, "k")
    binary_model = Model.from_entries(
        weighted_model.entries().withColumn("weight", F.col("weight") != 0), "k"
    )
    shared_counts = score_pairs(binary_model, "dot", "n_shared")
    cosines = score_pairs(weighted_model, "cosine", "cosine")
    pairs = shared_counts.join(cosines, ["k", "cluster_a", "cluster_b"])
    return pairs.withColumn("n_shared", F.col("n_shared").cast("long"))


def _select_member_columns(members: DataFrame, *extra_cols: str) -> DataFrame:
    row_weight = copies(members).alias("copies")
    return members.select(
        "k", "cluster_id", *extra_cols, row_weight, "indices", "weights"
    )


def _with_silhouette(scored: DataFrame) -> DataFrame:
    with_distances = scored.withColumns(
        {
            "own": F.array_position("cluster_ids", F.col("cluster_id")).cast("int") - 1,
            "distances": F.zip_with(
                "clusters", "scores", lambda c, score: c.variance - score
            ),
        }
    )
    cluster_size = F.get("clusters", "own")["n_docs"]
    with_intra_inter = with_distances.withColumns(
        {
            "inside": F.get("distances", "own")
            * F.try_divide(cluster_size, cluster_size - 1),
            "outside": F.array_min(
                F.filter("distances", lambda _, i: i != F.col("own"))
            ),
        }
    )
    max_dist = F.greatest("inside", "outside")
    silhouette = F.when(
        max_dist > _ZERO_DISTANCE_TOLERANCE,
        (F.col("outside") - F.col("inside")) / max_dist,
    )
    return with_intra_inter.withColumn("silhouette", F.coalesce(silhouette, F.lit(0.0)))
