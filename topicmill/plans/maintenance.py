"""Update a saved model and its labels as new data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.clustering.topics import Topics
from topicmill.operators import cluster_stats
from topicmill.operators.partitioning import estimate_id_range_bits, id_range_partition
from topicmill.sources.folders import materialize
from topicmill.sources.runs import RunFolder
from topicmill.sources.small_tables import small_table
from topicmill.sources.versioned import VersionedTable

CURRENT_LABEL_SCHEMA = (
    "post_id bigint, collected_at timestamp_ntz, cluster_id bigint, score double"
)


def run_single_iteration(vectors: DataFrame, model: Model, run: RunFolder) -> DataFrame:
    """Run one k-means iteration from ``model``, save the centroids, and return per-cluster stats.

    Each row has the cluster's ``n_docs``, the ``n_terms`` of its new centroid, its ``sse`` over
    stored entries and the centroid's ``shift``. Empty clusters are dropped.
    """
    members = model.label(vectors.select("indices", "weights"), keep_vectors=True)
    term_sums = materialize(cluster_stats.aggregate_term_sums(members))
    centroids = run.save(
        "centroids", cluster_stats.compute_cluster_means(term_sums).drop("n_docs")
    )
    n_terms = centroids.groupBy("cluster_id").agg(
        F.count_if(F.col("weight") != 0).alias("n_terms")
    )
    shifts = cluster_stats.compute_centroid_shifts(model.entries(), centroids)
    cluster_sse = cluster_stats.compute_cluster_sse(term_sums)
    report = cluster_sse.join(n_terms, "cluster_id").join(shifts, "cluster_id")
    return report.select("cluster_id", "n_docs", "n_terms", "sse", "shift")


def refit(
    vectors: DataFrame, model: Model, run: RunFolder, settings: Settings
) -> DataFrame:
    """Warm-start a fit from ``model``, preserving its cluster ids, and save the new centroids.

    Returns one row per final cluster: ``n_docs``, ``n_stayed`` (members the old model assigned to
    the same cluster) and the centroid's ``shift``.
    """
    vectors = vectors.select("indices", "weights")
    fits = fit(vectors, model, settings)
    centroids = run.save("centroids", fits.model.entries())
    old_labels = model.label(vectors, settings.metric, keep_vectors=True)
    new_labels = fits.label(
        old_labels.select(F.col("cluster_id").alias("before"), *vectors.columns)
    )
    sizes = new_labels.groupBy("cluster_id").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("before") == F.col("cluster_id")).alias("n_stayed"),
    )
    return sizes.join(
        cluster_stats.compute_centroid_shifts(model.entries(), centroids), "cluster_id"
    )


def upsert_labels(batch: DataFrame, topics: Topics, table: VersionedTable) -> None:
    """Label a batch of posts and upsert it, keeping the latest record per ``post_id``.

    The latest ``collected_at`` wins, with ties going to the greater text, so upserts are idempotent
    and batches may arrive out of order. The table is partitioned into id ranges about as wide as
    the first batch. Only affected partitions are read and rewritten, and these are few if ids
    increase over time.
    """
    metadata = table.notes or {"range_bits": estimate_id_range_bits(batch, "post_id")}
    partition_expr = id_range_partition("post_id", metadata["range_bits"])
    affected_partitions = [
        row[0] for row in batch.select(partition_expr).distinct().collect()
    ]

    labels = topics.label(
        batch.select("post_id", "collected_at", "text"), keep_text=True
    )
    if (stored_labels := table.read(affected_partitions)) is not None:
        labels = labels.unionByName(stored_labels)
    latest_record = F.max(
        F.struct("collected_at", "text", "cluster_id", "score")
    ).alias("newest")
    table.commit(
        labels.groupBy("post_id").agg(latest_record).select("post_id", "newest.*"),
        partition_expr,
        metadata,
    )


def read_current_labels(table: VersionedTable) -> DataFrame:
    """Read the labels written by :func:`upsert_labels`. Empty before the first upsert."""
    if (stored_labels := table.read()) is not None:
        return stored_labels.drop("text")
    return small_table(table.spark, [], CURRENT_LABEL_SCHEMA)
