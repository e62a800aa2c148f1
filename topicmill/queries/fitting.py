"""Queries that fit clusters on the stored vectors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering import seeds, tree
from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.operators.curves import mark_elbow
from topicmill.operators.joins import join_all_labels
from topicmill.operators.vector_forms import from_dense, explode_entries
from topicmill.plans import maintenance
from topicmill.plans.sweep import best_of_restarts, resumable_sweep, sweep
from topicmill.queries.tables import Tables
from topicmill.sources.runs import RunFolder

SHORT_FIT_SETTINGS = Settings(max_iterations=21)


def sample_seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample 50 stored vectors as initial centroids, one row per entry."""
    seed_vectors = seeds.sample_seeds(Tables(spark, folder).vectors(), 50)
    return explode_entries(seed_vectors).select(
        "cluster_id", "doc_id", "term_index", "weight"
    )


SEED_ENTRIES_SQL = """
WITH drawn AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY md5('42:' || doc_id), indices, weights) - 1 AS cluster_id, *
    FROM feature_vectors QUALIFY cluster_id < 50)
SELECT cluster_id, doc_id, unnest(indices)::BIGINT AS term_index, unnest(weights) AS weight
FROM drawn
UNION ALL SELECT cluster_id, doc_id, NULL, 0 FROM drawn WHERE len(indices) = 0
"""


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 12 clusters and return every document's saved label."""
    tables = Tables(spark, folder)
    run = tables.new_run()
    sweep(tables.vectors(), run, [12], SHORT_FIT_SETTINGS)
    return run.labels_of(12).select("doc_id", "cluster_id")


def kmeans_fit_signed_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 12 clusters until the SSE stops decreasing, and return the iteration history."""
    tables = Tables(spark, folder)
    fits = sweep(tables.vectors(), tables.new_run(), [12], Settings(stop="signed"))
    return fits.history().drop("k")


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model for every k from 2 to 8, and return the SSE curve."""
    tables = Tables(spark, folder)
    run = tables.new_run()
    sweep(tables.vectors(), run, range(2, 9))
    return run.table("curve")


def kmeans_sweep_concurrent(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k from 2 to 7 concurrently, each until its SSE stops decreasing; return cluster sizes."""
    tables = Tables(spark, folder)
    run = tables.new_run()
    sweep(tables.vectors(), run, range(2, 8), Settings(stop="signed"))
    return _read_sizes_with_sse(run)


def kmeans_sweep_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k from 2 to 5, stopping after one checkpoint and resuming from the saved files alone."""
    tables = Tables(spark, folder)
    run = tables.new_run()
    resumable_sweep(
        tables.vectors(),
        run,
        range(2, 6),
        SHORT_FIT_SETTINGS,
        save_every=2,
        max_saves=1,
    )
    resumable_sweep(tables.vectors(), run, range(2, 6), SHORT_FIT_SETTINGS)
    return _read_sizes_with_sse(run)


def select_elbow_k(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a wide range of k and flag the elbow of the SSE curve."""
    vectors = Tables(spark, folder).vectors()
    ks = [2, 4, 8, 16, 32, 50]
    fits = fit(
        vectors,
        seeds.seeds_for_each_k(seeds.sample_seeds(vectors, max(ks)), ks),
        SHORT_FIT_SETTINGS,
    )
    return mark_elbow(fits.curve().select("k", "sse"))


def kmeans_best_of_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 8 clusters from 5 random initializations, then save and flag the best fit."""
    tables = Tables(spark, folder)
    fits = best_of_restarts(
        tables.vectors(), tables.new_run(), 8, range(1, 6), SHORT_FIT_SETTINGS
    )
    is_best = F.col("seed") == fits.best()
    return fits.curve().select("seed", "sse", "rounds", is_best.alias("is_best"))


def kmeans_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 12 clusters using true cosine similarity, which does not favour tight clusters."""
    vectors = Tables(spark, folder).vectors()
    settings = replace(SHORT_FIT_SETTINGS, metric="cosine", error="full")
    labelled = fit(
        vectors, Model.from_vectors(seeds.sample_seeds(vectors, 12)), settings
    ).label(vectors)
    return labelled.select("doc_id", "cluster_id", F.col("score").alias("cosine"))


def kmeans_dense_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 10 clusters on the signed, dense embeddings with the same settings as term vectors."""
    vectors = from_dense(Tables(spark, folder)["embeddings"], "embedding").drop("width")
    initial_model = Model.from_vectors(seeds.sample_seeds(vectors, 10, by="vec_id"))
    return (
        fit(vectors, initial_model, SHORT_FIT_SETTINGS)
        .label(vectors)
        .select("vec_id", "cluster_id")
    )


def kmeans_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the saved model on the stored vectors, and report each centroid's shift."""
    tables = Tables(spark, folder)
    return maintenance.refit(
        tables.vectors(), tables.model, tables.new_run(), SHORT_FIT_SETTINGS
    )


def split_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 3 subtopics within each cluster of the saved run with the smallest k."""
    tables = Tables(spark, folder)
    labels = tables["vector_labels"]
    min_k_labels = labels.filter(F.col("k") == labels.agg(F.min("k")).first()[0]).drop(
        "k"
    )
    return tree.split_clusters(
        join_all_labels(tables.vectors(), min_k_labels), 3, SHORT_FIT_SETTINGS
    )


def _read_sizes_with_sse(run: RunFolder) -> DataFrame:
    return run.table("sizes").join(run.table("curve").select("k", "sse", "rounds"), "k")
