"""Queries that apply the saved model to stored vectors and new posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering.inverted import assign_clusters_approx
from topicmill.operators.vector_forms import deduplicate_vectors
from topicmill.plans import maintenance
from topicmill.plans.features import quarterly_deliveries
from topicmill.queries.shared_sql import (
    NEXT_MEANS_CTE,
    SCORED_POSTS_CTE,
    SCORED_VECTORS_CTE,
)
from topicmill.queries.tables import Tables
from topicmill.sources.folders import scratch_folder
from topicmill.sources.versioned import VersionedTable


def score_documents_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dot product of every stored vector with every saved centroid."""
    tables = Tables(spark, folder)
    return tables.model.score(tables.vectors())


CENTROID_SCORES_SQL = f"""
WITH {SCORED_VECTORS_CTE} SELECT doc_id, cluster_id, score FROM docs JOIN scores USING (doc_no)
"""


def assign_nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to its nearest saved centroid; the runner-up score shows the margin."""
    tables = Tables(spark, folder)
    return tables.model.label(tables.vectors())


NEAREST_CENTROIDS_SQL = f"""
WITH {SCORED_VECTORS_CTE}
SELECT doc_id, cluster_id, score,
       (SELECT max(s.score) FROM scores s WHERE s.doc_no = l.doc_no AND s.cluster_id <> l.cluster_id
       ) AS runner_up_score
FROM labelled l
"""


def approx_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Use an inverted index to assign each document a cluster within 0.005 of its best score."""
    tables = Tables(spark, folder)
    labelled = assign_clusters_approx(
        deduplicate_vectors(tables.vectors()), tables["saved_centroids"], 0.005
    )
    return labelled.select("doc_id", "cluster_id")


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per saved topic, to help set thresholds for weak matches."""
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy=1000)
    return (
        assign_nearest_centroid(spark, folder)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_docs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def kmeans_step(spark: SparkSession, folder: str) -> DataFrame:
    """Run one k-means iteration from the saved model and return per-cluster metrics."""
    tables = Tables(spark, folder)
    return maintenance.run_single_iteration(
        tables.vectors(), tables.model, tables.new_run()
    )


ONE_STEP_REPORT_SQL = f"""
WITH {NEXT_MEANS_CTE},
errors AS (
    SELECT cluster_id, sum((weight - mean) ** 2) AS sse
    FROM members JOIN means USING (cluster_id, term_index) GROUP BY ALL),
moves AS (
    SELECT cluster_id, count(mean) AS n_terms,
           sqrt(sum((coalesce(mean, 0) - coalesce(weight, 0)) ** 2)) AS shift
    FROM means FULL JOIN saved_centroids USING (cluster_id, term_index) GROUP BY ALL)
SELECT cluster_id, n_docs, n_terms, coalesce(sse, 0) AS sse, shift
FROM sizes JOIN moves USING (cluster_id) LEFT JOIN errors USING (cluster_id)
"""


def label_new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign posts to the saved topics from their raw text, without refitting."""
    tables = Tables(spark, folder)
    return tables.topics.label(tables.texts("post_id"))


POST_LABELS_SQL = (
    f"WITH {SCORED_POSTS_CTE} SELECT post_id, cluster_id, score FROM labelled"
)


def upsert_post_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert labels in quarterly batches and return the current label for each post."""
    tables = Tables(spark, folder)
    labels = VersionedTable(spark, scratch_folder(spark, "labels"))
    for _, batch in quarterly_deliveries(tables["posts"]):
        maintenance.upsert_labels(batch, tables.topics, labels)
    return maintenance.read_current_labels(labels)


CURRENT_POST_LABELS_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT post_id, collected_at, cluster_id, score FROM labelled
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC, text DESC) = 1
"""


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-scoring distinct texts for each saved topic."""
    tables = Tables(spark, folder)
    posts = tables["posts"].withColumnRenamed("post_id", "doc_id")
    return tables.topics.exemplars(posts, 5).withColumnRenamed("doc_id", "post_id")


EXEMPLARS_SQL = f"""
WITH {SCORED_POSTS_CTE}
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id
                           ORDER BY round(score, 9) DESC, post_id, text))::INT AS exemplar_rank,
       post_id, text, n_copies, score
FROM (SELECT cluster_id, text, min(post_id) AS post_id, count(*) AS n_copies, min(score) AS score
      FROM labelled GROUP BY ALL)
QUALIFY exemplar_rank <= 5
"""
