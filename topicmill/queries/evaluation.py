"""Queries that evaluate and compare saved clustering runs over the stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering import evaluation
from topicmill.clustering.estimates import estimate_run_errors
from topicmill.functions.predicates import drop_nulls
from topicmill.operators import cluster_stats, comparison
from topicmill.operators.curves import mark_lowest_error
from topicmill.operators.ranking import top_n_per_group
from topicmill.queries.shared_sql import LABELLED_VECTORS_CTE
from topicmill.queries.tables import Tables
from topicmill.sources import csv_files
from topicmill.sources.folders import scratch_folder


def sink_assignments_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labels of all runs as CSV partitioned by k, and read them back."""
    path = scratch_folder(spark, "labels")
    csv_files.write_labels(Tables(spark, folder)["vector_labels"], path, by_k=True)
    return csv_files.read_labels(spark, path, by_k=True)


COMPLETE_LABELS_SQL = """
SELECT k, cluster_id, doc_id FROM vector_labels WHERE cluster_id IS NOT NULL AND doc_id IS NOT NULL
"""


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents per cluster in every run, to detect imbalanced or missing clusters."""
    return cluster_stats.compute_cluster_sizes(
        Tables(spark, folder).labelled_vectors(), ["k"]
    )


CLUSTER_SIZES_SQL = f"""
WITH {LABELLED_VECTORS_CTE}
SELECT k, cluster_id, count(*) AS n_docs, count(*) FILTER (len(indices) = 0) AS n_empty,
       count(*) / sum(count(*)) OVER (PARTITION BY k) AS share,
       (count(*) OVER (PARTITION BY k))::INT AS n_clusters
FROM docs GROUP BY k, cluster_id
"""


def update_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the centroids of every run from its labels."""
    return drop_nulls(_compute_centroids(Tables(spark, folder)), "term_index").drop(
        "n_docs"
    )


CENTROIDS_SQL = f"""
WITH {LABELLED_VECTORS_CTE} SELECT k, cluster_id, term_index, mean AS weight FROM means
"""


def describe_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each centroid's top 10 terms by weight, for archives without the source text."""
    tables = Tables(spark, folder)
    order_by = [F.round("weight", 9).desc(), "term_index"]
    centroids = update_centroids(spark, folder)
    top_entries = top_n_per_group(
        centroids, ["k", "cluster_id"], 10, order_by, "term_rank"
    )
    top_terms = top_entries.join(tables["saved_vocabulary"], "term_index", "left")
    return top_terms.select(
        "k", "cluster_id", "term_rank", "term_index", "term", "weight"
    )


TOP_CENTROID_TERMS_SQL = f"""
WITH {LABELLED_VECTORS_CTE}
SELECT k, cluster_id,
       (row_number() OVER (PARTITION BY k, cluster_id
                           ORDER BY round(mean, 9) DESC, term_index))::INT AS term_rank,
       term_index, term, mean AS weight
FROM means LEFT JOIN saved_vocabulary USING (term_index) QUALIFY term_rank <= 10
"""


def cluster_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's SSE, both over stored entries only and over all dimensions."""
    term_sums = cluster_stats.aggregate_term_sums(
        Tables(spark, folder).labelled_vectors(), ["k"]
    )
    return cluster_stats.compute_cluster_sse(term_sums, ["k"])


_MEMBER_ERRORS_CTE = f"""{LABELLED_VECTORS_CTE},
errors AS (
    SELECT doc_no, d.k, d.cluster_id, d.doc_id, coalesce(sum((weight - mean) ** 2), 0) AS error,
           coalesce(sum(mean ** 2), 0) AS covered
    FROM docs d LEFT JOIN (FROM entries JOIN means USING (k, cluster_id, term_index)) USING (doc_no)
    GROUP BY ALL)"""

CLUSTER_ERRORS_SQL = f"""
WITH {_MEMBER_ERRORS_CTE},
lengths AS (SELECT k, cluster_id, sum(mean ** 2) AS square FROM means GROUP BY ALL)
SELECT k, cluster_id, count(*) AS n_docs, sum(error) AS sse,
       sum(error + coalesce(square, 0) - covered) AS full_sse
FROM errors LEFT JOIN lengths USING (k, cluster_id) GROUP BY ALL
"""


def total_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's SSE, both over stored entries only and over all dimensions."""
    return cluster_stats.compute_run_sse(
        Tables(spark, folder).labelled_vectors(), ["k"]
    )


RUN_ERRORS_SQL = f"""
SELECT k, sum(n_docs)::BIGINT AS n_docs, sum(sse) AS sse, sum(full_sse) AS full_sse
FROM ({CLUSTER_ERRORS_SQL}) GROUP BY k
"""


def select_best_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SSE curve of the saved runs, flagging the k with the lowest SSE."""
    return mark_lowest_error(total_sse(spark, folder).drop("full_sse"))


ERROR_CURVE_SQL = f"""
WITH {_MEMBER_ERRORS_CTE},
curve AS (SELECT k, count(*) AS n_docs, sum(error) AS sse FROM errors GROUP BY k)
SELECT *, k = (SELECT min(k) FROM curve WHERE sse <= (SELECT min(sse) FROM curve) + 1e-6) AS is_best
FROM curve
"""


def approx_sse_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the SSE curve to within 2% from a sample that does not grow with the dataset."""
    tables = Tables(spark, folder)
    return estimate_run_errors(tables.vectors(), tables["vector_labels"], 0.02).drop(
        "rate"
    )


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 documents with the highest squared error in each cluster."""
    return evaluation.find_outliers(Tables(spark, folder).labelled_vectors(), 10)


OUTLIERS_SQL = f"""
WITH {_MEMBER_ERRORS_CTE}
SELECT k, cluster_id,
       (row_number() OVER (PARTITION BY k, cluster_id
                           ORDER BY round(error, 9) DESC, doc_id))::INT AS outlier_rank,
       doc_id, error AS squared_error
FROM errors QUALIFY outlier_rank <= 10
"""


def run_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Count each cluster's members that one more iteration would reassign, to decide on a refit."""
    return evaluation.count_pending_reassignments(
        Tables(spark, folder).labelled_vectors()
    )


PENDING_REASSIGNMENTS_SQL = f"""
WITH {LABELLED_VECTORS_CTE},
products AS (
    SELECT doc_no, m.cluster_id AS other, sum(weight * mean) AS product
    FROM entries JOIN means m USING (k, term_index) GROUP BY ALL),
ties AS (
    SELECT doc_no, other
    FROM (SELECT doc_no, s.cluster_id AS other FROM docs JOIN sizes s USING (k))
    LEFT JOIN products USING (doc_no, other)
    QUALIFY coalesce(product, 0) >= max(coalesce(product, 0)) OVER (PARTITION BY doc_no) - 1e-9)
SELECT k, cluster_id, count(*) AS n_docs, count(*) FILTER (best <> cluster_id) AS n_leaving
FROM docs JOIN (SELECT doc_no, min(other) AS best FROM ties GROUP BY ALL) USING (doc_no)
GROUP BY ALL
"""


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the silhouette score per cluster and run. Unlike SSE, it does not favour large k."""
    return evaluation.compute_silhouettes(Tables(spark, folder).labelled_vectors())


def centroid_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise cosine similarity of each run's centroids, to find over-split topics."""
    return evaluation.centroid_similarity(_compute_centroids(Tables(spark, folder)))


CENTROID_SIMILARITY_SQL = f"""
WITH {LABELLED_VECTORS_CTE},
units AS (
    SELECT *, mean / sqrt(sum(mean ** 2) OVER (PARTITION BY k, cluster_id)) AS unit FROM means),
shared AS (
    SELECT k, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n,
           sum(a.unit * b.unit) AS product
    FROM units a JOIN units b USING (k, term_index) GROUP BY ALL)
SELECT k, cluster_a, cluster_b, coalesce(n, 0) AS n_shared, coalesce(product, 0) AS cosine
FROM (SELECT k, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b
      FROM sizes a JOIN sizes b USING (k) WHERE a.cluster_id < b.cluster_id)
LEFT JOIN shared USING (k, cluster_a, cluster_b)
"""


def cluster_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents that move between clusters from each k to the next."""
    return comparison.compute_cluster_flows(Tables(spark, folder)["vector_labels"])


_OVERLAPS_CTE = """
labels AS (
    SELECT k, doc_id, min(cluster_id) AS cluster_id, dense_rank() OVER (ORDER BY k) AS run_no
    FROM vector_labels WHERE cluster_id IS NOT NULL AND doc_id IS NOT NULL GROUP BY k, doc_id),
cells AS (
    SELECT a.k AS k_a, b.k AS k_b, b.run_no - a.run_no AS steps,
           a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, count(*) AS n
    FROM labels a JOIN labels b USING (doc_id) WHERE a.k < b.k GROUP BY ALL)"""

CLUSTER_FLOWS_SQL = f"""
WITH {_OVERLAPS_CTE}
SELECT k_a AS k_from, k_b AS k_to, cluster_a AS cluster_from, cluster_b AS cluster_to,
       n AS n_docs, n / sum(n) OVER (PARTITION BY k_a, cluster_a) AS share
FROM cells WHERE steps = 1
"""


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise run agreement (adjusted Rand index and NMI), independent of cluster ids."""
    return comparison.compute_run_agreement(Tables(spark, folder)["vector_labels"])


RUN_AGREEMENT_SQL = f"""
WITH {_OVERLAPS_CTE},
margins AS (
    SELECT k_a, k_b, grouping(cluster_a, cluster_b) AS side, sum(n) AS size FROM cells
    GROUP BY k_a, k_b, CUBE (cluster_a, cluster_b)),
sides AS (
    SELECT k_a, k_b, side, any_value(total) AS total, sum(size * (size - 1) / 2) AS pairs,
           sum(size / total * ln(total / size)) AS entropy
    FROM (SELECT *, max(size) OVER (PARTITION BY k_a, k_b) AS total FROM margins) GROUP BY ALL),
runs AS (
    SELECT k_a, k_b, max(total)::BIGINT AS n_docs, list(pairs ORDER BY side) AS p,
           list(entropy ORDER BY side) AS h, p[2] * p[3] / p[4] AS expected
    FROM sides GROUP BY k_a, k_b HAVING n_docs >= 2)
SELECT k_a, k_b, n_docs,
       coalesce((p[1] - expected) / nullif((p[2] + p[3]) / 2 - expected, 0), 1) AS adjusted_rand,
       coalesce((h[2] + h[3] - h[1]) / nullif((h[2] + h[3]) / 2, 0), 1) AS mutual_info
FROM runs
"""


def _compute_centroids(tables: Tables) -> DataFrame:
    term_sums = cluster_stats.aggregate_term_sums(tables.labelled_vectors(), ["k"])
    return cluster_stats.compute_cluster_means(term_sums, ["k"])
