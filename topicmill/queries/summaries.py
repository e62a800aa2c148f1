"""Queries that summarize the post clusters saved by a previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.clustering.coherence import compute_coherence
from topicmill.functions.predicates import drop_nulls
from topicmill.operators import audits, summaries, trends
from topicmill.operators.joins import join_all_labels
from topicmill.operators.term_counts import find_frequent_terms
from topicmill.plans.topics import describe_labels
from topicmill.queries.shared_sql import (
    LABELLED_POSTS_CTE,
    LOWER_TEXT_EXPR,
    POSTS_CTE,
    TERMS_CTE,
)
from topicmill.queries.tables import Tables
from topicmill.sources import csv_files
from topicmill.sources.folders import scratch_folder

_TERM_COUNTS_CTE = f"""{LABELLED_POSTS_CTE}, {TERMS_CTE},
counts AS (
    SELECT cluster_id, term, count(*) AS freq, count(DISTINCT doc_no) AS n_docs,
           (row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, term))::INT AS place
    FROM terms WHERE in_summaries GROUP BY cluster_id, term)"""


def audit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find post IDs with missing, orphaned, duplicate or conflicting labels."""
    tables = Tables(spark, folder)
    documents = drop_nulls(tables["posts"], "text").withColumnRenamed(
        "post_id", "doc_id"
    )
    return audits.audit_labels(documents, tables["post_labels"])


LABEL_AUDIT_SQL = """
SELECT doc_id, coalesce(d.n, 0) AS n_documents, coalesce(l.n, 0) AS n_labels,
       coalesce(l.clusters, 0) AS n_clusters,
       CASE WHEN n_documents = 0 THEN 'no_document' WHEN n_labels = 0 THEN 'no_label'
            WHEN n_clusters > 1 THEN 'conflict' ELSE 'repeated' END AS problem
FROM (SELECT post_id AS doc_id, count(*) AS n FROM posts WHERE text IS NOT NULL GROUP BY ALL) d
FULL JOIN (SELECT doc_id, count(*) AS n, count(DISTINCT cluster_id) AS clusters FROM post_labels
           WHERE doc_id IS NOT NULL AND cluster_id IS NOT NULL GROUP BY ALL) l USING (doc_id)
WHERE n_documents <> 1 OR n_labels <> 1
"""


def join_assignments_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster member with its space-separated summary terms."""
    members = _read_members_with_terms(Tables(spark, folder))
    return members.withColumn("terms", F.concat_ws(" ", "terms"))


MEMBER_TERMS_SQL = f"""
WITH {LABELLED_POSTS_CTE}, {TERMS_CTE}
SELECT docs.post_id AS doc_id, docs.cluster_id,
       coalesce(string_agg(term, ' ' ORDER BY place) FILTER (in_summaries), '') AS terms
FROM docs LEFT JOIN terms USING (doc_no) GROUP BY doc_no, docs.post_id, docs.cluster_id
"""


def explode_cluster_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each cluster's summary terms into one row per occurrence, for ad hoc analysis."""
    members = _read_members_with_terms(Tables(spark, folder))
    return drop_nulls(
        members.select("cluster_id", F.explode_outer("terms").alias("term"))
    )


TERM_OCCURRENCES_SQL = f"""
WITH {LABELLED_POSTS_CTE}, {TERMS_CTE} SELECT cluster_id, term FROM terms WHERE in_summaries
"""


def top_terms_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's 20 most frequent terms directly from the input tables."""
    tables = Tables(spark, folder)
    return summaries.top_terms(
        tables.labelled_posts("text"), tables.analyzer.for_summaries()
    )


def describe_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top 20 terms from CSV labels and texts, saving one record per cluster."""
    tables = Tables(spark, folder)
    labels_path = scratch_folder(spark, "labels")
    documents_path = scratch_folder(spark, "documents")
    csv_files.write_labels(tables["post_labels"], labels_path)
    csv_files.export_csv(tables.texts("post_id"), documents_path)
    output = scratch_folder(spark, "summary")
    return describe_labels(
        spark, labels_path, documents_path, output, 20, tables.analyzer, multiline=True
    )


TOP_TERMS_SQL = f"""
WITH {_TERM_COUNTS_CTE} SELECT cluster_id, place AS term_rank, term, freq FROM counts WHERE place <= 20
"""


def cluster_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full per-cluster term counts that the summaries are derived from."""
    tables = Tables(spark, folder)
    members = tables.labelled_posts("text")
    return summaries.cluster_term_counts(members, tables.analyzer.for_summaries())


CLUSTER_TERM_COUNTS_SQL = (
    f"WITH {_TERM_COUNTS_CTE} SELECT cluster_id, term, freq, n_docs FROM counts"
)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms with at least 0.5% of a cluster's occurrences, to within 0.05% of that total."""
    tables = Tables(spark, folder)
    members = tables.labelled_posts("text")
    analyzer = tables.analyzer.for_summaries()
    return find_frequent_terms(
        members, analyzer, "cluster_id", min_share=0.005, max_error=0.0005
    )


def readable_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's top stems with their most frequent surface forms."""
    tables = Tables(spark, folder)
    members = tables.labelled_posts("text")
    return summaries.readable_top_terms(members, tables.analyzer.for_summaries())


READABLE_TOP_TERMS_SQL = f"""
WITH {_TERM_COUNTS_CTE},
forms AS (SELECT cluster_id, term, token, count(*) AS n FROM terms GROUP BY ALL)
SELECT cluster_id, place AS term_rank, term, freq, first(token ORDER BY n DESC, token) AS word,
       count(*) AS n_forms
FROM counts JOIN forms USING (cluster_id, term) WHERE place <= 20 GROUP BY ALL
"""


def distinctive_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's 20 most distinctive terms, ranked by frequency-weighted log lift."""
    tables = Tables(spark, folder)
    members = tables.labelled_posts("text")
    return summaries.distinctive_terms(members, tables.analyzer.for_summaries())


DISTINCTIVE_TERMS_SQL = f"""
WITH {_TERM_COUNTS_CTE},
lifts AS (
    SELECT *, (freq / sum(freq) OVER (PARTITION BY cluster_id))
              / (sum(freq) OVER (PARTITION BY term) / sum(freq) OVER ()) AS lift
    FROM counts)
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id
                           ORDER BY round(freq * ln(lift), 6) DESC, term))::INT AS term_rank,
       term, freq, lift, freq * ln(lift) AS score
FROM lifts QUALIFY term_rank <= 20
"""


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest additional stop words: terms in the top 20 of at least half the clusters."""
    tables = Tables(spark, folder)
    return summaries.stop_word_candidates(
        tables.labelled_posts("text"), tables.analyzer
    )


STOP_WORD_CANDIDATES_SQL = f"""
WITH {LABELLED_POSTS_CTE}, {TERMS_CTE},
counts AS (
    SELECT term, in_summaries, count(*) AS n,
           row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, term) AS place
    FROM terms GROUP BY cluster_id, term, in_summaries)
SELECT term, count(*) FILTER (place <= 20) AS n_clusters, sum(n)::BIGINT AS freq,
       NOT in_summaries AS already_listed
FROM counts GROUP BY term, in_summaries
HAVING 2 * n_clusters >= (SELECT count(DISTINCT cluster_id) FROM terms)
"""


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute NPMI coherence for each cluster's top 10 terms from co-occurrence in all posts."""
    tables = Tables(spark, folder)
    return compute_coherence(
        top_terms_per_cluster(spark, folder), tables.texts(), tables.analyzer
    )


COHERENCE_SQL = f"""
WITH top AS MATERIALIZED (WITH {_TERM_COUNTS_CTE} SELECT cluster_id, term FROM counts WHERE place <= 10),
held AS MATERIALIZED (
    WITH {POSTS_CTE}, {TERMS_CTE}
    SELECT DISTINCT doc_no, term FROM terms WHERE term IN (SELECT term FROM top)),
shares AS (
    SELECT x.term AS a, y.term AS b, count(*) / (SELECT count(text) FROM posts) AS p
    FROM held x JOIN held y USING (doc_no) GROUP BY a, b)
SELECT cluster_id, count(DISTINCT x.term) + 1 AS n_terms,
       avg(CASE WHEN ab.p IS NULL THEN -1 WHEN ab.p = 1 THEN 1
                ELSE ln(ab.p / aa.p / bb.p) / -ln(ab.p) END) AS coherence
FROM top x JOIN top y USING (cluster_id)
JOIN shares aa ON aa.a = x.term AND aa.b = x.term
JOIN shares bb ON bb.a = y.term AND bb.b = y.term
LEFT JOIN shares ab ON ab.a = x.term AND ab.b = y.term
WHERE x.term < y.term GROUP BY cluster_id
"""


def top_hashtags_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's 20 most frequent hashtags with their distinct author counts."""
    return summaries.top_hashtags(
        Tables(spark, folder).labelled_posts("user_id", "text")
    )


TOP_HASHTAGS_SQL = f"""
WITH {LABELLED_POSTS_CTE},
uses AS (
    SELECT cluster_id, user_id, unnest(regexp_extract_all({LOWER_TEXT_EXPR}, '#[a-z0-9_]+')) AS tag
    FROM docs)
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, tag))::INT AS tag_rank,
       tag, count(*) AS freq, count(DISTINCT user_id) AS n_authors
FROM uses GROUP BY cluster_id, tag QUALIFY tag_rank <= 20
"""


def topics_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by author and topic, flagging each author's main topic."""
    tables = Tables(spark, folder)
    return trends.count_topics_by_author(
        tables.labelled_posts("user_id"), tables["accounts"]
    )


AUTHOR_TOPICS_SQL = f"""
WITH {LABELLED_POSTS_CTE}
SELECT user_id, (SELECT min(name) FROM accounts WHERE id = user_id) AS name, cluster_id,
       count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, cluster_id) = 1 AS is_main
FROM docs WHERE user_id IS NOT NULL GROUP BY user_id, cluster_id
"""


def topic_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's monthly share of posts."""
    return trends.compute_monthly_topic_shares(
        Tables(spark, folder).labelled_posts("created_at")
    )


MONTHLY_TOPIC_SHARES_SQL = f"""
WITH {LABELLED_POSTS_CTE},
counts AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, cluster_id, count(*) AS n
    FROM docs WHERE created_at IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT month_start, unnest((SELECT list(DISTINCT cluster_id) FROM counts)) AS cluster_id
    FROM (SELECT DISTINCT month_start FROM counts)),
shares AS (
    SELECT month_start, cluster_id, coalesce(n, 0) AS n_posts,
           n_posts / sum(n) OVER (PARTITION BY month_start) AS share
    FROM grid LEFT JOIN counts USING (month_start, cluster_id))
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p
ON p.cluster_id = s.cluster_id AND p.month_start + INTERVAL 1 MONTH = s.month_start
"""


def topic_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a topic's share of posts is significantly above its baseline."""
    return trends.detect_topic_bursts(
        Tables(spark, folder).labelled_posts("created_at")
    )


TOPIC_BURSTS_SQL = f"""
WITH {LABELLED_POSTS_CTE},
days AS (
    SELECT created_at::DATE AS post_day, cluster_id, count(*) AS n_posts,
           sum(count(*)) OVER (PARTITION BY cluster_id) / sum(count(*)) OVER () AS share
    FROM docs WHERE created_at IS NOT NULL GROUP BY post_day, cluster_id)
SELECT post_day, cluster_id, n_posts,
       share * sum(n_posts) OVER (PARTITION BY post_day) AS expected_posts,
       (n_posts - expected_posts) / nullif(sqrt(expected_posts * (1 - share)), 0) AS z_score
FROM days QUALIFY z_score >= 4 AND n_posts >= 5
"""


def _read_members_with_terms(tables: Tables) -> DataFrame:
    terms = tables.analyzer.for_summaries().terms("text")
    members = join_all_labels(tables.post_documents(), tables["post_labels"])
    return members.select("doc_id", "cluster_id", terms.alias("terms"))
