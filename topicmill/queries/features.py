"""Queries for vocabularies, feature vectors and feature stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.periods import month_start
from topicmill.functions.predicates import drop_nulls
from topicmill.operators import vectorize, vocabulary
from topicmill.operators.term_counts import count_terms
from topicmill.operators.vector_forms import explode_entries
from topicmill.plans import features
from topicmill.queries.shared_sql import (
    CSV_DOCUMENTS_CTE,
    POSTS_CTE,
    SAVED_TERM_ENTRIES_CTE,
    TERMS_CTE,
)
from topicmill.queries.tables import Tables
from topicmill.sources import csv_files, feature_store
from topicmill.sources.folders import scratch_folder

_VOCABULARY_CTE = f"""
vocabulary AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_index, term,
           count(*) AS term_count, count(DISTINCT doc_no) AS doc_count
    FROM terms GROUP BY term QUALIFY term_index < {vocabulary.MAX_TERMS})"""


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Index the terms in the posts by descending frequency, up to the vocabulary size limit."""
    tables = Tables(spark, folder)
    return vocabulary.build_vocabulary(count_terms(tables.texts(), tables.analyzer))


VOCABULARY_SQL = (
    f"WITH {POSTS_CTE}, {TERMS_CTE}, {_VOCABULARY_CTE} SELECT * FROM vocabulary"
)


def extend_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Append new terms from the posts after the saved vocabulary's last index, and save the result."""
    tables = Tables(spark, folder)
    counts = count_terms(tables.texts(), tables.analyzer)
    merged = vocabulary.extend_vocabulary(tables["saved_vocabulary"], counts)
    return tables.new_run().save("vocabulary", merged)


EXTENDED_VOCABULARY_SQL = f"""
WITH {POSTS_CTE}, {TERMS_CTE}, counts AS (SELECT term, count(*) AS n FROM terms GROUP BY term)
SELECT term, term_index, coalesce(n, 0) AS term_count, false AS is_new
FROM saved_vocabulary LEFT JOIN counts USING (term)
UNION ALL
SELECT term, row_number() OVER (ORDER BY n DESC, term)
             + (SELECT coalesce(max(term_index), -1) FROM saved_vocabulary) AS place, n, true
FROM counts ANTI JOIN saved_vocabulary USING (term) QUALIFY place < {vocabulary.MAX_TERMS}
"""


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly out-of-vocabulary rate, to tell when to rebuild the saved vocabulary."""
    tables = Tables(spark, folder)
    posts = tables.texts("created_at").withColumn(
        "month_start", month_start("created_at")
    )
    return vectorize.compute_vocabulary_coverage(
        posts, tables.vectorizer, "month_start"
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {POSTS_CTE}, {TERMS_CTE},
per_doc AS (
    SELECT doc_no, docs.created_at, count(term) AS n, count(term_index) AS n_known
    FROM docs LEFT JOIN terms USING (doc_no) LEFT JOIN saved_vocabulary USING (term) GROUP BY ALL)
SELECT date_trunc('month', created_at)::DATE AS month_start, count(*) AS n_docs,
       sum(n)::BIGINT AS n_terms, sum(n - n_known)::BIGINT AS n_unknown,
       count(*) FILTER (n_known = 0) AS n_empty, n_unknown / nullif(n_terms, 0) AS unknown_share
FROM per_doc GROUP BY month_start
"""


def term_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's raw term counts over the saved vocabulary, one row per entry."""
    tables = Tables(spark, folder)
    entries = explode_entries(tables.vectorizer.count_vectors(tables.texts("post_id")))
    return entries.select(
        "post_id", "term_index", F.col("weight").cast("long").alias("tf")
    )


TERM_COUNT_VECTORS_SQL = f"""
WITH {POSTS_CTE}, {SAVED_TERM_ENTRIES_CTE}
SELECT post_id, term_index, coalesce(tf, 0) AS tf FROM docs LEFT JOIN entries USING (doc_no)
"""


def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's L2-normalized term counts over the saved vocabulary."""
    tables = Tables(spark, folder)
    return explode_entries(tables.vectorizer.unit_vectors(tables.post_documents()))


POST_VECTORS_SQL = f"""
WITH {POSTS_CTE}, {SAVED_TERM_ENTRIES_CTE}
SELECT post_id AS doc_id, term_index, coalesce(weight, 0) AS weight
FROM docs LEFT JOIN entries USING (doc_no)
"""


def featurize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the CSV corpus as unit vectors, and return the stored entries with their terms."""
    tables = Tables(spark, folder)
    documents = csv_files.read_documents(spark, tables.as_files("corpus_lines"))
    run = tables.new_run()
    vectorizer = features.featurize(documents, run, tables.analyzer)
    entries = vectorizer.name_terms(explode_entries(run.vectors()))
    return entries.select("doc_id", "term_index", "term", "weight")


DOCUMENT_VECTORS_SQL = f"""
WITH {CSV_DOCUMENTS_CTE}, {TERMS_CTE}, {_VOCABULARY_CTE},
counts AS (
    SELECT doc_no, term_index, term, count(*) AS tf
    FROM terms JOIN vocabulary USING (term) GROUP BY ALL)
SELECT doc_id, term_index, term,
       coalesce(tf / sqrt(sum(tf * tf) OVER (PARTITION BY doc_no)), 0) AS weight
FROM docs LEFT JOIN counts USING (doc_no)
"""


def append_features(spark: SparkSession, folder: str) -> DataFrame:
    """Append the posts to a feature store in quarterly batches, and return the store's entries."""
    tables = Tables(spark, folder)
    store_path = scratch_folder(spark, "features")
    posts = tables["posts"].withColumnRenamed("post_id", "doc_id")
    for batch_name, batch in features.quarterly_deliveries(posts):
        features.append_documents(
            drop_nulls(batch, "text"), tables.vectorizer, store_path, batch_name
        )
    return explode_entries(
        feature_store.read_deliveries(spark, store_path).drop("width")
    )


def scan_features_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the vectors through a Parquet feature store, and return their entries."""
    store_path = scratch_folder(spark, "features")
    feature_store.write_vectors(Tables(spark, folder)["feature_vectors"], store_path)
    return explode_entries(feature_store.read_vectors(spark, store_path))


VECTOR_ENTRIES_SQL = """
SELECT doc_id, width, unnest(indices)::BIGINT AS term_index, unnest(weights) AS weight
FROM feature_vectors
UNION ALL SELECT doc_id, width, NULL, 0 FROM feature_vectors WHERE len(indices) = 0
"""


def compact_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a feature store that reruns have appended to, and report the outcome per id."""
    vectors = Tables(spark, folder)["feature_vectors"]
    return features.compact_store(vectors, scratch_folder(spark, "compacted"))


STORE_REPAIR_SQL = """
SELECT doc_id, count(*) AS n_rows, count(DISTINCT (width, indices, weights)) AS n_vectors,
       n_vectors = 1 AS kept
FROM feature_vectors GROUP BY doc_id
"""


def convert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalize the embeddings, save them in sparse and dense form, and return their entries."""
    embeddings = Tables(spark, folder)["embeddings"].withColumnRenamed(
        "vec_id", "doc_id"
    )
    vectors = features.import_dense(
        embeddings, "embedding", scratch_folder(spark, "embeddings")
    )
    entries = explode_entries(vectors).withColumn(
        "term_index", F.col("term_index").cast("int")
    )
    return entries.toDF("vec_id", "width", "entry_index", "weight")


UNIT_EMBEDDING_ENTRIES_SQL = """
WITH vectors AS (
    SELECT vec_id, len(embedding)::INT AS width, embedding::DOUBLE[] AS xs FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
entries AS (
    FROM (SELECT vec_id, (generate_subscripts(xs, 1) - 1)::INT AS entry_index, unnest(xs) AS x
          FROM vectors)
    WHERE x <> 0)
SELECT vec_id, width, entry_index,
       coalesce(x / sqrt(sum(x * x) OVER (PARTITION BY vec_id)), 0) AS weight
FROM vectors LEFT JOIN entries USING (vec_id)
"""


def migrate_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the archived vectors to the current posts' vocabulary, and return their entries."""
    tables = Tables(spark, folder)
    new_vocabulary = vocabulary.build_vocabulary(
        count_terms(tables.texts(), tables.analyzer)
    )
    saved_tables = (
        tables.vectors(),
        tables["saved_centroids"],
        tables["saved_vocabulary"],
    )
    entries = explode_entries(
        features.migrate_store(*saved_tables, new_vocabulary, tables.new_run())
    )
    return entries.select("doc_id", "width", "term_index", "weight", "kept_share")


MIGRATED_VECTORS_SQL = f"""
WITH {POSTS_CTE}, {TERMS_CTE}, {_VOCABULARY_CTE},
archived AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM feature_vectors),
moved AS (
    SELECT row_no, v.term_index, weight, sum(weight * weight) OVER (PARTITION BY row_no) AS kept
    FROM (SELECT row_no, unnest(indices) AS term_index, unnest(weights) AS weight FROM archived)
    JOIN saved_vocabulary s USING (term_index) JOIN vocabulary v ON v.term = s.term)
SELECT doc_id, (SELECT count(*) FROM vocabulary)::INT AS width, term_index,
       coalesce(weight / sqrt(kept), 0) AS weight, coalesce(kept, 0) AS kept_share
FROM archived LEFT JOIN moved USING (row_no)
"""
