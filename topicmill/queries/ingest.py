"""Queries that read raw files, join posts to authors and assign document ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.audits import audit_authors
from topicmill.operators.joins import attach_authors
from topicmill.operators.ranking import add_row_number
from topicmill.plans import ingest
from topicmill.queries import shared_sql
from topicmill.queries.tables import Tables
from topicmill.sources import json_lines
from topicmill.sources.folders import scratch_folder


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the JSON dumps of posts and accounts, export them as CSV, and read the export back."""
    tables = Tables(spark, folder)
    posts_path = tables.as_files("post_lines")
    accounts_path = tables.as_files("account_lines")
    return ingest.export_posts(
        spark, posts_path, accounts_path, scratch_folder(spark, "export")
    )


_JSON_OBJECTS_CTE = r"""
objects AS MATERIALIZED (
    FROM (SELECT 'posts' AS dump, line FROM post_lines
          UNION ALL SELECT 'accounts', line FROM account_lines)
    WHERE json_valid(line) AND regexp_matches(line, '^\s*\{'))"""

DUMP_POSTS_WITH_AUTHORS_SQL = rf"""
WITH {_JSON_OBJECTS_CTE},
records AS (
    SELECT dump, line, json_extract_string(line, if(dump = 'posts', 'user_id', 'id')) AS digits,
           try_cast(regexp_extract(digits, '^[+-]?\d+$') AS BIGINT) AS user_id
    FROM objects)
SELECT p.line ->> 'created_at' AS created_at, p.line ->> 'text' AS text, user_id,
       a.line ->> 'name' AS name
FROM records p JOIN records a USING (user_id) WHERE p.dump = 'posts' AND a.dump = 'accounts'
"""


def join_posts_users(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join posts to account names on the author id, one row per post and matching account."""
    tables = Tables(spark, folder)
    return attach_authors(tables["posts"], tables["accounts"])


POSTS_WITH_AUTHORS_SQL = """
SELECT created_at, text, user_id, name FROM posts JOIN accounts ON user_id = id
"""


def ingest_corpus_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to posts with a known author, save text and metadata separately, and rejoin them."""
    corpus = ingest.save_corpus(
        join_posts_users(spark, folder), scratch_folder(spark, "corpus")
    )
    return corpus.documents.join(corpus.metadata, "doc_id")


def scan_documents_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid documents of the raw CSV corpus and quarantine the invalid lines."""
    corpus_path = Tables(spark, folder).as_files("corpus_lines")
    return ingest.validate_corpus(
        spark, corpus_path, scratch_folder(spark, "quarantine")
    )


CSV_DOCUMENTS_SQL = f"WITH {shared_sql.CSV_DOCUMENTS_CTE} SELECT doc_id, text FROM docs"


def scan_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred type and non-null count of every top-level field in both JSON dumps."""
    tables = Tables(spark, folder)

    def profile_dump(dump_name: str, table_name: str) -> DataFrame:
        json_df = json_lines.read_objects(spark, tables.as_files(table_name))
        return json_lines.profile_fields(json_df).select(
            F.lit(dump_name).alias("dump"), "*"
        )

    return profile_dump("posts", "post_lines").union(
        profile_dump("accounts", "account_lines")
    )


JSON_FIELD_PROFILE_SQL = f"""
WITH {_JSON_OBJECTS_CTE},
kinds AS (
    SELECT dump, field,
           MAP {{'BIGINT': 'integer', 'UBIGINT': 'integer', 'DOUBLE': 'float', 'ARRAY': 'array',
                'BOOLEAN': 'boolean', 'OBJECT': 'object', 'VARCHAR': 'string'}}
               [json_type(line, '/' || field)] AS kind
    FROM (SELECT *, unnest(json_keys(line)) AS field FROM objects))
SELECT dump, field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'float')) THEN 'float' ELSE 'string' END AS kind,
       count(kind) AS n_values
FROM kinds GROUP BY dump, field
"""


def audit_ingest_join(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per author, whether the join with accounts drops or duplicates posts."""
    tables = Tables(spark, folder)
    return audit_authors(tables["posts"], tables["accounts"])


AUTHOR_AUDIT_SQL = """
SELECT user_id, coalesce(p.n, 0) AS n_posts, coalesce(a.n, 0) AS n_accounts,
       n_posts * n_accounts AS n_joined,
       CASE WHEN n_accounts = 0 THEN 'no_account' WHEN n_posts = 0 THEN 'no_posts'
            WHEN n_accounts > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM (SELECT user_id, count(*) AS n FROM posts GROUP BY ALL) p
FULL JOIN (SELECT id AS user_id, count(*) AS n FROM accounts WHERE id IS NOT NULL GROUP BY ALL) a
USING (user_id)
"""


def assign_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign posts sequential ids from 0 in chronological order, so ids are stable across reruns."""
    posts = Tables(spark, folder)["posts"].select(
        "post_id", "created_at", "collected_at"
    )
    return add_row_number(
        posts, [F.asc_nulls_last("created_at"), "post_id", "collected_at"], "doc_id"
    )


NUMBERED_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at NULLS LAST, post_id, collected_at) - 1 AS doc_id,
       post_id, created_at, collected_at
FROM posts
"""
