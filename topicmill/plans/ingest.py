"""Ingest raw data dumps into a document corpus."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.joins import attach_authors
from topicmill.operators.ranking import add_unique_id
from topicmill.sources import csv_files, json_lines
from topicmill.sources.folders import join_path, materialize, save_table

POST_FIELDS = {"created_at": "string", "text": "string", "user_id": "bigint"}
ACCOUNT_FIELDS = {"id": "bigint", "name": "string"}


class Corpus(NamedTuple):
    """A ``(doc_id, text)`` documents table and a metadata table keyed by ``doc_id``."""

    documents: DataFrame
    metadata: DataFrame


def parse_json_fields(
    json_df: DataFrame, fields: dict[str, str], infer_schema: bool
) -> DataFrame:
    """Parse JSON lines into the given fields and types. Invalid values become null.

    Schema inference costs an extra pass; without it, every field is parsed as a string and then
    cast. In both modes, ids may be quoted or unquoted and are parsed without loss of precision.
    """
    string_schema = ", ".join(f"{name} string" for name in fields)
    schema = (
        json_lines.infer_schema(json_df, list(fields))
        if infer_schema
        else string_schema
    )

    def cast_field(name: str, data_type: str) -> Column:
        text = F.col(name).cast("string")
        # A cast alone would also accept digits with leading or trailing whitespace.
        validated = (
            text if data_type == "string" else F.when(text.rlike(r"\A[+-]?\d+\z"), text)
        )
        return validated.try_cast(data_type).alias(name)

    return json_lines.parse_objects(json_df, schema).select(
        *map(cast_field, fields, fields.values())
    )


def read_posts_with_authors(
    spark: SparkSession, posts_path: str, accounts_path: str, infer_schema: bool = True
) -> DataFrame:
    """Read posts and accounts from JSON Lines folders and join each post to its author's name.

    Malformed lines are skipped. Each dump is scanned once for schema inference, if enabled, and
    once to materialize only the columns the join needs.
    """
    posts = json_lines.read_objects(spark, posts_path)
    accounts = json_lines.read_objects(spark, accounts_path)
    return attach_authors(
        materialize(parse_json_fields(posts, POST_FIELDS, infer_schema)),
        materialize(parse_json_fields(accounts, ACCOUNT_FIELDS, infer_schema)),
    )


def export_posts(
    spark: SparkSession,
    posts_path: str,
    accounts_path: str,
    output_path: str,
    single_file: bool = False,
    infer_schema: bool = True,
) -> DataFrame:
    """Export ``(created_at, text, user_id, name)`` to a new CSV folder, and read it back."""
    posts = read_posts_with_authors(spark, posts_path, accounts_path, infer_schema)
    csv_files.export_csv(posts, output_path, single_file)
    return csv_files.read_export(spark, output_path, posts.schema)


def save_corpus(
    posts: DataFrame, output_path: str, mode: str = "errorifexists"
) -> Corpus:
    """Assign each row a unique ``doc_id`` and save the text and metadata as separate tables."""
    posts_with_ids = add_unique_id(posts, "doc_id")
    return Corpus(
        save_table(
            posts_with_ids.select("doc_id", "text"),
            join_path(output_path, "corpus"),
            mode,
        ),
        save_table(
            posts_with_ids.drop("text"), join_path(output_path, "metadata"), mode
        ),
    )


def validate_corpus(
    spark: SparkSession, corpus_path: str, quarantine_path: str
) -> DataFrame:
    """Return the valid documents of a CSV corpus and quarantine its invalid non-blank lines."""
    csv_files.read_rejected_lines(spark, corpus_path).write.text(quarantine_path)
    return csv_files.read_documents(spark, corpus_path)
