"""Streaming jobs that ingest and label posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicmill.clustering.topics import Topics
from topicmill.operators.joins import attach_authors
from topicmill.plans.ingest import POST_FIELDS, parse_json_fields
from topicmill.sources import json_lines
from topicmill.sources.folders import join_path
from topicmill.streaming.files import append_batch, for_each_batch, read_batches

ENRICHED_POST_SCHEMA = "created_at string, text string, user_id bigint, name string"
POST_LABEL_SCHEMA = "post_id bigint, cluster_id bigint, score double"


def ingest(lines: DataFrame, accounts: DataFrame, output_path: str) -> DataStreamWriter:
    """Enrich incoming JSON posts with author names from a static ``(id, name)`` table.

    Joined rows are appended to ``posts``, and malformed non-blank lines to ``quarantine``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        line = F.col("value")
        valid_df = batch_df.filter(json_lines.is_object(line))
        posts = parse_json_fields(valid_df, POST_FIELDS, infer_schema=False)
        append_batch(
            attach_authors(posts, accounts), join_path(output_path, "posts"), batch_id
        )
        malformed_df = batch_df.filter(json_lines.is_malformed(line))
        append_batch(
            malformed_df, join_path(output_path, "quarantine"), batch_id, "text"
        )

    return for_each_batch(lines, output_path, process_batch)


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all posts written by :func:`ingest`."""
    return read_batches(
        spark, join_path(output_path, "posts"), ENRICHED_POST_SCHEMA
    ).drop("batch")


def label(posts: DataFrame, topics: Topics, output_path: str) -> DataStreamWriter:
    """Assign a topic and score to each incoming post with text, and append them to ``labels``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(topics.label(batch_df), join_path(output_path, "labels"), batch_id)

    return for_each_batch(posts.select("post_id", "text"), output_path, process_batch)


def read_labels(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all labels written by :func:`label`."""
    return read_batches(
        spark, join_path(output_path, "labels"), POST_LABEL_SCHEMA
    ).drop("batch")
