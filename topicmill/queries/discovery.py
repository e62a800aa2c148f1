"""Queries for unsupervised topic discovery."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans import discovery
from topicmill.queries.fitting import SHORT_FIT_SETTINGS
from topicmill.queries.tables import Tables


def track_topics_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 12 topics per month and return each topic's nearest predecessor and starting month."""
    tables = Tables(spark, folder)
    posts = tables.texts("post_id", "created_at")
    return discovery.track_topics(
        posts, tables.new_run(), tables.analyzer, 12, SHORT_FIT_SETTINGS
    )


def discover_new_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Add 8 topics to the saved model for poorly matched posts, and return all topic sizes."""
    tables = Tables(spark, folder)
    posts = tables.texts("post_id")
    return discovery.discover_topics(
        posts, tables.topics, tables.new_run(), 8, SHORT_FIT_SETTINGS
    )


def merge_fine_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 2,000 clusters, merge similar ones, and return each stored vector's cluster and topic."""
    tables = Tables(spark, folder)
    return discovery.merge_fine_clusters(
        tables.vectors(), tables.new_run(), 2000, SHORT_FIT_SETTINGS
    )
