"""Helpers to collect and create size-limited DataFrames, such as settings, models and reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from topicmill.session import DEFAULT_MAX_SETTING_ROWS, MAX_SETTING_ROWS


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def collect_setting(df: DataFrame, description: str) -> list[Row]:
    """Collect job settings, such as stop words or run names. Fails above the configured limit."""
    limit = int(
        df.sparkSession.conf.get(MAX_SETTING_ROWS, str(DEFAULT_MAX_SETTING_ROWS))
    )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"there are over {limit} {description}; raise {MAX_SETTING_ROWS} to allow that"
        )
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=fields.names), fields
    )
