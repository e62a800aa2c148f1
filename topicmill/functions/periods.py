"""Truncate timestamps to calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def quarter_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.trunc(F.col(timestamp_col).cast("date"), "quarter")
