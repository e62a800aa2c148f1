"""Row filters that support predicate pushdown."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns`` (default: all). Unlike ``dropna``, it pushes down."""
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns or df.columns))
    )
