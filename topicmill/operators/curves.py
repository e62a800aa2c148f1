"""Model selection on an error curve, a DataFrame with one ``sse`` per fit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Errors within this tolerance are treated as equal, and ties go to the smallest key.
SSE_TOLERANCE = 1e-6


def mark_lowest_error(curve: DataFrame, key_col: str = "k") -> DataFrame:
    """Add ``is_best``, true for the single fit with the lowest error."""
    return _mark_minimum(curve, F.col("sse"), key_col, "is_best")


def mark_elbow(curve: DataFrame) -> DataFrame:
    """Add ``gap``, the error's distance below the line between the curve's endpoints, and
    ``is_elbow``, true for the largest gap. Unlike the lowest error, it does not favour a large k.
    """
    global_window = Window.partitionBy()
    first_k = F.min("k").over(global_window)
    last_k = F.max("k").over(global_window)
    first_sse = F.min_by("sse", "k").over(global_window)
    last_sse = F.max_by("sse", "k").over(global_window)
    normalized_k = F.coalesce(
        F.try_divide(F.col("k") - first_k, last_k - first_k), F.lit(0.0)
    )
    gaps = curve.withColumn(
        "gap", (1 - normalized_k) * first_sse + normalized_k * last_sse - F.col("sse")
    )
    return _mark_minimum(gaps, -F.col("gap"), "k", "is_elbow")


def _mark_minimum(
    curve: DataFrame, value: Column, key_col: str, flag_col: str
) -> DataFrame:
    global_window = Window.partitionBy()
    flagged = curve.withColumn(
        flag_col, value <= F.min(value).over(global_window) + SSE_TOLERANCE
    )
    return flagged.withColumn(
        flag_col,
        F.col(key_col)
        == F.min(F.when(F.col(flag_col), F.col(key_col))).over(global_window),
    )
