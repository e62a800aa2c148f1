"""Ranking and row numbering without shuffling a whole table or large group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.session import get_shuffle_partitions
from topicmill.sources.folders import materialize

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, n: int, order: SortOrder, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, ranked from 1 in ``rank_col``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order: SortOrder, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in ``rank_col``.

    Each input partition contributes only its local top ``n`` per group. Spark does this itself up
    to its window group limit threshold; for a larger ``n``, the step is applied explicitly.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged = df.withColumn("_part", F.spark_partition_id())
        df = _rank_and_limit(tagged, [*group_cols, "_part"], n, order, rank_col).drop(
            "_part"
        )
    return _rank_and_limit(df, group_cols, n, order, rank_col)


def add_row_number(
    df: DataFrame, order: SortOrder, output_col: str, ranges: Column | None = None
) -> DataFrame:
    """Prepend ``output_col``, a consecutive zero-based row number following ``order``.

    Rows are range-partitioned and sorted, then offset by the sizes of the preceding partitions.
    Ties are broken by input partition so that heavy duplicates span several ranges. Ranges are
    equal-sized unless ``ranges`` gives each row's partition id, which must ascend with ``order``.
    """
    full_order = [*order, "_part"]
    tagged = df.withColumn("_part", F.spark_partition_id())
    if ranges is None:
        partitioned = tagged.repartitionByRange(*full_order)
    else:
        partitioned = tagged.withColumn("_part", ranges).repartitionById(
            get_shuffle_partitions(df), "_part"
        )
    id_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*full_order).withColumns(id_cols)
    )
    ranges = indexed.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = ranges.select("_part", (rows_before - F.col("first")).alias("_shift"))
    row_number = F.col("_place") + F.col("_shift")
    return indexed.join(F.broadcast(offsets), "_part").select(
        row_number.alias(output_col), *df.columns
    )


def add_unique_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique, non-consecutive 64-bit id, materialized to keep it stable across retries."""
    if df.isStreaming:
        raise ValueError(
            "a stream's rows cannot be stored; do this step inside foreachBatch"
        )
    return materialize(
        df.select(F.monotonically_increasing_id().alias(output_col), "*")
    )


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[str], n: int, order: SortOrder, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
