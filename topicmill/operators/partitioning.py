"""Partitioning helpers for task parallelism and stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.sources.folders import input_file_sizes

_MIN_TASK_BYTES = 512 << 10
_MAX_ID_PARTS = 256
_MIN_RANGE_BITS = 20


def repartition_small_input(
    df: DataFrame, max_bytes_per_core: int = 2 << 20
) -> DataFrame:
    """Repartition a small input to increase parallelism before compute-heavy work.

    Larger inputs already have enough splits and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = input_file_sizes(df)
    if not file_sizes or sum(file_sizes) >= n_cores * max_bytes_per_core:
        return df
    n_partitions = min(n_cores, sum(file_sizes) // _MIN_TASK_BYTES)
    return df.repartition(n_partitions) if n_partitions > len(file_sizes) else df


def estimate_id_range_bits(first_batch: DataFrame, column: str) -> int:
    """Estimate the bit width of an id range that roughly matches the first batch's id span."""
    min_id, max_id = first_batch.agg(F.min(column), F.max(column)).first()
    return max(_MIN_RANGE_BITS, ((max_id or 0) - (min_id or 0)).bit_length() - 1)


def id_range_partition(column: str, bits: int) -> Column:
    """Return an id's range partition. If ids increase over time, a batch touches few partitions."""
    return F.pmod(F.shiftright(column, bits), F.lit(_MAX_ID_PARTS))
