"""Hilbert curve sharding on metadata columns, using only Spark SQL functions.

Each dimension is split into equal-frequency bins. Rows are sorted by the Hilbert index of their
grid cell and then split into contiguous ranges. Each range covers a compact region in every
dimension, so a filter on any dimension can prune most shards using min/max statistics.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from topicmill.llm.tables import (
    search_sorted_right,
    document_key,
    compute_range_boundaries,
)
from topicmill.operators.ranking import add_row_number
from topicmill.session import get_shuffle_partitions

# The input partition id comes last so that heavily duplicated rows can span several ranges.
_SORT_COLUMNS = ["curve_index", "key.digest", "key.id", "origin"]
_ROW_OVERHEAD_BYTES = 100


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a 0-based ``shard`` and ``slot``, the row's 0-based index in its shard.

    Shard sizes differ by at most one row. Given a positive integer ``weight``, such as a size in
    bytes, each shard is instead within one row's weight of an equal share. Nulls sort first in each
    dimension. Rows within a cell are ordered by text hash, which keeps duplicates adjacent, and
    then by id; duplicate rows get consecutive slots. If there are fewer rows than shards, some
    shards are empty.
    """
    if shards < 1 or not 1 <= bits * len(dimensions) <= 63 or bits > 16:
        raise ValueError(
            "need a shard, a dimension, and at most 16 bits each and 63 in all"
        )
    coordinates = _cells(documents, dimensions, bits)
    indexed = documents.select(
        F.struct("*").alias("row"),
        document_key().alias("key"),
        F.spark_partition_id().alias("origin"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        F.greatest(F.lit(1 if weight is None else weight), F.lit(1))
        .cast("long")
        .alias("weight"),
        hilbert_index(coordinates, bits).alias("curve_index"),
    )
    numbered = add_row_number(
        indexed,
        [*_SORT_COLUMNS, "weight"],
        "position",
        _range_partition_by_bytes(indexed),
    )

    boundaries = _find_run_boundaries(numbered.select("position", "weight"), shards)
    shard_starts = F.lit([boundary.position for boundary in boundaries]).cast(
        "array<long>"
    )
    shard_ids = F.lit([boundary.run for boundary in boundaries]).cast("array<int>")
    assigned = numbered.withColumn(
        "run", search_sorted_right(F.col("position"), shard_starts, len(boundaries)) - 1
    )
    row = F.col("row").withField("curve_index", F.col("curve_index"))
    row = row.withField("shard", F.get(shard_ids, "run"))
    row = row.withField("slot", F.col("position") - F.get(shard_starts, "run"))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by slot, and read it back.

    The rows are already range-partitioned, so no shuffle is needed and a large shard is written by
    many tasks. Fails if the path already exists.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a pruning manifest: each shard's ``n_rows`` and ``min_``/``max_`` per dimension."""
    bounds = [
        agg_func(dimension).alias(f"{prefix}_{dimension}")
        for dimension in dimensions
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates are less than ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert Curve" (2004). Starting at the coarsest level, the
    lower bits are inverted or swapped to match the curve's orientation. Interleaving the resulting
    bits gives the Gray code of the index.
    """
    axes = range(len(coordinates))
    steps = F.lit([[level, axis] for level in reversed(range(bits)) for axis in axes])

    def get_bit(point: Column, step: Column) -> Column:
        return F.getbit(point[step[1]], step[0])

    def rotate(point: Column, step: Column) -> Column:
        low_bits_mask = F.pow(2, step[0]).cast("int") - 1
        differing_bits = point[0].bitwiseXOR(point[step[1]]).bitwiseAND(low_bits_mask)

        def get_xor_mask(axis: Column) -> Column:
            invert_mask = F.when(axis == 0, low_bits_mask).otherwise(0)
            swap_mask = F.when(
                (axis == 0) | (axis == step[1]), differing_bits
            ).otherwise(0)
            return F.when(get_bit(point, step) == 1, invert_mask).otherwise(swap_mask)

        return F.transform(
            point, lambda value, axis: value.bitwiseXOR(get_xor_mask(axis))
        )

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index + get_bit(point, step)) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        steps, F.array(*coordinates).cast("array<int>"), rotate, decode_gray_code
    )


def _range_partition_by_bytes(indexed: DataFrame) -> Column:
    """Return each row's range partition, balanced by bytes because long documents sort together."""
    sort_key = F.array(*_SORT_COLUMNS)
    boundaries = compute_range_boundaries(indexed, sort_key, F.col("bytes"))
    return search_sorted_right(
        sort_key, F.lit(boundaries).cast("array<array<long>>"), len(boundaries)
    )


def _cells(documents: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return the bin index for each dimension, using exact value counts from a single scan."""
    value_columns = [f"value{dim_index}" for dim_index in range(len(dimensions))]
    values = documents.select(*dimensions).toDF(*value_columns)
    counts = values.groupingSets(
        [[name] for name in value_columns], *value_columns
    ).agg(F.grouping_id().alias("dimension"), F.count("*").alias("weight"))
    # All dimensions have the same total weight, so each one spans exactly 2 ** bits runs.
    boundaries = _find_run_boundaries(
        add_row_number(counts, ["dimension", *value_columns], "position"),
        len(value_columns) << bits,
    )
    coordinates = []
    for dim_index, (dimension, field) in enumerate(zip(dimensions, values.schema)):
        dim_boundaries = [
            row
            for row in boundaries
            if row.run >> bits == dim_index and row[field.name] is not None
        ]
        lower_bounds = F.array(
            *(F.lit(row[field.name]).cast(field.dataType) for row in dim_boundaries)
        )
        bin_ids = F.lit([0, *(row.run % (1 << bits) for row in dim_boundaries)])
        coordinates.append(
            F.get(
                bin_ids,
                search_sorted_right(
                    F.col(dimension), lower_bounds, len(dim_boundaries)
                ),
            )
        )
    return coordinates


def _find_run_boundaries(numbered: DataFrame, num_runs: int) -> list[Row]:
    """Split rows by ``position`` into runs of balanced ``weight`` and return each run's first row.

    A row is assigned to the ``run`` that contains its midpoint. Cumulative sums are computed within
    blocks of positions, one per shuffle partition, and offset by the weight of preceding blocks.
    """
    block_size = numbered.count() // get_shuffle_partitions(numbered) + 1
    blocks = numbered.withColumn("block", F.expr(f"int(position div {block_size})"))
    block_weights = [
        row[1] for row in sorted(blocks.groupBy("block").sum("weight").collect())
    ]
    if not block_weights:
        return []
    *block_offsets, total_weight = accumulate(block_weights, initial=0)
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("block").orderBy("position")
    )
    cumulative_weight += F.get(F.lit(block_offsets).cast("array<long>"), "block")
    run_id = F.expr(
        f"cast(2 * reached - weight as decimal(25)) * {num_runs} div {2 * total_weight}"
    )
    grouped = blocks.withColumn("reached", cumulative_weight).groupBy(
        run_id.alias("run")
    )
    first_row = F.min_by(F.struct(*numbered.columns), "position").alias("first")
    return sorted(
        grouped.agg(first_row).select("run", "first.*").collect(),
        key=lambda row: row.run,
    )
