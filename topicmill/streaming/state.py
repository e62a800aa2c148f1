"""Streaming state, stored as partitioned Parquet instead of in executor memory.

Late rows are never dropped, so the state grows without bound. Each batch reads and rewrites only
the partitions it affects, and replaying a batch is idempotent.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.sources.folders import Location, IterationCheckpointer
from topicmill.sources.small_tables import collect_setting
from topicmill.sources.versioned import VersionedTable


class RunningTotals:
    """Running sums by ``keys``. ``partition_expr`` must be an integer derived from the keys."""

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], partition_expr: Column
    ):
        self._table = table
        self._keys = list(keys)
        self._part = partition_expr

    def add(
        self, compute_increments: Callable[[], DataFrame], batch_id: int
    ) -> DataFrame:
        """Idempotently add a batch to the totals and return the rows of the affected partitions."""
        if self._table.notes.get("batch") != batch_id:
            checkpointer = IterationCheckpointer(self._table.spark)
            df = checkpointer.store(compute_increments())
            partition_ids = collect_partition_ids(df, self._part)
            if (existing_df := self._table.read(partition_ids)) is not None:
                df = df.unionByName(existing_df)
            sums = [F.sum(name).alias(name) for name in df.drop(*self._keys).columns]
            metadata = {"batch": batch_id, "touched": partition_ids}
            self._table.commit(df.groupBy(self._keys).agg(*sums), self._part, metadata)
            checkpointer.clear()
        return self._table.read(self._table.notes["touched"])


class HistoryTable:
    """An append-only table of all input rows, partitioned by ``partition_expr`` and batch id."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ):
        self._root = Location(spark, path)
        self._schema = schema
        self.part = partition_expr

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. A replayed batch overwrites its own partitions."""
        partitioned_df = df.withColumns({"_part": self.part, "batch": F.lit(batch_id)})
        writer = partitioned_df.hint("rebalance", "_part").write.partitionBy(
            "_part", "batch"
        )
        writer.save(
            self._root.path, "parquet", "overwrite", partitionOverwriteMode="dynamic"
        )

    def before(self, batch_id: int, partition_ids: Collection[int]) -> DataFrame:
        """Read batches before ``batch_id`` from the given partitions, without listing the others."""
        names = {
            f"_part={partition_id}" for partition_id in partition_ids
        }.intersection(self._root.names())
        reader = self._root.spark.read.schema(f"{self._schema}, _part long, batch long")
        if names:
            reader.option("basePath", self._root.path)
        df = reader.parquet(*((self._root / name).path for name in names))
        return df.filter(F.col("batch") < batch_id).drop("_part", "batch")


def hash_partition(column: str, n_partitions: int) -> Column:
    """Return a hash partition expression for keys that are not time-ordered."""
    return F.pmod(F.xxhash64(column), F.lit(n_partitions))


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition ids of the rows in ``df``."""
    return [
        row[0] for row in collect_setting(df.select(partition_expr).distinct(), "parts")
    ]
