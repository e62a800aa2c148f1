"""File sources and sinks for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from topicmill.sources.folders import Location, join_path
from topicmill.sources.small_tables import small_table
from topicmill.sources.versioned import VersionedTable

_BATCH, _COMPLETE = "batch=", "_COMPLETE"


def read_text_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from the text files in ``path`` and its subdirectories."""
    return spark.readStream.options(recursiveFileLookup=True, **options).text(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream rows from the Parquet files in ``path`` and its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def for_each_batch(
    stream: DataFrame, output_path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a checkpointed ``foreachBatch`` writer. A restart may replay the last batch."""
    checkpoint = join_path(output_path, "checkpoint")
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def append_batch(
    df: DataFrame, path: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Idempotently write a batch to its own partition, then commit it with a marker file."""
    batch_dir = Location(df.sparkSession, path) / f"{_BATCH}{batch_id}"
    if not (batch_dir / _COMPLETE).exists():
        df.write.save(batch_dir.path, file_format, mode="overwrite")
        (batch_dir / _COMPLETE).write_note({})


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed Parquet batches, with the batch id in a ``batch`` column."""
    root = Location(spark, path)
    schema = f"{schema}, batch bigint"
    batch_ids = [
        int(name.removeprefix(_BATCH))
        for name in root.names()
        if name.startswith(_BATCH)
    ]
    if not batch_ids:
        return small_table(spark, [], schema)
    # Batches run sequentially, so only the last one can be uncommitted.
    end = max(batch_ids) + (root / f"{_BATCH}{max(batch_ids)}" / _COMPLETE).exists()
    return spark.read.schema(schema).parquet(path).filter(F.col("batch") < end)


def current_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the versioned table that holds a job's current result."""
    return VersionedTable(spark, join_path(output_path, "current"))


def read_current(spark: SparkSession, output_path: str, schema: str) -> DataFrame:
    """Read a job's latest result, which is empty until the first batch is committed."""
    latest = current_table(spark, output_path).read()
    return small_table(spark, [], schema) if latest is None else latest


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
