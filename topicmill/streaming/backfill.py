"""Backfill a streaming job by replaying stored tables as a sequence of file deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from topicmill.sources.folders import Location, scratch_folder
from topicmill.streaming.files import (
    run_available_now,
    read_text_stream,
    read_parquet_stream,
)


class BackfillSource:
    """Stages a DataFrame as files partitioned by ``delivery`` and replays them as a stream.

    With ``as_lines``, the single column is written as plain text. Otherwise the files are Parquet.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        delivery: Column,
        as_lines: bool = False,
    ):
        spark = df.sparkSession
        root = Location(spark, scratch_folder(spark, "feed"))
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        writer = df.select(*columns, delivery.alias("delivery")).write.partitionBy(
            "delivery"
        )
        writer.save(self._waiting.path, "text" if as_lines else "parquet")
        self._inbox.make_folder()
        self.deliveries = [
            name for name in self._waiting.names() if name.startswith("delivery=")
        ]
        if as_lines:
            self.stream = read_text_stream(spark, self._inbox.path)
        else:
            self.stream = read_parquet_stream(
                spark, self._inbox.path, df.select(*columns).schema
            )

    def deliver(self, name: str) -> None:
        """Move one delivery from staging into the stream's input directory."""
        (self._waiting / name).move_to(self._inbox / name)


def backfill(writer: DataStreamWriter, *sources: BackfillSource) -> None:
    """Replay the deliveries in name order, restarting the query for each one."""
    for name in sorted({name for source in sources for name in source.deliveries}):
        for source in sources:
            if name in source.deliveries:
                source.deliver(name)
        run_available_now(writer)
