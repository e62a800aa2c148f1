"""Co-locate each group's vectors so that few tasks need that group's centroids."""

import math
from collections.abc import Collection, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.vector_forms import VECTOR_COLUMNS
from topicmill.sources.small_tables import small_table

# Target number of entries per lane, used when the lane count is not specified.
LANE_ENTRIES = 1 << 22


class LaneLayout:
    """Assigns vectors whose ``_fit`` is in ``fits`` to partitions (lanes) of roughly equal size.

    Fits are laid out contiguously: a large fit spans several lanes, and small fits share one.
    """

    def __init__(
        self, vectors: DataFrame, fits: Collection[int], n_lanes: int | None = None
    ):
        self._vectors = vectors.filter(F.col("_fit").isin(list(fits)))
        n_entries = F.sum(F.greatest(F.size("indices"), F.lit(1)))
        sizes = dict(sorted(self._vectors.groupBy("_fit").agg(n_entries).collect()))
        ends = accumulate(sizes.values())
        total = max(1, sum(sizes.values()))
        self._spans = {
            fit: range(end - sizes[fit], end) for fit, end in zip(sizes, ends)
        }
        self.n_lanes = n_lanes or math.ceil(total / LANE_ENTRIES)
        self._lane_size = math.ceil(total / self.n_lanes)

    def lanes_of(self, fits: Iterable[int]) -> list[int]:
        """Return the sorted ids of the lanes that the given fits span."""
        spans = (self._spans[fit] for fit in fits if fit in self._spans)
        size = self._lane_size
        return sorted(
            {lane for s in spans for lane in range(s[0] // size, s[-1] // size + 1)}
        )

    def vectors(self, lane_col: str) -> DataFrame:
        """Return the vectors with their lane id in ``lane_col``."""
        rows = [(fit, span.start, len(span)) for fit, span in self._spans.items()]
        spans = small_table(
            self._vectors.sparkSession, rows, "_fit long, _start long, _size long"
        )
        # The salt is deterministic across task retries but still spreads duplicates over lanes.
        salt = F.xxhash64(F.spark_partition_id(), *VECTOR_COLUMNS)
        lane = F.floor(
            (F.col("_start") + F.pmod(salt, "_size")) / self._lane_size
        ).cast("int")
        assigned = self._vectors.join(F.broadcast(spans), "_fit").withColumn(
            lane_col, lane
        )
        return assigned.drop("_start", "_size")

    def copies(self, centroids: DataFrame, lane_col: str) -> DataFrame:
        """Replicate each row for every lane of its ``_fit``, with the lane id in ``lane_col``."""
        rows = [(fit, lane) for fit in self._spans for lane in self.lanes_of([fit])]
        lanes = small_table(centroids.sparkSession, rows, f"_fit long, {lane_col} int")
        return centroids.join(F.broadcast(lanes), "_fit")
