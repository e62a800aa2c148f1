"""Run one k-means iteration (assignment and update) as a single pass over cached vectors."""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.lanes import (
    BLOCK_SCHEMA,
    Lane,
    deserialize_blocks,
    serialize_blocks,
)
from topicmill.clustering.layout import LaneLayout
from topicmill.clustering.model import Model, CentroidShape
from topicmill.clustering.packing import (
    PACKED_ARROW_SCHEMA,
    PACKED_SCHEMA,
    pack_fits,
    unpack_fits,
)
from topicmill.clustering.sums import (
    SUMS_SCHEMA,
    IterationResult,
    RunningSums,
    merge_lane_sums,
    compute_centroids,
    from_arrow,
    to_arrow,
)
from topicmill.functions.batches import (
    coalesce_batches,
    with_memory_release,
    release_memory_on_exit,
)
from topicmill.operators.vector_forms import VECTOR_COLUMNS
from topicmill.sources.folders import IterationCheckpointer

# Executors merge partial sums with this fan-in until the result is small enough to collect.
MERGE_FAN_IN = 16
MAX_COLLECTED_ENTRIES = 1 << 22

# Up to this many vector entries, collecting the sums is faster than checkpointing the centroids.
SMALL_SET_ENTRIES = 1 << 20
# A small dataset also switches to checkpointing once its passes have collected this much in total.
MAX_COLLECTED_BYTES = 1 << 28

# Waves (groups of fits) run as concurrent Spark jobs to overlap scheduling with task execution.
MAX_CONCURRENT_WAVES = 8

# Approximate maximum entries per task. There is no separate cap on the number of tasks.
TASK_ENTRIES = 1 << 23

_BLOCK_BYTES = 4 << 20
_MIN_TASK_ENTRIES = 1 << 18
# Split fits into a few waves even if one broadcast could hold them all, so they run concurrently.
_MAX_WAVE_FRACTION = 0.22
_MIN_WAVE_CELLS = 1 << 23

_MEANS_SCHEMA = (
    f"{PACKED_SCHEMA}, sse double, full_sse double, squares double, digest binary"
)


class TrainingSet:
    """Vectors cached for iterative training. Use as a context manager to unpersist them on exit.

    The vectors are cached as compressed Arrow blocks, so NumPy can read them without per-row
    conversion. The cache keeps its lineage, so blocks are recomputed if an executor is lost.
    Unless the dataset is small, vectors with a fit key are co-located by fit in lanes (partitions).
    """

    def __init__(self, vectors: DataFrame, start: Model):
        key_columns = (
            [start.key.name] if start.key and start.key.name in vectors.columns else []
        )
        vectors = vectors.select(*key_columns, *VECTOR_COLUMNS)
        self.n_rows, self.n_entries, max_index = vectors.agg(
            F.count("*"), F.sum(F.size("indices")), F.max(F.array_max("indices"))
        ).first()
        if self.n_rows == 0:
            raise ValueError("there are no vectors to cluster")
        self.width = (max_index or 0) + 1
        self.is_small = self.n_entries <= SMALL_SET_ENTRIES
        self._collected_bytes: list[int] = []
        partition_by_fit = bool(key_columns) and not self.is_small
        self._n_lanes = self._count_lanes(start, partition_by_fit)
        df = start.with_fit_column(vectors)
        self._layout = (
            LaneLayout(df, start.shapes, self._n_lanes) if partition_by_fit else None
        )
        if partition_by_fit:
            df = (
                self._layout.vectors("lane")
                .repartitionById(self._n_lanes, "lane")
                .drop("lane")
            )
        else:
            df = df.repartition(self._n_lanes)
        self._schema = df.schema
        blocks = df.mapInArrow(_serialize_sorted_blocks, BLOCK_SCHEMA)
        self._blocks = (blocks if self.is_small else self._by_lane(blocks)).persist()

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def plan_waves(self, model: Model) -> tuple[list[Model], Model]:
        """Return the waves of fits that share a pass, and the fits that must run blockwise."""
        wave_cells = max(_MIN_WAVE_CELLS, int(_MAX_WAVE_FRACTION * self._cells(model)))
        return model.plan_waves(self.width, wave_cells)

    def vectors(self) -> DataFrame:
        """Deserialize the cached blocks into one row per vector."""
        return self._blocks.mapInArrow(deserialize_blocks, self._schema)

    def max_entries(self, model: Model, n_lanes: int = 1) -> int:
        """Return an upper bound on the entries in the model's partial sums over ``n_lanes``."""
        return sum(
            min(n_lanes * shape.clusters * self.width, self.n_entries)
            for shape in model.shapes.values()
        )

    def step(
        self,
        wave: Model,
        metric: str = "dot",
        summing: type[RunningSums] = RunningSums,
        relay: IterationCheckpointer | None = None,
    ) -> tuple[Model, dict[int, IterationResult]]:
        """Run one iteration for a wave of fits. Tasks emit only per-cluster sums.

        Given a ``relay`` checkpointer, centroids bypass the driver unless the dataset is small:
        executors replace the previous checkpoint and distribute it to the lanes for the next pass.
        A small dataset switches to this mode after ``MAX_COLLECTED_BYTES``, with the same results.
        """
        can_collect = self.is_small and sum(self._collected_bytes) < MAX_COLLECTED_BYTES
        if relay is not None and not can_collect:
            task = partial(_compute_lane_sums, metric=metric, summing=summing)
            return self._averaged(
                self._meet(self._blocks, wave, task, SUMS_SCHEMA), wave, relay
            )

        broadcast_fits = wave.broadcast()
        try:
            task = _make_sum_task(broadcast_fits, metric, summing, self.width)
            lane_sums = self._blocks.mapInArrow(task, SUMS_SCHEMA)
            collected = self._merged(lane_sums, self._n_lanes, wave).toArrow()
        finally:
            broadcast_fits.destroy()
        self._collected_bytes.append(collected.nbytes)

        centroids, results = {}, {}
        for fit, sums in groupby(from_arrow(collected), lambda row: row.fit):
            by_cluster = groupby(sums, lambda row: row.cluster_id)
            clusters = [
                merge_lane_sums(list(partial_sums), self.width)
                for _, partial_sums in by_cluster
            ]
            centroids[fit], results[fit] = compute_centroids(clusters)
        return wave.holding(centroids), results

    def step_in_blocks(
        self, model: Model, metric: str, centroids: IterationCheckpointer
    ) -> tuple[Model, dict[int, IterationResult]]:
        """Run one blockwise iteration for a fit of any size.

        Intermediate tables are deleted; only the latest ``centroids`` checkpoint is kept.
        """
        *earlier_blocks, last_block = model.in_blocks(self.width)
        blocks = self._blocks
        checkpointer = IterationCheckpointer(model.spark)
        for centroid_block in earlier_blocks:
            labelled = self._meet(
                blocks,
                centroid_block,
                partial(_label_lane, metric=metric),
                BLOCK_SCHEMA,
            )
            blocks = checkpointer.store(labelled)
        sums = self._meet(
            blocks,
            last_block,
            partial(_compute_last_block_sums, metric=metric),
            SUMS_SCHEMA,
        )
        updated = self._averaged(sums, model, centroids)
        checkpointer.clear()
        return updated

    def _cells(self, model: Model) -> int:
        return sum(shape.clusters for shape in model.shapes.values()) * self.width

    def _count_lanes(self, start: Model, partition_by_fit: bool) -> int:
        """Choose a lane count that amortizes the per-task overhead of centroids and sums.

        Concurrent waves share the cores, so they need fewer lanes and fewer centroid replicas.
        This does not apply with ``partition_by_fit``, where each wave has its own lanes.
        """
        cores = start.spark.sparkContext.defaultParallelism
        n_waves = min(MAX_CONCURRENT_WAVES, len(self.plan_waves(start)[0]))
        if n_waves > 1 and not self.is_small and not partition_by_fit:
            cores = cores // n_waves + 1
        if self.n_entries > cores * TASK_ENTRIES:
            return min(
                self.n_rows, cores * math.ceil(self.n_entries / (cores * TASK_ENTRIES))
            )
        task_entries = max(
            _MIN_TASK_ENTRIES, min(self._cells(start), _MIN_WAVE_CELLS) // 8
        )
        return min(cores, self.n_entries // task_entries + 1)

    def _lanes_of(self, model: Model) -> Sequence[int]:
        return (
            range(self._n_lanes)
            if self._layout is None
            else self._layout.lanes_of(model.shapes)
        )

    def _by_lane(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_lanes, "lane").sortWithinPartitions("lane")

    def _meet(
        self, blocks: DataFrame, model: Model, task: Callable, schema: str
    ) -> DataFrame:
        """Cogroup blocks and centroid replicas by lane, and apply ``task`` to each group.

        Cached blocks that are already partitioned by lane are not shuffled.
        """
        if self.is_small or blocks is not self._blocks:
            blocks = self._by_lane(blocks)
        if self._layout is None:
            lane_ids = F.explode(F.sequence(F.lit(0), F.lit(self._n_lanes - 1)))
            replicas = model.packed().withColumn("lane", lane_ids)
        else:
            replicas = self._layout.copies(model.packed(), "lane")
            blocks = blocks.filter(F.col("lane").isin(self._lanes_of(model)))
        replicas = self._by_lane(replicas)
        width = self.width

        def process_lane(lane_blocks: pa.Table, centroids: pa.Table) -> pa.Table:
            with release_memory_on_exit():
                fits = pc.unique(centroids["_fit"]).to_pylist()
                return task(Lane(lane_blocks, fits, width), unpack_fits(centroids))

        return (
            blocks.groupBy("lane")
            .cogroup(replicas.groupBy("lane"))
            .applyInArrow(process_lane, schema)
        )

    def _averaged(
        self, sums: DataFrame, model: Model, relay: IterationCheckpointer
    ) -> tuple[Model, dict[int, IterationResult]]:
        """Compute and checkpoint the cluster means, collecting only their summary statistics."""
        n_lanes = max(1, len(self._lanes_of(model)))
        width = self.width

        def compute_mean(partial_sums: pa.Table) -> pa.Table:
            with release_memory_on_exit():
                return _compute_cluster_mean(partial_sums, width)

        clusters = self._merged(sums, n_lanes).repartition(n_lanes, "fit", "cluster_id")
        means = relay.store(
            clusters.groupBy("fit", "cluster_id").applyInArrow(
                compute_mean, _MEANS_SCHEMA
            )
        )
        shapes, results = {}, {}
        for fit, fit_rows in groupby(
            sorted(means.drop(*VECTOR_COLUMNS).collect()), lambda row: row[0]
        ):
            _, ids, widths, sse, full_sse, squares, digests = zip(*fit_rows)
            shapes[fit] = CentroidShape(len(ids), max(widths))
            results[fit] = IterationResult(
                math.fsum(sse),
                math.fsum(full_sse),
                len(ids),
                math.fsum(squares),
                b"".join(digests),
            )
        stored = means.select(PACKED_ARROW_SCHEMA.names)
        return (
            Model(model.spark, model.key, stored=stored, stored_shapes=shapes),
            results,
        )

    def _merged(
        self, sums: DataFrame, n_lanes: int, model_to_collect: Model | None = None
    ) -> DataFrame:
        """Tree-aggregate each cluster's partial sums to bound the fan-in per task.

        If ``model_to_collect`` is given, keep merging until its sums are small enough to collect.
        """
        width = self.width

        def merge(partial_sums: pa.Table) -> pa.Table:
            total = merge_lane_sums(from_arrow(partial_sums), width)
            return to_arrow([total._replace(lane=partial_sums["next_lane"][0].as_py())])

        while n_lanes > MERGE_FAN_IN or (
            model_to_collect is not None
            and n_lanes > 1
            and self.max_entries(model_to_collect, n_lanes) > MAX_COLLECTED_ENTRIES
        ):
            n_lanes = math.ceil(n_lanes / MERGE_FAN_IN)
            groups = sums.withColumn("next_lane", F.col("lane") % n_lanes)
            sums = groups.groupBy("fit", "cluster_id", "next_lane").applyInArrow(
                merge, sums.schema
            )
        return sums


@with_memory_release
def _serialize_sorted_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort each block by row length and serialize it, as equal-length rows are scored together."""
    sorted_batches = (
        batch.take(pc.sort_indices(pc.list_value_length(batch["indices"])))
        for batch in coalesce_batches(batches, _BLOCK_BYTES)
    )
    return serialize_blocks(sorted_batches, TaskContext.get().partitionId())


def _make_sum_task(
    broadcast_fits: Broadcast, metric: str, summing: type, width: int
) -> Callable:
    @with_memory_release
    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := list(batches):
            lane = Lane(
                pa.Table.from_batches(blocks), list(broadcast_fits.value), width
            )
            yield from _compute_lane_sums(
                lane, broadcast_fits.value, metric, summing
            ).to_batches()

    return sum_clusters


def _compute_lane_sums(lane: Lane, fits: dict, metric: str, summing: type) -> pa.Table:
    return to_arrow(lane.sums(fits, metric, summing))


def _compute_cluster_mean(partial_sums: pa.Table, width: int) -> pa.Table:
    total = merge_lane_sums(from_arrow(partial_sums), width)
    centroid, result = compute_centroids([total])
    digest = hashlib.sha256(b"%d:" % total.n_docs + total.entries).digest()
    row = pack_fits({total.fit: centroid})
    for name in ("sse", "full_sse", "squares"):
        row = row.append_column(name, [[getattr(result, name)]])
    return row.append_column("digest", [[digest]])


def _label_lane(lane: Lane, fits: dict, metric: str) -> pa.Table:
    (centroids,) = fits.values()
    return lane.labelled(centroids, metric)


def _compute_last_block_sums(lane: Lane, fits: dict, metric: str) -> pa.Table:
    ((fit, centroids),) = fits.items()
    return to_arrow(lane.last_sums(fit, centroids, metric))
