"""Centroid models and the distributed scoring of vectors against them."""

import heapq
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from topicmill.clustering import blocks, packing
from topicmill.clustering.layout import LaneLayout
from topicmill.clustering.scorer import METRICS, FitScores, Scorer
from topicmill.functions.batches import lists_by_row, with_memory_release
from topicmill.operators.vector_forms import (
    VECTOR_COLUMNS,
    from_entries,
    explode_entries,
)
from topicmill.session import max_broadcast_bytes
from topicmill.sources.folders import IterationCheckpointer, materialize
from topicmill.sources.small_tables import collect_if_small, collect_setting

CENTROID_SCHEMA = "cluster_id bigint, term_index bigint, weight double"

# A model with more entries than this is kept in shared storage instead of in memory.
MAX_HELD_ENTRIES = 1 << 22
# Minimum cell budget for a block of centroids, regardless of the broadcast limit.
MIN_BLOCK_CELLS = 1 << 18

# Each populated cell is serialized as an index and a weight.
_BYTES_PER_CELL = 12
# A DataFrame built from in-memory centroids embeds them in its tasks, whose size Spark limits.
_CELLS_PER_TASK = 1 << 20
_LOCAL_CENTROID_SCHEMA = pa.schema(
    {
        "cluster_id": pa.int64(),
        "indices": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float64()),
        "_fit": pa.int64(),
    }
)


class CentroidShape(NamedTuple):
    """The shape of a fit's centroids as a dense matrix."""

    clusters: int
    width: int


@dataclass(frozen=True, eq=False)
class Model:
    """The centroids of one fit, or of several fits identified by an integer ``key`` column.

    Vectors with the key column are scored only against the matching fit. Vectors without it are
    scored against every fit, and the column is added. A fit whose dense matrix is within the
    broadcast limit is broadcast to avoid a shuffle. A larger fit is broadcast block by block.

    Each fit's centroids, one per row, are either ``held`` in memory or ``stored`` as a packed
    table with the key in ``_fit``. Iterative callers can pass a checkpointer as ``relay``, so that
    each blockwise result replaces the previous one.

    A model with one fit per group grows with the data. If it is stored, its centroids are
    therefore shuffled together with the keyed vectors and never collected to the driver.
    """

    spark: SparkSession
    key: StructField | None = None
    held: dict[int, pa.RecordBatch] = field(default_factory=dict)
    stored: DataFrame | None = None
    stored_shapes: dict[int, CentroidShape] = field(default_factory=dict)
    relay: IterationCheckpointer | None = None

    @classmethod
    def from_entries(
        cls, entries: DataFrame, key: str | None = None, hold: bool = True
    ) -> "Model":
        """Build a model from ``(cluster_id, term_index, weight)`` rows.

        A null index marks an empty centroid. If the model is too large for memory, ``entries`` is
        evaluated twice, so materialize an expensive plan first. With ``hold=False``, the model is
        written directly to shared storage regardless of size.
        """
        model = cls(entries.sparkSession, entries.schema[key] if key else None)
        rows = entries.select(
            (F.col(key) if key else F.lit(0)).cast("long").alias("_fit"),
            F.col("cluster_id").cast("long"),
            F.col("term_index").cast("long"),
            F.col("weight").cast("double"),
        )
        table = collect_if_small(rows, MAX_HELD_ENTRIES) if hold else None
        return (
            model.storing(rows) if table is None else model.holding(_pack_by_fit(table))
        )

    @classmethod
    def from_vectors(cls, centroids: DataFrame, key: str | None = None) -> "Model":
        """Build a model from one ``(cluster_id, indices, weights)`` row per centroid."""
        columns = [*([key] if key else []), "cluster_id", *VECTOR_COLUMNS]
        return cls.from_entries(explode_entries(centroids.select(columns)), key)

    def label(
        self, vectors: DataFrame, metric: str = "dot", keep_vectors: bool = False
    ) -> DataFrame:
        """Assign each vector its best ``cluster_id``, with ``score`` and ``runner_up_score``.

        All clusters are candidates, even those sharing no terms with the vector. Ties, such as
        those of empty vectors, go to the lowest id. The runner-up is null for a single-cluster fit.
        """
        result_ddl = "cluster_id bigint, score double, runner_up_score double"
        return self._apply(
            vectors, result_ddl, FitScores.label, blocks.label, metric, keep_vectors
        )

    def score_all(
        self, vectors: DataFrame, metric: str = "dot", keep_vectors: bool = False
    ) -> DataFrame:
        """Add the fit's ``cluster_ids``, in ascending order, and each vector's ``scores``."""
        result_ddl = "cluster_ids array<bigint>, scores array<double>"
        return self._apply(
            vectors,
            result_ddl,
            FitScores.score_all,
            blocks.score_all,
            metric,
            keep_vectors,
        )

    def score(self, vectors: DataFrame, metric: str = "dot") -> DataFrame:
        """Explode :meth:`score_all` into one ``(cluster_id, score)`` row per vector and cluster."""
        scored = self.score_all(vectors, metric)
        pairs = F.inline(F.arrays_zip("cluster_ids", "scores")).alias(
            "cluster_id", "score"
        )
        return scored.select("*", pairs).drop("cluster_ids", "scores")

    def measure(self, members: DataFrame) -> DataFrame:
        """Add the ``squared_error`` between each labelled vector's stored entries and centroid."""
        return self._apply(
            members, "squared_error double", FitScores.measure, blocks.measure
        )

    def look_up(self, vectors: DataFrame) -> DataFrame:
        """Add ``values``: each centroid's weights at the vector's indices, in cluster id order."""
        result_ddl = "values array<double>"
        return self._apply(
            vectors, result_ddl, FitScores.look_up, blocks.look_up, keep_vectors=True
        )

    def entries(self) -> DataFrame:
        """Return the centroids in the format accepted by :meth:`from_entries`."""
        return self._with_key(self._entries())

    @cached_property
    def shapes(self) -> dict[int, CentroidShape]:
        """The shape of each fit, by key. An unkeyed model has a single fit with id 0."""
        in_memory_shapes = {
            fit: CentroidShape(
                len(rows), (pc.max(rows["indices"].flatten()).as_py() or 0) + 1
            )
            for fit, rows in self.held.items()
        }
        return dict(sorted({**in_memory_shapes, **self.stored_shapes}.items()))

    @property
    def n_held(self) -> int:
        """The number of centroid entries in memory."""
        return sum(len(rows["indices"].flatten()) for rows in self.held.values())

    def select(self, fits: Collection[int]) -> "Model":
        """Return a model containing only the given fits."""
        shapes = {
            fit: self.stored_shapes[fit] for fit in fits if fit in self.stored_shapes
        }
        return replace(
            self,
            held={fit: self.held[fit] for fit in fits if fit in self.held},
            stored=(
                self.stored.filter(F.col("_fit").isin(list(shapes))) if shapes else None
            ),
            stored_shapes=shapes,
        )

    def union(self, others: Sequence["Model"]) -> "Model":
        """Combine this model with others. Their fits must be disjoint."""
        models = [self, *others]
        tables = [model.stored for model in models if model.stored is not None]
        return replace(
            self,
            held={fit: rows for model in models for fit, rows in model.held.items()},
            stored=reduce(DataFrame.unionByName, tables) if tables else None,
            stored_shapes=dict(
                item for model in models for item in model.stored_shapes.items()
            ),
        )

    def holding(self, centroids: dict[int, pa.RecordBatch]) -> "Model":
        """Return an in-memory model with the same key and the given centroids."""
        return Model(self.spark, self.key, held=centroids)

    def storing(
        self, entries: DataFrame | None = None, store: Callable = materialize
    ) -> "Model":
        """Return a model in shared storage with the same key and ``entries`` (default: its own)."""
        stored = store(
            self.packed() if entries is None else _pack_centroid_entries(entries)
        )
        sizes = stored.groupBy("_fit").agg(F.count("cluster_id"), F.max("width"))
        shapes = {
            fit: CentroidShape(n, width)
            for fit, n, width in collect_setting(sizes, "fits")
        }
        return Model(self.spark, self.key, stored=stored, stored_shapes=shapes)

    def loaded(self) -> "Model":
        """Return the same model with all centroids collected into driver memory."""
        collected = (
            {} if self.stored is None else packing.unpack_fits(self.stored.toArrow())
        )
        return self.holding({**self.held, **collected})

    def packed(self) -> DataFrame:
        """Return all centroids in the packed format used by ``stored``."""
        if self.stored is not None and not self.held:
            return self.stored
        batches = [pa.RecordBatch.from_pylist([], packing.PACKED_ARROW_SCHEMA)]
        for fit, rows in self.held.items():
            batches += packing.pack_fits({fit: rows}).to_batches(
                self._centroids_per_task(fit)
            )
        in_memory = self.spark.createDataFrame(pa.Table.from_batches(batches))
        return in_memory if self.stored is None else in_memory.unionByName(self.stored)

    def plan_waves(
        self, min_width: int = 0, max_wave_cells: int | None = None
    ) -> tuple[list["Model"], "Model"]:
        """Split into broadcastable models (waves) and one model of the fits too large to broadcast.

        The fits in a wave share one pass over the vectors. Wave size is capped by the broadcast
        limit or ``max_wave_cells``, whichever is lower.
        """
        max_cells = max_broadcast_bytes(self.spark) // _BYTES_PER_CELL
        cells = {
            fit: s.clusters * max(s.width, min_width) for fit, s in self.shapes.items()
        }
        broadcastable = {fit: size for fit, size in cells.items() if size <= max_cells}
        waves = (
            _split_into_waves(
                broadcastable, min(max_cells, max_wave_cells or max_cells)
            )
            if broadcastable
            else []
        )
        return [self.select(wave) for wave in waves], self.select(
            cells.keys() - broadcastable.keys()
        )

    def in_waves(self, vectors: DataFrame) -> Iterator["Model"]:
        """Yield submodels to apply in sequence, caching ``vectors`` if there is more than one.

        Each submodel's broadcast is destroyed when the iterator advances, so finish with it first.
        """
        waves, oversized = self.plan_waves()
        submodels = [*waves, *(oversized.select([fit]) for fit in oversized.shapes)]
        should_cache = len(submodels) > 1 and not vectors.is_cached
        if should_cache:
            vectors.persist()
        try:
            yield from _iter_with_broadcast_cleanup(submodels)
        finally:
            if should_cache:
                vectors.unpersist()

    def in_blocks(self, min_width: int = 0) -> Iterator["Model"]:
        """Split a single fit's clusters into broadcastable blocks, highest ids first."""
        ((fit, shape),) = self.shapes.items()
        max_cells = max(
            max_broadcast_bytes(self.spark) // _BYTES_PER_CELL, MIN_BLOCK_CELLS
        )
        block_size = max(1, max_cells // max(shape.width, min_width))
        starts = reversed(range(0, shape.clusters, block_size))
        if self.held:
            return _iter_with_broadcast_cleanup(
                self.holding({fit: _copy_slice(self.held[fit], start, block_size)})
                for start in starts
            )
        ids = np.sort(self.stored.select("cluster_id").toArrow()["cluster_id"]).tolist()

        def select_block(block_ids: list[int]) -> "Model":
            rows = self.stored.filter(
                F.col("cluster_id").between(block_ids[0], block_ids[-1])
            )
            return replace(
                self,
                stored=rows,
                stored_shapes={fit: CentroidShape(len(block_ids), shape.width)},
            )

        return _iter_with_broadcast_cleanup(
            select_block(ids[start : start + block_size]) for start in starts
        )

    def broadcast(self) -> Broadcast:
        """Broadcast the centroids of one wave from :meth:`plan_waves` to the executors."""
        return self.spark.sparkContext.broadcast(self.loaded().held)

    def with_fit_column(self, df: DataFrame) -> DataFrame:
        """Rename the key column, if present, to the ``_fit`` column that tasks expect."""
        if self.key is None or self.key.name not in df.columns:
            return df
        return df.withColumn("_fit", F.col(self.key.name).cast("long")).drop(
            self.key.name
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        key_cols = (
            [F.col("_fit").cast(self.key.dataType).alias(self.key.name)]
            if self.key
            else []
        )
        return df.select(*key_cols, "*").drop("_fit")

    def _entries(self) -> DataFrame:
        if self.stored is not None:
            return explode_entries(
                self.packed().mapInArrow(packing.unpack, packing.UNPACKED_SCHEMA)
            )
        batches = [pa.RecordBatch.from_pylist([], _LOCAL_CENTROID_SCHEMA)]
        for fit, rows in self.held.items():
            table = pa.table(
                [*rows.columns, np.full(len(rows), fit)], schema=_LOCAL_CENTROID_SCHEMA
            )
            batches += table.to_batches(self._centroids_per_task(fit))
        return explode_entries(
            self.spark.createDataFrame(
                pa.Table.from_batches(batches, _LOCAL_CENTROID_SCHEMA)
            )
        )

    def _centroids_per_task(self, fit: int) -> int:
        return max(1, _CELLS_PER_TASK // self.shapes[fit].width)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.broadcast()

    def _own_rows(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("_fit").isin(list(self.shapes)))
            if "_fit" in df.columns
            else df
        )

    def _apply(
        self,
        vectors: DataFrame,
        result_ddl: str,
        score_fn: Callable,
        merge_fn: Callable,
        metric: str = "dot",
        keep_vectors: bool = False,
    ) -> DataFrame:
        if metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
        waves, oversized = self.plan_waves()
        df = self._own_rows(self.with_fit_column(vectors))
        keep_cols = df.drop("_fit", *([] if keep_vectors else VECTOR_COLUMNS)).columns
        can_cogroup = (
            self.stored is not None and "_fit" in df.columns and not df.isStreaming
        )
        if can_cogroup and not oversized.shapes:
            return self._with_key(
                self._in_groups(df, keep_cols, result_ddl, score_fn, metric)
            )
        if len(waves) + len(oversized.shapes) > 1:
            options = result_ddl, score_fn, merge_fn, metric, keep_vectors
            with closing(self.in_waves(vectors)) as submodels:
                results = [
                    materialize(submodel._apply(vectors, *options))
                    for submodel in submodels
                ]
            return reduce(DataFrame.union, results)

        if oversized.shapes:
            merged = self._block_by_block(
                df.drop("_fit"), result_ddl, score_fn, merge_fn, metric
            )
            return self._with_key(merged.select(*keep_cols, "_fit", "_merged.*"))
        return self._with_key(
            self._in_tasks(df, keep_cols, result_ddl, score_fn, metric)
        )

    def _in_tasks(
        self,
        df: DataFrame,
        keep_cols: list[str],
        result_ddl: str,
        score_fn: Callable,
        metric: str,
    ) -> DataFrame:
        schema = _build_scored_schema(df, keep_cols, result_ddl)
        task = _make_scoring_task(
            self._shared, metric, score_fn, keep_cols, schema.names
        )
        return df.mapInArrow(task, schema)

    def _in_groups(
        self,
        df: DataFrame,
        keep_cols: list[str],
        result_ddl: str,
        score_fn: Callable,
        metric: str,
    ) -> DataFrame:
        """Score vectors by co-partitioning them with their fit's centroids.

        Each fit's centroids sort before its vectors, so a task loads only one fit at a time.
        """
        layout = LaneLayout(df, self.shapes)
        schema = _build_scored_schema(df, keep_cols, result_ddl)
        centroids = self.packed().select(
            "_fit", F.struct(*packing.PACKED_ARROW_SCHEMA.names).alias("_centroid")
        )
        replicated = layout.copies(centroids, "_lane")
        combined = layout.vectors("_lane").unionByName(
            replicated, allowMissingColumns=True
        )
        partitioned = combined.repartitionById(layout.n_lanes, "_lane")
        task = _make_group_scoring_task(metric, score_fn, keep_cols, schema.names)
        return partitioned.sortWithinPartitions(
            "_fit", F.isnull("_centroid")
        ).mapInArrow(task, schema)

    def _block_by_block(
        self,
        df: DataFrame,
        result_ddl: str,
        score_fn: Callable,
        merge_fn: Callable,
        metric: str,
    ) -> DataFrame:
        """Score against each block in turn, accumulating into ``_merged`` without a shuffle."""
        if df.isStreaming:
            raise ValueError(
                "a model above the broadcast limit must be applied in foreachBatch"
            )
        checkpointer = self.relay or IterationCheckpointer(self.spark)
        block_result = F.struct(*StructType.fromDDL(result_ddl).names)
        input_cols, merged = df.columns, None
        for block in self.in_blocks():
            if merged is None:
                scored = block._in_tasks(df, input_cols, result_ddl, score_fn, metric)
                result = block_result
            else:
                if merge_fn is blocks.label:
                    merged = merged.withColumn(
                        "_rival", blocks.max_label_score(F.col("_merged"))
                    )
                scored = block._in_tasks(
                    merged, [*input_cols, "_merged"], result_ddl, score_fn, metric
                )
                result = merge_fn(block_result, F.col("_merged"))
            merged = checkpointer.store(
                scored.select(*input_cols, "_fit", result.alias("_merged"))
            )
        return merged


def _iter_with_broadcast_cleanup(models: Iterable[Model]) -> Iterator[Model]:
    """Yield each model, destroying its cached broadcast when the iterator advances or closes."""
    for model in models:
        try:
            yield model
        finally:
            if broadcast := vars(model).pop("_shared", None):
                broadcast.destroy()


def _pack_centroid_entries(entries: DataFrame) -> DataFrame:
    masked = entries.withColumn(
        "term_index", F.when(F.isnotnull("weight"), F.col("term_index"))
    )
    centroids = from_entries(masked, "_fit", "cluster_id")
    return centroids.mapInArrow(packing.pack, packing.PACKED_SCHEMA)


def _copy_slice(centroids: pa.RecordBatch, start: int, size: int) -> pa.RecordBatch:
    """Copy a range of rows, since a zero-copy slice would retain the whole batch's buffers."""
    return centroids.take(np.arange(start, min(start + size, len(centroids))))


def _split_into_waves(sizes: dict[int, int], capacity: int) -> list[list[int]]:
    """Bin-pack fits into balanced waves, so that concurrent waves finish at about the same time.

    Only a wave with a single fit can exceed ``capacity``.
    """
    waves = [(0, []) for _ in range(math.ceil(sum(sizes.values()) / capacity))]
    for fit in sorted(sizes, key=sizes.get, reverse=True):
        load, smallest_wave = waves[0]
        if load + sizes[fit] <= capacity:
            heapq.heapreplace(waves, (load + sizes[fit], [*smallest_wave, fit]))
        else:
            heapq.heappush(waves, (sizes[fit], [fit]))
    return sorted(sorted(fits) for _, fits in waves if fits)


def _build_scored_schema(
    df: DataFrame, keep_cols: list[str], result_ddl: str
) -> StructType:
    return StructType(
        [*df.select(keep_cols).schema, *StructType.fromDDL(f"_fit long, {result_ddl}")]
    )


def _score_batch(
    scorer: Scorer,
    batch: pa.RecordBatch,
    score_fn: Callable,
    keep_cols: list[str],
    output_cols: list[str],
) -> Iterator[pa.RecordBatch]:
    for scored in scorer.score(batch):
        rows = scored.rows.batch
        result_arrays = [np.full(len(rows), scored.fit), *score_fn(scored)]
        yield pa.record_batch(
            [*rows.select(keep_cols).columns, *result_arrays], output_cols
        )


def _make_scoring_task(
    broadcast: Broadcast,
    metric: str,
    score_fn: Callable,
    keep_cols: list[str],
    output_cols: list[str],
) -> Callable:
    @with_memory_release
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(broadcast.value, metric)
        for batch in batches:
            yield from _score_batch(scorer, batch, score_fn, keep_cols, output_cols)

    return score_partition


def _make_group_scoring_task(
    metric: str, score_fn: Callable, keep_cols: list[str], output_cols: list[str]
) -> Callable:
    @with_memory_release
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, fit_batches in groupby(
            _split_by_fit(batches), lambda batch: batch["_fit"][0].as_py()
        ):
            centroids, scorer = [], None
            for batch in fit_batches:
                if n_centroids := len(batch) - batch["_centroid"].null_count:
                    packed = batch["_centroid"].slice(0, n_centroids)
                    centroids.append(pa.RecordBatch.from_struct_array(packed))
                if n_centroids == len(batch):
                    continue
                if scorer is None:
                    scorer = Scorer(
                        packing.unpack_fits(pa.Table.from_batches(centroids)), metric
                    )
                rows = batch.slice(n_centroids).drop_columns(["_centroid"])
                yield from _score_batch(scorer, rows, score_fn, keep_cols, output_cols)

    return score_partition


def _split_by_fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by ``_fit`` into slices that each contain a single fit."""
    for batch in batches:
        fits = batch["_fit"].to_numpy()
        _, starts, sizes = np.unique(fits, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def _pack_by_fit(entries: pa.Table) -> dict[int, pa.RecordBatch]:
    """Group ``(_fit, cluster_id, term_index, weight)`` rows into one row per centroid, by fit."""
    sort_keys = [(name, "ascending") for name in ("_fit", "cluster_id", "term_index")]
    entries = entries.sort_by(sort_keys)
    packed = {}
    fits = np.unique(entries["_fit"].to_numpy(), return_index=True, return_counts=True)
    for fit, start, length in zip(*fits):
        fit_entries = entries.slice(start, length)
        cluster_ids = np.unique(fit_entries["cluster_id"].to_numpy())
        fit_entries = fit_entries.drop_null()
        row_indices = np.searchsorted(cluster_ids, fit_entries["cluster_id"].to_numpy())
        columns = fit_entries["term_index"].cast(pa.int32()), fit_entries["weight"]
        list_arrays = [
            lists_by_row(row_indices, values.to_numpy(), len(cluster_ids))
            for values in columns
        ]
        packed[int(fit)] = pa.record_batch(
            [cluster_ids, *list_arrays], ["cluster_id", *VECTOR_COLUMNS]
        )
    return packed
