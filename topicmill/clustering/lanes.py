"""A lane is the partition of vectors processed by one task, stored as compressed Arrow blocks."""

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.clustering.scorer import SCORE_TOLERANCE, Scorer
from topicmill.clustering.sums import ClusterSums, RunningSums
from topicmill.functions.batches import SparseRows

BLOCK_SCHEMA = "lane int, number int, block binary"

# Maximum centroid matrix cells that a task processes at once, unless a single fit has more.
PANEL_CELLS = 1 << 22

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"lane": pa.int32(), "number": pa.int32(), "block": pa.binary()}
)


def serialize_blocks(
    batches: Iterable[pa.RecordBatch], lane_id: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as LZ4-compressed Arrow IPC into one ``BLOCK_SCHEMA`` row."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for block_idx, batch in enumerate(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            [[lane_id], [block_idx], [sink.getvalue().to_pybytes()]],
            _BLOCK_ARROW_SCHEMA,
        )


def deserialize_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`serialize_blocks` back into record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer(), options=options)


class Lane:
    """One partition of vectors, filtered to those used by the fits in ``fit_keys``.

    Term indices are remapped to a contiguous range, so the task's matrices cover only the terms in
    this partition rather than the whole vocabulary.
    """

    def __init__(self, blocks: pa.Table, fit_keys: Collection[int], width: int):
        self._blocks = [
            blocks.slice(row, 1) for row in np.argsort(blocks["number"].to_numpy())
        ]
        self._number = pc.max(blocks["lane"]).as_py()
        self._fits = pa.array(fit_keys, pa.int64())
        term_mask = np.zeros(width + 1, bool)
        for _, batch in self._batches():
            term_mask[batch["indices"].flatten().to_numpy()] = True
        self._terms = np.flatnonzero(term_mask)
        self._places = np.where(term_mask, np.cumsum(term_mask) - 1, len(self._terms))
        self._panel_clusters = max(1, PANEL_CELLS // (len(self._terms) + 1))

    def sums(
        self, fits: dict[int, pa.RecordBatch], metric: str, summing: type[RunningSums]
    ) -> Iterator[ClusterSums]:
        """Yield per-cluster partial sums for every fit, processing the fits in chunks."""
        chunk = {}
        for key, centroids in fits.items():
            if (
                chunk
                and sum(map(len, chunk.values())) + len(centroids)
                > self._panel_clusters
            ):
                yield from self._sums(chunk, metric, summing)
                chunk = {}
            chunk[key] = centroids
        yield from self._sums(chunk, metric, summing)

    def labelled(self, centroids: pa.RecordBatch, metric: str) -> pa.Table:
        """Return the blocks with each vector's best cluster and highest score so far.

        The next pass scores them against centroids with lower ids.
        """
        labels, max_scores = self._nearest(centroids, metric)
        names = ["indices", "weights", "label", "highest"]
        batches = (
            pa.record_batch(
                [batch["indices"], batch["weights"], labels[rows], max_scores[rows]],
                names,
            )
            for rows, batch in self._batches()
        )
        return pa.Table.from_batches(
            serialize_blocks(batches, self._number), _BLOCK_ARROW_SCHEMA
        )

    def last_sums(
        self, key: int, centroids: pa.RecordBatch, metric: str
    ) -> Iterator[ClusterSums]:
        """Score a fit's final block of ``centroids`` and yield partial sums for all clusters."""
        cluster_ids, cluster_idx = np.unique(
            self._nearest(centroids, metric)[0], return_inverse=True
        )
        for start in range(0, len(cluster_ids), self._panel_clusters):
            end = start + self._panel_clusters
            accumulator = RunningSums(cluster_ids[start:end], len(self._terms))
            for rows, batch in self._batches():
                in_chunk = (cluster_idx[rows] >= start) & (cluster_idx[rows] < end)
                members = SparseRows(self._renumbered(batch.filter(in_chunk)))
                accumulator.add_members(members, cluster_idx[rows][in_chunk] - start)
            yield from accumulator.finish(key, self._number, self._terms)

    def _sums(
        self, fits: dict[int, pa.RecordBatch], metric: str, summing: type[RunningSums]
    ) -> Iterator[ClusterSums]:
        scorer = Scorer(fits, metric, self._places)
        n_terms = len(self._terms)
        accumulators = {
            key: summing(fits[key]["cluster_id"].to_numpy(), n_terms) for key in fits
        }
        for _, batch in self._batches():
            for scored in scorer.score(self._renumbered(batch)):
                accumulators[scored.fit].add(scored)
        for key, accumulator in accumulators.items():
            yield from accumulator.finish(key, self._number, self._terms)

    def _nearest(
        self, centroids: pa.RecordBatch, metric: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's label and highest score. Lower ids are scored last and win ties."""
        labels = self._carried("label", 0)
        max_scores = self._carried("highest", -np.inf)
        for start in reversed(range(0, len(centroids), self._panel_clusters)):
            scorer = Scorer(
                {0: centroids.slice(start, self._panel_clusters)}, metric, self._places
            )
            rows = slice(0, 0)
            for _, batch in self._batches():
                for scored in scorer.score(
                    self._renumbered(batch.select(["indices", "weights"]))
                ):
                    scores = scored.rows.scores
                    rows = slice(rows.stop, rows.stop + len(scores))
                    max_scores[rows] = np.fmax(max_scores[rows], scores.max(axis=1))
                    below_max = scores < max_scores[rows, None] - SCORE_TOLERANCE
                    candidate_ids = scored.cluster_ids[below_max.argmin(axis=1)]
                    labels[rows] = np.where(
                        below_max.all(axis=1), labels[rows], candidate_ids
                    )
        return labels, max_scores

    def _carried(self, name: str, default: float) -> np.ndarray:
        """Read a column added by :meth:`labelled`, filling with ``default`` if it is missing."""
        arrays = [
            (
                np.array(batch[name])
                if name in batch.schema.names
                else np.full(len(batch), default)
            )
            for _, batch in self._batches()
        ]
        return np.concatenate([np.full(0, default), *arrays])

    def _batches(self) -> Iterator[tuple[slice, pa.RecordBatch]]:
        offset = 0
        for batch in deserialize_blocks(self._blocks):
            if "_fit" in batch.schema.names:
                batch = batch.filter(pc.is_in(batch["_fit"], self._fits))
            yield slice(offset, offset + len(batch)), batch
            offset += len(batch)

    def _renumbered(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        indices = batch["indices"]
        local_indices = pa.ListArray.from_arrays(
            indices.offsets, self._places.take(indices.values)
        )
        return batch.set_column(
            batch.schema.get_field_index("indices"), "indices", local_indices
        )
