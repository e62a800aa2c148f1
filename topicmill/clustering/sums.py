"""Per-cluster sufficient statistics for computing centroids and squared errors."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicmill.clustering.scorer import FitScores
from topicmill.functions.batches import SparseRows

SUMS_SCHEMA = (
    "fit long, cluster_id long, lane long, n_docs long, squares double, entries binary"
)

_ARROW_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.binary(),
)
# Per term index: the number of members with a stored entry, and the sum of their weights.
_ENTRY = np.dtype([("index", "<i4"), ("n_stored", "<i8"), ("total", "<f8")])


class ClusterSums(NamedTuple):
    """Partial sums for one cluster in one lane (a single partition, or several merged ones).

    ``entries`` is packed into bytes, which Spark transfers much faster than numeric arrays.
    """

    fit: int
    cluster_id: int
    lane: int
    n_docs: int
    squares: float
    entries: bytes


class IterationResult(NamedTuple):
    """Iteration metrics for one fit: errors, non-empty cluster count and sum of squared norms.

    ``digest`` fingerprints the new centroids when they are not available for direct comparison.
    """

    sse: float
    full_sse: float
    n_clusters: int
    squares: float = 0.0
    digest: bytes = b""


class RunningSums:
    """Accumulates the per-cluster sums of one fit within a task."""

    def __init__(self, cluster_ids: np.ndarray, width: int):
        self.cluster_ids = cluster_ids
        self.n_docs = np.zeros(len(cluster_ids), np.int64)
        self.squares = np.zeros(len(cluster_ids))
        self.n_stored = np.zeros((len(cluster_ids), width), np.int32)
        self.totals = np.zeros((len(cluster_ids), width))

    def add(self, scores: FitScores) -> None:
        """Add each vector to its highest-scoring cluster."""
        self.add_members(scores.rows.vectors, scores.best_places())

    def add_members(self, vectors: SparseRows, cluster_indices: np.ndarray) -> None:
        """Add each vector to its cluster, given as an index into ``cluster_ids``."""
        flat_indices = vectors.per_entry(cluster_indices * self.totals.shape[1])
        flat_indices += vectors.indices
        np.add.at(self.n_docs, cluster_indices, 1)
        np.add.at(self.squares, cluster_indices, vectors.squared_lengths)
        np.add.at(self.n_stored.ravel(), flat_indices, np.int32(1))
        np.add.at(self.totals.ravel(), flat_indices, vectors.weights)

    def finish(
        self, fit: int, lane: int, term_indices: np.ndarray
    ) -> Iterator[ClusterSums]:
        """Yield the sums of non-empty clusters. ``term_indices`` maps columns to terms."""
        for i in np.flatnonzero(self.n_docs):
            entries = _pack_entries(self.n_stored[i], self.totals[i], term_indices)
            yield ClusterSums(
                fit, self.cluster_ids[i], lane, self.n_docs[i], self.squares[i], entries
            )


def to_arrow(sums: Iterable[ClusterSums]) -> pa.Table:
    """Convert cluster sums to an Arrow table matching ``SUMS_SCHEMA``."""
    schema = pa.schema(zip(ClusterSums._fields, _ARROW_TYPES))
    return pa.Table.from_pylist([cluster._asdict() for cluster in sums], schema)


def from_arrow(table: pa.Table) -> list[ClusterSums]:
    """Return the rows sorted by fit, cluster and lane, so that summation is deterministic."""
    return sorted(
        ClusterSums(**row) for row in table.select(ClusterSums._fields).to_pylist()
    )


def merge_lane_sums(partial_sums: Sequence[ClusterSums], width: int) -> ClusterSums:
    """Merge the per-lane partial sums of one cluster."""
    if len(partial_sums) == 1:
        return partial_sums[0]
    n_stored = np.zeros(width, np.int64)
    totals = np.zeros(width)
    for partial in partial_sums:
        entries = np.frombuffer(partial.entries, _ENTRY)
        indices = entries["index"].astype(np.int64)
        n_stored[indices] += entries["n_stored"]
        totals[indices] += entries["total"]
    return partial_sums[0]._replace(
        n_docs=sum(partial.n_docs for partial in partial_sums),
        squares=math.fsum(partial.squares for partial in partial_sums),
        entries=_pack_entries(n_stored, totals),
    )


def compute_centroids(
    clusters: Sequence[ClusterSums],
) -> tuple[pa.RecordBatch, IterationResult]:
    """Compute a fit's new centroids and squared errors from its fully merged cluster sums.

    The full SSE is the members' sum of squares minus ``mean * total``. A member with no entry for
    a term contributes ``mean ** 2`` to it, which the SSE over stored entries excludes.
    """
    indices, means, sse, full_sse = [], [], [], []
    for cluster in clusters:
        entries = np.frombuffer(cluster.entries, _ENTRY)
        mean = entries["total"] / cluster.n_docs
        error = cluster.squares - (mean * entries["total"]).sum()
        implicit_zero_error = (
            mean * mean * (cluster.n_docs - entries["n_stored"])
        ).sum()
        full_sse.append(max(0.0, float(error)))
        sse.append(max(0.0, float(error - implicit_zero_error)))
        indices.append(entries["index"].copy())
        means.append(mean)
    centroids = pa.record_batch(
        {
            "cluster_id": pa.array(
                [cluster.cluster_id for cluster in clusters], pa.int64()
            ),
            "indices": pa.array(indices, pa.list_(pa.int32())),
            "weights": pa.array(means, pa.list_(pa.float64())),
        }
    )
    sum_squares = math.fsum(cluster.squares for cluster in clusters)
    return centroids, IterationResult(
        math.fsum(sse), math.fsum(full_sse), len(clusters), sum_squares
    )


def _pack_entries(
    n_stored: np.ndarray, totals: np.ndarray, term_indices: np.ndarray | None = None
) -> bytes:
    indices = np.flatnonzero(n_stored > 0)
    entries = np.empty(len(indices), _ENTRY)
    entries["index"] = indices if term_indices is None else term_indices[indices]
    entries["n_stored"] = n_stored[indices]
    entries["total"] = totals[indices]
    return entries.tobytes()
