"""Score batches of vectors against broadcast centroids within a task."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.functions.batches import SparseRows

# A higher score is always better: "euclidean" uses the negative squared distance.
METRICS = ("dot", "cosine", "euclidean")
# Scores this close to the maximum count as ties, so floating-point noise never decides a label.
SCORE_TOLERANCE = 1e-9

_MAX_SCORES_PER_BATCH = 1 << 19


class StackedCentroids:
    """The centroids of one or more fits, stacked so that one matrix product scores them all.

    For vectors with remapped term indices, ``index_map`` maps each original index to its new one.
    Its last value is the largest and is a sentinel for all indices absent from the vectors.
    """

    def __init__(
        self, fits: Sequence[pa.RecordBatch], index_map: np.ndarray | None = None
    ):
        self.centroids = rows = SparseRows(pa.concat_batches(fits))
        self.width = rows.indices.max(initial=-1) + 1
        indices = (
            rows.indices
            if index_map is None
            else index_map.take(rows.indices, mode="clip")
        )
        self.matrix = np.zeros(
            ((self.width if index_map is None else index_map[-1]) + 1, len(rows))
        )
        self.matrix[indices, rows.per_entry(np.arange(len(rows)))] = rows.weights
        # The extra last row is zero padding for term indices that appear in no centroid.
        self.matrix[-1] = 0


class ScoredRows:
    """A slice of a batch and the stacked centroids it is scored against."""

    def __init__(self, batch: pa.RecordBatch, stacked: StackedCentroids, metric: str):
        self.batch = batch
        self.vectors = SparseRows(batch)
        self.panel = stacked
        self.metric = metric

    @cached_property
    def scores(self) -> np.ndarray:
        """The score matrix, with one row per vector and one column per centroid."""
        dot_products = self.vectors.times(self.panel.matrix)
        if self.metric == "dot":
            return dot_products
        vector_sq_norms = self.vectors.squared_lengths[:, None]
        centroid_sq_norms = self.panel.centroids.squared_lengths
        if self.metric == "euclidean":
            return 2 * dot_products - centroid_sq_norms - vector_sq_norms
        norm_products = np.sqrt(vector_sq_norms) * np.sqrt(centroid_sq_norms)
        return dot_products / np.where(norm_products > 0, norm_products, 1.0)


class FitScores(NamedTuple):
    """One fit's columns of the score matrix, with methods that compute the output columns."""

    fit: int
    cluster_ids: np.ndarray
    rows: ScoredRows
    columns: slice

    def best_places(self) -> np.ndarray:
        """Return, per row, the index of the first cluster within tolerance of the maximum score.

        In blockwise scoring, ``_rival`` holds the maximum score from previous blocks. The chosen
        cluster must also beat or tie with that score, unless no cluster in this block does.
        """
        scores = np.ascontiguousarray(self.rows.scores[:, self.columns])
        row_max = np.take_along_axis(scores, scores.argmax(axis=1)[:, None], axis=1)
        if "_rival" in self.rows.batch.schema.names:
            previous_max = self.rows.batch["_rival"].to_numpy()[:, None]
            row_max = np.where(
                row_max >= previous_max - SCORE_TOLERANCE,
                np.fmax(row_max, previous_max),
                row_max,
            )
        return (scores >= row_max - SCORE_TOLERANCE).argmax(axis=1)

    def label(self) -> list:
        """Return the ``cluster_id``, ``score`` and ``runner_up_score`` columns."""
        scores = self.rows.scores[:, self.columns].copy()
        row_indices = np.arange(len(scores))
        best_indices = self.best_places()
        best_scores = scores[row_indices, best_indices]
        scores[row_indices, best_indices] = -np.inf
        runner_up = scores[row_indices, scores.argmax(axis=1)]
        return [
            self.cluster_ids[best_indices],
            best_scores,
            pa.array(runner_up, mask=np.isinf(runner_up)),
        ]

    def score_all(self) -> list:
        """Return the ``cluster_ids`` and ``scores`` array columns."""
        scores = self.rows.scores[:, self.columns]
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * len(self.cluster_ids)
        columns = np.tile(self.cluster_ids, len(scores)), scores.ravel()
        return [pa.ListArray.from_arrays(offsets, values) for values in columns]

    def look_up(self) -> list:
        """Return ``values``: each centroid's weights at the row's indices, in cluster id order."""
        vectors = self.rows.vectors
        matrix = self.rows.panel.matrix[:, self.columns]
        ends = np.cumsum(vectors.lengths)
        weights_by_row = np.split(
            matrix.take(vectors.indices, axis=0, mode="clip"), ends[:-1]
        )
        values = np.concatenate([weights.T.ravel() for weights in weights_by_row])
        return [pa.ListArray.from_arrays(np.append(0, ends) * matrix.shape[1], values)]

    def measure(self) -> list:
        """Return each row's ``squared_error`` against its centroid (a zero vector if unknown)."""
        vectors = self.rows.vectors
        matrix = self.rows.panel.matrix[:, self.columns]
        cluster_indices = pc.index_in(
            self.rows.batch["cluster_id"], pa.array(self.cluster_ids)
        )
        cluster_indices = vectors.per_entry(cluster_indices.fill_null(-1).to_numpy())
        centroid_weights = matrix[
            np.minimum(vectors.indices, len(matrix) - 1), cluster_indices
        ] * (cluster_indices >= 0)
        return [vectors.row_sums((vectors.weights - centroid_weights) ** 2)]


class Scorer:
    """Scores batches against the fits of one wave.

    Each fit is given as ``(cluster_id, indices, weights)`` rows in ascending cluster id order.
    """

    def __init__(
        self,
        fits: dict[int, pa.RecordBatch],
        metric: str,
        index_map: np.ndarray | None = None,
    ):
        self._fits = fits
        self._metric = metric
        self._places = index_map
        self._panels: dict[tuple[int, ...], StackedCentroids] = {}

    def score(self, batch: pa.RecordBatch) -> Iterator[FitScores]:
        """Score each row against its ``_fit``, or against every fit if that column is absent."""
        if "_fit" in batch.schema.names:
            for fit in self._fits.keys() & pc.unique(batch["_fit"]).to_pylist():
                yield from self._against(
                    batch.filter(pc.equal(batch["_fit"], fit)), (fit,)
                )
        elif self._fits:
            yield from self._against(batch, tuple(self._fits))

    def _against(
        self, batch: pa.RecordBatch, fits: tuple[int, ...]
    ) -> Iterator[FitScores]:
        if fits not in self._panels:
            self._panels[fits] = StackedCentroids(
                [self._fits[fit] for fit in fits], self._places
            )
        stacked = self._panels[fits]
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(stacked.centroids))
        for start in range(0, len(batch), chunk_size):
            rows = ScoredRows(batch.slice(start, chunk_size), stacked, self._metric)
            col_offset = 0
            for fit in fits:
                cluster_ids = self._fits[fit]["cluster_id"].to_numpy()
                yield FitScores(
                    fit,
                    cluster_ids,
                    rows,
                    slice(col_offset, col_offset + len(cluster_ids)),
                )
                col_offset += len(cluster_ids)
