"""Truncated SVD of sparse vectors, computed by subspace iteration.

Each iteration multiplies a block of components by the Gram matrix ``A'A``, where the rows of ``A``
are the vectors, reusing the partial sums and tree aggregation of k-means. See Halko, Martinsson
and Tropp, "Finding Structure with Randomness" (2011). Only the components are held in memory, each
with one value per term index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.clustering.course import warn_not_converged
from topicmill.clustering.model import Model
from topicmill.clustering.scorer import FitScores
from topicmill.clustering.seeds import DEFAULT_SEED
from topicmill.clustering.sums import RunningSums
from topicmill.clustering.training import TrainingSet
from topicmill.operators.vector_forms import explode_entries


def fit_svd_components(
    vectors: DataFrame,
    n_components: int,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
    seed: int = DEFAULT_SEED,
) -> tuple[Model, list[float]]:
    """Return up to ``n_components`` orthonormal components and their eigenvalues, largest first.

    Each component is a centroid over the term indices in use, with its rank as the cluster id. Its
    eigenvalue is the sum of the squared projections of all vectors onto it. Twice as many
    components as requested are refined, until the relative increase in the sum of the leading
    eigenvalues is at most ``tolerance``.
    """
    empty_model = Model(vectors.sparkSession)
    terms = explode_entries(vectors).select("term_index").dropna().distinct().toArrow()
    term_indices = np.sort(terms["term_index"].to_numpy()).astype(np.int32)
    if not len(term_indices):
        return empty_model, []

    sketch = np.random.default_rng(seed).standard_normal(
        (len(term_indices), min(2 * n_components, len(term_indices)))
    )
    total = 0.0
    with TrainingSet(vectors, empty_model) as training:
        for _ in range(max_iterations):
            basis = np.linalg.qr(sketch).Q
            sketch = _multiply_by_gram(
                training, _components_to_model(empty_model, term_indices, basis)
            )
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
            top_eigenvalues, rotation = (
                eigenvalues[::-1][:n_components],
                eigenvectors[:, ::-1][:, :n_components],
            )
            previous_total, total = total, top_eigenvalues.sum()
            if total - previous_total <= tolerance * total:
                break
        else:
            warn_not_converged("the latent space", max_iterations)
    return (
        _components_to_model(empty_model, term_indices, basis @ rotation),
        np.maximum(top_eigenvalues, 0).tolist(),
    )


class _ProjectionSums(RunningSums):
    """Per-component sums of all vectors, each weighted by its projection onto the component."""

    def add(self, scored: FitScores) -> None:
        vectors = scored.rows.vectors
        width = self.totals.shape[1]
        self.n_docs += len(vectors)
        self.n_stored[:, np.unique(vectors.indices)] = 1
        for totals, projections in zip(
            self.totals, scored.rows.scores[:, scored.columns].T
        ):
            weights = vectors.per_entry(projections) * vectors.weights
            totals += np.bincount(vectors.indices, weights, width)


def _multiply_by_gram(training: TrainingSet, components: Model) -> np.ndarray:
    """Return ``A'A`` times the components, as a matrix with one row per term index in use."""
    blocks = []
    for block in components.in_blocks(training.width):
        (means,) = training.step(block, summing=_ProjectionSums)[0].held.values()
        blocks.insert(0, means["weights"].flatten().to_numpy().reshape(len(means), -1))
    return np.concatenate(blocks).T * training.n_rows


def _components_to_model(
    empty_model: Model, term_indices: np.ndarray, components: np.ndarray
) -> Model:
    n_components = components.shape[1]
    offsets = np.arange(n_components + 1, dtype=np.int32) * len(term_indices)
    columns = {
        "indices": np.tile(term_indices, n_components),
        "weights": components.T.ravel(),
    }
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return empty_model.holding(
        {0: pa.record_batch({"cluster_id": np.arange(n_components), **list_arrays})}
    )
