"""Linear classifiers over hashed features, fitted on the executors in blocks and averaged.

Examples have a ``doc_id``, a ``label`` between 0 and 1, and their features as parallel lists of
``indices`` and ``weights``. Averaging the models of random blocks follows Zhang, Duchi and
Wainwright, "Communication-Efficient Algorithms for Statistical Optimization" (2013).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import lists_by_row

FEATURE_SCHEMA = "indices array<int>, weights array<float>"

_BLOCK_ENTRIES = 3_000_000


@dataclass(frozen=True)
class Features:
    """A sparse matrix in coordinate (COO) format, with one row per text and entries in row order."""

    n_rows: int
    rows: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return (
            np.bincount(
                self.rows, self.weights * coefficients[self.indices], self.n_rows
            )
            * 1.0
        )

    def only(self, feature_mask: np.ndarray) -> "Features":
        """Filter the entries to the features selected by ``feature_mask``."""
        mask = feature_mask[self.indices]
        return Features(
            self.n_rows, self.rows[mask], self.indices[mask], self.weights[mask]
        )

    def as_lists(self) -> list[pa.ListArray]:
        """Convert to Arrow list columns matching ``FEATURE_SCHEMA``."""
        columns = self.indices.astype(np.int32), self.weights.astype(np.float32)
        return [lists_by_row(self.rows, column, self.n_rows) for column in columns]


@dataclass(frozen=True)
class ClassCounts:
    """The number of positive and negative examples that contain each feature."""

    positive: np.ndarray
    negative: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, n_features: int) -> "ClassCounts":
        """Aggregate the counts on the executors, collecting at most ``n_features`` rows."""
        table = (
            examples.select(F.explode("indices").alias("index"), "label")
            .groupBy("index")
            .agg(
                F.sum("label").alias("positive"),
                F.sum(1 - F.col("label")).alias("negative"),
            )
            .toArrow()
        )
        indices = table["index"].to_numpy()
        counts = (
            np.bincount(indices, column.to_numpy(), n_features)
            for column in table.columns[1:]
        )
        return cls(*counts)

    def log_ratios(self, smoothing: float = 1.0) -> np.ndarray:
        """Return the log ratio of each feature's relative frequency, positive over negative."""
        positive = self.positive + smoothing
        negative = self.negative + smoothing
        seen = self.positive + self.negative > 0
        normalizer = (negative[seen].sum() + smoothing) / (
            positive[seen].sum() + smoothing
        )
        return np.log(positive / negative * normalizer) * seen


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_in_blocks(
    examples: DataFrame,
    n_features: int,
    solver: Callable[[Features, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run ``solver(features, labels)`` on each block and average the ``n_features`` coefficients.

    Examples are hash-partitioned by ID and feature indices into blocks of a few million entries,
    so a small dataset is fitted as a single block. With no examples, all coefficients are zero.
    """
    n_examples, n_entries = examples.agg(F.count("*"), F.sum(F.size("indices"))).first()
    n_blocks = (n_entries or 0) // _BLOCK_ENTRIES + 1

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("order")
        indices, weights = (
            block[name].combine_chunks() for name in ("indices", "weights")
        )
        entries = indices.value_parent_indices(), indices.flatten(), weights.flatten()
        features = Features(len(block), *(column.to_numpy() for column in entries))
        weighted_coefs = (
            solver(features, block["label"].to_numpy()) * len(block) / n_examples
        )
        return pa.table(
            {
                "index": np.flatnonzero(weighted_coefs),
                "share": weighted_coefs[weighted_coefs != 0],
            }
        )

    row_hash = F.xxhash64("doc_id", "indices")
    table = (
        examples.select(row_hash.alias("order"), "label", "indices", "weights")
        .withColumn("block", F.pmod("order", n_blocks))
        .groupBy("block")
        .applyInArrow(fit_block, "index long, share double")
        .groupBy("index")
        .agg(F.sum("share").alias("coefficient"))
        .toArrow()
    )
    return (
        np.bincount(
            table["index"].to_numpy(), table["coefficient"].to_numpy(), n_features
        )
        * 1.0
    )
