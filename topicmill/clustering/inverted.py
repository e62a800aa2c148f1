"""Approximate cluster assignment using an inverted index with score bounds.

Intended for models with very many centroids. Each term's posting list holds centroids in descending
order of absolute weight. A search stops scanning a list once the products become negligible,
skipping the remaining centroids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.clustering.model import Model
from topicmill.clustering.scorer import SCORE_TOLERANCE
from topicmill.functions.batches import SparseRows, concat_ranges
from topicmill.operators.vector_forms import non_vector_columns
from topicmill.session import max_broadcast_bytes
from topicmill.sources.small_tables import collect_if_small

_BYTES_PER_POSTING = 24
_MAX_CELLS_PER_BATCH = 1 << 20
# Fraction of the loss budget spent on pruning the index; the rest allows scans to terminate early.
_PRUNING_FRACTION = 0.1


def assign_clusters_approx(
    vectors: DataFrame, centroids: DataFrame, max_loss: float
) -> DataFrame:
    """Replace each unit vector with a ``cluster_id`` that scores within ``max_loss`` of the best.

    ``n_products`` counts the multiplications performed; exact scoring needs one per entry and
    centroid. Identical vectors get the same label. If the pruned ``centroids`` still exceed the
    broadcast limit, this falls back to exact assignment and ``n_products`` is null.
    """
    spark = vectors.sparkSession
    passthrough_cols = non_vector_columns(vectors)
    pruned = prune_centroids(centroids, _PRUNING_FRACTION * max_loss)
    postings = collect_if_small(
        pruned, max_broadcast_bytes(spark) // _BYTES_PER_POSTING
    )
    if not postings:
        exact_labels = Model.from_entries(centroids).label(vectors)
        return exact_labels.select(
            *passthrough_cols,
            "cluster_id",
            F.lit(None).cast("long").alias("n_products")
        )
    broadcast_postings = spark.sparkContext.broadcast(postings)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _InvertedIndex(broadcast_postings.value)
        chunk_size = max(1, _MAX_CELLS_PER_BATCH // len(index.cluster_ids))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                result_cols = index.search(
                    SparseRows(chunk), (1 - _PRUNING_FRACTION) * max_loss
                )
                columns = [*chunk.select(passthrough_cols).columns, *result_cols]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "cluster_id", "n_products"]
                )

    schema = (
        vectors.select(passthrough_cols)
        .schema.add("cluster_id", "long")
        .add("n_products", "long")
    )
    return vectors.mapInArrow(label_batches, schema)


def prune_centroids(entries: DataFrame, max_loss: float) -> DataFrame:
    """Prune centroids so that no unit vector's label scores more than ``max_loss`` below its best.

    Each centroid's smallest entries are dropped while their L2 norm stays within ``max_loss / 2``.
    By the Cauchy-Schwarz inequality, that norm bounds the change in every dot product.
    """
    by_magnitude = Window.partitionBy("cluster_id").orderBy(
        F.abs("weight"), "term_index"
    )
    cumulative_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(by_magnitude))
    is_largest = F.lead("weight").over(by_magnitude).isNull()
    exceeds_budget = 2 * cumulative_norm + SCORE_TOLERANCE > max_loss
    return (
        entries.withColumn("_kept", exceeds_budget | is_largest)
        .filter("_kept")
        .drop("_kept")
    )


class _InvertedIndex:
    """Posting lists in one flat array, sorted by term and then by descending absolute weight."""

    def __init__(self, entries: pa.Table):
        self.cluster_ids = np.unique(entries["cluster_id"].to_numpy())
        entries = entries.drop_null()
        terms = entries["term_index"].to_numpy()
        weights = entries["weight"].to_numpy()
        order = np.lexsort((entries["cluster_id"].to_numpy(), -np.abs(weights), terms))
        # Complex keys sort by real part first, so one binary search covers both term and weight.
        self.keys = (terms - 1j * np.abs(weights))[order]
        self.weights = weights[order]
        self.places = np.searchsorted(
            self.cluster_ids, entries["cluster_id"].to_numpy()[order]
        )

    def search(self, vectors: SparseRows, max_loss: float) -> list[np.ndarray]:
        """Return each vector's best cluster by approximate score and the number of products used.

        In total, the skipped products change any score by at most ``max_loss / 2``.
        """
        entry_budget = max_loss / 2 / vectors.per_entry(vectors.lengths)
        weight_cutoff = entry_budget / np.maximum(
            np.abs(vectors.weights), SCORE_TOLERANCE
        )
        starts = np.searchsorted(self.keys, vectors.indices - 0.5)
        counts = (
            np.searchsorted(self.keys, vectors.indices - 1j * weight_cutoff) - starts
        )
        posting_idx = concat_ranges(starts, counts)
        n_clusters = len(self.cluster_ids)
        row_offsets = np.repeat(
            vectors.per_entry(np.arange(len(vectors)) * n_clusters), counts
        )
        products = np.repeat(vectors.weights, counts) * self.weights[posting_idx]
        scores = np.bincount(
            row_offsets + self.places[posting_idx], products, len(vectors) * n_clusters
        )
        best_ids = self.cluster_ids[scores.reshape(-1, n_clusters).argmax(axis=1)]
        return [best_ids, vectors.row_sums(counts).astype(np.int64)]
