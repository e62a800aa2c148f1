"""A latent semantic space, computed by randomized SVD of the TF-IDF matrix of all passages.

The matrix ``A`` has one row per passage and one column per hashed term, and is never materialized.
Each task computes a partial sketch ``A'A X`` for a random ``X``, and executors sum the sketches.
The Nystrom method recovers the leading right singular vectors from that small product; see Halko,
Martinsson and Tropp, "Finding Structure with Randomness" (2011), section 5.4.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from topicmill.functions.batches import lengths_to_offsets, concat_ranges
from topicmill.llm.texts import split_batches, text_or_empty
from topicmill.llm.words import HashedWords
from topicmill.session import get_shuffle_partitions
from topicmill.sources.folders import eager_shuffle_cleanup

_PASSAGES_PER_BATCH = 1 << 16
_GATHER_BATCH_ROWS = 1024
_SUM_BLOCKS = 1024


@dataclass(frozen=True)
class PassageEncoder:
    """Encodes texts as rows of ``size`` term IDs, using ``terms`` as the padding ID."""

    size: int = 16
    term_bits: int = 15

    @property
    def terms(self) -> int:
        """The number of columns that words are hashed into."""
        return 1 << self.term_bits

    def cut(
        self, words: HashedWords, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into passages every ``stride`` words, aligning the last to the text's end.

        Returns each passage's text index, starting word offset and term IDs.
        """
        max_starts = np.maximum(words.per_text - self.size, 0)
        counts = np.where(words.per_text > 0, -(-max_starts // stride) + 1, 0)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, max_starts[text_ids]
        )
        return text_ids, starts, self.at(words, text_ids, starts)

    def at(
        self, words: HashedWords, text_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the term IDs of the passages at the given text indices and word offsets."""
        term_ids = np.pad(self.numbers(words), (0, self.size))
        windows = np.lib.stride_tricks.sliding_window_view(term_ids, self.size)
        passages = windows[lengths_to_offsets(words.per_text)[text_ids] + starts]
        passages[
            np.arange(self.size) >= (words.per_text[text_ids] - starts)[:, None]
        ] = self.terms
        return passages

    def numbers(self, words: HashedWords) -> np.ndarray:
        """Return the term ID of each word."""
        return (words.hashes >> (64 - self.term_bits)).astype(np.int32)


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings: each term's unit direction in the singular vector basis, scaled by its IDF.

    A plain projection would give almost no weight to the rare terms that identify a passage.
    """

    passages: PassageEncoder
    term_vectors: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Return each passage's unit vector, or zero if none of its terms occur in the corpus."""
        return _l2_normalize(_sum_rows(self.term_vectors, passages))

    def sliding_sums(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the unnormalized vector of the passage at each position in ``term_ids``.

        Overlapping passages reuse partial sums: sums of 2, 4, 8, ... terms are built from halves.
        """
        sums = vectors = self.term_vectors.take(term_ids, axis=0)
        width = 1
        for bit in f"{self.passages.size:b}"[1:]:
            sums = sums[:-width] + sums[width:]
            width = 2 * width
            if bit == "1":
                sums = sums[:-1] + vectors[width:]
                width = width + 1
        return sums


def fit_latent_space(
    documents: DataFrame,
    dimensions: int = 64,
    encoder: PassageEncoder = PassageEncoder(),
    oversampling: int = 16,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit a latent space on the passages of all texts, in two passes plus one per power iteration.

    Null and empty texts have no passages. A small corpus gives fewer dimensions, an empty one none.
    The model and the sketch collected to the driver have ``terms * (dimensions + oversampling)``
    values.
    """
    texts = documents.select(text_or_empty())
    n_terms = encoder.terms

    def count_passages(passages: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            passages[_offsets_within_runs(passages) == 0], minlength=n_terms + 1
        )
        return np.append(counts[:n_terms], len(passages))

    counts = _sum_over_passages(texts, encoder, count_passages, (n_terms + 1,), "i8")
    idf = np.append(np.log1p(counts[n_terms] / (1 + counts[:n_terms])), 0).astype(
        np.float32
    )

    shape = n_terms + 1, dimensions + oversampling
    sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(power_iterations + 1):
        basis = _whiten(sketch, sketch)
        sketch = _sum_over_passages(
            texts, encoder, _make_gram_multiplier(idf, basis), basis.shape, "f4"
        )

    factor = _whiten(sketch, basis)
    singular_vectors = _whiten(factor, factor)[:, :dimensions]
    return LatentSpace(
        encoder, _l2_normalize(singular_vectors) * (idf * (counts > 0))[:, None]
    )


def _whiten(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Project ``matrix`` onto the eigenvectors of ``other' matrix``, dividing by sqrt(eigenvalue).

    Components are sorted by descending eigenvalue and negligible ones are dropped. When ``other``
    is ``matrix``, this gives its left singular vectors without making a double-precision copy.
    """
    chunks = [
        slice(i, i + _GATHER_BATCH_ROWS)
        for i in range(0, len(matrix), _GATHER_BATCH_ROWS)
    ]
    eigvals, eigvecs = np.linalg.eigh(
        sum(other[chunk].T.astype(float) @ matrix[chunk] for chunk in chunks)
    )
    components = np.flatnonzero(eigvals > 1e-6 * eigvals.max(initial=0))[::-1]
    return matrix @ (eigvecs[:, components] / np.sqrt(eigvals[components])).astype(
        np.float32
    )


def _make_gram_multiplier(
    idf: np.ndarray, basis: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes ``A'A basis`` for passages with sorted term IDs.

    The rows of ``A`` are the passages' L2-normalized TF-IDF vectors.
    """
    weighted_basis = basis * idf[:, None]

    def multiply(passages: np.ndarray) -> np.ndarray:
        # Summing the odd numbers 1, 3, 5, ... over a term's occurrences gives its squared count.
        squared_norms = (
            (2 * _offsets_within_runs(passages) + 1) * idf[passages] ** 2
        ).sum(axis=1, keepdims=True)
        projected = _sum_rows(weighted_basis, passages) / squared_norms.astype(
            np.float32
        )
        return _sum_by_term(projected, passages, len(idf)) * idf[:, None]

    return multiply


def _sum_over_passages(
    texts: DataFrame,
    encoder: PassageEncoder,
    map_func: Callable,
    shape: tuple,
    dtype: str,
) -> np.ndarray:
    """Sum ``map_func`` over all passages, splitting partial sums into blocks across reducers."""
    n_salts = -(-get_shuffle_partitions(texts) // _SUM_BLOCKS)
    schema = "block long, way long, values binary"

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        salts = [TaskContext.get().partitionId() % n_salts] * len(blocks)
        values = [block.tobytes() for block in blocks.values()]
        return pa.record_batch({"block": list(blocks), "way": salts, "values": values})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(map_func, _iter_sorted_passages(batches, encoder)))
        if isinstance(total, np.ndarray):
            yield to_record_batch(
                dict(enumerate(np.array_split(total.astype(dtype), _SUM_BLOCKS)))
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        if totals:
            yield to_record_batch(totals)

    sums = texts.mapInArrow(sum_partition, schema)
    for partition_keys in [("block", "way"), ("block",)][n_salts == 1 :]:
        sums = sums.repartition(*partition_keys).mapInArrow(sum_blocks, schema)
    with eager_shuffle_cleanup(texts.sparkSession):
        data = b"".join(sums.toArrow().sort_by("block")["values"].to_pylist())
    return np.frombuffer(data, dtype).reshape(shape) if data else np.zeros(shape, dtype)


def _iter_sorted_passages(
    batches: Iterator[pa.RecordBatch], encoder: PassageEncoder
) -> Iterator[np.ndarray]:
    """Yield large batches of contiguous passages, with the term IDs sorted within each passage."""
    buffer, n_buffered = [], 0
    for batch in split_batches(batches):
        buffer.append(np.sort(encoder.cut(HashedWords(batch["text"]), encoder.size)[2]))
        n_buffered += len(buffer[-1])
        if n_buffered >= _PASSAGES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _offsets_within_runs(rows: np.ndarray) -> np.ndarray:
    """Return the number of equal terms preceding each term in its row. Each row must be sorted."""
    offsets = np.zeros(rows.shape, np.int16)
    for column in range(1, rows.shape[1]):
        offsets[:, column] = (offsets[:, column - 1] + 1) * (
            rows[:, column] == rows[:, column - 1]
        )
    return offsets


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, gather and sum the corresponding rows of ``matrix``."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _GATHER_BATCH_ROWS):
        batch_sums = sums[start : start + _GATHER_BATCH_ROWS]
        for column in indices[start : start + _GATHER_BATCH_ROWS].T:
            batch_sums += matrix.take(column, axis=0)
    return sums


def _sum_by_term(vectors: np.ndarray, passages: np.ndarray, n_terms: int) -> np.ndarray:
    """For each term, sum the vectors of the passages that contain it, once per occurrence.

    Each term's posting list is padded to whole rows so that :func:`_sum_rows` can be reused.
    """
    width = passages.shape[1]
    term_ids = passages.ravel()
    counts = np.bincount(term_ids, minlength=n_terms)
    offsets = lengths_to_offsets(-(-counts // width))
    postings = np.full((offsets[-1], width), len(vectors), np.int32)
    term_order = np.argsort(term_ids.astype(np.min_scalar_type(n_terms)), kind="stable")
    postings.ravel()[concat_ranges(offsets[:-1] * width, counts)] = term_order // width
    partial_sums = _sum_rows(np.pad(vectors, ((0, 1), (0, 0))), postings)
    sums = np.zeros((n_terms, vectors.shape[1]), vectors.dtype)
    sums[counts > 0] = partial_sums[offsets[:-1][counts > 0]]
    for term in np.flatnonzero(counts > width).tolist():
        np.add.reduce(partial_sums[offsets[term] : offsets[term + 1]], out=sums[term])
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]
