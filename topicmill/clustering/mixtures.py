"""Topic mixtures fitted by expectation maximization (EM).

See T. Hofmann, "Probabilistic Latent Semantic Analysis", 1999. Each iteration is a k-means pass
with soft assignment: every term occurrence is split across the topics instead of assigned to one.
Per-document topic proportions are recomputed in every pass, so only the topics are carried over.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.clustering.course import warn_not_converged
from topicmill.clustering.model import CENTROID_SCHEMA, Model
from topicmill.clustering.scorer import FitScores, StackedCentroids
from topicmill.clustering.sums import RunningSums
from topicmill.clustering.training import TrainingSet
from topicmill.functions.batches import SparseRows, with_memory_release
from topicmill.functions.predicates import drop_nulls
from topicmill.operators.vector_forms import VECTOR_COLUMNS
from topicmill.sources.folders import IterationCheckpointer
from topicmill.sources.small_tables import collect_setting

# Pseudocount added to each topic in every document.
_PRIOR_COUNT = 0.05
# Fraction of each topic's mass spread uniformly over all terms, so no probability sticks at zero.
_SMOOTHING = 0.01
# A document's proportions have converged once no topic's expected count changes by more than this.
_PROPORTION_TOLERANCE = 0.01

Chunks = Iterator[tuple[np.ndarray, ...]]


def fit_mixtures(
    count_vectors: DataFrame,
    initial_model: Model,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> Model:
    """Refine the initial centroids into topics with weights proportional to expected term counts.

    Stops when the relative improvement in log-likelihood is at most ``tolerance``.
    """
    topics = initial_model
    loss = math.inf
    checkpointer = IterationCheckpointer(initial_model.spark)
    with TrainingSet(count_vectors, initial_model) as training:
        for _ in range(max_iterations):
            previous_loss = loss
            if training.plan_waves(topics)[1].shapes:
                topics, loss = _run_blockwise_em_step(
                    training.vectors(), topics, checkpointer
                )
            else:
                topics, outcomes = training.step(
                    topics, summing=_ExpectedCounts, relay=checkpointer
                )
                loss = outcomes[0].squares
            if previous_loss - loss <= tolerance * loss:
                return topics
    warn_not_converged("the topic mixture", max_iterations)
    return topics


def term_weights(topics: Model) -> DataFrame:
    """Return ``(topic_id, term_index, weight)`` rows, normalized to sum to 1 per topic."""
    entries = drop_nulls(topics.entries()).withColumnRenamed("cluster_id", "topic_id")
    topic_total = F.sum("weight").over(Window.partitionBy("topic_id"))
    return entries.withColumn("weight", F.col("weight") / topic_total)


def infer_topic_proportions(count_vectors: DataFrame, topics: Model) -> DataFrame:
    """Infer each document's proportions of the topics from :func:`fit_mixtures`.

    ``shares`` holds the proportions in ascending topic id order. ``topic_id`` is the dominant
    topic, with ties broken by lowest id.
    """
    count_vectors = count_vectors.select("doc_id", *VECTOR_COLUMNS)
    vectors, topic_ids, with_chunks = _meet(count_vectors, topics)

    @with_memory_release
    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunks in with_chunks(batches):
            proportions = np.full((len(batch), len(topic_ids)), 1 / len(topic_ids))
            for rows, _, counts, term_probs in chunks:
                proportions[rows] = _estimate_proportions(counts, term_probs)
            dominant_topics = np.take(topic_ids, proportions.argmax(axis=1))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(topic_ids)
            columns = [
                batch["doc_id"],
                dominant_topics,
                pa.ListArray.from_arrays(offsets, proportions.ravel()),
            ]
            yield pa.record_batch(columns, ["doc_id", "topic_id", "shares"])

    return vectors.mapInArrow(
        infer_partition, "doc_id bigint, topic_id bigint, shares array<double>"
    )


class _ExpectedCounts(RunningSums):
    """Running sums of the expected term counts per topic. ``squares`` accumulates the loss."""

    chances: np.ndarray | None = None

    def add(self, scored: FitScores) -> None:
        vectors = scored.rows.vectors
        stacked = scored.rows.panel
        if self.chances is None:
            totals = stacked.centroids.row_sums(stacked.centroids.weights)
            self.chances = _term_probabilities(
                stacked.matrix, totals, stacked.width + 1
            )
        self.n_docs += len(vectors)
        self.n_stored[:, np.unique(vectors.indices)] = 1
        topic_offsets = np.arange(len(self.totals)) * self.totals.shape[1]
        for _, indices, counts, term_probs in vectors.gather(self.chances):
            expected_counts, loss = _compute_expected_counts(counts, term_probs)
            flat_indices = indices[:, :, None] + topic_offsets
            np.add.at(
                self.totals.ravel(), flat_indices.ravel(), expected_counts.ravel()
            )
            self.squares[0] += loss


def _run_blockwise_em_step(
    vectors: DataFrame, topics: Model, checkpointer: IterationCheckpointer
) -> tuple[Model, float]:
    """Run an EM step for topics above the broadcast limit, aggregating expected counts in Spark."""
    temp_checkpointer = IterationCheckpointer(topics.spark)
    vectors, topic_ids, with_chunks = _meet(
        vectors, replace(topics, relay=temp_checkpointer)
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in with_chunks(batches):
            for _, indices, counts, term_probs in chunks:
                expected_counts, loss = _compute_expected_counts(counts, term_probs)
                columns = (
                    topic_ids,
                    indices[:, :, None],
                    expected_counts,
                    loss / expected_counts.size,
                )
                columns = np.broadcast_arrays(*columns)
                names = ["cluster_id", "term_index", "weight", "loss"]
                yield pa.record_batch([column.ravel() for column in columns], names)

    expected = vectors.mapInArrow(run_e_step, f"{CENTROID_SCHEMA}, loss double")
    sums = [F.sum(name).alias(name) for name in ("weight", "loss")]
    expected = temp_checkpointer.store(
        expected.groupBy("cluster_id", "term_index").agg(*sums)
    )
    loss = expected.agg(F.sum("loss")).first()[0]
    if loss is not None:
        entries = expected.select(F.lit(0).cast("long").alias("_fit"), "*").drop("loss")
        topics = topics.storing(entries, checkpointer.store)
    temp_checkpointer.clear()
    return topics, loss or 0.0


def _meet(vectors: DataFrame, topics: Model) -> tuple[DataFrame, np.ndarray, Callable]:
    """Return the vectors, the topic ids, and a function pairing batches with term probabilities.

    Topics within the broadcast limit are broadcast. Otherwise, the topic weights that each vector
    needs are attached to it in a ``values`` column.
    """
    sums = topics.entries().groupBy("cluster_id").sum("weight")
    topic_ids, totals = map(np.array, zip(*sorted(collect_setting(sums, "topics"))))
    n_terms = topics.shapes[0].width + 1
    if not topics.plan_waves()[1].shapes:
        broadcast_topics = topics.broadcast()

        def pair_from_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            term_probs = _term_probabilities(
                StackedCentroids(list(broadcast_topics.value.values())).matrix,
                totals,
                n_terms,
            )
            return ((batch, SparseRows(batch).gather(term_probs)) for batch in batches)

        return vectors, topic_ids, pair_from_broadcast

    def iter_chunks(batch: pa.RecordBatch) -> Chunks:
        for rows, indices, counts, _ in SparseRows(batch).gather(
            np.zeros((1, len(totals)))
        ):
            values = batch["values"].take(rows).flatten().to_numpy()
            weights_by_term = values.reshape(len(rows), len(totals), -1).swapaxes(1, 2)
            yield rows, indices, counts, _term_probabilities(
                weights_by_term, totals, n_terms
            )

    def pair_from_lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((batch, iter_chunks(batch)) for batch in batches)

    return topics.look_up(vectors), topic_ids, pair_from_lookup


def _term_probabilities(
    weights: np.ndarray, totals: np.ndarray, n_terms: int
) -> np.ndarray:
    return (1 - _SMOOTHING) * weights / np.where(
        totals > 0, totals, 1
    ) + _SMOOTHING / n_terms


def _compute_expected_counts(
    counts: np.ndarray, term_probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each term's expected count per topic, and the negative log-likelihood."""
    proportions = _estimate_proportions(counts, term_probs)
    likelihoods = np.matmul(term_probs, proportions[:, :, None])
    loss = -(counts * np.log(likelihoods[:, :, 0])).sum()
    return (
        term_probs * proportions[:, None, :] * (counts[:, :, None] / likelihoods),
        loss,
    )


def _estimate_proportions(counts: np.ndarray, term_probs: np.ndarray) -> np.ndarray:
    """Estimate the (document, topic) matrix of proportions by fixed-point iteration.

    ``counts`` is indexed by (document, term) and ``term_probs`` by (document, term, topic).
    """
    topic_counts = np.ones((len(counts), term_probs.shape[2]))
    active_docs = np.arange(len(counts))
    while len(active_docs):
        previous = topic_counts[active_docs]
        ratios = counts / np.matmul(term_probs, previous[:, :, None])[:, :, 0]
        update_factors = np.matmul(ratios[:, None, :], term_probs)[:, 0]
        topic_counts[active_docs] = previous * update_factors + _PRIOR_COUNT
        unconverged = (
            np.abs(topic_counts[active_docs] - previous).max(axis=1)
            > _PROPORTION_TOLERANCE
        )
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            counts = counts[unconverged]
            term_probs = term_probs[unconverged]
    return topic_counts / topic_counts.sum(axis=1, keepdims=True)
