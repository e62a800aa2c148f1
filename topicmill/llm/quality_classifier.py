"""A quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). Features are binary indicators for
unigrams and bigrams of words and of symbol runs. Each is scaled by its log-count ratio between the
classes, and a linear model with hinge loss is fitted by dual coordinate descent, as in Hsieh et
al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import run_start_mask, splitmix64
from topicmill.llm.linear import (
    FEATURE_SCHEMA,
    ClassCounts,
    Features,
    fit_in_blocks,
    sigmoid,
)
from topicmill.llm.tables import sample_labelled_documents, deduplicate_by_doc_id
from topicmill.llm.texts import add_computed_columns
from topicmill.llm.words import HashedWords, count_buckets, is_symbol
from topicmill.sources.folders import temporary_tables

_HASH_BITS = 20
_WIDTH = 1 << _HASH_BITS
_MAX_REPEAT_LENGTH = 16
# A text exactly on the margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratio of each hashed n-gram, and the coefficients with the bias last."""

    ratios: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Map each text's margin to [0, 1] with a sigmoid. This is not a calibrated probability."""
        margins = scale_features(extract_ngram_features(texts), self.ratios).times(
            self.coefficients
        )
        return sigmoid(_SCORE_SLOPE * (margins + self.coefficients[-1]))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_examples_per_ngram: int = 3,
    cost: float = 10.0,
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` documents whose ``label`` is 1 (good) or 0.

    Null IDs and labels are ignored, null texts are treated as empty, and rows are deduplicated.
    With no examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    examples = add_computed_columns(
        sample, FEATURE_SCHEMA, lambda texts: extract_ngram_features(texts).as_lists()
    )
    with temporary_tables() as materialize:
        examples = materialize(deduplicate_by_doc_id(examples.drop("text")))
        counts = ClassCounts.of(examples, _WIDTH)
        is_frequent = counts.positive + counts.negative >= min_examples_per_ngram
        ratios = ClassCounts(
            counts.positive * is_frequent, counts.negative * is_frequent
        ).log_ratios()
        ratios = ratios.astype(np.float32)

        def fit_svm(features: Features, block_labels: np.ndarray) -> np.ndarray:
            return dual_coordinate_descent(
                scale_features(features, ratios), 2 * block_labels - 1, _WIDTH, cost
            )

        return QualityModel(
            ratios, fit_in_blocks(examples, _WIDTH + 1, fit_svm).astype(np.float32)
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least 0.5.

    Null texts, empty texts and texts with no known n-grams are scored by the bias alone.
    """
    scored = add_computed_columns(
        documents, "score double", lambda texts: [model.scores(texts)]
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_ngram_features(texts: pa.Array) -> Features:
    """Return binary features for the hashed unigrams and bigrams of words and of symbol runs.

    Consecutive repeats of a word add one extra indicator per repeat length, shared by all words.
    """
    words, entries = HashedWords(texts), []
    for tokens, n in product([words, HashedWords(texts, is_symbol)], [1, 2]):
        starts, hashes = tokens.ngrams(n)
        entries.append((tokens.text[starts], hashes))
    positions = np.arange(len(words.text))
    run_offsets = positions - np.maximum.accumulate(
        positions * (run_start_mask(words.hashes) | run_start_mask(words.text))
    )
    is_repeat = (run_offsets > 0) & (run_offsets <= _MAX_REPEAT_LENGTH)
    entries.append(
        (words.text[is_repeat], splitmix64(run_offsets[is_repeat].astype(np.uint64)))
    )
    rows, indices, _ = count_buckets(*map(np.concatenate, zip(*entries)), _HASH_BITS)
    return Features(len(texts), rows, indices, np.ones(len(rows), np.float32))


def scale_features(features: Features, ratios: np.ndarray) -> Features:
    """Scale by ``ratios`` and L2-normalize each row so that long texts carry no extra weight."""
    weights = features.weights * ratios[features.indices]
    norms = np.sqrt(np.bincount(features.rows, weights**2, features.n_rows)).astype(
        np.float32
    )
    return replace(
        features, weights=weights / np.where(norms > 0, norms, 1)[features.rows]
    )


def dual_coordinate_descent(
    features: Features,
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + cost * sum(hinge loss)``, appending a constant feature 1 for the bias.

    Optimizes one dual variable at a time within ``[0, cost]``, until no projected gradient
    exceeds ``tolerance`` during a full pass.
    """
    offsets = np.searchsorted(features.rows, np.arange(1, features.n_rows))
    examples = list(
        zip(
            np.split(features.indices, offsets),
            np.split(features.weights, offsets),
            signs,
        )
    )
    hessian_diag = np.bincount(features.rows, features.weights**2, features.n_rows) + 1
    coefficients = np.zeros(n_features + 1)
    duals = np.zeros(features.n_rows)
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0.0
        for row in rng.permutation(features.n_rows):
            indices, weights, sign = examples[row]
            gradient = sign * (coefficients[indices] @ weights + coefficients[-1]) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if abs(step) > 1e-12:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                coefficients[indices] += step * sign * weights
                coefficients[-1] += step * sign
    return coefficients
