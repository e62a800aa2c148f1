"""Toxicity scoring with weak supervision.

1. Lexicons mined from labelled examples, if any, extend the predefined :class:`LabelingFunctions`.
2. The labeling functions vote on every document, and Spark counts each vote pattern.
3. A :mod:`~topicmill.llm.label_model` learns the functions' accuracies and correlations from these
   counts, and assigns each document a posterior probability of being toxic.
4. A logistic regression on word and cue rates is fitted to those posteriors. It also learns
   words that co-occur with the cues but that no labeling function covers.

Duplicates and near-duplicates count once in every step, so repeated text cannot bias the model.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.names import temp_column_name
from topicmill.llm.label_model import LabelModel, fit_label_model
from topicmill.llm.linear import (
    FEATURE_SCHEMA,
    ClassCounts,
    Features,
    fit_in_blocks,
    sigmoid,
)
from topicmill.llm.tables import (
    sample_by_hash,
    sample_labelled_documents,
    deduplicate_by_doc_id,
    clean_binary_labels,
)
from topicmill.llm.texts import add_computed_columns, text_or_empty
from topicmill.llm.toxic_cues import (
    LEXICONS,
    PATTERNS,
    RATE_PADDING,
    VoteResults,
    LabelingFunctions,
    mine_cues,
)
from topicmill.llm.words import HashedWords, count_buckets
from topicmill.sources.folders import temporary_tables
from topicmill.sources.small_tables import collect_if_small

_HASH_BITS = 20
_N_CUE_RATES = 4
_N_FEATURES = (1 << _HASH_BITS) + _N_CUE_RATES
# Scale up cue rates so that L2 regularization penalizes them less than individual words.
_CUE_SCALE = 5.0
_MAX_VOTE_PATTERNS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Labeling functions, their fitted label model, and the classifier coefficients (bias last)."""

    voters: LabelingFunctions
    label_model: LabelModel
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = HashedWords(texts)
        features = _build_features(words, self.voters.vote(texts, words))
        return sigmoid(features.times(self.coefficients) + self.coefficients[-1])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the corpus and on ``labels``, if any, where ``label`` is 1 (toxic) or 0.

    Votes are counted over all documents. ``max_examples`` caps both the labelled documents used
    to mine cues and the weakly labelled documents used to fit the classifier. Null ids and labels
    are ignored. With an empty corpus, the model classifies every text as clean.
    """
    documents = documents.select("doc_id", text_or_empty())
    mined_words, mined_stems = mine_cues(
        sample_labelled_documents(documents, labels, max_examples)
    )
    labeling_functions = LabelingFunctions(mined_words, mined_stems, lexicons, patterns)
    with temporary_tables() as store:
        votes = store(
            _compute_deduplicated_votes(documents, labels, labeling_functions)
        )
        label_model = _train_label_model(votes, labeling_functions)
        sampled = F.broadcast(
            sample_by_hash(votes.select("doc_id", "label"), max_examples)
        )
        examples = store(
            _assign_weak_labels(
                documents.join(sampled, "doc_id"), labeling_functions, label_model
            )
        )
        return ToxicityModel(labeling_functions, label_model, _fit_classifier(examples))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least 0.5.

    A null or empty text gets the same score as a text with no cues.
    """
    scored = add_computed_columns(
        documents, "score double", lambda texts: [model.scores(texts)]
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    score_col = temp_column_name()
    scored = add_computed_columns(
        documents, f"{score_col} double", lambda texts: [model.scores(texts)]
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def fit_logistic_regression(
    features: Features, targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Minimize ``|w|^2 / 2`` plus the cross-entropy with soft targets; the bias comes last.

    Each Newton step is solved by conjugate gradients, and halved until it lowers the loss.
    """
    active_indices, compact_indices = np.unique(features.indices, return_inverse=True)
    matrix = replace(features, indices=compact_indices)

    def forward(vector: np.ndarray) -> np.ndarray:
        return matrix.times(vector) + vector[-1]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(compact_indices, matrix.weights * errors[matrix.rows]),
            errors.sum(),
        )

    def loss(vector: np.ndarray) -> float:
        log_odds = forward(vector)
        return (
            vector @ vector / 2 + (np.logaddexp(0, log_odds) - targets * log_odds).sum()
        )

    coefficients = np.zeros(len(active_indices) + 1)
    improvement = np.inf
    while improvement > 1e-4:
        predicted = sigmoid(forward(coefficients))
        current_loss = loss(coefficients)
        curvature, gradient = predicted * (1 - predicted), coefficients + backward(
            predicted - targets
        )
        step = _solve_conjugate_gradient(
            lambda v, c=curvature: v + backward(c * forward(v)), -gradient
        )
        while (improvement := current_loss - loss(coefficients + step)) < 0:
            step /= 2
        coefficients += step
    return np.bincount(np.append(active_indices, n_features), coefficients)


def _solve_conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite matrix, to a relative residual of 0.01."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _compute_deduplicated_votes(
    documents: DataFrame, labels: DataFrame, labeling_functions: LabelingFunctions
) -> DataFrame:
    """Return one ``(doc_id, fired, label)`` per near-duplicate group, vote pattern and label."""

    def compute_votes(texts: pa.Array) -> list:
        words = HashedWords(texts)
        packed_votes = np.packbits(labeling_functions.vote(texts, words).votes, axis=1)
        return [words.min_hashes(), list(map(bytes, packed_votes))]

    votes = add_computed_columns(
        documents, "family long, fired binary", compute_votes
    ).drop("text")
    labelled = votes.join(clean_binary_labels(labels), "doc_id", "left")
    duplicate_groups = labelled.groupBy("family", "fired", "label")
    return duplicate_groups.agg(F.min("doc_id").alias("doc_id"))


def _train_label_model(
    votes: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    pattern_counts = collect_if_small(
        votes.groupBy("fired", "label").count(), _MAX_VOTE_PATTERNS
    )
    if pattern_counts is None:
        raise ValueError(
            f"the voters form over {_MAX_VOTE_PATTERNS} patterns; merge some of them"
        )
    packed_votes = np.frombuffer(
        b"".join(pattern_counts["fired"].to_pylist()), np.uint8
    )
    n_functions = len(labeling_functions.names)
    vote_matrix = np.unpackbits(
        packed_votes.reshape(-1, -(-n_functions // 8)), axis=1, count=n_functions
    )
    labels = pattern_counts["label"].cast(pa.float64()).to_numpy()
    return fit_label_model(
        vote_matrix,
        pattern_counts["count"].to_numpy(),
        labels,
        labeling_functions.targets,
    )


def _assign_weak_labels(
    documents: DataFrame, labeling_functions: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    """Build training examples, filling a missing ``label`` with the label model's posterior."""

    def compute_posteriors_and_features(texts: pa.Array) -> list:
        words = HashedWords(texts)
        vote_results = labeling_functions.vote(texts, words)
        return [
            label_model.posteriors(vote_results.votes),
            *_build_features(words, vote_results).as_lists(),
        ]

    examples = add_computed_columns(
        documents,
        f"posterior double, {FEATURE_SCHEMA}",
        compute_posteriors_and_features,
    ).drop("text")
    return deduplicate_by_doc_id(
        examples.withColumn("label", F.coalesce("label", "posterior"))
    )


def _fit_classifier(examples: DataFrame) -> np.ndarray:
    """Fit coefficients for the cue rates and for words that occur mostly in toxic examples."""
    counts = ClassCounts.of(examples, _N_FEATURES)
    feature_mask = (counts.positive >= 2) & (counts.positive > counts.negative)
    feature_mask[-_N_CUE_RATES:] = True

    def fit_block(features: Features, posteriors: np.ndarray) -> np.ndarray:
        return fit_logistic_regression(
            features.only(feature_mask), posteriors, _N_FEATURES
        )

    coefficients = fit_in_blocks(examples, _N_FEATURES + 1, fit_block).astype(
        np.float32
    )
    if not coefficients.any():
        coefficients[-1] = -np.inf
    return coefficients


def _build_features(words: HashedWords, vote_results: VoteResults) -> Features:
    """Build sparse features from the log-scaled rate of each hashed word and each kind of cue."""
    rows, indices, counts = count_buckets(words.text, words.hashes, _HASH_BITS)
    rates = 100 * counts / (words.per_text[rows] + RATE_PADDING)
    cue_rows, cue_kinds = np.nonzero(vote_results.rates)
    insert_at = np.searchsorted(rows, cue_rows, side="right")
    return Features(
        len(words.per_text),
        np.insert(rows, insert_at, cue_rows),
        np.insert(indices, insert_at, _N_FEATURES - _N_CUE_RATES + cue_kinds),
        np.insert(
            np.log1p(rates),
            insert_at,
            _CUE_SCALE * np.log1p(vote_results.rates[cue_rows, cue_kinds]),
        ),
    )
