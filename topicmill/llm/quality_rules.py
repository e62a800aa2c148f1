"""Quality filtering by document statistics: two fixed rules, then gradient-boosted trees."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import lengths_to_offsets
from topicmill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from topicmill.llm.tables import sample_labelled_documents, deduplicate_by_doc_id
from topicmill.llm.texts import add_computed_columns, to_binary_array, to_utf8_buffers

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation marks",
    "n_pauses": "full stops and commas",
}

# Model features as (statistic, denominator, monotonic constraint), where 0 means unconstrained.
# The constraints ensure that more noise never raises a document's score, regardless of the labels.
FEATURES = [
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_capitals", "word_chars", 0),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_pauses", "n_words", 0),
]

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_WINDOW_SIZE = 3
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in _WHITESPACE_BYTES and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_pauses": b".,",
}


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add the exact counts listed in ``STATISTICS``; all are zero for a null or empty text."""
    return add_computed_columns(
        documents, _STATISTICS_SCHEMA, lambda texts: list(measure(texts).values())
    )


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the trees on at most ``max_examples`` documents whose ``label`` is 1 (good) or 0.

    Only their statistics are collected to the driver. Null IDs and labels are ignored and rows
    are deduplicated. With no examples, the trees reject nothing.
    """
    examples = add_statistics(
        sample_labelled_documents(documents, labels, max_examples)
    ).drop("text")
    table = deduplicate_by_doc_id(examples).toArrow().sort_by("doc_id")
    features = _build_features({name: table[name].to_numpy() for name in STATISTICS})
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return fit_forest(
        features, table["label"].to_numpy(), monotonic_constraints, params
    )


def apply_rules(
    documents: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the statistics, the model's ``score``, and the ``base_failed`` and ``kept`` flags.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and
    empty texts) or more than ``max_repeat_percent`` of its words are in repeated trigrams. Other
    documents are kept if their score is at least ``min_score``.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        statistics = measure(texts)
        return [*statistics.values(), forest.probabilities(_build_features(statistics))]

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    scored = add_computed_columns(
        documents, f"{_STATISTICS_SCHEMA}, score double", score_batch
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text."""
    data, offsets = to_utf8_buffers(texts)
    statistics = _compute_word_statistics(data, offsets)
    byte_masks = np.stack(
        [
            np.isin(np.arange(256), list(byte_set))
            for byte_set in _COUNTED_BYTES.values()
        ]
    )
    rows = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = byte_masks @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        rows.append((len(lines), len(lines) - len(set(lines)), *counts))
    statistics |= zip(["n_lines", "n_dup_lines", *_COUNTED_BYTES], np.array(rows).T)
    return {name: statistics[name] for name in STATISTICS}


def _build_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[name]
        / (np.maximum(statistics[denominator], 1) if denominator else 1)
        for name, denominator, _ in FEATURES
    ]
    return np.stack(ratios, axis=1)


def _compute_word_statistics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count each text's words, distinct words and words in repeated trigrams.

    Words and n-grams are dictionary-encoded rather than hashed, so the counts are exact.
    """
    in_word = ~np.isin(np.arange(256), list(_WHITESPACE_BYTES))[data]
    after_space = np.concatenate([[True], ~in_word])
    after_space[offsets] = True
    is_word_start = in_word & after_space[:-1]
    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    word_bytes = data[in_word]
    word_ids = _factorize(
        to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
    )

    text_word_ids = _factorize(text_ids * len(word_ids) + word_ids)
    ngram_ids = text_word_ids
    for shift in range(1, _WINDOW_SIZE):
        ngram_ids = _factorize(ngram_ids[:-1] * len(word_ids) + text_word_ids[shift:])
    # An n-gram spanning two texts contains IDs specific to each, so it is always unique.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(_WINDOW_SIZE)] = True

    cumulative_distinct = np.concatenate(
        [[0], np.maximum.accumulate(text_word_ids) + 1]
    )
    return {
        "n_words": word_counts,
        "n_repeat_words": np.bincount(text_ids[in_repeat], minlength=len(word_counts)),
        "n_distinct_words": np.diff(
            cumulative_distinct[lengths_to_offsets(word_counts)]
        ),
    }


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer IDs, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
