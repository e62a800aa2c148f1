"""Test document statistics against reference counts, and boosted trees for held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_input_preserved,
    make_labels,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import quality_rules, queries
from topicmill.llm.boosted_trees import BoostingParams, fit_forest

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def base_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aaB   \n\r\x1c\xa0#é𝄞\0", max_size=40), min_size=1))
def test_statistics_match_reference_counts(texts):
    stats = quality_rules.measure(pa.array(texts))
    assert list(zip(*(stats[name] for name in BASE))) == list(map(base_counts, texts))
    assert list(stats["n_distinct_words"]) == [
        len(set(WORD.findall(text))) for text in texts
    ]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.3)
    forest = fit_forest(features[:2000], labels[:2000] * 1, [0, 0, 0], BoostingParams())
    assert (
        (forest.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.97


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 2 * (features[:, 0] - features[:, 1]) > 0
    )
    forest = fit_forest(features, labels * 1, [1, -1, 0], BoostingParams())
    for column, direction in enumerate([1, -1, 0]):
        grid = np.repeat(rng.random((30, 1, 3)), 100, axis=1)
        grid[:, :, column] = np.linspace(0, 1, 100)
        deltas = np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(30, 100))
        signs = set(np.sign(deltas[np.abs(deltas) > 1e-12]))
        assert signs == ({direction} if direction else {-1, 1})


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    forest = quality_rules.fit_rules(
        documents, make_labels(spark, [1, None, 0, 7, 1, 1, 1])
    )
    added_columns = [*quality_rules.STATISTICS, "score", "base_failed", "kept"]
    rows = assert_input_preserved(
        documents, quality_rules.apply_rules(documents, forest), added_columns
    )
    for row in rows.values():
        assert tuple(row[name] for name in BASE) == base_counts(row.text or "")
        assert row.kept == (not row.base_failed) == (row.doc_id == 6)


def test_only_base_rules_apply_without_training_data(spark):
    empty_docs = make_documents(spark, [])
    forest = quality_rules.fit_rules(empty_docs, make_labels(spark, []))
    assert quality_rules.apply_rules(empty_docs, forest).collect() == []
    distinct_words = [f"w{n}" for n in range(50)]
    word_lists = [
        distinct_words,
        distinct_words[:49],
        distinct_words + ["x"] * 50,
        distinct_words + ["x"] * 51,
    ]
    result = quality_rules.apply_rules(
        make_documents(spark, map(" ".join, word_lists)), forest
    )
    assert [row.kept for row in result.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_quality_verdicts(spark, given_folder, given):
    predictions = queries.quality_verdicts(spark, given_folder)
    predictions = predictions.withColumn("new", queries.held_out(3, 1))
    rows = predictions.toPandas().set_index("doc_id").join(given)
    assert list(rows[BASE].itertuples(index=False)) == list(map(base_counts, rows.text))
    assert len(rows) == len(given) and not (rows.kept & rows.base_failed).any()
    held_out = rows[rows.new & ~rows.base_failed].dropna(subset="quality")
    assert (
        held_out.kept == held_out.quality
    ).mean() >= 0.98 and not held_out.kept.all()
