"""Test the SVM solver for optimality and the quality classifier for held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    TextGenerator,
    assert_input_preserved,
    make_labels,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import queries
from topicmill.llm.linear import ClassCounts, Features
from topicmill.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(80, 5))
    labels = np.sign(matrix[:, 0] + 0.5 + rng.normal(size=80))
    features = Features(80, *np.nonzero(matrix), matrix.ravel())
    solution = dual_coordinate_descent(features, labels, 5, cost=0.5, tolerance=1e-6)

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(0, 1 - labels * (matrix @ weights[:5] + weights[5])).sum()
        )

    assert min(map(objective, solution + rng.normal(0, 0.01, (200, 6)))) > objective(
        solution
    )


def test_log_count_ratios():
    ratios = ClassCounts(np.array([3.0, 0, 0]), np.array([0.0, 3, 0])).log_ratios()
    assert ratios == pytest.approx([np.log(4), -np.log(4), 0])


@pytest.mark.parametrize(
    "block_entries", [10**6, 8000], ids=["one block", "averaged blocks"]
)
def test_classifies_held_out_documents_accurately(spark, monkeypatch, block_entries):
    monkeypatch.setattr("topicmill.llm.linear._BLOCK_ENTRIES", block_entries)
    generator = TextGenerator()
    formatters = [
        " ".join,
        " | ".join,
        " ".join,
        lambda words: " ".join(words[:9] + words[9:10] * 30),
    ]
    texts = [formatters[n % 4](generator.words(60)) for n in range(400)]
    labels = [1 - n % 2 for n in range(400)]
    documents = make_documents(spark, texts)
    model = fit_quality_model(
        documents, make_labels(spark, labels[:300]), max_examples=250
    )
    held_out = score_quality(documents.where("doc_id >= 300"), model).collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    model = fit_quality_model(
        documents, make_labels(spark, [1, 0, None, 0, 1, 7, 1]), 5, 1
    )
    rows = assert_input_preserved(
        documents, score_quality(documents, model), ["score", "predicted"]
    )
    assert rows[1].score == rows[2].score == rows[3].score < 0.5 < rows[4].score


def test_empty_inputs(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, []))
    assert score_quality(make_documents(spark, ["words"]), model).first()[2:] == (
        0.5,
        1,
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_quality_scores(spark, given_folder, given):
    rows = (
        queries.quality_scores(spark, given_folder)
        .toPandas()
        .set_index("doc_id")
        .join(given)
    )
    assert list(rows.held_out) == [crc32(str(n).encode()) % 3 == 1 for n in rows.index]
    assert len(rows) == len(given) and (rows.predicted == (rows.score >= 0.5)).all()
    held_out = rows[rows.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
