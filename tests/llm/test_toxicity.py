"""Tests for the labeling functions, label model and classifier. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    TextGenerator,
    assert_input_preserved,
    make_labels,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import queries, toxicity
from topicmill.llm.label_model import fit_label_model
from topicmill.llm.linear import Features, sigmoid
from topicmill.llm.toxic_cues import LabelingFunctions
from topicmill.llm.words import HashedWords


def collect_predictions(documents, model):
    scored_df = toxicity.score_toxicity(documents, model)
    return [row.predicted for row in sorted(scored_df.collect())]


def test_labeling_functions():
    cases = {
        "You are a STUPID idiot": {
            "insults",
            "contempt",
            "addressed",
            "varied_cues",
            "dense_cues",
        },
        "oh, shut   up": {"hostility", "one_cue_at_most"},
        "sh*t, YOU GO AWAY!": {"masked", "shouted", "one_cue_at_most", "sparse_cues"},
        "thank you and shut": {"one_cue_at_most", "sparse_cues"},
        "up goes the trash"
        + " and more" * 200: {"contempt", "one_cue_at_most", "sparse_cues"},
    }
    labeling_functions = LabelingFunctions()
    texts = pa.array(list(cases))
    votes = labeling_functions.vote(texts, HashedWords(texts)).votes
    assert [set(np.array(labeling_functions.names)[row]) for row in votes] == list(
        cases.values()
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.05, 0.1, 0.02, 0.3, 0.7]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 1, 2, 3, 3, 3, 4]] * 1
    targets = np.array([1] * 6 + [0])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), targets)

    accuracies = [
        (true_labels[lf_votes == 1] == target).mean()
        for lf_votes, target in zip(votes.T, targets)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.05)
    assert model.correlations[3, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    majority_vote_correct = (votes @ (2 * targets - 1) > 0) == true_labels
    assert (
        (model.posteriors(votes) > 0.5) == true_labels
    ).mean() > majority_vote_correct.mean() + 0.1


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 4))
    targets = rng.random(100)
    features = Features(100, *np.nonzero(matrix), matrix.ravel())
    weights = toxicity.fit_logistic_regression(features, targets, 4)
    design_matrix = np.column_stack([matrix, np.ones(100)])
    gradient = weights + (sigmoid(design_matrix @ weights) - targets) @ design_matrix
    assert gradient == pytest.approx(0, abs=1e-3)


def test_learns_unknown_abusive_terms_despite_many_duplicates(spark):
    generator = TextGenerator()
    slurs = [f"zuxq{suffix}" for suffix in "abcdefgh"]
    labels = [int(n % 6 == 0) for n in range(480)]
    texts = [
        generator.scatter(
            generator.text(120), generator.random.sample(slurs, 4 * label)
        )
        for label in labels
    ]
    texts, labels = [texts[0]] * 300 + texts, [1] * 300 + labels
    documents = make_documents(spark, texts)
    model = toxicity.train_toxicity_model(documents, make_labels(spark, labels[:600]))
    assert collect_predictions(documents, model) == labels


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    generator = TextGenerator()
    abusive_terms = ["idiot", "pathetic", "scum", "zuxq", "zuxq"]
    texts = [
        generator.scatter(generator.text(80), abusive_terms * (n % 5 == 0))
        for n in range(300)
    ]
    documents = make_documents(spark, texts)
    model = toxicity.train_toxicity_model(documents, make_labels(spark, []))
    assert collect_predictions(documents, model) == [
        int(n % 5 == 0) for n in range(300)
    ]
    toxic_score, neutral_score = model.scores(
        pa.array(["zuxq zuxq zuxq", "baba baba baba"])
    )
    assert toxic_score > neutral_score


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    model = toxicity.train_toxicity_model(
        documents, make_labels(spark, [1, 0, None, 0, 0, 7])
    )
    scored_df = toxicity.score_toxicity(documents, model)
    rows = assert_input_preserved(documents, scored_df, ["score", "predicted"])
    assert all(0 < row.score < 0.5 for row in rows.values())
    assert_input_preserved(documents, toxicity.drop_toxic(documents, model), [])


def test_empty_tables(spark):
    model = toxicity.train_toxicity_model(
        make_documents(spark, []), make_labels(spark, [])
    )
    assert collect_predictions(make_documents(spark, ["words"]), model) == [0]
    assert collect_predictions(make_documents(spark, []), model) == []


def test_toxicity_scores(spark, given_folder, given):
    rows = (
        queries.toxicity_scores(spark, given_folder)
        .toPandas()
        .set_index("doc_id")
        .join(given)
    )
    assert len(rows) == len(given) and (rows.predicted == (rows.score >= 0.5)).all()
    held_out = rows[rows.held_out].dropna(subset="toxic")
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().min() >= 0.8
