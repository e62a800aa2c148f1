"""Test rank-order language profiles against a reference implementation and on held-out data."""

from collections import Counter

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import queries
from topicmill.llm.language_id import identify_languages, fit_profiles


def build_profile(text, size):
    padded = [f"\0{word}\0" for word in text.lower().split()]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts["\0"]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def fit_example_profiles(spark, examples, **options):
    return fit_profiles(
        spark.createDataFrame(examples, "lang string, text string"), **options
    )


def test_distances_match_reference(spark):
    generators = {
        "aa": TextGenerator(1),
        "bb": TextGenerator(2, "ба ве ги ко la"),
        "cc": TextGenerator(3, "sch ü ba ei"),
    }
    examples = [
        (lang, generator.text(100).title()) for lang, generator in generators.items()
    ] * 2
    lang_profiles = {lang: build_profile(text, 50) for lang, text in examples}
    texts = [
        generator.text(size) for generator in generators.values() for size in (1, 3, 40)
    ]

    def build_expected_row(doc_id, text):
        doc_profile = build_profile(text, 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 50
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in lang_profiles.items()
        )
        return doc_id, text, lang, 1 - distance / (50 * len(doc_profile))

    predictions = identify_languages(
        make_documents(spark, texts), fit_example_profiles(spark, examples, size=50)
    )
    assert_same_rows(predictions, map(build_expected_row, range(len(texts)), texts))


def test_edge_case_rows_and_tie_breaking(spark):
    examples = [("zz", "same"), ("aa", "same"), (None, "x"), ("bb", None), ("cc", "1")]
    profiles = fit_example_profiles(spark, examples)
    assert profiles.languages == ["aa", "zz"]
    documents = make_edge_case_documents(spark)
    predictions = identify_languages(documents, profiles)
    rows = assert_input_preserved(documents, predictions, ["lang_pred", "score"])
    assert [(rows[n].lang_pred, rows[n].score) for n in (1, 2, 3)] == [("und", 0.0)] * 3
    assert [rows[n].lang_pred for n in (4, 5, 6)] == ["aa"] * 3
    assert (
        identify_languages(make_documents(spark, ["12 ? \u0301"]), profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_empty_inputs(spark):
    profiles = fit_example_profiles(spark, [])
    assert (
        identify_languages(make_documents(spark, ["words"]), profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), profiles).collect() == []


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_example_profiles(
            spark, [("aa", "one"), ("bb", "two")], size=3, max_languages=1
        )


def test_predicted_languages(spark, given_folder, given):
    predictions = queries.predicted_languages(spark, given_folder)
    rows = predictions.toPandas().set_index("doc_id").join(given)
    assert len(rows) == len(given) and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.95
