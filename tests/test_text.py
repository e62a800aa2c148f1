"""Tests for tokenization, stemming and stop word removal."""

import itertools
import re
import sys

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer

from tests import brute_force as slow
from tests.helpers import collect_rows
from tests.made_up import EDGE_CASE_TEXTS
from topicmill.functions import stemmer
from topicmill.functions.text import (
    HASHTAG,
    Analyzer,
    TermReader,
    extract_hashtags,
    extract_tokens,
)
from topicmill.queries.shared_sql import STEMS_CTE
from topicmill.sources.small_tables import small_table

# Words and their stems, from the published description of the algorithm and its sample vocabulary.
REFERENCE_STEMS = """
caresses:caress ties:tie cries:cri gaps:gap gas:gas this:this kiwis:kiwi
hopping:hop hoping:hope luxuriated:luxuri agreed:agre feed:feed cry:cri by:by say:say
skies:sky dying:die news:news only:onli succeed:succeed innings:inning
generously:generous generate:generat general:general communism:communism arsenal:arsenal
consign:consign consignment:consign consistency:consist consistently:consist consolation:consol
consolatory:consolatori consolidating:consolid consolingly:consol conspicuously:conspicu
conspiracy:conspiraci conspirators:conspir constables:constabl constancy:constanc constant:constant
knackeries:knackeri knaves:knave knavish:knavish kneeling:kneel knees:knee knell:knell
knightly:knight knitting:knit knives:knive knocker:knocker relational:relat
"""


@pytest.mark.parametrize("pair", REFERENCE_STEMS.split())
def test_stemmer_matches_reference_stems(pair):
    word, expected = pair.split(":")
    assert stemmer.stem(word) == expected


def test_stemmer_matches_sql_implementation_on_suffix_combinations():
    roots = "a y ay yy ox hop box fil sky gener commun arsen enjoy control relat anal x_1 luxur"
    outer_suffixes = [
        "",
        *"e y s us ss sses ies ied ed edly eed eedly ing ingly ly l ted bled".split(),
    ]
    inner_suffixes = [
        *outer_suffixes,
        *stemmer.STEP_2,
        *stemmer.STEP_3,
        *stemmer.STEP_4,
    ]
    words = sorted(
        map(
            "".join,
            itertools.product(["", *roots.split()], inner_suffixes, outer_suffixes),
        )
    )
    with duckdb.connect() as conn:
        conn.register("tokens", pa.table({"token": words}))
        expected = dict(conn.sql(f"WITH {STEMS_CTE} FROM stems").fetchall())
    assert {word: stemmer.stem(word) for word in words} == expected


@given(
    st.lists(st.text() | st.text("aZ_9 'é#İ\N{KELVIN SIGN}\n"), min_size=1),
    st.integers(0, 2),
)
def test_batch_term_reader_matches_per_text_reference(texts, offset):
    result = TermReader({"a"}, stemming=True).read(pa.array(texts)[offset:])
    expected = [
        (row, t)
        for row, text in enumerate(texts[offset:])
        for t in slow.terms(text, {"a"})
    ]
    assert (
        list(zip(result.rows, result.terms.take(result.codes).to_pylist())) == expected
    )


def test_lowercasing_uses_full_unicode_case_mapping():
    characters = (
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    )
    text = "x".join(characters)
    result = TermReader((), stemming=False).read(pa.array([text]))
    assert result.terms.take(result.codes).to_pylist() == re.findall(
        "[a-z0-9_]+", text.lower()
    )


def test_all_tokenizers_match_mllib(spark):
    texts = small_table(
        spark, zip(EDGE_CASE_TEXTS + ["Let's go_2 #Vote café!"]), "text string"
    )
    mllib_tokens = RegexTokenizer(
        pattern=r"\W", inputCol="text", outputCol="words"
    ).transform(texts)
    results = mllib_tokens.select(
        "words",
        extract_tokens("text"),
        Analyzer(stemming=False).terms("text"),
        Analyzer(stemming=False, pattern=r"\W", gaps=True).terms("text"),
    )
    rows = collect_rows(results)
    assert all(row == (row[0],) * 4 for row in rows)
    assert rows[-1][0] == ["let", "s", "go_2", "vote", "caf"]


@pytest.mark.parametrize(
    ("text", "for_clusters", "for_summaries"),
    [
        ("very because the", ["veri", "becaus"], ["veri", "becaus"]),
        (
            "RT http amp votes Vote",
            ["rt", "http", "amp", "vote", "vote"],
            ["vote", "vote"],
        ),
        ("others", [], []),
        (None, [], []),
    ],
)
def test_stop_words_are_dropped_after_stemming(
    spark, text, for_clusters, for_summaries
):
    analyzer = Analyzer.english()
    term_cols = analyzer.terms("text"), analyzer.for_summaries().terms("text")
    assert collect_rows(
        small_table(spark, [(text,)], "text string").select(*term_cols)
    ) == [(for_clusters, for_summaries)]


def test_hashtags_are_extracted_at_any_position(spark):
    texts = small_table(spark, [("mid#Tag ##twice #café # #a#a",)], "text string")
    hashtag_cols = extract_hashtags("text"), Analyzer(
        stemming=False, pattern=HASHTAG
    ).terms("text")
    assert collect_rows(texts.select(*hashtag_cols)) == [
        (["#tag", "#twice", "#caf", "#a", "#a"],) * 2
    ]
