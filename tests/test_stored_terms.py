"""Tests for terms that are analyzed once and stored for reuse by downstream steps."""

import pytest

from tests.helpers import collect_rows
from topicmill.functions.text import Analyzer
from topicmill.sources.small_tables import small_table


@pytest.mark.parametrize(
    ("analyzer", "stored_type", "terms"),
    [
        (Analyzer(frozenset({"the"})), "string", ["agre", "a_1", "agre", "univers"]),
        (
            Analyzer(stemming=False, pattern=",", gaps=True),
            "array<string>",
            ["the agreed a_1", " agreed universities"],
        ),
    ],
)
def test_stored_terms_round_trip(spark, analyzer, stored_type, terms):
    texts = [("The agreed A_1, agreed universities",), ("",), (None,)]
    stored = small_table(spark, texts, "text string").select(
        analyzer.stored_terms("text")
    )
    assert stored.dtypes[0][1] == stored_type
    restored = stored.toDF("text").select(analyzer.for_stored().terms("text"))
    assert collect_rows(restored) == [(terms,), ([],), ([],)]
