"""Small synthetic corpora for tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"
CONFLICTING_COLUMN_NAMES = (
    "score label document count n_rows key row weight position root _part a.b".split()
)

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro"


class TextGenerator:
    """Generates synthetic text with a Zipf-like word frequency distribution."""

    def __init__(
        self, seed: int = 0, syllables: str = _SYLLABLES, vocabulary: int = 3000
    ):
        self.random = random.Random(seed)
        syllable_list = syllables.split()
        self.vocabulary = [
            "".join(self.random.choices(syllable_list, k=self.random.randint(1, 4)))
            for _ in range(vocabulary)
        ]
        self.weights = [1 / (rank + 10) for rank in range(vocabulary)]

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edit(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)

    def scatter(self, text: str, extra_words: list[str]) -> str:
        """Return the text with ``extra_words`` inserted at random positions."""
        words = text.split(" ")
        for word in extra_words:
            words.insert(self.random.randint(0, len(words)), word)
        return " ".join(words)


def make_documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def make_edge_case_documents(spark, long_doc_words: int = 100_000):
    """Build null, empty, blank, duplicate and very long rows, with collision-prone column names."""
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "twice the same"),
        (4, "twice the same"),
    ]
    rows += [
        (None, "no id"),
        (None, None),
        (5, "é 字 𝄞\0"),
        (6, TextGenerator(9).text(long_doc_words)),
    ]
    extra_columns = {name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(extra_columns)


def assert_input_preserved(documents, result, added_columns):
    """Assert that the result matches the input except for ``added_columns``; return rows by ID."""
    preserved_columns = [
        name for name in documents.columns if name not in added_columns
    ]
    assert sorted(result.columns) == sorted({*documents.columns, *added_columns})
    rows = result.collect()
    assert Counter(
        tuple(row[name] for name in preserved_columns) for row in rows
    ) == Counter(
        tuple(row[name] for name in preserved_columns) for row in documents.collect()
    )
    return {row.doc_id: row for row in rows}


def make_labels(spark, labels):
    """Build a labels DataFrame whose IDs match those from :func:`make_documents`."""
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
