"""Text tokenization, stemming and stop word removal."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from topicmill.functions.batches import lists_by_row, with_memory_release
from topicmill.functions.stemmer import stem

WORD = "[a-z0-9_]+"
HASHTAG = "#[a-z0-9_]+"

# Noise from URLs, retweets and contractions. It may affect clustering but is omitted in summaries.
SUMMARY_STOP_WORDS = ("http", "https", "amp", "rt", "t", "c", "the", "m")

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"

# Translation table that lowercases word bytes and maps every other byte to a space.
_WORD_BYTE_TABLE = b"".join(
    byte.lower() if byte.isalnum() or byte == b"_" else b" "
    for byte in (bytes([value]) for value in range(256))
)
_STEM_CACHE_SIZE = 1 << 18


def lower_case(text: Column | str) -> Column:
    """Lowercase Unicode text without mapping ``I`` to a dotless i under a Turkish locale."""
    for upper_char in ("I", _DOTTED_I):
        text = F.replace(text, F.lit(upper_char), F.lit(upper_char.lower()))
    return F.lower(text)


def extract_tokens(
    text: Column | str, pattern: str = WORD, gaps: bool = False
) -> Column:
    """Lowercase and tokenize text, dropping empty tokens.

    ``pattern`` matches the tokens, or the delimiters between them if ``gaps`` is true.
    """
    lowered = lower_case(text)
    tokens = (
        F.split(lowered, pattern)
        if gaps
        else F.regexp_extract_all(lowered, F.lit(pattern), 0)
    )
    return F.array_remove(tokens, "")


def extract_hashtags(text: Column | str) -> Column:
    """Extract lowercase hashtags, including the ``#``, preserving order and duplicates."""
    return extract_tokens(text, HASHTAG)


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms by tokenizing, stemming and then removing stop words.

    The stop words themselves are not stemmed, so ``very`` is retained as ``veri``.
    See :func:`extract_tokens` for ``pattern`` and ``gaps``. If ``pattern`` is None, the input must
    already be an array of tokens.
    """

    stop_words: frozenset[str] = frozenset()
    stemming: bool = True
    pattern: str | None = WORD
    gaps: bool = False

    @classmethod
    def english(cls) -> "Analyzer":
        """Create an analyzer with stemming and Spark's default English stop words."""
        return cls(frozenset(StopWordsRemover.loadDefaultStopWords("english")))

    def for_summaries(
        self, extra_stop_words: Iterable[str] = SUMMARY_STOP_WORDS
    ) -> "Analyzer":
        """Return a copy with additional stop words for cluster summaries."""
        return replace(self, stop_words=self.stop_words.union(extra_stop_words))

    def task_input(self, text: Column | str) -> Column:
        """Build the :class:`TermReader` input: raw text for the default tokenizer, else tokens."""
        if self.pattern is None:
            return F.coalesce(text, F.array().cast("array<string>"))
        if self._finds_words:
            return F.coalesce(text, F.lit(""))
        return extract_tokens(text, self.pattern, self.gaps)

    def reader_factory(self) -> Callable[[], "TermReader"]:
        """Return a factory that each task calls to create its own :class:`TermReader`."""
        return partial(TermReader, self.stop_words, self.stemming)

    def terms(self, text: Column | str) -> Column:
        """Extract terms, preserving order and duplicates. Null text yields an empty array."""
        create_reader = self.reader_factory()

        @F.arrow_udf("array<string>")
        @with_memory_release
        def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = create_reader()
            for texts in batches:
                result = reader.read(texts)
                yield lists_by_row(
                    result.rows, result.terms.take(result.codes), len(texts)
                )

        return terms(self.task_input(text))

    def stored_terms(self, text: Column | str) -> Column:
        """Return :meth:`terms` in a compact storage format, readable with :meth:`for_stored`.

        Spark transfers a string much faster than an array of strings, so terms are space-delimited.
        Terms from a custom pattern may contain any character, so they remain an array.
        """
        if not self._finds_words:
            return self.terms(text)
        create_reader = self.reader_factory()

        @F.arrow_udf("string")
        @with_memory_release
        def joined_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = create_reader()
            for texts in batches:
                result = reader.read(texts)
                terms = lists_by_row(
                    result.rows, result.terms.take(result.codes), len(texts)
                )
                yield pc.binary_join(terms, " ")

        return joined_terms(self.task_input(text))

    def for_stored(self) -> "Analyzer":
        """Return an analyzer that reads :meth:`stored_terms` output without reanalyzing it."""
        return Analyzer(stemming=False) if self._finds_words else PRETOKENIZED_ANALYZER

    @property
    def _finds_words(self) -> bool:
        return self.pattern == WORD and not self.gaps


# Pass-through analyzer for term arrays already produced by :meth:`Analyzer.terms`.
PRETOKENIZED_ANALYZER = Analyzer(stemming=False, pattern=None)


class TermOccurrences(NamedTuple):
    """Dictionary-encoded batch terms: occurrence ``i`` is ``terms[codes[i]]`` in ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    terms: pa.Array


class TermReader:
    """Analyzes batches within a task, converting only distinct tokens to Python strings."""

    def __init__(self, stop_words: Iterable[str], stemming: bool):
        self._dropped = pa.array(["", *stop_words], pa.string())
        self._stem = lru_cache(_STEM_CACHE_SIZE)(stem) if stemming else None

    def read(self, column: pa.Array) -> TermOccurrences:
        """Extract terms from a column produced by :meth:`Analyzer.task_input`."""
        token_lists = column if pa.types.is_list(column.type) else _split_words(column)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        terms = encoded.dictionary.cast(pa.string())
        if self._stem:
            words = terms.to_numpy(zero_copy_only=False)
            stems = pa.array(
                list(map(self._stem, words)), pa.string()
            ).dictionary_encode()
            codes = stems.indices.to_numpy()[codes]
            terms = stems.dictionary
        keep_mask = ~pc.is_in(terms, self._dropped).to_numpy(zero_copy_only=False)[
            codes
        ]
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        return TermOccurrences(row_indices[keep_mask], codes[keep_mask], terms)


def _split_words(texts: pa.Array) -> pa.Array:
    """Tokenize like :func:`extract_tokens` with its default pattern.

    Uses a byte translation table, which is several times faster than a regex.
    """
    for upper_char in (_DOTTED_I, _KELVIN):
        texts = pc.replace_substring(texts, upper_char, upper_char.lower())
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_WORD_BYTE_TABLE))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalized])
    )
