"""Language identification by rank-order profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent character n-grams of words padded at both ends, in descending order of count. A document
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import concat_ranges
from topicmill.llm.texts import add_computed_columns, split_batches, text_or_empty
from topicmill.llm.words import normalize_code_points, is_letter
from topicmill.operators.ranking import top_n_per_group
from topicmill.sources.small_tables import collect_if_small

UNDETERMINED = "und"

# Three 21-bit code points fit in an int64, so n-grams are counted exactly, without hashing.
_CODE_BITS = 21
_COUNTING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as ``(gram, language, rank)`` entries sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language, normalized by the maximum possible.

        An n-gram's penalty is its absolute rank difference, or ``size`` if the language lacks it.
        """
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, side="right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        matches = concat_ranges(starts, match_counts)
        similarities = self.size - np.abs(self.ranks[matches] - doc_ranks)
        totals = np.bincount(self.owners[matches], similarities, len(self.languages))
        return 1 - totals / (self.size * len(profile))


def fit_profiles(
    examples: DataFrame, size: int = 400, max_languages: int = 10_000
) -> LanguageProfiles:
    """Count the n-grams of all ``(text, lang)`` rows and keep the top ``size`` per language.

    Rows with a null in either column are ignored, and duplicate rows count each time. Ties are
    broken by n-gram length, then code points. Raises ``ValueError`` if the profiles exceed
    ``size * max_languages`` entries, which bounds the size of the model sent to tasks.
    """
    counts = (
        examples.select(F.col("lang").cast("string"), text_or_empty())
        .dropna(subset="lang")
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_n_per_group(counts, ["lang"], size, [F.desc("count"), "gram"], "rank")
    entries = collect_if_small(ranked, size * max_languages)
    if entries is None:
        raise ValueError(f"the examples name more than {max_languages} languages")
    entries = entries.sort_by("gram")
    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, language_ids, ranks)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score``: one minus the normalized out-of-place distance.

    Predicts ``und`` with score 0 if the text is null or has no letters, or if the profiles are
    empty. Ties are broken by language name in ascending order.
    """

    def predict_language(text: str, code_points: np.ndarray) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(code_points)
        distances = profiles.distances(
            ngrams[np.argsort(-counts, kind="stable")[: profiles.size]]
        )
        return profiles.languages[distances.argmin()], 1 - distances.min()

    def predict_batch(texts: pa.Array) -> list[tuple]:
        code_points, offsets = normalize_code_points(texts, is_letter)
        encoded_texts = (
            code_points[start : end + 1] for start, end in pairwise(offsets)
        )
        return list(zip(*map(predict_language, texts.to_pylist(), encoded_texts)))

    return add_computed_columns(
        documents, "lang_pred string, score double", predict_batch
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 3-grams and their counts. Words are zero-padded."""
    unigrams = code_points.astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
    # Leading padding is zero, so n-gram lengths are tagged with high bits that no letter uses.
    in_word = code_points != 0
    ngrams = [
        unigrams[in_word] - (2 << 2 * _CODE_BITS),
        bigrams[bigrams != 0] - (1 << 2 * _CODE_BITS),
    ]
    return np.unique(
        np.concatenate([*ngrams, trigrams[in_word[1:-1]]]), return_counts=True
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_batches([language_batch], _COUNTING_SLICE_BYTES):
                ngrams, counts = _count_ngrams(
                    normalize_code_points(chunk["text"], is_letter)[0]
                )
                lang_column = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": lang_column, "gram": ngrams, "count": counts}
                )
