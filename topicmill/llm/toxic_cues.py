"""Labeling functions for toxicity, built from predefined and mined lexicons and regex patterns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import lists_by_row
from topicmill.llm.texts import add_computed_columns
from topicmill.llm.words import HashedWords, count_buckets, hash_phrases
from topicmill.sources.folders import temporary_tables

# Common English abusive terms by category. Lexicons for other languages and communities are mined.
LEXICONS = {
    "insults": "clown, cretin, dumbass, idiot, idiots, imbecile, jerk, loser, moron, morons, scum",
    "contempt": "disgusting, dumb, filth, garbage, pathetic, stupid, trash, vermin, worthless",
    "profanity": "asshole, bastard, bitch, bullshit, fuck, fucker, fucking, shit",
    "hostility": "drop dead, go to hell, hate you, kill you, kill yourself, screw you, shut up",
}

# RE2 patterns for obfuscated profanity and for all-caps phrases directed at someone.
PATTERNS = {
    "masked": r"(?i)f[*#@]+c?k|sh[*!1]t\b|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t|stup[1!]d",
    "shouted": r"YOU( [A-Z]+){2,}!",
}

SECOND_PERSON = ["u", "you", "your", "yourself"]

# Added to the word count when computing rates per 100 words, so one hit does not flag a short text.
RATE_PADDING = 100

_DENSE_RATE = 0.75
_STEM_LENGTHS = (4, 5, 6, 7)
_SECOND_PERSON_WINDOW = 4
_MINED_LEXICONS = 4
_CUE_BITS = 40
# Sentinel cue added to every example, so its counts give the sizes of the two classes.
_ALWAYS = -1


@dataclass(frozen=True)
class VoteResults:
    """Labeling function output: one row of ``votes`` and one row of cue ``rates`` per text."""

    votes: np.ndarray
    rates: np.ndarray


class LabelingFunctions:
    """Lexicons, regex patterns and heuristics over their matches. Each one fires or abstains."""

    def __init__(
        self,
        mined_words: Sequence[int] = (),
        mined_stems: Sequence[int] = (),
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ):
        self.mined_words = np.array(mined_words, np.uint64)
        self.mined_stems = np.array(mined_stems, np.uint64)
        self.lexicons = {
            name: _by_length(entries.split(",")) for name, entries in lexicons.items()
        }
        self.patterns = dict(patterns)
        self.second_person = _to_cue_hashes(hash_phrases(SECOND_PERSON))
        empty_text = pa.array([""])
        toxic_votes, clean_votes, _ = self._poll(empty_text, HashedWords(empty_text))
        self.names = [*toxic_votes, *clean_votes]
        self.targets = np.array([1] * len(toxic_votes) + [0] * len(clean_votes))

    def vote(self, texts: pa.Array, words: HashedWords) -> VoteResults:
        """Apply the labeling functions to each text. Vote columns follow the order of ``names``."""
        toxic_votes, clean_votes, rates = self._poll(texts, words)
        return VoteResults(
            np.stack([*toxic_votes.values(), *clean_votes.values()], axis=1),
            np.stack(rates, axis=1),
        )

    def _poll(self, texts: pa.Array, words: HashedWords) -> tuple[dict, dict, list]:
        def count_hits(hits: np.ndarray) -> np.ndarray:
            return np.bincount(words.text[hits], minlength=len(texts))

        def hit_rate(hits: np.ndarray) -> np.ndarray:
            return 100 * count_hits(hits) / (words.per_text + RATE_PADDING)

        lexicon_hits = {
            name: _match_phrase_starts(words, phrases)
            for name, phrases in self.lexicons.items()
        }
        mined_hits = {
            f"mined_{i}": _match_cues(
                words.hashes, self.mined_words[i::_MINED_LEXICONS]
            )
            for i in range(_MINED_LEXICONS)
        }
        prefix_hashes = map(words.beginnings, _STEM_LENGTHS)
        stem_hits = np.any(
            [_match_cues(hashes, self.mined_stems) for hashes in prefix_hashes], axis=0
        )
        any_lexicon_hit = np.any(
            [np.zeros_like(stem_hits), *lexicon_hits.values()], axis=0
        )
        any_mined_hit = np.any(list(mined_hits.values()), axis=0)
        is_cue = any_lexicon_hit | any_mined_hit | stem_hits

        is_second_person = _match_cues(words.hashes, self.second_person)
        is_addressed = np.zeros_like(is_cue)
        for offset in range(1, _SECOND_PERSON_WINDOW + 1):
            is_addressed[offset:] |= is_second_person[:-offset] & (
                words.text[offset:] == words.text[:-offset]
            )
        distinct_cue_rows = count_buckets(
            words.text[is_cue], words.hashes[is_cue], _CUE_BITS
        )[0]

        toxic_votes = {
            name: count_hits(hits) > 0
            for name, hits in (lexicon_hits | mined_hits).items()
        }
        for name, pattern in self.patterns.items():
            toxic_votes[name] = np.asarray(pc.match_substring_regex(texts, pattern))
        toxic_votes["mined_stems"] = count_hits(stem_hits) > 1
        toxic_votes["addressed"] = count_hits(is_cue & is_addressed) > 0
        toxic_votes["varied_cues"] = (
            np.bincount(distinct_cue_rows, minlength=len(texts)) > 1
        )
        toxic_votes["dense_cues"] = (count_hits(is_cue) > 1) & (
            hit_rate(is_cue) >= _DENSE_RATE
        )
        clean_votes = {
            "one_cue_at_most": count_hits(is_cue) <= 1,
            "sparse_cues": hit_rate(is_cue) < _DENSE_RATE / 2,
        }
        return (
            toxic_votes,
            clean_votes,
            [
                hit_rate(hits)
                for hits in (any_lexicon_hit, any_mined_hit, stem_hits, is_cue)
            ],
        )


def mine_cues(
    examples: DataFrame, max_cues: int = 2000, min_evidence: float = 5.0
) -> tuple[list[int], list[int]]:
    """Return hashes of the words and stems that indicate toxic ``(doc_id, label, text)`` rows.

    A stem (word prefix) only counts in texts where it occurs at a high rate. A cue must occur
    predominantly in toxic texts, with a log-likelihood ratio against the base rate of at least
    ``min_evidence``; the threshold rises with the number of candidates. Each list holds the top
    ``max_cues`` by that ratio.
    """
    with temporary_tables() as store:
        counts = store(_count_cues(examples).filter(F.col("toxic") > 1))
        class_counts = counts.filter(F.col("cue") == _ALWAYS).first()
        if class_counts is None or class_counts.toxic == class_counts.total:
            return [], []

        base_rate = class_counts.toxic / class_counts.total
        toxic_rate = F.col("toxic") / F.col("total")
        clean_term = F.coalesce(
            (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
        )
        llr = F.col("total") * (toxic_rate * F.log(toxic_rate / base_rate) + clean_term)

        def select_top_cues(candidates: DataFrame) -> list[int]:
            threshold = max(min_evidence, np.log1p(candidates.count()))
            significant = candidates.filter(
                (toxic_rate >= (1 + base_rate) / 2) & (llr >= threshold)
            )
            return [
                row.cue for row in significant.orderBy(llr.desc(), "cue").take(max_cues)
            ]

        return select_top_cues(counts.filter(~F.col("is_stem"))), select_top_cues(
            counts.filter("is_stem")
        )


def _count_cues(examples: DataFrame) -> DataFrame:
    """Count the ``total`` and ``toxic`` near-duplicate groups containing each candidate ``cue``."""
    candidates = add_computed_columns(
        examples,
        "family long, words array<long>, stems array<long>",
        _extract_candidate_cues,
    )
    cues_by_kind = F.create_map(
        F.lit(False), F.array_append("words", _ALWAYS), F.lit(True), "stems"
    )
    return (
        candidates.groupBy("family", "label")
        .agg(F.min_by(cues_by_kind, "doc_id").alias("kinds"))
        .select("label", F.explode("kinds").alias("is_stem", "cues"))
        .select("label", "is_stem", F.explode("cues").alias("cue"))
        .groupBy("is_stem", "cue")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("total"))
    )


def _extract_candidate_cues(texts: pa.Array) -> list:
    """Return each text's MinHash (``family``), distinct words and high-frequency stems."""
    words = HashedWords(texts)
    rows, cues, _ = count_buckets(words.text, words.hashes, _CUE_BITS)
    length_masks = [words.lengths > n for n in _STEM_LENGTHS]
    prefix_hashes = [
        words.beginnings(n)[mask] for n, mask in zip(_STEM_LENGTHS, length_masks)
    ]
    prefix_rows = np.concatenate([words.text[mask] for mask in length_masks])
    stem_rows, stems, counts = count_buckets(
        prefix_rows, np.concatenate(prefix_hashes), _CUE_BITS
    )
    rates = 100 * counts / (words.per_text[stem_rows] + RATE_PADDING)
    is_dense = (counts > 1) & (rates >= _DENSE_RATE)
    stem_lists = lists_by_row(stem_rows[is_dense], stems[is_dense], len(texts))
    return [words.min_hashes(), lists_by_row(rows, cues, len(texts)), stem_lists]


def _to_cue_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (64 - _CUE_BITS)


def _match_cues(hashes: np.ndarray, cues: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that match a cue, prefiltering on the top 16 bits for speed."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[cues >> (_CUE_BITS - 16)] = True
    is_match = prefilter[(hashes >> 48).view(np.int64)]
    is_match[is_match] = np.isin(_to_cue_hashes(hashes[is_match]), cues)
    return is_match


def _by_length(phrases: list[str]) -> dict[int, np.ndarray]:
    lengths = HashedWords(pa.array(phrases)).per_text
    cues, lengths = _to_cue_hashes(hash_phrases(phrases)), lengths[lengths > 0]
    return {length: cues[lengths == length] for length in set(lengths.tolist())}


def _match_phrase_starts(
    words: HashedWords, phrases: dict[int, np.ndarray]
) -> np.ndarray:
    """Return a mask of the word positions where one of the phrases starts."""
    is_match = np.zeros(len(words.hashes), bool)
    for length, cues in phrases.items():
        starts, hashes = words.ngrams(length)
        is_match[starts[_match_cues(hashes, cues)]] = True
    return is_match
