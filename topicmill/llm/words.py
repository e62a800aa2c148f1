"""Vectorized case folding, tokenization and word hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from topicmill.functions.batches import run_start_mask, splitmix64, lengths_to_offsets

_MAX_ASCII = 127
_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and Han are written without spaces, so each of these characters counts as a word.
_CJK_RANGE = (0x3040, 0x9FFF)


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def is_symbol(character: str) -> bool:
    """Return whether the character is Unicode punctuation or a symbol."""
    return unicodedata.category(character)[0] in "PS"


def normalize_code_points(
    texts: pa.Array, char_filter: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts, zeroing those that ``char_filter`` rejects.

    A zero delimiter precedes and follows each text; the second array holds the delimiter offsets.
    """
    strings = texts.to_pylist()
    codes = np.frombuffer("\0".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    alphabet = [*range(_MAX_ASCII + 1), *np.unique(codes[codes > _MAX_ASCII]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [
        ord(c.lower()[0]) if char_filter(c) else 0 for c in map(chr, alphabet)
    ]
    return lookup.take(codes), lengths_to_offsets(
        [len(string) + 1 for string in strings]
    )


class HashedWords:
    """Ordered 64-bit hashes of the words (runs of accepted characters) in a batch of texts."""

    def __init__(
        self, texts: pa.Array, char_filter: Callable[[str], bool] = is_word_character
    ):
        self._codes, text_offsets = normalize_code_points(texts, char_filter)
        in_word = self._codes != 0
        is_boundary = in_word[1:] != in_word[:-1]
        if self._codes.max() >= _CJK_RANGE[0]:
            is_cjk = (self._codes >= _CJK_RANGE[0]) & (self._codes <= _CJK_RANGE[1])
            is_boundary |= is_cjk[1:] | is_cjk[:-1]
        self._starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.lengths = np.flatnonzero(is_boundary & in_word[:-1]) + 1 - self._starts
        self.per_text = np.diff(np.searchsorted(self._starts, text_offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

        # A word's polynomial hash is the difference of two prefix sums, normalized for its offset.
        self._sums = np.cumsum(
            _modular_powers(_HASH_BASE, len(self._codes)) * self._codes
        )
        self._shifts = _modular_powers(pow(_HASH_BASE, -1, 1 << 64), len(self._codes))[
            self._starts
        ]
        self.hashes = self.beginnings(self.lengths)

    def beginnings(self, length: int | np.ndarray) -> np.ndarray:
        """Hash each word's prefix of ``length`` characters, or the whole word if it is shorter."""
        prefix_ends = self._starts + np.minimum(length, self.lengths) - 1
        return splitmix64(
            (self._sums[prefix_ends] - self._sums[self._starts - 1]) * self._shifts
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        count = max(0, len(self.hashes) - n + 1)
        hashes = self.hashes[:count]
        for offset in range(1, n):
            hashes = splitmix64(
                hashes * _HASH_BASE + self.hashes[offset : offset + count]
            )
        starts = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        return starts, hashes[starts]

    def min_hashes(self) -> np.ndarray:
        """Return each text's signed MinHash over word trigrams, or unigrams if it is too short.

        Two texts share a MinHash with probability roughly equal to their Jaccard similarity.
        """
        starts, hashes = self.ngrams(3)
        in_short_text = self.per_text[self.text] < 3
        signatures = np.full(len(self.per_text), np.iinfo(np.int64).max)
        np.minimum.at(signatures, self.text[starts], hashes.view(np.int64))
        np.minimum.at(
            signatures,
            self.text[in_short_text],
            self.hashes[in_short_text].view(np.int64),
        )
        return signatures


def hash_phrases(phrases: Iterable[str]) -> np.ndarray:
    """Hash words or multi-word phrases the same way as :meth:`HashedWords.ngrams`."""
    tokenized = [HashedWords(pa.array([phrase])) for phrase in phrases]
    hashes = [
        words.ngrams(len(words.hashes))[1][0]
        for words in tokenized
        if len(words.hashes)
    ]
    return np.array(hashes, np.uint64)


def count_buckets(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashes by text and top ``bits`` bits, returning sorted ``(text, bucket, count)``."""
    keys = np.sort(text_indices << bits | (hashes >> (64 - bits)).astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> bits,
        keys[run_starts] & ((1 << bits) - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Compute ``base ** i`` mod 2**64 for ``i < count`` as an outer product of two small tables."""

    def build_power_table(factor: int, size: int) -> np.ndarray:
        return np.uint64(factor) ** np.arange(size, dtype=np.uint64)

    block_size = 1024
    block_powers = build_power_table(
        pow(base, block_size, 1 << 64), count // block_size + 1
    )
    return np.multiply.outer(block_powers, build_power_table(base, block_size)).ravel()[
        :count
    ]
