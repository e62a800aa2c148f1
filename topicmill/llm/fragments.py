"""Text fragments, used to group equal byte windows without materializing every window.

A fragment covers at most ``width`` consecutive windows of ``length`` bytes. All of them contain
its core: the ``length - width + 1`` bytes starting at its pivot. A window's pivot depends only on
the window's bytes, so equal windows fall in fragments with equal cores, at the same offset before
the pivot. Every window of a text belongs to exactly one fragment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from topicmill.functions.batches import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from topicmill.llm.suffix_sort import common_prefix_lengths, deep_shallow_argsort
from topicmill.llm.texts import to_utf8_buffers

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_BITS = 32
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class FragmentConfig:
    """The window length in bytes and the maximum number of windows per fragment."""

    length: int
    width: int

    @property
    def core(self) -> int:
        """The number of bytes that all windows of a fragment share."""
        return self.length - self.width + 1

    def core_hashes(self, data: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash of the core at each pivot."""
        raw = data.tobytes()
        core_size = self.core
        digest = xxhash.xxh3_64_intdigest
        hashes = [digest(raw[pivot : pivot + core_size]) for pivot in pivots.tolist()]
        return np.array(hashes, np.uint64).view(np.int64)


def split_into_fragments(
    texts: pa.Array, config: FragmentConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into fragments and return each fragment's source row index and columns.

    The columns are the ``core`` hash, ``start``, ``size``, ``pivot`` and ``times``. A window's
    pivot is its minimizer: the leftmost candidate core with the smallest hash. Text that repeats
    with a short period yields consecutive identical fragments, which are collapsed into one entry
    with the run length in ``times``.
    """
    data, offsets = to_utf8_buffers(texts)
    pivots, first_windows = _find_minimizers(data, config)
    rows = np.searchsorted(offsets, pivots, side="right") - 1
    starts = np.maximum(first_windows, offsets[rows])
    ends = np.append(first_windows[1:] - 1 + config.length, len(data))[
        : len(first_windows)
    ]
    sizes = np.minimum(ends, offsets[rows + 1]) - starts
    fragments = np.stack([rows, pivots, starts, sizes])[:, sizes >= config.length]
    run_starts = np.flatnonzero(
        ~_flag_consecutive_duplicates(data, fragments[0], *fragments[2:])
    )
    rows, pivots, starts, sizes = fragments[:, run_starts]
    columns = {"start": starts - offsets[rows], "size": sizes, "pivot": pivots - starts}
    columns["times"] = np.diff(run_starts, append=fragments.shape[1])
    return rows, {"core": config.core_hashes(data, pivots), **_as_int32(columns)}


class SortedFragments:
    """Fragments indexed by suffix arrays over their pivots and the reversed bytes before them.

    Two windows that start ``k`` bytes before their pivots are equal if the reversed suffixes
    share ``k`` bytes and the forward suffixes share the rest.
    """

    def __init__(self, fragments: pa.Array, pivots: np.ndarray, config: FragmentConfig):
        self.shape = config
        self.before = pivots.astype(np.int64)
        self.data, offsets = to_utf8_buffers(fragments)
        self.after = np.diff(offsets) - self.before
        self.pivots = offsets[:-1] + self.before
        self.suffixes = _Suffixes(self.data, self.pivots, self.after, config.length)
        reversed_pivots = len(self.data) - self.pivots
        self.reversed = _Suffixes(
            self.data[::-1], reversed_pivots, self.before, config.width
        )

        content_keys = self.suffixes.classes * len(pivots) + self.reversed.classes
        dedup_keys = (content_keys * config.width + self.before) * (
            config.length + 1
        ) + self.after
        _, self.distinct, inverse, counts = np.unique(
            dedup_keys, return_index=True, return_inverse=True, return_counts=True
        )
        self.has_copy = counts[inverse] > 1

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that share windows with other rows, and each shared span's start and end.

        All windows of a fragment overlap in its core, so the covered bytes form a single span.
        """
        length = self.shape.length
        max_shift = np.where(self.has_copy, self.before, -1)
        min_shift = np.where(self.has_copy, length - self.after, length)

        # Exact duplicates are handled above; only distinct fragments that share a core remain.
        core_ids = self.suffixes.among(self.distinct).sharing(self.shape.core)
        rows = self.distinct[np.bincount(core_ids)[core_ids] > 1]
        forward = self.suffixes.among(rows)
        backward = self.reversed.among(rows)
        before = self.before[rows]
        after = self.after[rows]
        for shift in range(self.shape.width):
            in_bounds = (before >= shift) & (after >= length - shift)
            window_keys = (
                forward.sharing(length - shift) * len(rows) + backward.sharing(shift)
            )[in_bounds]
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            matched_rows = rows[in_bounds][counts[inverse] > 1]
            max_shift[matched_rows] = np.maximum(max_shift[matched_rows], shift)
            min_shift[matched_rows] = np.minimum(min_shift[matched_rows], shift)

        rows = np.flatnonzero(max_shift >= 0)
        return (
            rows,
            (self.before - max_shift)[rows],
            (self.before - min_shift + length)[rows],
        )

    def split(
        self, rows: np.ndarray, sub_config: FragmentConfig
    ) -> tuple[np.ndarray, dict]:
        """Split rows into narrower fragments with longer cores, at fixed offsets from the pivot.

        Returns each sub-fragment's parent row, and its ``core`` hash, ``bytes``, ``pivot`` and
        ``start`` offset within the parent.
        """
        first_step = (sub_config.length - self.after[rows]) // sub_config.width
        counts = self.before[rows] // sub_config.width - first_step + 1
        rows = np.repeat(rows, counts)
        shifts = concat_ranges(first_step, counts) * sub_config.width
        pivots = self.pivots[rows] - shifts
        parent_starts = (self.pivots - self.before)[rows]
        starts = np.maximum(pivots - sub_config.width + 1, parent_starts)
        ends = np.minimum(pivots + sub_config.length, (self.pivots + self.after)[rows])
        raw = self.data.tobytes()
        return rows, {
            "core": sub_config.core_hashes(self.data, pivots),
            "bytes": [
                raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ],
            **_as_int32({"pivot": pivots - starts, "start": starts - parent_starts}),
        }


class _Suffixes:
    """Suffixes truncated or zero-padded to ``depth`` bytes, with their ranks in sorted order."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int
    ):
        self.strings = sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
        self.strings *= np.arange(depth, dtype=np.int32) < lengths[:, None].astype(
            np.int32
        )
        order = deep_shallow_argsort(self.strings)
        suffix_array = _SuffixArray(order, common_prefix_lengths(self.strings[order]))
        self.ranks = suffix_array.ranks
        self.classes = suffix_array.sharing(depth)

    def among(self, rows: np.ndarray) -> "_SuffixArray":
        order = np.argsort(self.ranks[rows])
        return _SuffixArray(order, common_prefix_lengths(self.strings[rows[order]]))


class _SuffixArray:
    """A suffix ordering with the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, order: np.ndarray, lcp: np.ndarray):
        self.ranks = np.empty_like(order)
        self.common = lcp
        self.ranks[order] = np.arange(len(order))

    def sharing(self, depth: int) -> np.ndarray:
        """Group suffixes by their first ``depth`` bytes and return each suffix's group ID."""
        return (lengths_to_offsets(self.common < depth)[1:] - 1)[self.ranks]


def _find_minimizers(
    data: np.ndarray, config: FragmentConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pivots of all windows of ``data``, and each pivot's first window."""
    minimizers = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(data) - config.length + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + config.length - 1]
        hashes = _sliding_reduce(chunk.astype(np.uint32), config.core, _combine_hashes)
        keys = hashes.astype(np.uint64) << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_reduce(keys, config.width, np.minimum)
        first_windows = np.flatnonzero(run_start_mask(min_keys))
        minimizers.append(
            np.stack([min_keys[first_windows].astype(np.uint32), first_windows]) + start
        )
    pivots, first_windows = np.concatenate(minimizers, axis=1)
    return pivots[run_start_mask(pivots)], first_windows[run_start_mask(pivots)]


def _flag_consecutive_duplicates(
    data: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of fragments whose bytes equal the previous fragment's in the same text."""
    is_duplicate = ~(
        run_start_mask(rows) | run_start_mask(sizes) | run_start_mask(data[starts])
    )
    raw = data.tobytes()
    candidates = np.flatnonzero(is_duplicate)
    pairs = zip(
        starts[candidates - 1].tolist(),
        starts[candidates].tolist(),
        sizes[candidates].tolist(),
    )
    is_duplicate[candidates] = [
        raw[a : a + size] == raw[b : b + size] for a, b, size in pairs
    ]
    return is_duplicate


def _sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window with ``combine``, doubling the covered span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> 15
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def _as_int32(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}
