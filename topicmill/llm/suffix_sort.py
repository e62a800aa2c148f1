"""Deep-shallow sorting of fixed-length byte strings, such as truncated suffixes.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004). Multikey quicksort orders the strings by their leading bytes. Groups that remain tied share
a long prefix, and each is sorted with a blind trie, which inspects only the branching positions.
"""

from itertools import pairwise

import numpy as np

from topicmill.functions.batches import lengths_to_offsets, concat_ranges

SHALLOW_BYTES = 32

_DIGIT_BYTES = 8


def deep_shallow_argsort(
    strings: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    order, tied_ranges = _multikey_quicksort(
        _to_uint64_digits(strings[:, :shallow_bytes])
    )
    positions = concat_ranges(*tied_ranges)
    group_starts = np.repeat(*tied_ranges)
    differs_from_first = (
        strings[order[positions]] != strings[order[group_starts]]
    ).any(axis=1)
    needs_deep_sort = np.isin(tied_ranges[0], group_starts[differs_from_first])
    for start, size in tied_ranges[:, needs_deep_sort].T.tolist():
        group = order[start : start + size]
        group[:] = group[_blind_trie_argsort(strings[group])]
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row; -1 for the first."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    lengths = mismatches.argmax(axis=1)
    lengths[:1] = -1
    return lengths


def _to_uint64_digits(strings: np.ndarray) -> np.ndarray:
    """Pack each row into big-endian 64-bit integers, preserving lexicographic order."""
    padding = -strings.shape[1] % _DIGIT_BYTES
    return (
        np.ascontiguousarray(np.pad(strings, ((0, 0), (0, padding))))
        .view(">u8")
        .astype("u8")
    )


def _multikey_quicksort(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order and the starts and sizes of the ranges that tie on all digits.

    Each iteration splits all unsorted partitions into rows less than, equal to and greater than a
    pivot digit. Only the equal partition advances to the next digit.
    """
    order = np.arange(len(digits))
    rng = np.random.default_rng(0)
    partitions = np.array([[0], [len(digits)], [0]])
    tied_ranges = []
    while True:
        partitions = partitions[:, partitions[1] > 1]
        is_exhausted = partitions[2] == digits.shape[1]
        tied_ranges.append(partitions[:2, is_exhausted])
        starts, sizes, depths = partitions[:, ~is_exhausted]
        if not len(starts):
            return order, np.concatenate(tied_ranges, axis=1)
        positions = concat_ranges(starts, sizes)
        keys = digits[order[positions], np.repeat(depths, sizes)]
        pivots = np.repeat(
            keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        partitions = np.stack([starts, sizes, depths[:, None] + [0, 1, 0]]).reshape(
            3, -1
        )


def _blind_trie_argsort(matrix: np.ndarray) -> list[int]:
    """Return the indices that sort the rows, using a blind trie.

    Nodes store a depth and one byte per branch, but no edge labels. Each string descends by those
    bytes alone and is compared with the leaf it reaches. The first mismatch determines where to
    insert the new branch. Each leaf holds the row indices of one distinct string.
    """
    width, data = matrix.shape[1], matrix.tobytes()
    strings = [
        data[start:end] for start, end in pairwise(range(0, len(data) + 1, width))
    ]
    root = {0: (width, [0])}
    for row_index, string in enumerate(strings[1:], 1):
        depth, children = root[0]
        while depth < width:
            depth, children = children.get(string[depth]) or next(
                iter(children.values())
            )
        leaf_string = strings[children[0]]
        if string == leaf_string:
            children.append(row_index)
            continue
        differing_bits = int.from_bytes(string, "big") ^ int.from_bytes(
            leaf_string, "big"
        )
        prefix_length = width - (differing_bits.bit_length() + 7) // 8
        branches, byte = root, 0
        while branches[byte][0] < prefix_length:
            depth, branches = branches[byte]
            byte = string[depth]
        if branches[byte][0] > prefix_length:
            branches[byte] = (
                prefix_length,
                {leaf_string[prefix_length]: branches[byte]},
            )
        branches[byte][1][string[prefix_length]] = (width, [row_index])

    order, stack = [], [root[0]]
    while stack:
        depth, children = stack.pop()
        if depth == width:
            order += children
        else:
            stack += [children[byte] for byte in sorted(children, reverse=True)]
    return order
