"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property, wraps

import numpy as np
import pyarrow as pa

# Gather matrix rows in chunks of about this many values, so that they fit in the CPU cache.
_GATHER_CELLS = 1 << 16


@contextmanager
def release_memory_on_exit() -> Iterator[None]:
    """Release unused Arrow memory to the operating system when the context exits.

    Spark keeps idle Python workers alive, and each would otherwise retain its peak memory usage.
    Arrow's default allocator releases little memory, so the context uses the system allocator.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        pa.system_memory_pool().release_unused()


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function so that it runs within :func:`release_memory_on_exit`."""

    @wraps(task)
    def wrapper(batches):
        with release_memory_on_exit():
            yield from task(batches)

    return wrapper


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def lists_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class SparseRows:
    """A sparse matrix built from the ``indices`` and ``weights`` columns of a batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.lengths = np.diff(batch["indices"].offsets.to_numpy()).astype(np.int64)
        self.indices = batch["indices"].flatten().to_numpy().astype(np.int64)
        self.weights = np.require(
            batch["weights"].flatten().to_numpy(), requirements=["ALIGNED"]
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value for every entry of the row."""
        return np.repeat(row_values, self.lengths)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the per-entry values by row."""
        return (
            np.bincount(self.per_entry(np.arange(len(self))), entry_values, len(self))
            * 1.0
        )

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return self.row_sums(self.weights**2)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        product = np.zeros((len(self), matrix.shape[1]))
        for row_indices, _, weights, gathered in self.gather(matrix):
            product[row_indices] = np.matmul(weights[:, None, :], gathered)[:, 0]
        return product

    def gather(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(row_indices, indices, weights, matrix[indices])`` per chunk of equal-length
        rows. Out-of-range indices are clipped to the last matrix row. Empty rows are skipped.
        """
        for row_indices, indices, weights in self._by_length:
            chunk_size = max(1, _GATHER_CELLS // (indices.shape[1] * matrix.shape[1]))
            for start in range(0, len(row_indices), chunk_size):
                chunk = slice(start, start + chunk_size)
                gathered = matrix.take(indices[chunk], axis=0, mode="clip")
                yield row_indices[chunk], indices[chunk], weights[chunk], gathered

    @cached_property
    def _by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        starts = np.cumsum(self.lengths) - self.lengths
        order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        groups = []
        for length, row_indices in zip(lengths, np.split(order, group_starts[1:])):
            if length:
                entry_offsets = starts[row_indices, None] + np.arange(length)
                groups.append(
                    (
                        row_indices,
                        self.indices[entry_offsets],
                        self.weights[entry_offsets],
                    )
                )
        return groups
