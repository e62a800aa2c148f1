"""Serialize each centroid as one binary row.

Spark stores and shuffles this format much faster than one row per entry.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from topicmill.functions.batches import lengths_to_offsets

PACKED_SCHEMA = "_fit long, cluster_id long, width long, indices binary, weights binary"
UNPACKED_SCHEMA = (
    "_fit long, cluster_id long, indices array<int>, weights array<double>"
)
PACKED_ARROW_SCHEMA = pa.schema(
    {
        "_fit": pa.int64(),
        "cluster_id": pa.int64(),
        "width": pa.int64(),
        "indices": pa.binary(),
        "weights": pa.binary(),
    }
)

_PACKED_DTYPES = {"indices": "<i4", "weights": "<f8"}


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches from ``UNPACKED_SCHEMA`` to ``PACKED_SCHEMA``."""
    for batch in batches:
        widths = [
            int(row.values.to_numpy().max(initial=0)) + 1 for row in batch["indices"]
        ]
        vectors = [
            [np.asarray(row.values, dtype).tobytes() for row in batch[name]]
            for name, dtype in _PACKED_DTYPES.items()
        ]
        yield pa.record_batch(
            [batch["_fit"], batch["cluster_id"], widths, *vectors], PACKED_ARROW_SCHEMA
        )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches from ``PACKED_SCHEMA`` to ``UNPACKED_SCHEMA``."""
    for batch in batches:
        yield _unpack_rows(batch, np.arange(len(batch))).add_column(
            0, "_fit", batch["_fit"]
        )


def pack_fits(fits: dict[int, pa.RecordBatch]) -> pa.Table:
    """Pack the ``(cluster_id, indices, weights)`` rows of every fit into one table."""
    batches = (
        rows.append_column("_fit", np.full(len(rows), fit))
        for fit, rows in fits.items()
    )
    return pa.Table.from_batches(pack(batches), PACKED_ARROW_SCHEMA)


def unpack_fits(packed: pa.Table) -> dict[int, pa.RecordBatch]:
    """Unpack the output of :func:`pack_fits`, sorted by fit and cluster id."""
    keys = packed["_fit"].to_numpy()
    order = np.lexsort((packed["cluster_id"].to_numpy(), keys))
    fits, starts = np.unique(keys[order], return_index=True)
    return {
        int(fit): _unpack_rows(packed, row_indices)
        for fit, row_indices in zip(fits, np.split(order, starts[1:]))
    }


def _unpack_rows(
    packed: pa.Table | pa.RecordBatch, row_indices: np.ndarray
) -> pa.RecordBatch:
    columns = {"cluster_id": packed["cluster_id"].to_numpy()[row_indices]}
    for name, dtype in _PACKED_DTYPES.items():
        arrays = [
            np.frombuffer(packed[name][i].as_buffer(), dtype) for i in row_indices
        ]
        offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
        flat_values = np.concatenate([np.empty(0, dtype), *arrays])
        columns[name] = pa.ListArray.from_arrays(offsets, flat_values)
    return pa.record_batch(columns)
