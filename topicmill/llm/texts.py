"""Helpers for running NumPy code over a text column in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topicmill.functions.batches import run_start_mask
from topicmill.functions.names import temp_column_name

# Intermediate arrays use tens of bytes per character; this size keeps them in the CPU cache.
SLICE_BYTES = 256 << 10


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def add_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    source: Column | None = None,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of the source column.

    Only ``source`` (the text column by default) is sent to Python, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch, slice_size):
                columns = zip(compute(batch[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF as nondeterministic so a downstream filter on its result does not run it twice.
    compute_udf = F.arrow_udf(compute_slices, return_type).asNondeterministic()
    struct_col = temp_column_name()
    computed = df.withColumn(
        struct_col, compute_udf(text_or_empty() if source is None else source)
    )
    return flatten_struct(computed, struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns of the same name."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def slice_by_size(values: pa.Array, target_size: int) -> list[slice]:
    """Return row slices of a string or list array, each about ``target_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // target_size)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_size`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], target_size):
            yield batch[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
