"""Exact substring deduplication using suffix arrays built with deep-shallow sorting.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022): a byte is
removed if it falls within a window of ``length`` bytes that also occurs at any other position.

1. Split texts into fragments (see :mod:`topicmill.llm.fragments`) and count their cores. A fragment
   with a unique core cannot match any other, so its bytes are never shuffled.
2. Partition the remaining fragments by core. Each task builds suffix arrays over a bounded block of
   fragments and finds duplicates from their common prefixes. Hashes are only used for partitioning;
   matches are determined by comparing bytes.
3. Salt skewed cores across several tasks. Each task splits one copy of every distinct fragment into
   finer fragments with longer cores, and step 2 is repeated on those.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.functions.names import temp_column_name
from topicmill.llm.fragments import (
    FragmentConfig,
    SortedFragments,
    split_into_fragments,
)
from topicmill.llm.tables import join_on_document_key, document_key
from topicmill.llm.texts import split_batches, text_or_empty, flatten_struct
from topicmill.operators.joins import salted_join
from topicmill.sources.folders import materialize, temporary_tables

_DOCUMENT_KEY_SCHEMA = "document struct<id: long, digest: long>"
_FRAGMENT_POSITION_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, core long, start int, size int, pivot int, times int"
)
# A row is either a duplicate span (non-null end) or a fragment for the next iteration.
_SORT_RESULT_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, start int, end int, core long, pivot int, bytes binary"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"

_FRAGMENTS_PER_BLOCK = 20_000
_NARROWING = 13


def find_duplicate_spans(
    documents: DataFrame, length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Return ``(document, spans)``: the maximal duplicate byte spans of each document that has any.

    ``document`` is a :func:`~topicmill.llm.tables.document_key`. ``max_group`` is the approximate
    limit on fragments per core that a task sorts together; it does not affect the result.
    """
    if length < 1 or max_group < 2:
        raise ValueError("need length >= 1 and max_group >= 2")
    texts = documents.select(document_key().alias("document"), text_or_empty())
    config = FragmentConfig(length, width=length - max(1, length // 4) + 1)
    with temporary_tables() as store:
        positions = store(_places(texts, config))
        fragments, span_dfs = _extract_shared_fragments(texts, positions, store), [
            _find_periodic_spans(positions, length)
        ]
        while True:
            next_config = FragmentConfig(length, -(-config.width // _NARROWING))
            sort_results = store(
                _sort_fragments(fragments, config, next_config, max_group)
            )
            span_dfs.append(sort_results.select("document", "start", "end").dropna())
            pending_fragments = sort_results.where(F.col("end").isNull()).drop("end")
            if pending_fragments.isEmpty():
                return materialize(_merge_spans(reduce(DataFrame.union, span_dfs)))
            fragments = _filter_shared_cores(pending_fragments, store).withColumn(
                "origin", F.lit(0)
            )
            config = next_config


def add_deduplicated_text(
    documents: DataFrame, length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Add ``removed_spans`` (byte offsets) and the deduplicated ``kept_bytes`` and ``kept_text``.

    Every occurrence of a duplicate is removed, including the first, so duplicate rows of at least
    ``length`` bytes end up empty. Matches never span document boundaries. Null text is treated as
    empty. A span boundary may split a multibyte character; ``kept_text`` also drops the remaining
    bytes of such characters so that it is valid UTF-8.
    """
    struct_col = temp_column_name()
    return flatten_struct(
        _with_dedup_struct(documents, struct_col, length, max_group), struct_col
    )


def remove_duplicate_spans(
    documents: DataFrame, length: int = 200, max_group: int = 1024
) -> DataFrame:
    """Replace texts that have duplicate spans with ``kept_text`` and update ``n_chars`` if present.

    Documents left blank by the removal are dropped. All other rows and columns are unchanged,
    including null and empty texts.
    """
    struct_col = temp_column_name()
    is_unchanged = F.size(F.col(struct_col)["removed_spans"]) == 0
    kept_text = F.col(struct_col)["kept_text"]
    new_values = {"text": kept_text, "n_chars": F.length(kept_text)}
    updates = {
        column: F.when(is_unchanged, F.col(column)).otherwise(
            new_values[column].cast(dtype)
        )
        for column, dtype in documents.dtypes
        if column in new_values
    }
    deduplicated = _with_dedup_struct(documents, struct_col, length, max_group)
    return (
        deduplicated.where(is_unchanged | kept_text.rlike(r"\S"))
        .withColumns(updates)
        .drop(struct_col)
    )


def _with_dedup_struct(
    documents: DataFrame, struct_col: str, length: int, max_group: int
) -> DataFrame:
    """Add the output columns of :func:`add_deduplicated_text` as a single struct column."""
    duplicate_spans = find_duplicate_spans(
        documents, length, max_group
    ).withColumnRenamed("spans", struct_col)
    spans = F.coalesce(struct_col, F.array().cast(_SPANS_TYPE))

    def remove_spans(text_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text_bytes)))

        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, start + 1, F.greatest(end - start, F.lit(0))
            ).cast("string")

        def slice_whole_chars(start: Column, end: Column) -> Column:
            return slice_bytes(
                _align_to_char_boundary(text_bytes, start, 1),
                _align_to_char_boundary(text_bytes, end, -1),
            )

        return F.struct(
            spans.alias("removed_spans"),
            F.array_join(F.zip_with(starts, ends, slice_bytes), "")
            .cast("binary")
            .alias("kept_bytes"),
            F.array_join(F.zip_with(starts, ends, slice_whole_chars), "").alias(
                "kept_text"
            ),
        )

    # Bind the text to a lambda argument so it is cast to binary once rather than once per span.
    result = F.transform(F.array(text_or_empty().cast("binary")), remove_spans)[0]
    return join_on_document_key(documents, duplicate_spans, struct_col).withColumn(
        struct_col, result
    )


def _places(texts: DataFrame, config: FragmentConfig) -> DataFrame:
    """Return the position of every fragment in each text."""

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, columns = split_into_fragments(batch["text"], config)
            yield pa.record_batch(
                {"document": batch["document"].take(row_indices), **columns}
            )

    return texts.mapInArrow(compute_positions, _FRAGMENT_POSITION_SCHEMA)


def _find_periodic_spans(positions: DataFrame, length: int) -> DataFrame:
    """Return the spans of consecutively repeated fragments, where every window is a duplicate."""
    num_windows = F.col("times") * (F.col("size") - length + 1)
    end = (F.col("start") + num_windows + length - 1).alias("end")
    return positions.where(F.col("times") > 1).select("document", "start", end)


def _extract_shared_fragments(
    texts: DataFrame, positions: DataFrame, store: Callable
) -> DataFrame:
    """Return the fragments whose core occurs more than once, along with their bytes."""
    shared_positions = _filter_shared_cores(positions.drop("times"), store)
    position = F.struct("core", "start", "size", "pivot", "n_alike")
    positions_by_doc = store(
        shared_positions.groupBy("document").agg(
            F.collect_set(position).alias("places")
        )
    )
    # Duplicate rows differ only by input partition, so keep the partition id for salting later.
    partition_id = F.spark_partition_id().alias("origin")
    binary_texts = texts.select("document", F.col("text").cast("binary"), partition_id)
    exploded = binary_texts.join(positions_by_doc, "document").select(
        *binary_texts.columns, F.inline("places")
    )
    fragment_bytes = F.substring("text", F.col("start") + 1, F.col("size")).alias(
        "bytes"
    )
    return exploded.select(
        "document", "start", "core", "pivot", fragment_bytes, "n_alike", "origin"
    )


def _filter_shared_cores(fragments: DataFrame, store: Callable) -> DataFrame:
    """Drop fragments with a unique core and add the fragment count per core as ``n_alike``."""
    core_counts = fragments.groupBy("core").agg(F.count("*").alias("n_rows"))
    shared_cores = store(core_counts.where(F.col("n_rows") > 1)).withColumn(
        "n_alike", F.col("n_rows")
    )
    return salted_join(fragments, shared_cores, "core", F.struct("document", "start"))


def _sort_fragments(
    fragments: DataFrame,
    config: FragmentConfig,
    next_config: FragmentConfig,
    max_group: int,
) -> DataFrame:
    """Return the duplicate spans found by each task, plus finer fragments for the salted cores."""
    schema = to_arrow_schema(StructType.fromDDL(_SORT_RESULT_SCHEMA))

    def build_result_batch(
        block: pa.RecordBatch, row_indices: np.ndarray, columns: dict
    ) -> pa.RecordBatch:
        offsets = block["start"].to_numpy()[row_indices]
        columns |= {
            name: columns[name] + offsets for name in columns.keys() & {"start", "end"}
        }
        columns["document"] = block["document"].take(row_indices)
        arrays = [
            columns.get(field.name, pa.nulls(len(row_indices), field.type))
            for field in schema
        ]
        return pa.record_batch(arrays, schema)

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches):
            sorted_fragments = SortedFragments(
                block["bytes"], block["pivot"].to_numpy(), config
            )
            row_indices, starts, ends = sorted_fragments.repeated_spans()
            yield build_result_batch(block, row_indices, {"start": starts, "end": ends})
            is_salted = (
                block["n_alike"].to_numpy()[sorted_fragments.distinct] > max_group
            )
            yield build_result_batch(
                block,
                *sorted_fragments.split(
                    sorted_fragments.distinct[is_salted], next_config
                ),
            )

    salt = F.pmod(
        F.xxhash64("document", "start", "origin"), F.ceil(F.col("n_alike") / max_group)
    )
    salted = fragments.withColumn("group", F.xxhash64("core", salt)).drop(
        "core", "origin"
    )
    partitioned = salted.repartition("group").sortWithinPartitions("group")
    return partitioned.mapInArrow(sort_blocks, _SORT_RESULT_SCHEMA)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches sorted by ``group`` into blocks without splitting any group."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        groups = buffer["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start >= _FRAGMENTS_PER_BLOCK:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per document. A document has fewer spans than bytes."""
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.distinct()
        .withColumn("opening", new_span_start)
        .select("document", F.max("opening").over(window).alias("start"), "end")
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _align_to_char_boundary(text_bytes: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the direction of ``step``."""

    def boundary_or_null(position: Column) -> Column:
        return F.when(
            ~F.substring(text_bytes, position + 1, 1).between(b"\x80", b"\xbf"),
            position,
        )

    return F.coalesce(
        *(boundary_or_null(offset + step * n) for n in range(3)), offset + step * 3
    )
