"""Exact and bounded-error term counts for a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.batches import coalesce_batches, with_memory_release
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer, TermReader
from topicmill.operators.joins import copies
from topicmill.operators.ranking import top_n_per_group, top_n_rows

_COUNT_BATCH_BYTES = 8 << 20
# Sketches of 2**15 hashes have a standard error of about half a percent.
_SKETCH_BITS = 15


def count_terms(
    documents: DataFrame, analyzer: Analyzer, by: str | None = None
) -> DataFrame:
    """Compute ``term_count`` and ``doc_count`` per ``term``, optionally within each ``by`` group.

    ``documents`` is a batch or streaming DataFrame with a ``text`` column and an optional
    ``copies`` weight column. Only counts are shuffled, never texts or individual tokens.
    """
    partial_counts = _compute_partial_counts(documents, analyzer, by).filter(
        F.col("term").isNotNull()
    )
    return partial_counts.groupBy(*([by] if by else []), "term").agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_count").alias("doc_count")
    )


def count_word_forms(
    documents: DataFrame, analyzer: Analyzer, by: str | None = None
) -> DataFrame:
    """Return each unstemmed ``token`` that maps to a term, with its ``term`` and ``token_count``."""
    unstemmed = Analyzer(stemming=False, pattern=analyzer.pattern, gaps=analyzer.gaps)
    counts = count_terms(documents, unstemmed, by).drop("doc_count")
    forms = counts.withColumnsRenamed({"term": "token", "term_count": "token_count"})
    return drop_nulls(
        forms.withColumn("term", F.explode_outer(analyzer.terms("token"))), "term"
    )


def build_stem_dictionary(documents: DataFrame) -> DataFrame:
    """Return each token with its stem, its count, and the total count for that stem."""
    forms = count_word_forms(documents, Analyzer()).withColumnRenamed("term", "stem")
    stem_count = F.sum("token_count").over(Window.partitionBy("stem"))
    return forms.select("token", "stem", "token_count", stem_count.alias("stem_count"))


def find_top_and_bottom_terms(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` least and ``n`` most frequent terms, with ``direction`` and ``rank``."""
    bottom_terms = top_n_rows(counts, n, [F.asc("term_count"), "term"], "rank")
    top_terms = top_n_rows(counts, n, [F.desc("term_count"), "term"], "rank")
    return bottom_terms.withColumn("direction", F.lit("rarest")).unionByName(
        top_terms.withColumn("direction", F.lit("commonest"))
    )


def find_frequent_terms(
    documents: DataFrame,
    analyzer: Analyzer,
    by: str,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Find heavy hitters: terms with at least ``min_share`` of a group's ``n_terms`` occurrences.

    Terms below ``max_error`` of the group's occurrences in a batch are pruned from that batch,
    so the long tail is never shuffled. ``est_freq`` therefore undercounts by less than
    ``max_error * n_terms``, and terms within that margin of the threshold may also be returned.
    """
    if not 0 <= max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    threshold = min_share - max_error
    partial_counts = _compute_partial_counts(documents, analyzer, by, max_error)
    counts = partial_counts.groupBy(by, "term").agg(
        F.sum("term_count").alias("est_freq")
    )
    # At most 1 / threshold terms can qualify. The group's totals row ranks ahead of them.
    candidates = top_n_per_group(
        counts, [by], int(1 / threshold) + 2, [F.desc("est_freq")], "rank"
    )
    n_terms = F.max("est_freq").over(Window.partitionBy(by))
    return candidates.select(by, "term", "est_freq", n_terms.alias("n_terms")).filter(
        F.col("term").isNotNull() & (F.col("est_freq") >= threshold * F.col("n_terms"))
    )


def estimate_vocabulary_growth(
    documents: DataFrame, analyzer: Analyzer, period: str
) -> DataFrame:
    """Return ``n_docs`` and estimated distinct terms, current and cumulative, per ``period``.

    Theta sketches are used because their estimates depend only on the set of terms.
    """
    sketches = (
        _compute_partial_counts(documents, analyzer, period)
        .groupBy(period)
        .agg(
            F.sum(F.when(F.col("term").isNull(), F.col("doc_count"))).alias("n_docs"),
            F.theta_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_BITS).over(
        Window.orderBy(period)
    )
    return sketches.select(
        period,
        "n_docs",
        F.theta_sketch_estimate("sketch").alias("est_terms"),
        F.theta_sketch_estimate(cumulative_sketch).alias("est_terms_so_far"),
    )


def _compute_partial_counts(
    documents: DataFrame, analyzer: Analyzer, by: str | None, min_share: float = 0.0
) -> DataFrame:
    """Count terms per batch and group, adding a totals row with a null term for each group."""
    texts = documents.select(
        (F.col(by) if by else F.lit(0)).alias("group"),
        copies(documents).alias("copies"),
        analyzer.task_input("text").alias("text"),
    )
    reader_factory = analyzer.reader_factory()

    @with_memory_release
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_factory()
        for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
            yield from _count_batch(batch, reader, min_share)

    group_type = texts.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, term string, term_count bigint, doc_count bigint"
    return texts.mapInArrow(count_partition, schema).withColumnRenamed(
        "group", by or "group"
    )


def _count_batch(
    batch: pa.RecordBatch, reader: TermReader, min_share: float
) -> Iterator[pa.RecordBatch]:
    names = ["group", "term", "term_count", "doc_count"]
    encoded = batch["group"].dictionary_encode(null_encoding="encode")
    groups = encoded.dictionary
    row_group_ids = encoded.indices.to_numpy().astype(np.int64)
    row_weights = batch["copies"].to_numpy()
    occurrences = reader.read(batch["text"])
    n_terms = max(1, len(occurrences.terms))

    pairs, freqs = np.unique(
        occurrences.rows * n_terms + occurrences.codes, return_counts=True
    )
    rows, codes = np.divmod(pairs, n_terms)
    agg_keys = pa.array(row_group_ids[rows] * n_terms + codes).dictionary_encode()
    group_ids, term_ids = np.divmod(agg_keys.dictionary.to_numpy(), n_terms)
    term_count = _sum_by_index(
        agg_keys.indices.to_numpy(), freqs * row_weights[rows], len(group_ids)
    )
    doc_count = _sum_by_index(
        agg_keys.indices.to_numpy(), row_weights[rows], len(group_ids)
    )

    total_terms = _sum_by_index(group_ids, term_count, len(groups))
    total_docs = _sum_by_index(row_group_ids, row_weights, len(groups))
    yield pa.record_batch(
        [groups, pa.nulls(len(groups), pa.string()), total_terms, total_docs], names
    )
    counts = [
        groups.take(group_ids),
        occurrences.terms.take(term_ids),
        term_count,
        doc_count,
    ]
    yield pa.record_batch(counts, names).filter(
        term_count >= min_share * total_terms[group_ids]
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums
