"""Bag-of-words vectors over a fixed vocabulary."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import SparseRows, lists_by_row, with_memory_release
from topicmill.functions.predicates import drop_nulls
from topicmill.functions.text import Analyzer, TermOccurrences
from topicmill.functions.vectors import total, l2_normalize
from topicmill.operators.joins import join_skewed
from topicmill.operators.ranking import add_unique_id
from topicmill.operators.vector_forms import (
    VECTOR_COLUMNS,
    from_entries,
    explode_entries,
)
from topicmill.session import max_broadcast_bytes
from topicmill.sources.feature_store import as_ml_vectors, make_ml_vectors
from topicmill.sources.small_tables import collect_if_small

_TERM_OVERHEAD_BYTES = 12
_BYTES_PER_INDEX_MAPPING = 16


class Vectorizer:
    """Vectorizes each row's ``text`` using a ``(term, term_index)`` vocabulary.

    A vocabulary within the broadcast limit is looked up map-side, which avoids a shuffle
    and also works on streams. A larger one falls back to a join.
    """

    def __init__(self, vocabulary: DataFrame, analyzer: Analyzer):
        spark = vocabulary.sparkSession
        self.analyzer = analyzer
        self.vocabulary = vocabulary.select("term", "term_index")
        width, size_bytes = self.vocabulary.agg(
            F.max("term_index") + 1,
            F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES),
        ).first()
        self.width = width or 0
        self._shared = None
        if (size_bytes or 0) <= max_broadcast_bytes(spark):
            self._shared = spark.sparkContext.broadcast(
                self.vocabulary.toArrow().combine_chunks()
            )

    def count_vectors(self, documents: DataFrame) -> DataFrame:
        """Add ``n_terms``, plus in-vocabulary term counts as ``indices`` and ``weights``."""
        if self._shared is None:
            return self._count_by_join(documents)
        return self._count_in_tasks(documents, scaled=False)

    def unit_vectors(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """Replace ``text`` with L2-normalized counts. Rows with no known terms get empty vectors."""
        if self._shared is None:
            vectors = self._count_by_join(documents).withColumn(
                "weights", l2_normalize("weights")
            )
        else:
            vectors = self._count_in_tasks(documents, scaled=True)
        return vectors.drop("n_terms", *([] if keep_text else ["text"]))

    def ml_vectors(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the output of :meth:`unit_vectors` as sparse MLlib ``features``."""
        if self._shared is None:
            vectors = self.unit_vectors(documents.select("doc_id", "text"))
            return as_ml_vectors(vectors.withColumn("width", F.lit(self.width)))
        reader_factory = self.analyzer.reader_factory()
        vocabulary_bc = self._shared

        def vectorize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Array, ...]]:
            reader = reader_factory()
            for batch in batches:
                occurrences = reader.read(batch["text"])
                vectors = _count_known_terms(
                    occurrences, vocabulary_bc.value, len(batch), scaled=True
                )
                yield batch["doc_id"], *map(vectors.field, VECTOR_COLUMNS)

        texts = documents.select(
            "doc_id", self.analyzer.task_input("text").alias("text")
        )
        return make_ml_vectors(texts, vectorize, self.width)

    def name_terms(self, entries: DataFrame) -> DataFrame:
        """Look up the ``term`` for each ``term_index``. A null index yields a null term."""
        if self._shared is not None:
            return entries.join(F.broadcast(self.vocabulary), "term_index", "left")
        matched = join_skewed(
            drop_nulls(entries, "term_index"), self.vocabulary, ["term_index"]
        )
        return matched.unionByName(
            entries.filter(F.isnull("term_index")), allowMissingColumns=True
        )

    def _count_in_tasks(self, documents: DataFrame, scaled: bool) -> DataFrame:
        reader_factory = self.analyzer.reader_factory()
        vocabulary_bc = self._shared

        @F.arrow_udf(
            "struct<n_terms: bigint, indices: array<int>, weights: array<double>>"
        )
        @with_memory_release
        def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader = reader_factory()
            for texts in batches:
                yield _count_known_terms(
                    reader.read(texts), vocabulary_bc.value, len(texts), scaled
                )

        vectorized = documents.withColumn(
            "_vector", vectorize(self.analyzer.task_input("text"))
        )
        return vectorized.select(*documents.columns, "_vector.*")

    def _count_by_join(self, documents: DataFrame) -> DataFrame:
        tokenized = add_unique_id(
            documents.withColumn("_terms", self.analyzer.terms("text")), "_row"
        )
        occurrences = tokenized.select("_row", F.explode("_terms").alias("term"))
        counts = occurrences.groupBy("_row", "term").agg(
            F.count("*").alias("term_count")
        )
        with_lengths = tokenized.withColumn(
            "n_terms", F.size("_terms").cast("long")
        ).drop("_terms")
        return attach_count_vectors(with_lengths, counts, self.vocabulary, "_row").drop(
            "_row"
        )


def attach_count_vectors(
    df: DataFrame, counts: DataFrame, vocabulary: DataFrame, key: str
) -> DataFrame:
    """Build count vectors from ``(key, term, term_count)`` rows and left join them to ``df``."""
    known_counts = join_skewed(
        counts, vocabulary.select("term", "term_index"), ["term"]
    )
    vectors = from_entries(known_counts.withColumnRenamed("term_count", "weight"), key)
    return df.join(vectors, key, "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in VECTOR_COLUMNS}
    )


def remap_term_indices(vectors: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each entry's ``term_index`` to its ``new_index``, dropping unmapped entries.

    A mapping within the broadcast limit is looked up map-side. A larger one falls back to a join.
    """
    spark = vectors.sparkSession
    mapping = mapping.select("term_index", "new_index")
    collected = collect_if_small(
        mapping, max_broadcast_bytes(spark) // _BYTES_PER_INDEX_MAPPING
    )
    if collected is None:
        with_ids = add_unique_id(vectors, "_row")
        entries = explode_entries(with_ids.select("_row", *VECTOR_COLUMNS))
        entries = entries.toDF("_row", "term", "term_count")
        base_df = with_ids.drop(*VECTOR_COLUMNS)
        lookup = mapping.toDF("term", "term_index")
        return attach_count_vectors(base_df, entries, lookup, "_row").select(
            vectors.columns
        )
    mapping_bc = spark.sparkContext.broadcast(collected)

    def remap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = pc.index_in(
                batch["indices"].flatten().cast(pa.int64()), mapping_bc.value[0]
            )
            indices = (
                mapping_bc.value[1]
                .take(positions)
                .fill_null(-1)
                .to_numpy()
                .astype(np.int32)
            )
            original = SparseRows(batch)
            rows = original.per_entry(np.arange(len(batch)))
            order = np.lexsort((indices, rows))
            order = order[indices[order] >= 0]
            remapped = {
                name: lists_by_row(rows[order], values[order], len(batch))
                for name, values in zip(VECTOR_COLUMNS, (indices, original.weights))
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | remapped
            )

    return vectors.mapInArrow(remap_partition, vectors.schema)


def compute_vocabulary_coverage(
    documents: DataFrame, vectorizer: Vectorizer, by: str
) -> DataFrame:
    """Count documents, terms, out-of-vocabulary terms and empty vectors per group."""
    n_unknown = F.sum(F.col("n_terms") - total("weights").cast("long"))
    coverage = (
        vectorizer.count_vectors(documents)
        .groupBy(by)
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("n_terms").alias("n_terms"),
            n_unknown.alias("n_unknown"),
            F.count_if(F.size("weights") == 0).alias("n_empty"),
        )
    )
    return coverage.withColumn("unknown_share", F.try_divide("n_unknown", "n_terms"))


def _count_known_terms(
    occurrences: TermOccurrences, vocabulary: pa.Table, n_rows: int, scaled: bool
) -> pa.StructArray:
    # Filter first to avoid building a hash table of the whole vocabulary for every batch.
    batch_vocab = vocabulary.filter(pc.is_in(vocabulary["term"], occurrences.terms))
    positions = pc.index_in(occurrences.terms, batch_vocab["term"])
    term_indices = (
        batch_vocab["term_index"]
        .take(positions)
        .fill_null(-1)
        .to_numpy()[occurrences.codes]
    )
    pairs = (occurrences.rows << 32 | term_indices)[term_indices >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    rows = pairs >> 32
    indices = pairs.astype(np.int32)
    weights = counts.astype(np.float64)
    if scaled:
        weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
    return pa.StructArray.from_arrays(
        [
            np.bincount(occurrences.rows, minlength=n_rows),
            lists_by_row(rows, indices, n_rows),
            lists_by_row(rows, weights, n_rows),
        ],
        ["n_terms", *VECTOR_COLUMNS],
    )
