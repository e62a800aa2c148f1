"""Conversions between vector formats: sparse, dense and exploded (one row per entry)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.vectors import (
    dense_indices,
    is_finite,
    nonzero_indices,
    gather_elements,
    to_dense,
)

VECTOR_COLUMNS = ("indices", "weights")


def non_vector_columns(vectors: DataFrame) -> list[str]:
    """Return all column names except ``indices`` and ``weights``."""
    return [name for name in vectors.columns if name not in VECTOR_COLUMNS]


def explode_entries(vectors: DataFrame) -> DataFrame:
    """Explode vectors to one ``(term_index, weight)`` row per stored entry, other columns first.

    An empty vector yields one row with a null ``term_index`` and weight 0.
    """
    pairs = F.inline_outer(F.arrays_zip(*VECTOR_COLUMNS)).alias("term_index", "weight")
    return vectors.select(*non_vector_columns(vectors), pairs).withColumns(
        {
            "term_index": F.col("term_index").cast("long"),
            "weight": F.coalesce("weight", F.lit(0.0)),
        }
    )


def from_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Invert :func:`explode_entries`. Group size is bounded by the vector width."""
    pair = F.struct("term_index", "weight").cast("struct<index: int, weight: double>")
    pairs = F.sort_array(F.collect_list(F.when(F.col("term_index").isNotNull(), pair)))
    aggregated = entries.groupBy(*keys).agg(pairs.alias("pairs"))
    return aggregated.select(
        *keys,
        F.col("pairs.index").alias("indices"),
        F.col("pairs.weight").alias("weights"),
    )


def from_dense(df: DataFrame, column: str) -> DataFrame:
    """Replace an array column with ``width``, ``indices`` and ``weights``, keeping explicit zeros.

    Rows whose array is null or contains a null, NaN or infinite element are dropped.
    """
    values = F.col(column).cast("array<double>")
    return df.filter(is_finite(values)).select(
        *(name for name in df.columns if name != column),
        F.size(values).alias("width"),
        dense_indices(values).alias("indices"),
        values.alias("weights"),
    )


def as_dense(vectors: DataFrame, column: str) -> DataFrame:
    """Replace ``indices`` and ``weights`` with a dense array column of length ``width``."""
    values = to_dense(F.col("width"), F.col("indices"), F.col("weights"))
    return vectors.select(*non_vector_columns(vectors), values.alias(column))


def drop_zeros(vectors: DataFrame) -> DataFrame:
    """Remove the stored entries whose weight is zero."""
    nonzero = nonzero_indices("weights")
    return vectors.withColumns(
        {name: gather_elements(name, nonzero) for name in VECTOR_COLUMNS}
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the first vector for each ``doc_id``, ordered by indices and then weights."""
    deduplicated = vectors.groupBy("doc_id").agg(
        F.min(F.struct(*VECTOR_COLUMNS)).alias("vector")
    )
    return deduplicated.select("doc_id", "vector.*")
