"""Parquet feature stores of ``(doc_id, features)`` rows with MLlib-compatible vectors."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.batches import with_memory_release
from topicmill.functions.vectors import nonzero_indices, gather_elements
from topicmill.sources.folders import Location

# MLlib's type tag for sparse vectors.
_SPARSE_VECTOR_TYPE = 0
_DELIVERY_PREFIX = "delivery="
_COMMIT_MARKER = "_DELIVERED"


def as_ml_vectors(vectors: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Convert ``(doc_id, width, indices, weights)`` to ``doc_id`` and sparse MLlib ``features``."""
    features = F.struct(
        F.lit(_SPARSE_VECTOR_TYPE).cast("byte").alias("type"),
        F.col("width").alias("size"),
        F.col("indices"),
        F.col("weights").alias("values"),
    )
    # SQL cannot cast a struct to VectorUDT, but both have the same Arrow representation.
    structs = vectors.select("doc_id", features.alias("features"), *extra_cols)
    schema = _store_schema("doc_id", "features", vectors.select(*extra_cols).schema)
    return structs.mapInArrow(lambda batches: batches, schema)


def make_ml_vectors(df: DataFrame, vectorize: Callable, n_features: int) -> DataFrame:
    """Vectorize rows in Python and return them in the :func:`as_ml_vectors` format.

    ``vectorize`` maps a task's Arrow batches of ``df`` to ``(doc_id, indices, weights)`` arrays.
    Converting them in a separate step would require a second Python worker per core.
    """

    @with_memory_release
    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, indices, weights in vectorize(batches):
            types = np.full(len(ids), _SPARSE_VECTOR_TYPE, np.int8)
            sizes = np.full(len(ids), n_features, np.int32)
            features = pa.StructArray.from_arrays(
                [types, sizes, indices, weights], ["type", "size", "indices", "values"]
            )
            yield pa.record_batch(
                [ids.cast(pa.int64()), features], ["doc_id", "features"]
            )

    return df.mapInArrow(
        convert_batches, _store_schema("doc_id", "features", StructType())
    )


def write_vectors(
    vectors: DataFrame,
    path: str,
    mode: str = "errorifexists",
    extra_cols: Sequence[str] = (),
) -> None:
    """Write ``(doc_id, width, indices, weights)`` rows as sparse vectors, plus any ``extra_cols``.

    The input may instead have an MLlib ``features`` column in place of the three vector columns.
    """
    features_df = (
        as_ml_vectors(vectors, extra_cols) if "indices" in vectors.columns else vectors
    )
    features_df.select("doc_id", "features", *extra_cols).write.mode(mode).parquet(path)


def read_vectors(
    spark: SparkSession,
    *paths: str,
    id_column: str = "doc_id",
    vector_column: str = "features",
    extra_schema: str = "struct<>",
) -> DataFrame:
    """Read sparse or dense vectors as ``(doc_id, width, indices, weights)``, dropping zero entries.

    ``extra_schema`` is the DDL schema of any additional columns to read.
    """
    extra_fields = StructType.fromDDL(extra_schema)
    df = spark.read.schema(
        _store_schema(id_column, vector_column, extra_fields)
    ).parquet(*paths)
    vector = F.unwrap_udt(F.col(vector_column))
    is_dense = vector["type"] != _SPARSE_VECTOR_TYPE
    values = vector["values"]
    has_zeros = F.array_contains(values, 0.0)
    indices = (
        F.when(is_dense, nonzero_indices(values))
        .when(has_zeros, gather_elements(vector["indices"], nonzero_indices(values)))
        .otherwise(vector["indices"])
    )
    return df.select(
        F.col(id_column).alias("doc_id"),
        F.when(is_dense, F.size(values)).otherwise(vector["size"]).alias("width"),
        indices.alias("indices"),
        F.array_remove(values, 0.0).alias("weights"),
        *extra_fields.names,
    )


def append_delivery(vectors: DataFrame, store_path: str, delivery_id: str) -> bool:
    """Idempotently append a delivery to the feature store and return whether it was written.

    Each attempt writes to its own directory, which becomes visible once the commit marker points
    to it. An interrupted delivery is therefore safe to retry, and existing data is never modified.
    """
    delivery_dir = (
        Location(vectors.sparkSession, store_path)
        / f"{_DELIVERY_PREFIX}{quote(delivery_id, '')}"
    )
    if _get_committed_path(delivery_dir):
        return False
    attempt = f"attempt-{uuid.uuid4().hex}"
    write_vectors(vectors, (delivery_dir / attempt).path)
    (delivery_dir / _COMMIT_MARKER).write_note(
        {"delivery": delivery_id, "attempt": attempt}
    )
    return True


def read_deliveries(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the vectors of all committed deliveries in a feature store."""
    root = Location(spark, store_path)
    delivery_dirs = [
        root / name for name in root.names() if name.startswith(_DELIVERY_PREFIX)
    ]
    return read_vectors(spark, *filter(None, map(_get_committed_path, delivery_dirs)))


def _get_committed_path(folder: Location) -> str | None:
    """Return a delivery's data path, or None if it is uncommitted.

    The path is the attempt directory named in the commit marker, or ``folder`` if none is named.
    """
    marker = (folder / _COMMIT_MARKER).read_note()
    return None if marker is None else (folder / marker.get("attempt", "")).path


def _store_schema(
    id_column: str, vector_column: str, extra_fields: StructType
) -> StructType:
    base_fields = StructType().add(id_column, "long").add(vector_column, VectorUDT())
    return StructType([*base_fields, *extra_fields])
