"""Readers for JSON Lines dumps that may contain malformed lines.

Spark's JSON reader also accepts arrays and objects with trailing text, and it rejects field names
that differ only in case. Dumps are therefore read as text, and only lines that contain exactly
one object are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_EXACT_TYPES = {"integer": LongType(), "boolean": BooleanType()}


def is_object(line: Column) -> Column:
    """Return whether a line is exactly one valid JSON object."""

    def count_elements(suffix: str) -> Column:
        json_array = F.concat(F.lit("["), line, F.lit(suffix))
        return F.array_size(
            F.from_json(json_array, "array<struct<>>", _STRICT_JSON_OPTIONS)
        )

    # Inside an array, trailing text is a parse error unless an extra "]" closes the array first.
    is_fully_parsed = ~line.contains("]") | count_elements(",{}]").eqNullSafe(2)
    return line.rlike(r"^\s*\{") & count_elements("]").eqNullSafe(1) & is_fully_parsed


def is_malformed(line: Column) -> Column:
    """Return whether a line is neither blank nor exactly one valid JSON object."""
    return line.rlike(r"\S") & ~is_object(line)


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under ``path`` that are exactly one JSON object into a ``value`` column."""
    return spark.read.text(path).filter(is_object(F.col("value")))


def parse_objects(json_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the top-level fields in ``schema``. Missing fields are null and extras are ignored."""
    return json_df.select(
        F.inline(F.array(F.from_json("value", schema, _STRICT_JSON_OPTIONS)))
    )


def profile_fields(json_df: DataFrame) -> DataFrame:
    """Return the JSON type (``kind``) and non-null count (``n_values``) per top-level ``field``.

    The types are integer, float, boolean, object, array and string. A mix of integers and floats
    widens to float. Any other mix, or an all-null field, falls back to string.
    """
    # Prefix every string with "s" so that quoted values can still be identified after parsing.
    tagged_json = F.regexp_replace("value", _STRING_LITERAL_PATTERN, '"s$1"')
    records = json_df.select(
        F.from_json(tagged_json, "map<string,string>").alias("record")
    )
    fields = records.withColumn(
        "key", F.explode(F.array_distinct(F.map_keys("record")))
    )
    value = F.col("record")[F.col("key")]
    field_types = fields.select(
        F.substr("key", F.lit(2)).alias("field"), _infer_json_type(value).alias("kind")
    )

    distinct_types = F.sort_array(F.collect_set("kind"))
    common_type = (
        F.when(F.size(distinct_types) == 1, F.get(distinct_types, 0))
        .when(distinct_types == F.lit(["float", "integer"]), "float")
        .otherwise("string")
    )
    return field_types.groupBy("field").agg(
        common_type.alias("kind"), F.count("kind").alias("n_values")
    )


def infer_schema(json_df: DataFrame, fields: Sequence[str]) -> StructType:
    """Infer the types of ``fields`` from all lines.

    Floats, nested values and mixed types are kept as JSON text so that ids never lose precision.
    """
    profile = profile_fields(json_df).filter(F.col("field").isin(*fields))
    field_types = {row.field: row.kind for row in profile.collect()}
    return StructType(
        [
            StructField(name, _EXACT_TYPES.get(field_types.get(name), StringType()))
            for name in fields
        ]
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .when(value.isNotNull(), "float")
    )
