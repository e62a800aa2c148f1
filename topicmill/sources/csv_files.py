"""Readers and writers for headerless CSV: raw corpora, cluster labels and lossless exports."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.functions.predicates import drop_nulls

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "cluster_id bigint, doc_id bigint"

_ID_PATTERN = r'^("?)([+-]?\d++)\1(?:(?<=")\s*+)?,'
# Captures the text from an opening quote up to the next unescaped quote or a trailing backslash.
_QUOTED_FIELD_PATTERN = r'^"((?:[^"\\]++|\\["\\]|\\(?!\z))*+)'
_CLOSING_QUOTE_PATTERN = r'^"("*+)\s*+(?:,|\z)'
_ESCAPED_CHAR_PATTERN = r'\\(["\\])'

# Escape quotes by doubling them and disable trimming, so that any string round-trips.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse ``(doc_id, text)`` records from the lines of a batch or streaming text source.

    A line is valid if it starts with a 64-bit id and has non-empty text. Extra fields are ignored
    and records cannot span lines. In a quoted field, a backslash escapes a quote or a backslash.
    The last quote in a sequence closes the field if only whitespace follows it. If other content
    follows, the quotes are kept in the text. An unterminated field extends to the end of the line.
    """
    return _parse_lines(lines).filter(_is_valid_document()).select("doc_id", "text")


def read_documents(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read ``(doc_id, text)`` from CSV, dropping records that are missing either field.

    By default the rules of :func:`parse_documents` apply. With ``multiline``, the files must be in
    the :func:`export_csv` format, and the text may contain line breaks.
    """
    if multiline:
        return drop_nulls(read_export(spark, path, DOCUMENT_SCHEMA))
    return parse_documents(spark.read.text(path))


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw non-blank lines that :func:`read_documents` rejects."""
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    return _parse_lines(lines).filter(~_is_valid_document()).select("value")


def write_labels(
    labels: DataFrame, path: str, by_k: bool = False, mode: str = "errorifexists"
) -> None:
    """Write ``cluster_id,doc_id`` lines, partitioned by ``k`` if ``by_k`` is set."""
    partition_cols = ["k"] if by_k else []
    writer = labels.select(*partition_cols, "cluster_id", "doc_id").write.partitionBy(
        *partition_cols
    )
    writer.mode(mode).option("partitionOverwriteMode", "static").csv(path)


def read_labels(spark: SparkSession, path: str, by_k: bool = False) -> DataFrame:
    """Read labels written by :func:`write_labels`, dropping rows with a null field.

    Filtering on ``k`` prunes the other partitions. A single partition can also be read directly.
    """
    if by_k:
        labels = spark.read.schema(f"{LABEL_SCHEMA}, k int").csv(path)
        return drop_nulls(labels.select("k", "cluster_id", "doc_id"))
    return drop_nulls(spark.read.schema(LABEL_SCHEMA).csv(path))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV that preserves whitespace and line breaks, and distinguishes null from empty.

    Fails if ``path`` exists. ``single_file`` writes from one partition, so use it for small exports.
    """
    (df.repartition(1) if single_file else df).write.options(
        **_LOSSLESS_CSV_OPTIONS
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`export_csv`."""
    # The default null marker is the empty string, which would turn quoted empty fields into nulls.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Return each raw line with its parsed ``doc_id`` and ``text``.

    Spark's CSV parser is unsuitable for raw dumps: it drops characters from badly quoted text, and
    one line with too many commas fails the job.
    """
    line = F.col("value")
    doc_id = F.regexp_extract(line, _ID_PATTERN, 2).try_cast("long")
    rest = F.substr(line, F.instr(line, ",") + 1)
    quoted = F.regexp_extract(rest, _QUOTED_FIELD_PATTERN, 1)
    unescaped = F.regexp_replace(quoted, _ESCAPED_CHAR_PATTERN, "$1")
    suffix = F.substr(rest, F.length(quoted) + 2)
    text = (
        F.when(~rest.startswith('"'), F.substring_index(rest, ",", 1))
        .when(
            suffix.rlike(_CLOSING_QUOTE_PATTERN),
            F.concat(unescaped, F.regexp_extract(suffix, _CLOSING_QUOTE_PATTERN, 1)),
        )
        .when(
            suffix.startswith('"'),
            F.concat(F.lit('"'), unescaped, F.substring_index(suffix, ",", 1)),
        )
        .otherwise(F.when(rest == '"', rest).otherwise(unescaped))
    )
    # The generator blocks predicate pushdown, which would evaluate these expressions twice.
    fields = F.struct(doc_id.alias("doc_id"), text.alias("text"))
    return lines.select(line, F.inline(F.array(fields)))


def _is_valid_document() -> Column:
    return (
        F.col("doc_id").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")
    )
