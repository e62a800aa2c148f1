"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

The input tables are listed in ``SCHEMAS``. Constants ending in ``_SQL`` hold the DuckDB equivalent
of the preceding query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    byte_bpe,
    decontamination,
    language_id,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from topicmill.llm.texts import text_or_empty
from topicmill.operators.partitioning import repartition_small_input
from topicmill.sources.folders import join_path, scratch_folder
from topicmill.sources.small_tables import small_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_SCORE_COLUMNS = ["doc_id", "held_out", "score", "predicted"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, ignoring columns that are not in its schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        join_path(data_dir, f"{table_name}.parquet")
    )


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC-32 of its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity training labels, holding out one of five folds."""
    return _read_labels(spark, data_dir, "toxic").filter(~held_out(5, 0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rules = small_table(spark, URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    documents = _read_documents(spark, data_dir)
    train_labels = _read_labels(spark, data_dir, "quality").filter(~held_out(3, 1))
    scored = quality_rules.apply_rules(
        documents, quality_rules.fit_rules(documents, train_labels)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and best-match overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "lcs_share")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards with balanced row counts, clustered by language, source and length.

    Returns each document's shard and slot, with its size and checksum as read back from the shards.
    """
    documents = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        documents, ["lang", "source", "n_chars"], shards=24
    )
    text_bytes = text_or_empty().cast("binary")
    return sharding.write_shards(sharded, scratch_folder(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes; return per-document counts and output hashes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.add_deduplicated_text(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of three folds held out, then score all documents."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", held_out(3, 1))
    train_labels = _read_labels(spark, data_dir, "quality").filter(~held_out(3, 1))
    model = quality_classifier.fit_quality_model(documents, train_labels)
    return quality_classifier.score_quality(documents, model).select(*_SCORE_COLUMNS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score all documents."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", held_out(5, 0))
    model = toxicity.train_toxicity_model(documents, toxicity_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(*_SCORE_COLUMNS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with one of three folds held out."""
    documents = _read_documents(spark, data_dir).withColumn("held_out", held_out(3, 1))
    profiles = language_id.fit_profiles(documents.filter(~F.col("held_out")))
    predictions = language_id.identify_languages(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = byte_bpe.encode_and_decode(
        _read_documents(spark, data_dir), byte_bpe.ByteBpe.from_rank_file()
    )
    return tokenized.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
