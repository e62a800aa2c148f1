"""DataFrame helpers shared by the operators: join keys, binary search and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.names import temp_column_name
from topicmill.llm.texts import text_or_empty
from topicmill.session import get_shuffle_partitions

_SAMPLED_ROWS_PER_RANGE = 100


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even with duplicate or null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def join_on_document_key(
    documents: DataFrame, results: DataFrame, result_col: str
) -> DataFrame:
    """Left join ``result_col`` from ``results``, which has at most one row per ``document`` key."""
    key_col = temp_column_name()
    keyed = results.select(F.col("document").alias(key_col), result_col)
    return (
        documents.drop(result_col)
        .join(keyed, document_key() == F.col(key_col), "left")
        .drop(key_col)
    )


def compute_range_boundaries(df: DataFrame, sort_key: Column, weight: Column) -> list:
    """Return ascending boundaries of weight-balanced ranges, at most one per shuffle partition.

    Boundaries are estimated from about 100 rows per partition, sampled with probability
    proportional to weight. They only affect which task processes a row.
    """
    num_partitions = get_shuffle_partitions(df)
    total_weight = df.agg(F.sum(weight)).first()[0] or 1
    sampled = df.filter(
        F.rand(0) < weight * (num_partitions * _SAMPLED_ROWS_PER_RANGE / total_weight)
    )
    sampled_keys = sorted(row[0] for row in sampled.select(sort_key).collect())
    step = max(_SAMPLED_ROWS_PER_RANGE, -(-len(sampled_keys) // num_partitions))
    return sampled_keys[step::step]


def search_sorted_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of size ``length``; 0 for a null value."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance) if length else F.lit(0)


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values; conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_examples`` labelled ids, sampled by hash.

    Null ids are ignored. The sampled ids are broadcast to avoid shuffling the text.
    """
    matched_labels = clean_binary_labels(labels).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = F.broadcast(sample_by_hash(matched_labels, max_examples))
    return documents.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")


def deduplicate_by_doc_id(examples: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` so that duplicates cannot make a sample exceed its size limit."""
    return (
        examples.groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("row"))
        .select("row.*")
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``doc_id`` hashes.

    Prefilters on a hash threshold, so the sort only merges about twice that many rows.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return (
        df.filter(id_hash / 2.0**64 + 0.5 < fraction)
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )
