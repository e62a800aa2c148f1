"""Vocabularies that map terms to vector indices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.operators.ranking import add_row_number
from topicmill.sources.folders import IterationCheckpointer, materialize

MAX_TERMS = 1 << 18
VOCABULARY_SCHEMA = "term_index bigint, term string"


def build_vocabulary(
    counts: DataFrame, max_terms: int = MAX_TERMS, min_doc_count: int = 1
) -> DataFrame:
    """Index the ``max_terms`` most frequent terms from 0, by descending count and then by term.

    ``counts`` is the output of ``count_terms``. The result prepends ``term_index`` to its columns.
    """
    order = [F.desc("term_count"), "term"]
    if min_doc_count > 1:
        counts = counts.filter(F.col("doc_count") >= min_doc_count)
    checkpointer = IterationCheckpointer(counts.sparkSession)
    candidates = _drop_long_tail(checkpointer.store(counts), max_terms)
    indexed = add_row_number(candidates, order, "term_index")
    checkpointer.clear()
    return indexed.filter(F.col("term_index") < max_terms)


def extend_vocabulary(
    vocabulary: DataFrame, counts: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Append the most frequent out-of-vocabulary terms after the highest existing index.

    Existing indices are preserved, so stored vectors stay valid. Returns ``(term, term_index,
    term_count, is_new)``, where ``term_count`` comes from ``counts`` and defaults to 0.
    """
    counts = materialize(counts.select("term", "term_count"))
    known_terms = vocabulary.select("term", "term_index")
    next_index = known_terms.agg(F.coalesce(F.max("term_index") + 1, F.lit(0))).first()[
        0
    ]
    existing = known_terms.join(counts, "term", "left").fillna(0, "term_count")
    added = build_vocabulary(
        counts.join(known_terms, "term", "anti"), max(0, max_terms - next_index)
    )
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumns(
            {"term_index": F.col("term_index") + next_index, "is_new": F.lit(True)}
        )
    )


def _drop_long_tail(counts: DataFrame, max_terms: int) -> DataFrame:
    """Keep the ``max_terms`` most frequent terms, including ties at the cutoff."""
    # N occurrences yield fewer than sqrt(2N) distinct counts, so the histogram is small.
    histogram = counts.groupBy("term_count").count()
    running_total = F.sum("count").over(Window.orderBy(F.desc("term_count")))
    cutoffs = histogram.withColumn("as_common", running_total).filter(
        F.col("as_common") >= max_terms
    )
    min_count = cutoffs.agg(F.max("term_count")).first()[0]
    return counts.filter(F.col("term_count") >= (min_count or 0))
