"""Topic coherence based on the co-occurrence of each cluster's top terms."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.clustering.model import Model
from topicmill.functions.text import Analyzer
from topicmill.operators.vectorize import Vectorizer
from topicmill.sources.folders import materialize

# Term presence is encoded as a bitmask in a double, which has 53 bits of precision.
MAX_TERMS_PER_CLUSTER = 53


def compute_coherence(
    summary: DataFrame, documents: DataFrame, analyzer: Analyzer, top_n: int = 10
) -> DataFrame:
    """Compute each cluster's mean normalized pointwise mutual information (NPMI).

    The mean is over all pairs of its ``top_n`` terms. A pair scores 1 if the terms always co-occur,
    0 if they are independent, and -1 if they never co-occur. Clusters with fewer than two terms are
    omitted. ``summary`` has ``(cluster_id, term_rank, term)`` rows.
    """
    if not 2 <= top_n <= MAX_TERMS_PER_CLUSTER:
        raise ValueError(f"n must lie between 2 and {MAX_TERMS_PER_CLUSTER}")
    # This unpartitioned window processes at most top_n rows per cluster.
    term_index = F.dense_rank().over(Window.orderBy("term")) - 1
    top_terms = materialize(
        summary.filter(F.col("term_rank") <= top_n).withColumn("term_index", term_index)
    )
    term_counts = top_terms.groupBy("cluster_id").agg(F.count("*").alias("n_terms"))
    n_documents = documents.count()

    def probability(indicator: Column) -> Column:
        return F.sum(F.col("count") * indicator) / max(1, n_documents)

    has_a, has_b = (F.getbit("pattern", F.col("ranks")[i]) for i in (0, 1))
    p_ab = probability(has_a * has_b)
    pmi = F.ln(F.try_divide(p_ab, probability(has_a) * probability(has_b)))
    npmi = F.when(p_ab == 0, -1.0).when(p_ab == 1, 1.0).otherwise(pmi / -F.ln(p_ab))
    return (
        _count_cooccurrence_patterns(top_terms, documents, analyzer)
        .withColumn(
            "ranks",
            F.explode(F.lit([list(pair) for pair in combinations(range(top_n), 2)])),
        )
        .groupBy("cluster_id", "ranks")
        .agg(npmi.alias("score"))
        .join(term_counts, "cluster_id")
        .filter(F.col("ranks")[1] < F.col("n_terms"))
        .groupBy("cluster_id", "n_terms")
        .agg(F.avg("score").alias("coherence"))
    )


def _count_cooccurrence_patterns(
    top_terms: DataFrame, documents: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count documents by cluster and term-presence bitmask, with one bit per term rank.

    Weighting terms by powers of two lets a dot product compute the bitmask. A document yields one
    row per cluster it shares a term with, and is never exploded into term pairs.
    """
    mask_model = Model.from_entries(
        top_terms.withColumn("weight", F.pow(2.0, F.col("term_rank") - 1))
    )
    vectorizer = Vectorizer(top_terms.select("term", "term_index").distinct(), analyzer)
    ones = F.array_repeat(F.lit(1.0), F.size("indices"))
    binary_vectors = vectorizer.count_vectors(documents).select(
        "indices", ones.alias("weights")
    )
    pairs = F.arrays_zip("cluster_ids", "scores").cast(
        "array<struct<id: long, pattern: long>>"
    )
    masks = mask_model.score_all(binary_vectors).select(
        F.inline(F.filter(pairs, lambda x: x.pattern > 0))
    )
    counts = (
        masks.toDF("cluster_id", "pattern").groupBy("cluster_id", "pattern").count()
    )
    return counts.union(top_terms.select("cluster_id", F.lit(0), F.lit(0)).distinct())
