"""Sample initial centroids from the data, deterministically and independent of partitioning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.model import Model
from topicmill.operators.ranking import top_n_per_group, top_n_rows
from topicmill.operators.vector_forms import VECTOR_COLUMNS

DEFAULT_SEED = 42


def seeded_hash(column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 of the seed and column value, for use as a reproducible random sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(column).cast("string")))


def seeded_uniform(seed: int, *columns: str) -> Column:
    """Hash the columns to a reproducible uniform random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def sample_seeds(
    df: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    by: str = "doc_id",
    ties: Sequence[str] = VECTOR_COLUMNS,
) -> DataFrame:
    """Sample up to ``k`` rows without replacement and assign each a sequential ``cluster_id``.

    The sample for a smaller ``k`` is a prefix of the sample for a larger one. Rows are not
    deduplicated, so two seeds can be equal; the later one's cluster is then immediately empty.
    """
    sampled = top_n_rows(
        df.withColumn("_lot", seeded_hash(by, seed)), k, ["_lot", *ties], "cluster_id"
    )
    return _with_zero_based_cluster_id(sampled)


def sample_seeds_per_group(
    df: DataFrame,
    group_col: str,
    k: int,
    seed: int = DEFAULT_SEED,
    by: str = "doc_id",
    ties: Sequence[str] = VECTOR_COLUMNS,
) -> DataFrame:
    """Sample as in :func:`sample_seeds`, separately for each value of ``group_col``."""
    hashed = df.withColumn("_lot", seeded_hash(by, seed))
    return _with_zero_based_cluster_id(
        top_n_per_group(hashed, [group_col], k, ["_lot", *ties], "cluster_id")
    )


def sample_distinct_texts(
    documents: DataFrame, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` distinct texts, for a corpus whose document ids are arbitrary."""
    hashed = documents.select("text", seeded_hash("text", seed).alias("lot"))
    # Shuffle only the hashes, then broadcast the k that are selected.
    sampled_hashes = F.broadcast(
        hashed.select("lot").distinct().orderBy("lot").limit(k)
    )
    texts = hashed.join(sampled_hashes, "lot", "semi").select("text").distinct()
    return sample_seeds(texts, k, seed, by="text", ties=["text"])


def seeds_for_each_k(sampled: DataFrame, k_values: Sequence[int]) -> Model:
    """Initialize one fit per ``k`` from the first ``k`` vectors of a shared sample."""
    exploded = sampled.withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
    return Model.from_vectors(
        exploded.filter(F.col("cluster_id") < F.col("k")), key="k"
    )


def seeds_for_restarts(vectors: DataFrame, k: int, seeds: Sequence[int]) -> Model:
    """Initialize one fit per random ``seed``, each from its own sample."""
    samples = [
        sample_seeds(vectors, k, seed).withColumn("seed", F.lit(seed))
        for seed in set(seeds)
    ]
    return Model.from_vectors(reduce(DataFrame.union, samples), key="seed")


def seeds_per_group(
    vectors: DataFrame, group_col: str, k: int, seed: int = DEFAULT_SEED
) -> Model:
    """Initialize one fit per value of ``group_col`` from ``k`` of that group's vectors."""
    return Model.from_vectors(
        sample_seeds_per_group(vectors, group_col, k, seed), key=group_col
    )


def _with_zero_based_cluster_id(sampled: DataFrame) -> DataFrame:
    return sampled.drop("_lot").withColumn(
        "cluster_id", F.col("cluster_id").cast("long") - 1
    )
