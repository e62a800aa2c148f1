"""Choose well-separated initial centroids that cover the data.

Short-text vectors are nearly all orthogonal, so distance alone cannot pick good seeds.
Candidates are oversampled, as in Bahmani et al., "Scalable K-Means++", 2012. Each is replaced
by the mean of its assigned documents, and the most similar are merged until k remain.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.clustering.scorer import SCORE_TOLERANCE
from topicmill.clustering.seeds import DEFAULT_SEED, sample_seeds, seeded_uniform
from topicmill.operators.ranking import top_n_rows
from topicmill.operators.vector_forms import (
    VECTOR_COLUMNS,
    from_entries,
    explode_entries,
)
from topicmill.session import (
    DEFAULT_MAX_BROADCAST_BYTES,
    MAX_BROADCAST_BYTES,
    max_broadcast_bytes,
)
from topicmill.sources.small_tables import small_table

# Estimated memory per centroid pair, across the pairwise matrices used for merging.
_BYTES_PER_PAIR = 32


def init_kmeans_parallel(
    vectors: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    n_rounds: int = 2,
    refine_iterations: int = 3,
) -> Model:
    """Return up to ``k`` centroids, with ids from 0, by sampling ``2 * k`` candidates per round.

    Candidates are refined with up to ``refine_iterations`` of k-means before they are merged.
    This is only an initialization, so they are not expected to converge.
    """
    vectors = vectors.select("doc_id", *VECTOR_COLUMNS)
    non_empty = vectors.filter(F.size("indices") > 0)
    candidates = Model.from_vectors(sample_seeds(non_empty, 2 * k, seed))
    if not candidates.shapes:
        return Model.from_vectors(sample_seeds(vectors, 1, seed))
    for round_index in range(1, n_rounds):
        candidates = _add_distant_candidates(
            candidates, non_empty, 2 * k, seed + round_index
        )
    refined = fit(
        non_empty, candidates, Settings("cosine", max_iterations=refine_iterations)
    )
    sizes = dict(refined.label(non_empty).groupBy("cluster_id").count().collect())
    groups = {candidate_id: [candidate_id] for candidate_id in sorted(sizes)}
    for target_id, source_id in compute_ward_merges(refined.model, sizes, until=k):
        groups[target_id] += groups.pop(source_id)
    return _weighted_group_means(refined.model, sizes, list(groups.values()))


def compute_ward_merges(
    model: Model, sizes: dict[int, int], until: int
) -> list[tuple[int, int]]:
    """Return the (target, source) merges that reduce the clusters in ``sizes`` to ``until``.

    Uses Ward linkage: each merge minimizes the increase in squared error. Only pairwise centroid
    distances are collected, so the cost is independent of the data size. Raises ``ValueError`` if
    they would exceed the broadcast size limit.
    """
    max_bytes = max(max_broadcast_bytes(model.spark), DEFAULT_MAX_BROADCAST_BYTES)
    if model.shapes[0].clusters ** 2 * _BYTES_PER_PAIR > max_bytes:
        raise ValueError(
            f"too many centroids to merge in {max_bytes} bytes; see {MAX_BROADCAST_BYTES}"
        )
    ids = sorted(sizes)
    centroids = from_entries(
        model.entries().withColumnRenamed("cluster_id", "own"), "own"
    )
    scores = {row.own: row for row in model.score_all(centroids, "euclidean").collect()}
    columns = np.searchsorted(sorted(scores), ids)
    distance = -np.array([scores[cluster_id].scores for cluster_id in ids])[:, columns]

    size = np.array([sizes[cluster_id] for cluster_id in ids], np.float64)
    cost = distance * np.outer(size, size) / np.add.outer(size, size)
    np.fill_diagonal(cost, np.inf)
    merges = []
    for _ in range(len(ids) - until):
        a, b = sorted(np.unravel_index(cost.argmin(), cost.shape))
        merged_cost = (
            (size + size[a]) * cost[a] + (size + size[b]) * cost[b] - size * cost[a, b]
        )
        size[a] += size[b]
        cost[a] = cost[:, a] = merged_cost / (size + size[a])
        cost[b] = cost[:, b] = np.inf
        merges.append((ids[a], ids[b]))
    return merges


def _weighted_group_means(
    candidates: Model, sizes: dict[int, int], groups: list[list[int]]
) -> Model:
    """Merge each group of candidates into one centroid, weighted by cluster size."""
    rows = [
        (candidate_id, cluster_id, sizes[candidate_id] / sum(map(sizes.get, group)))
        for cluster_id, group in enumerate(groups)
        for candidate_id in group
    ]
    shares = small_table(
        candidates.spark, rows, "cell bigint, cluster_id bigint, share double"
    )
    entries = (
        candidates.entries()
        .withColumnRenamed("cluster_id", "cell")
        .join(shares, "cell")
    )
    weight = F.sum(F.col("weight") * F.col("share")).alias("weight")
    return Model.from_entries(entries.groupBy("cluster_id", "term_index").agg(weight))


def _add_distant_candidates(
    candidates: Model, vectors: DataFrame, n: int, seed: int
) -> Model:
    """Sample up to ``n`` more candidates, weighted by squared distance to the nearest one."""
    assigned = candidates.label(vectors, "euclidean", keep_vectors=True)
    distant = assigned.filter(F.col("score") < -SCORE_TOLERANCE).withColumn(
        "lot", F.ln(seeded_uniform(seed, "doc_id", *VECTOR_COLUMNS)) / F.col("score")
    )
    sampled = top_n_rows(distant, n, ["lot"], "place")
    cluster_id = F.col("place").cast("long") + candidates.shapes[0].clusters - 1
    new_entries = explode_entries(
        sampled.select(cluster_id.alias("cluster_id"), *VECTOR_COLUMNS)
    )
    return Model.from_entries(candidates.entries().unionByName(new_entries))
