"""Hierarchical clustering: binary topic trees, and sub-topics within existing clusters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.clustering.course import Settings, warn_not_converged
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.clustering.scorer import SCORE_TOLERANCE
from topicmill.clustering.seeds import DEFAULT_SEED, seeds_per_group
from topicmill.clustering.spread import compute_ward_merges, init_kmeans_parallel
from topicmill.operators.cluster_stats import (
    compute_cluster_means,
    merge_term_sums,
    aggregate_term_sums,
)
from topicmill.sources.folders import IterationCheckpointer, materialize
from topicmill.sources.small_tables import small_table


@dataclass(frozen=True)
class TopicTree:
    """A binary tree: each leaf id's bit-string path, and the means of all nodes in path order."""

    leaves: dict[int, str]
    means: Model

    def centroids(self) -> DataFrame:
        """Return ``(path, is_leaf, term_index, weight)`` per node and entry. Root path is ""."""
        rows = [
            (node_id, path, path in self.leaves.values())
            for path, node_id in _assign_node_ids(self.leaves).items()
        ]
        nodes = small_table(
            self.means.spark, rows, "cluster_id long, path string, is_leaf boolean"
        )
        return nodes.join(self.means.entries(), "cluster_id").drop("cluster_id")

    def route(self, vectors: DataFrame) -> DataFrame:
        """Add ``cluster_id``: the leaf reached by following the nearest child at each split."""
        leaf_by_path = {path: leaf for leaf, path in self.leaves.items()}

        def build_routing_sql(path: str) -> str:
            if path in leaf_by_path:
                return f"{leaf_by_path[path]}L"
            goes_right = f"{self._lead(path + '1')} > {SCORE_TOLERANCE}"
            return f"if({goes_right}, {build_routing_sql(path + '1')}, {build_routing_sql(path + '0')})"

        scored = self.means.score_all(vectors, "euclidean", keep_vectors=True)
        return scored.select(
            *vectors.columns, F.expr(build_routing_sql("")).alias("cluster_id")
        )

    def agreement(self, members: DataFrame) -> float:
        """Return the minimum fraction of a node's members that are no closer to its sibling."""
        agreement_exprs = []
        for path in filter(None, _assign_node_ids(self.leaves)):
            leaf_ids_sql = ", ".join(
                str(leaf) for leaf in _get_descendant_leaves(path, self.leaves)
            )
            is_nearest = f"{self._lead(path)} >= {-SCORE_TOLERANCE}"
            agreement_exprs.append(
                f"avg(int({is_nearest})) FILTER (WHERE cluster_id IN ({leaf_ids_sql}))"
            )
        if not agreement_exprs:
            return 1.0
        return min(
            self.means.score_all(members, "euclidean")
            .selectExpr(*agreement_exprs)
            .first()
        )

    def _lead(self, path: str) -> str:
        """Return a SQL expression for a node's score margin over its sibling."""
        node_ids = _assign_node_ids(self.leaves)
        sibling = path[:-1] + "10"[int(path[-1])]
        return f"scores[{node_ids[path]}] - scores[{node_ids[sibling]}]"


def fit_topic_tree(
    vectors: DataFrame,
    n_leaves: int,
    seed: int = DEFAULT_SEED,
    min_agreement: float = 0.95,
    max_iterations: int = 100,
    init_iterations: int = 2,
) -> tuple[TopicTree, DataFrame]:
    """Return a tree of up to ``n_leaves`` leaves, and rows with ``cluster_id`` and ``leaf_path``.

    Leaf clusters from ``init_iterations`` k-means passes are merged pairwise to build the tree.
    All splits are then refined together, by reassigning vectors and recomputing means, until every
    node reaches ``min_agreement``. Warns if this does not converge within ``max_iterations``.
    """
    seeds = init_kmeans_parallel(vectors, n_leaves, seed)
    init_settings = Settings("euclidean", "full", max_iterations=init_iterations)
    leaf_model = fit(vectors, seeds, init_settings).model
    members = leaf_model.label(vectors, "euclidean", keep_vectors=True)
    leaves, checkpointer = None, IterationCheckpointer(vectors.sparkSession)
    for iteration in range(1, max_iterations + 1):
        sums = checkpointer.store(aggregate_term_sums(members))
        sizes = dict(sums.groupBy("cluster_id").agg(F.sum("n_first")).collect())
        leaves = (
            _build_agglomerative_tree(leaf_model, sizes)
            if leaves is None
            else _prune_tree(leaves, set(sizes))
        )
        tree = TopicTree(leaves, _compute_node_means(sums, leaves))
        if tree.agreement(members) >= min_agreement:
            break
        if iteration < max_iterations:
            members = tree.route(vectors)
    else:
        warn_not_converged("the topic tree", max_iterations)
    checkpointer.clear()
    paths = F.create_map(*(F.lit(item) for leaf in leaves.items() for item in leaf))
    leaf_path = paths.cast("map<bigint, string>")[F.col("cluster_id")].alias(
        "leaf_path"
    )
    return tree, members.select(*vectors.columns, "cluster_id", leaf_path)


def split_clusters(
    members: DataFrame, n_subclusters: int, settings: Settings, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit ``n_subclusters`` within every ``cluster_id`` at once and assign each row a ``sub_id``."""
    members = materialize(members.withColumnRenamed("cluster_id", "parent"))
    fits = fit(
        members, seeds_per_group(members, "parent", n_subclusters, seed), settings
    )
    labelled = fits.label(members).select(
        "doc_id", "parent", F.col("cluster_id").cast("int")
    )
    return labelled.toDF("doc_id", "cluster_id", "sub_id")


def _assign_node_ids(leaves: dict[int, str]) -> dict[str, int]:
    paths = {path[:depth] for path in leaves.values() for depth in range(len(path) + 1)}
    return {path: node_id for node_id, path in enumerate(sorted(paths))}


def _get_descendant_leaves(path: str, leaves: dict[int, str]) -> list[int]:
    return [leaf for leaf, leaf_path in leaves.items() if leaf_path.startswith(path)]


def _build_agglomerative_tree(model: Model, sizes: dict[int, int]) -> dict[int, str]:
    subtrees = {leaf: {leaf: ""} for leaf in sizes}
    for target_id, source_id in compute_ward_merges(model, sizes, until=1):
        children = {"0": subtrees[target_id], "1": subtrees.pop(source_id)}
        subtrees[target_id] = {
            leaf: bit + path for bit in children for leaf, path in children[bit].items()
        }
    (tree,) = subtrees.values()
    return tree


def _prune_tree(leaves: dict[int, str], non_empty_ids: set[int]) -> dict[int, str]:
    """Drop empty leaves and collapse any node left with a single child."""
    leaves = {leaf: path for leaf, path in leaves.items() if leaf in non_empty_ids}
    node_ids = _assign_node_ids(leaves)
    splits = {
        path for path in node_ids if path + "0" in node_ids and path + "1" in node_ids
    }
    return {
        leaf: "".join(bit for depth, bit in enumerate(path) if path[:depth] in splits)
        for leaf, path in leaves.items()
    }


def _compute_node_means(leaf_sums: DataFrame, leaves: dict[int, str]) -> Model:
    node_ids = _assign_node_ids(leaves)
    ancestor_rows = [
        (leaf, node_ids[path])
        for path in node_ids
        for leaf in _get_descendant_leaves(path, leaves)
    ]
    ancestors = small_table(
        leaf_sums.sparkSession, ancestor_rows, "leaf bigint, cluster_id bigint"
    )
    sums = leaf_sums.withColumnRenamed("cluster_id", "leaf").join(ancestors, "leaf")
    return Model.from_entries(compute_cluster_means(merge_term_sums(sums)))
