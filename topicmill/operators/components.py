"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.batches import splitmix64, coalesce_batches
from topicmill.operators.joins import salted_join
from topicmill.sources.folders import IterationCheckpointer, materialize

_BLOCK_BYTES = 8 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in the ``(a, b)`` edges, with one root per component.

    In each iteration, tasks find the local components of size-bounded blocks of edges, every node
    takes its lowest-ranked candidate root across blocks, and the graph is contracted to the edges
    between different roots. Nodes are ranked by hash, so even a path graph converges in
    logarithmically many iterations. Each iteration is checkpointed, so losing an executor only
    requires recomputing its part of one iteration.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.store(edges)
    root_mappings = []
    while not edges.isEmpty():
        candidates = edges.mapInArrow(
            _emit_candidate_roots, "node long, root long, rank long, n_rows long"
        )
        aggregations = [
            F.min_by("root", "rank").alias("root"),
            F.sum("n_rows").alias("n_rows"),
        ]
        root_mappings.append(materialize(candidates.groupBy("node").agg(*aggregations)))
        edges = checkpointer.store(_contract_edges(edges, root_mappings[-1]))

    if not root_mappings:
        return edges.toDF("node", "root")
    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = _propagate_roots(root_mapping, roots)
    return roots.select("node", "root")


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges and return the nodes, their roots and their degrees."""
    endpoints = np.concatenate([a, b])
    _, first_indices, node_indices, degrees = np.unique(
        _hash_priority(endpoints),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    parent = np.arange(len(first_indices))
    left, right = node_indices.reshape(2, -1)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return endpoints[first_indices], endpoints[first_indices[parent]], degrees


def _hash_priority(nodes: np.ndarray) -> np.ndarray:
    return splitmix64(nodes.view(np.uint64)).view(np.int64)


def _emit_candidate_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _BLOCK_BYTES):
        nodes, roots, degrees = find_local_components(
            block["a"].to_numpy(), block["b"].to_numpy()
        )
        yield pa.record_batch(
            dict(node=nodes, root=roots, rank=_hash_priority(roots), n_rows=degrees)
        )


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for _ in range(2):
        joined = salted_join(
            edges.toDF("node", "other"), root_mapping, "node", F.col("other")
        )
        edges = joined.select(F.col("other").alias("a"), F.col("root").alias("b"))
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _propagate_roots(root_mapping: DataFrame, later_roots: DataFrame) -> DataFrame:
    """Resolve one iteration's roots to the final roots assigned by later iterations."""
    sizes = root_mapping.groupBy("root").agg(F.count("*").alias("n_rows"))
    root_updates = materialize(
        sizes.join(later_roots.select("node", "root").toDF("root", "last"), "root")
    )
    joined = salted_join(
        root_mapping.select("node", "root"), root_updates, "root", F.col("node"), "left"
    )
    return joined.select("node", F.coalesce("last", "root").alias("root"))
