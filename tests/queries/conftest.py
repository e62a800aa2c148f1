"""Fixtures that load the test tables as plain Python values for brute-force comparisons."""

from collections import defaultdict

import pytest

from topicmill.session import MAX_BROADCAST_BYTES


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Simulate very large tables: disable broadcasts and treat every repeated key as a hot key."""
    configure(MAX_BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("topicmill.operators.joins.HOT_KEY_ROWS", 2)


@pytest.fixture
def stop_words(fetch):
    return {word for (word,) in fetch("FROM stop_words")}


@pytest.fixture
def read_vectors(fetch):
    """Return a function that reads ``(key, indices, weights)`` rows into key and vector lists."""

    def read(sql):
        rows = fetch(sql)
        return [row[0] for row in rows], [dict(zip(*row[1:])) for row in rows]

    return read


@pytest.fixture
def stored(read_vectors):
    return read_vectors("SELECT doc_id, indices, weights FROM feature_vectors")


@pytest.fixture
def first_per_id(read_vectors):
    return read_vectors(
        """SELECT doc_id, indices, weights FROM feature_vectors
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY indices, weights) = 1"""
    )


@pytest.fixture
def saved_centroids(fetch):
    centroids = defaultdict(dict)
    for cluster_id, term_index, weight in fetch("FROM saved_centroids"):
        centroids[cluster_id][term_index] = weight
    return dict(centroids)


@pytest.fixture
def runs(fetch):
    """Map each k to that run's cluster members as ``(cluster_id, doc_id, vector)`` tuples."""
    members_by_k = defaultdict(list)
    for k, cluster_id, doc_id, indices, weights in fetch(
        """SELECT k, cluster_id, doc_id, indices, weights
        FROM vector_labels JOIN feature_vectors USING (doc_id) WHERE cluster_id IS NOT NULL"""
    ):
        members_by_k[k].append((cluster_id, doc_id, dict(zip(indices, weights))))
    return dict(members_by_k)
