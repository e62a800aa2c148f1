"""Model quality tests for the learning queries, using brute-force reference metrics."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, collect_rows
from topicmill.queries import learning, streams


@pytest.fixture
def saved_gain(first_per_id, saved_centroids):
    _, vectors = first_per_id
    return slow.sse_reduction(vectors, slow.assign(vectors, saved_centroids))


def labels_of(result_df, ids, vectors):
    """Return the label for each ID, asserting that identical vectors have the same label."""
    rows = collect_rows(result_df)
    assert sorted(doc_id for doc_id, _ in rows) == sorted(ids)
    labels = list(map(dict(rows).get, ids))
    label_by_vector = {}
    for vector, label in zip(vectors, labels):
        assert label_by_vector.setdefault(tuple(vector.items()), label) == label
    return labels


def nearest_centroid_accuracy(vectors, labels):
    scores = slow.scores(vectors, slow.means(vectors, labels), "euclidean")
    return sum(
        row[c] >= max(row.values()) - 1e-9 for row, c in zip(scores, labels)
    ) / len(scores)


@pytest.mark.also_on_given_tables
def test_euclidean_clusters_match_or_outperform_saved_model(
    spark, folder, first_per_id, saved_gain
):
    ids, vectors = first_per_id
    labels = labels_of(learning.learn_euclidean_clusters(spark, folder), ids, vectors)
    assert set(labels) <= set(range(16))
    assert slow.sse_reduction(vectors, labels) >= saved_gain
    assert nearest_centroid_accuracy(vectors, labels) >= 0.95


@pytest.mark.also_on_given_tables
def test_clusters_from_samples_are_comparable_to_saved_model(
    spark, folder, first_per_id, saved_gain
):
    ids, vectors = first_per_id
    labels = labels_of(learning.learn_clusters_from_sample(spark, folder), ids, vectors)
    assert set(labels) <= set(range(16))
    assert slow.sse_reduction(vectors, labels) >= 0.9 * saved_gain


@pytest.mark.also_on_given_tables
def test_topic_tree_has_valid_splits(spark, folder, first_per_id, saved_gain):
    ids, vectors = first_per_id
    paths = labels_of(learning.learn_topic_tree(spark, folder), ids, vectors)
    splits = {path[:depth] for path in paths for depth in range(len(path))}
    assert len(set(paths)) <= 16 and not splits & set(paths)
    assert slow.sse_reduction(vectors, paths) >= 0.9 * saved_gain
    for split in splits:
        assignments = [
            (v, path[len(split)])
            for v, path in zip(vectors, paths)
            if path.startswith(split)
        ]
        members, branches = zip(*assignments)
        assert set(branches) == {"0", "1"}
        assert nearest_centroid_accuracy(members, branches) >= 0.9


@pytest.mark.also_on_given_tables
def test_spread_seeds_outperform_uniform_sampling(spark, folder, stored):
    ids, vectors = stored
    seeds = defaultdict(dict)
    for cluster_id, index, weight in collect_rows(
        learning.learn_spread_seeds(spark, folder)
    ):
        seeds[cluster_id][index] = weight
    assert set(seeds) == set(range(12))
    spread_fit = slow.fit(vectors, seeds)
    uniform_fit = slow.fit(vectors, slow.sample_centroids(ids, vectors, 12))
    assert spread_fit.sse < uniform_fit.sse
    assert len(spread_fit.centroids) >= len(uniform_fit.centroids)


@pytest.mark.also_on_given_tables
def test_classifier_is_accurate_on_held_out_posts(spark, folder, fetch, stop_words):
    posts = fetch(
        """SELECT post_id, text, (SELECT min(cluster_id) FROM post_labels WHERE doc_id = post_id),
                  collected_at >= '2023-10-01'
        FROM posts WHERE text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at, text) = 1"""
    )
    vector_by_id = {
        post[0]: slow.unit(Counter(slow.terms(post[1], stop_words))) for post in posts
    }
    train_labels = {
        post_id: c
        for post_id, _, c, is_held_out in posts
        if c is not None and not is_held_out
    }
    test_labels = {
        post_id: c
        for post_id, _, c, is_held_out in posts
        if c is not None and is_held_out
    }
    centroids = slow.means(
        [vector_by_id[post_id] for post_id in train_labels], list(train_labels.values())
    )
    baseline = dict(
        zip(
            test_labels,
            slow.assign(list(map(vector_by_id.get, test_labels)), centroids),
        )
    )

    def compute_accuracy(predictions):
        return sum(
            predictions[post_id] == c for post_id, c in test_labels.items()
        ) / len(test_labels)

    rows = collect_rows(learning.learn_label_classifier(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(
        post[0] for post in posts if post[3]
    )
    assert {row[1] for row in rows} <= set(train_labels.values())
    assert compute_accuracy(dict(rows)) >= compute_accuracy(baseline) - 0.1


def test_topic_mixtures_are_normalized_and_align_with_known_labels(
    spark, folder, fetch
):
    rows = learning.learn_topic_mixtures(spark, folder).collect()
    topics = [row for row in rows if row.post_id is None]
    proportions = defaultdict(Counter)
    for row in rows:
        if row.post_id is not None:
            assert len(row.shares) == 12 and min(row.shares) > 0
            assert row.topic_id == np.argmax(row.shares)
            proportions[row.post_id].update(dict(enumerate(row.shares)))
    n_texts = dict(
        fetch("SELECT post_id, count(*) FROM posts WHERE text IS NOT NULL GROUP BY 1")
    )
    assert {
        post_id: mixture.total() for post_id, mixture in proportions.items()
    } == pytest.approx(n_texts)
    assert sorted(row.topic_id for row in topics) == list(range(12))
    assert all(len(row.topic_terms.split()) == 5 for row in topics)

    known_labels = dict(
        fetch("SELECT doc_id, min(cluster_id) FROM post_labels GROUP BY 1")
    )
    counts_by_topic = defaultdict(Counter)
    for post_id in proportions.keys() & known_labels.keys():
        counts_by_topic[proportions[post_id].most_common(1)[0][0]][
            known_labels[post_id]
        ] += 1
    label_totals = sum(counts_by_topic.values(), Counter())
    assert sum(max(counts.values()) for counts in counts_by_topic.values()) > 1.5 * max(
        label_totals.values()
    )


@pytest.mark.also_on_given_tables
def test_latent_space_is_orthonormal_and_near_optimal(spark, folder, stored):
    indices = sorted({index for vector in stored[1] for index in vector})
    matrix = np.array(
        [[vector.get(index, 0.0) for index in indices] for vector in stored[1]]
    )
    rows = sorted(collect_rows(learning.learn_latent_space(spark, folder)))
    n_components = min(32, len(indices))
    assert [row[:2] for row in rows] == [
        (n, index) for n in range(n_components) for index in indices
    ]
    components, energies = (
        np.reshape(column, (n_components, -1)) for column in list(zip(*rows))[2:]
    )
    assert components @ components.T == pytest.approx(np.eye(n_components), abs=1e-6)
    captured_energy = ((matrix @ components.T) ** 2).sum(axis=0)
    assert (
        energies[:, 0] == pytest.approx(captured_energy)
        and (np.diff(energies[:, 0]) <= 0).all()
    )
    assert (
        captured_energy.sum()
        >= 0.99 * np.linalg.eigvalsh(matrix @ matrix.T)[-n_components:].sum()
    )


def test_online_centroids_equal_decayed_means(
    spark, folder, fetch, stop_words, saved_centroids
):
    vocabulary = {term: index for index, term in fetch("FROM saved_vocabulary")}
    centroids, cluster_weights = dict(saved_centroids), dict.fromkeys(
        saved_centroids, 50.0
    )
    for _, texts in fetch(
        """SELECT date_trunc('quarter', collected_at), list(coalesce(text, '')) FROM posts
        GROUP BY 1 ORDER BY 1"""
    ):
        term_indices = (
            [vocabulary[t] for t in slow.terms(x, stop_words) if t in vocabulary]
            for x in texts
        )
        vectors = slow.unit_vectors(filter(None, term_indices))
        labels = slow.assign(vectors, centroids, "cosine")
        cluster_weights = {
            c: cluster_weights[c] / 2 + labels.count(c) for c in cluster_weights
        }
        for c, mean in slow.means(vectors, labels).items():
            update_rate = labels.count(c) / cluster_weights[c]
            centroids[c] = {
                index: (1 - update_rate) * centroids[c].get(index, 0)
                + update_rate * mean.get(index, 0)
                for index in centroids[c].keys() | mean.keys()
            }
    expected = [
        (c, *entry, cluster_weights[c])
        for c in centroids
        for entry in centroids[c].items()
    ]
    assert_same_rows(streams.stream_online_kmeans(spark, folder).drop("term"), expected)
