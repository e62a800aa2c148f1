"""Tests for the k-means fitting queries against a brute-force reference implementation."""

import math
from collections import Counter

import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows
from topicmill.queries import fitting


def fit_each_k(stored, k_values, **options):
    ids, vectors = stored
    return {
        k: slow.fit(vectors, slow.sample_centroids(ids, vectors, k), **options)
        for k in k_values
    }


def cluster_sizes_with_sse(fits):
    return [
        (k, cluster_id, n_docs, fit.sse, len(fit.errors))
        for k, fit in fits.items()
        for cluster_id, n_docs in Counter(fit.labels).items()
    ]


@pytest.mark.also_on_given_tables
def test_kmeans_fit(spark, folder, stored):
    fit = fit_each_k(stored, [12], max_iterations=21)[12]
    assert_same_rows(fitting.kmeans_fit(spark, folder), zip(stored[0], fit.labels))


def test_kmeans_fit_signed_stop(spark, folder, stored):
    fit = fit_each_k(stored, [12], signed=True)[12]
    history = enumerate(zip(fit.errors, fit.cluster_counts), start=1)
    expected = [
        (iteration, *metrics, iteration == len(fit.errors) - 1)
        for iteration, metrics in history
    ]
    assert_same_rows(fitting.kmeans_fit_signed_stop(spark, folder), expected)


@pytest.mark.also_on_given_tables
def test_kmeans_sweep(spark, folder, stored):
    expected = [
        (k, fit.sse, len(fit.errors), fit.converged, len(set(fit.labels)))
        for k, fit in fit_each_k(stored, range(2, 9)).items()
    ]
    assert_same_rows(fitting.kmeans_sweep(spark, folder), expected)


@pytest.mark.also_on_given_tables
def test_kmeans_sweep_concurrent(spark, folder, stored):
    expected = cluster_sizes_with_sse(fit_each_k(stored, range(2, 8), signed=True))
    assert_same_rows(fitting.kmeans_sweep_concurrent(spark, folder), expected)


def test_kmeans_sweep_resume(spark, folder, stored):
    expected = cluster_sizes_with_sse(
        fit_each_k(stored, range(2, 6), max_iterations=21)
    )
    assert_same_rows(fitting.kmeans_sweep_resume(spark, folder), expected)


def test_select_elbow_k(spark, folder, stored):
    fits = fit_each_k(stored, [2, 4, 8, 16, 32, 50], max_iterations=21)
    slope = (fits[50].sse - fits[2].sse) / 48
    gaps = {k: fits[2].sse + slope * (k - 2) - fit.sse for k, fit in fits.items()}
    elbow = min(k for k, gap in gaps.items() if gap >= max(gaps.values()) - 1e-6)
    expected = [(k, fit.sse, gaps[k], k == elbow) for k, fit in fits.items()]
    assert_same_rows(fitting.select_elbow_k(spark, folder), expected)


def test_kmeans_best_of_restarts(spark, folder, stored):
    fits = {
        seed: slow.fit(stored[1], slow.sample_centroids(*stored, 8, seed), 21)
        for seed in range(1, 6)
    }
    best_seed = slow.best_fit_key(fits)
    expected = [
        (seed, fit.sse, len(fit.errors), seed == best_seed)
        for seed, fit in fits.items()
    ]
    assert_same_rows(fitting.kmeans_best_of_restarts(spark, folder), expected)


def test_kmeans_cosine(spark, folder, stored):
    ids, vectors = stored
    fit = slow.fit(
        vectors,
        slow.sample_centroids(ids, vectors, 12),
        21,
        metric="cosine",
        error=slow.full_sse,
    )
    cosines = slow.scores(vectors, fit.centroids, "cosine")
    expected = [
        (doc_id, label, row[label])
        for doc_id, label, row in zip(ids, fit.labels, cosines)
    ]
    assert_same_rows(fitting.kmeans_cosine(spark, folder), expected)


def test_kmeans_dense_embeddings(spark, folder, read_vectors):
    ids, vectors = read_vectors(
        """SELECT vec_id, range(len(embedding)), embedding::DOUBLE[] FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""
    )
    fit = slow.fit(vectors, slow.sample_centroids(ids, vectors, 10), 21)
    assert_same_rows(
        fitting.kmeans_dense_embeddings(spark, folder), zip(ids, fit.labels)
    )


def test_kmeans_warm_start(spark, folder, stored, saved_centroids):
    fit = slow.fit(stored[1], saved_centroids, 21)
    transitions = Counter(zip(slow.assign(stored[1], saved_centroids), fit.labels))
    expected = [
        (
            c,
            n_docs,
            transitions[c, c],
            math.sqrt(slow.squared_distance(saved_centroids[c], fit.centroids[c])),
        )
        for c, n_docs in Counter(fit.labels).items()
    ]
    assert_same_rows(fitting.kmeans_warm_start(spark, folder), expected)


def test_split_clusters(spark, folder, runs):
    members, expected = runs[min(runs)], []
    for parent in {member[0] for member in members}:
        _, ids, vectors = zip(*(member for member in members if member[0] == parent))
        fit = slow.fit(vectors, slow.sample_centroids(ids, vectors, 3), 21)
        expected += [(doc_id, parent, label) for doc_id, label in zip(ids, fit.labels)]
    assert_same_rows(fitting.split_clusters(spark, folder), expected)
