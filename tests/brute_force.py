"""Brute-force reference implementations for tests. Vectors are ``{index: weight}`` dicts."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

from topicmill.functions.stemmer import stem

EXTRA_STOP_WORDS = {"http", "https", "amp", "rt", "t", "c", "the", "m"}


def terms(text, stop_words):
    stems = map(stem, re.findall("[a-z0-9_]+", text.lower()))
    return [term for term in stems if term not in stop_words]


def sort_by_frequency(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def unit(vector):
    norm = math.hypot(*vector.values())
    return {index: value / norm for index, value in vector.items()}


def unit_vectors(term_lists):
    """Return L2-normalized term frequency vectors, keyed by term instead of index."""
    return [unit(Counter(term_list)) for term_list in term_lists]


def top_terms(members, stop_words, n=20):
    """Return the top ``(cluster_id, rank, term, freq)`` rows for ``(cluster_id, text)`` pairs."""
    counts = defaultdict(Counter)
    for cluster_id, text in members:
        counts[cluster_id].update(terms(text, stop_words | EXTRA_STOP_WORDS))
    return [
        (cluster_id, rank, term, freq)
        for cluster_id in counts
        for rank, (term, freq) in enumerate(
            sort_by_frequency(counts[cluster_id])[:n], start=1
        )
    ]


def seeded_hash(value, seed=42):
    return hashlib.md5(f"{seed}:{value}".encode()).hexdigest()


def sample_centroids(ids, vectors, k, seed=42, ties=None):
    """Return the first k vectors, ordered by seeded ID hash, as centroids numbered from 0."""
    ties = ties or [(list(vector), list(vector.values())) for vector in vectors]
    order = sorted(
        range(len(ids)), key=lambda row: (seeded_hash(ids[row], seed), ties[row])
    )
    return {cluster_id: vectors[row] for cluster_id, row in enumerate(order[:k])}


def dot(vector, centroid):
    return sum(weight * centroid.get(index, 0.0) for index, weight in vector.items())


def squared_distance(a, b):
    """Return the squared Euclidean distance."""
    return sum(
        (a.get(index, 0.0) - b.get(index, 0.0)) ** 2 for index in a.keys() | b.keys()
    )


def scores(vectors, centroids, metric="dot"):
    """Return a ``{cluster_id: score}`` dict for each vector."""
    squared_norms = {
        cluster_id: dot(centroid, centroid)
        for cluster_id, centroid in centroids.items()
    }

    def score(vector, cluster_id):
        product = float(dot(vector, centroids[cluster_id]))
        if metric == "cosine":
            return product / (
                math.sqrt(dot(vector, vector) * squared_norms[cluster_id]) or 1
            )
        return (
            product
            if metric == "dot"
            else 2 * product - dot(vector, vector) - squared_norms[cluster_id]
        )

    return [
        {cluster_id: score(vector, cluster_id) for cluster_id in centroids}
        for vector in vectors
    ]


def assign(vectors, centroids, metric="dot"):
    def select_best_cluster(row):
        max_score = max(row.values())
        return min(
            cluster_id for cluster_id, score in row.items() if score >= max_score - 1e-9
        )

    return [select_best_cluster(row) for row in scores(vectors, centroids, metric)]


def means(vectors, labels):
    sizes = Counter(labels)
    totals = {label: defaultdict(float) for label in labels}
    for vector, label in zip(vectors, labels):
        for index, weight in vector.items():
            totals[label][index] += weight
    return {
        c: {index: total / sizes[c] for index, total in totals[c].items()}
        for c in totals
    }


def stored_sse(vectors, labels):
    centroids = means(vectors, labels)
    return math.fsum(
        (weight - centroids[label][index]) ** 2
        for vector, label in zip(vectors, labels)
        for index, weight in vector.items()
    )


def full_sse(vectors, labels):
    rows = scores(vectors, means(vectors, labels), "euclidean")
    return -math.fsum(row[label] for row, label in zip(rows, labels))


def sse_reduction(vectors, labels):
    return full_sse(vectors, [0] * len(vectors)) - full_sse(vectors, labels)


@dataclass
class Fit:
    centroids: dict
    labels: list
    errors: list
    cluster_counts: list
    converged: bool

    @property
    def sse(self):
        return self.errors[-2 if self.converged else -1]


def fit(
    vectors,
    centroids,
    max_iterations=1001,
    signed=False,
    metric="dot",
    error=stored_sse,
):
    errors, cluster_counts, converged = [], [], False
    while not converged and len(errors) < max_iterations:
        labels = assign(vectors, centroids, metric)
        centroids = means(vectors, labels)
        errors.append(error(vectors, labels))
        cluster_counts.append(len(centroids))
        if len(errors) > 1:
            improvement = errors[-2] - errors[-1]
            converged = (improvement if signed else abs(improvement)) <= 1e-4
    return Fit(
        centroids, assign(vectors, centroids, metric), errors, cluster_counts, converged
    )


def best_fit_key(fits):
    min_sse = min(result.sse for result in fits.values())
    return min(key for key, result in fits.items() if result.sse <= min_sse + 1e-6)
