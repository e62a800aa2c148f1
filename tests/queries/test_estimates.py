"""Tests that approximate queries meet their error bounds and silhouettes match brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, collect_rows
from topicmill.queries import evaluation, scoring, summaries, text

pytestmark = pytest.mark.also_on_given_tables


def test_approx_vocabulary_size(spark, folder, fetch, stop_words):
    monthly_rows = fetch(
        """SELECT date_trunc('month', created_at)::DATE, count(*), string_agg(text, ' ') FROM posts
        WHERE text IS NOT NULL AND created_at IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    estimates = sorted(collect_rows(text.approx_vocabulary_size(spark, folder)))
    cumulative_terms = set()
    for (month, n_docs, texts), estimate in zip(monthly_rows, estimates, strict=True):
        terms = set(slow.terms(texts, stop_words))
        cumulative_terms |= terms
        assert estimate[:2] == (month, n_docs)
        assert estimate[2:] == pytest.approx(
            (len(terms), len(cumulative_terms)), rel=0.05, abs=2
        )


def test_approx_top_terms(spark, folder, fetch):
    counts, totals = {}, Counter()
    for cluster_id, term, freq, _ in fetch(summaries.CLUSTER_TERM_COUNTS_SQL):
        counts[cluster_id, term] = freq
        totals[cluster_id] += freq
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(summaries.approx_top_terms(spark, folder))
    }
    assert estimates.keys() >= {
        key for key, freq in counts.items() if freq >= 0.005 * totals[key[0]]
    }
    for key, (estimate, n_terms) in estimates.items():
        assert n_terms == totals[key[0]]
        assert counts[key] >= 0.004 * n_terms
        assert abs(estimate - counts[key]) <= 0.001 * n_terms


def test_approx_score_quantiles(spark, folder, fetch):
    scores = defaultdict(list)
    for _, cluster_id, score, _ in fetch(scoring.NEAREST_CENTROIDS_SQL):
        scores[cluster_id].append(score)
    result = collect_rows(scoring.approx_score_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (c, len(s)) for c, s in scores.items()
    )
    for cluster_id, n_docs, *estimates in result:
        sorted_scores = sorted(scores[cluster_id])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * n_docs))
            max_rank = min(n_docs, math.ceil((quantile + 0.01) * n_docs) + 1)
            assert (
                sorted_scores[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_scores[max_rank - 1] + 1e-9
            )


def test_approx_assign(spark, folder, first_per_id, saved_centroids):
    ids, vectors = first_per_id
    labels = collect_rows(scoring.approx_assign(spark, folder))
    assert sorted(doc_id for doc_id, _ in labels) == sorted(ids)
    scores = dict(zip(ids, slow.scores(vectors, saved_centroids)))
    for doc_id, label in labels:
        assert scores[doc_id][label] >= max(scores[doc_id].values()) - 0.005


def test_approx_sse_curve(spark, folder, runs):
    expected = {}
    for k, members in runs.items():
        labels, _, vectors = zip(*members)
        expected[k] = slow.stored_sse(vectors, labels)
    estimates = dict(collect_rows(evaluation.approx_sse_curve(spark, folder)))
    assert estimates == pytest.approx(expected, rel=0.02, abs=1e-6)


def brute_force_silhouettes(vectors, labels):
    dense = np.zeros(
        (len(vectors), 1 + max(max(vector, default=0) for vector in vectors))
    )
    for row, vector in zip(dense, vectors):
        row[list(vector)] = list(vector.values())
    squared_norms = (dense**2).sum(axis=1)
    squared_distances = (
        squared_norms[:, None] + squared_norms - 2 * dense @ dense.T
    ).round(13)
    for label, row in zip(labels, squared_distances):
        cluster_size = (labels == label).sum()
        inter_distances = [
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        ]
        if cluster_size == 1 or not inter_distances:
            yield 0.0
        else:
            intra_distance = row[labels == label].sum() / (cluster_size - 1)
            nearest_distance = min(inter_distances)
            yield (nearest_distance - intra_distance) / (
                max(intra_distance, nearest_distance) or 1
            )


@pytest.fixture
def silhouettes(runs):
    expected = []
    for k, members in runs.items():
        labels, _, vectors = zip(*members)
        labels = np.array(labels)
        scores = np.array(list(brute_force_silhouettes(vectors, labels)))
        for cluster_id, n_docs in Counter(labels.tolist()).items():
            cluster_scores = scores[labels == cluster_id]
            expected.append(
                (k, cluster_id, n_docs, cluster_scores.mean(), scores.mean())
            )
    return expected


def test_cluster_silhouette(spark, folder, silhouettes):
    assert_same_rows(evaluation.cluster_silhouette(spark, folder), silhouettes)


def test_cluster_silhouette_with_salted_joins(
    spark, folder, silhouettes, nothing_is_small
):
    assert_same_rows(evaluation.cluster_silhouette(spark, folder), silhouettes)
