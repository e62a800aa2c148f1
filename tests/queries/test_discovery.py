"""Tests for the topic discovery queries against brute-force implementations."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, make_vector_df
from topicmill.plans import discovery as plans
from topicmill.queries import discovery, features
from topicmill.queries.fitting import SHORT_FIT_SETTINGS
from topicmill.queries.tables import Tables

on_given_tables = pytest.mark.also_on_given_tables


def fit_posts(posts, vectors, k, first_cluster_id=0):
    ids, texts = zip(*posts)
    seeds = slow.sample_centroids(ids, vectors, k, ties=texts)
    return slow.fit(
        vectors, {first_cluster_id + index: seed for index, seed in seeds.items()}, 21
    )


@on_given_tables
def test_track_topics_over_time(spark, folder, fetch, stop_words):
    posts_by_month = defaultdict(list)
    for month, *post in fetch(
        """SELECT date_trunc('month', created_at)::DATE, post_id, text FROM posts
        WHERE text IS NOT NULL AND created_at IS NOT NULL"""
    ):
        posts_by_month[month].append(post)
    expected = []
    centroids_by_month = {}
    origin_months = {}
    for month, posts in sorted(posts_by_month.items()):
        fit = fit_posts(
            posts, slow.unit_vectors(slow.terms(t, stop_words) for _, t in posts), 12
        )
        centroids_by_month[month] = {
            label: fit.centroids[label] for label in fit.labels
        }
        prev_month = (month - timedelta(days=1)).replace(day=1)
        for label, n_docs in Counter(fit.labels).items():
            prev_label, cosine, origin_months[month, label] = None, None, month
            if prev_month in centroids_by_month:
                (prev_label,) = slow.assign(
                    [fit.centroids[label]], centroids_by_month[prev_month], "cosine"
                )
                cosine = slow.scores(
                    [fit.centroids[label]], centroids_by_month[prev_month], "cosine"
                )[0][prev_label]
                if round(cosine, 9) >= 0.5:
                    origin_months[month, label] = origin_months[prev_month, prev_label]
            expected.append(
                (month, label, n_docs, prev_label, cosine, origin_months[month, label])
            )
    assert_same_rows(discovery.track_topics_over_time(spark, folder), expected)


@on_given_tables
def test_discover_new_topics(spark, folder, fetch, stop_words, saved_centroids):
    term_to_index = dict(
        fetch(f"SELECT term, term_index FROM ({features.EXTENDED_VOCABULARY_SQL})")
    )
    posts = fetch("SELECT post_id, text FROM posts WHERE text IS NOT NULL")
    vectors = slow.unit_vectors(
        map(term_to_index.get, slow.terms(t, stop_words)) for _, t in posts
    )

    def assign_and_find_outliers(centroids):
        labels = slow.assign(vectors, centroids)
        scores = (
            slow.dot(vector, centroids[label]) for vector, label in zip(vectors, labels)
        )
        return labels, {
            i for i, score in enumerate(scores) if vectors[i] and round(score, 9) < 0.05
        }

    labels_before, outliers = assign_and_find_outliers(saved_centroids)
    first_cluster_id = max(saved_centroids) + 1
    new_centroids = fit_posts(
        [posts[i] for i in outliers],
        [vectors[i] for i in outliers],
        8,
        first_cluster_id,
    ).centroids
    labels_after, remaining_outliers = assign_and_find_outliers(
        saved_centroids | new_centroids
    )
    resolved_outlier_counts = Counter(
        labels_after[i] for i in outliers - remaining_outliers
    )
    expected = [
        (
            c,
            c in new_centroids,
            labels_before.count(c),
            labels_after.count(c),
            resolved_outlier_counts[c],
        )
        for c in saved_centroids | new_centroids
    ]
    assert_same_rows(discovery.discover_new_topics(spark, folder), expected)


@on_given_tables
def test_merge_fine_clusters(spark, folder, stored):
    ids, vectors = stored
    fit = slow.fit(vectors, slow.sample_centroids(ids, vectors, 2000), 21)
    active_centroids = {label: fit.centroids[label] for label in fit.labels}
    components = {label: {label} for label in active_centroids}
    for a, cosines in zip(
        active_centroids,
        slow.scores(active_centroids.values(), active_centroids, "cosine"),
    ):
        for b, cosine in cosines.items():
            if round(cosine, 9) >= 0.8:
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    expected = [
        (doc_id, label, min(components[label]))
        for doc_id, label in zip(ids, fit.labels)
    ]
    assert_same_rows(discovery.merge_fine_clusters(spark, folder), expected)


def test_transitively_linked_clusters_merge_into_one_topic(spark, made_up_folder):
    chain = [
        slow.unit(dict.fromkeys(range(start, start + 5), 1)) for start in range(30)
    ]
    vectors = make_vector_df(spark, [*chain, {99: 1}])
    run = Tables(spark, made_up_folder).new_run()
    labels = plans.merge_fine_clusters(vectors, run, 100, SHORT_FIT_SETTINGS).collect()
    assert sorted(Counter(row.topic_id for row in labels).values()) == [1, 30]


def test_empty_tables_have_no_new_topics(spark, made_up_folder):
    tables = Tables(spark, made_up_folder)
    posts = tables["posts"].limit(0)
    vectors = tables.vectors().limit(0)
    assert plans.track_topics(
        posts, tables.new_run(), tables.analyzer, 3, SHORT_FIT_SETTINGS
    ).isEmpty()
    assert plans.merge_fine_clusters(
        vectors, tables.new_run(), 3, SHORT_FIT_SETTINGS
    ).isEmpty()
    report = plans.discover_topics(
        posts, tables.topics, tables.new_run(), 3, SHORT_FIT_SETTINGS
    )
    assert {row[1:] for row in report.collect()} == {(False, 0, 0, 0)}
