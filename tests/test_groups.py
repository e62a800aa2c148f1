"""Tests for per-group models, which score each vector only against its own group's centroids."""

from datetime import date, datetime

import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, collect_rows, make_vector_df
from tests.test_clustering import random_vectors
from tests.test_training import make_keyed_model
from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit
from topicmill.clustering.layout import LaneLayout
from topicmill.clustering.model import Model
from topicmill.functions.text import Analyzer
from topicmill.plans.discovery import track_topics
from topicmill.session import MAX_BROADCAST_BYTES
from topicmill.sources.runs import RunFolder
from topicmill.sources.small_tables import small_table

VECTORS = random_vectors(60)


@pytest.fixture
def off_the_driver(monkeypatch):
    """Treat all datasets and models as large, and fail if centroids are collected to the driver."""
    monkeypatch.setattr("topicmill.clustering.training.SMALL_SET_ENTRIES", 0)
    monkeypatch.setattr("topicmill.clustering.training.TASK_ENTRIES", 50)
    monkeypatch.setattr("topicmill.clustering.layout.LANE_ENTRIES", 50)
    monkeypatch.setattr("topicmill.clustering.kmeans.MAX_KEPT_ENTRIES", 0)
    monkeypatch.setattr(
        Model, "loaded", lambda _: pytest.fail("centroids were fetched")
    )


def test_stored_model_labels_groups_without_collecting_centroids(
    spark, configure, request
):
    centroids = {
        1: {0: {}},
        2: dict(enumerate(VECTORS[:5])),
        3: {4: VECTORS[7]},
        4: {0: VECTORS[8]},
    }
    model = make_keyed_model(spark, centroids)
    df = make_vector_df(spark, VECTORS, k=[None, 9, 1, 1, *[2] * 46, *[3] * 10])
    labels = collect_rows(model.label(df, "cosine"))
    scores = collect_rows(model.score(df))
    request.getfixturevalue("off_the_driver")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    stored_model = model.storing()
    assert_same_rows(stored_model.label(df, "cosine"), labels)
    assert_same_rows(stored_model.score(df), scores)
    assert stored_model.label(df.filter("k = 9")).isEmpty()


def test_skewed_group_spans_partitions_and_small_groups_share_one(spark):
    df = spark.range(0, 1000, 1, 25).selectExpr(
        "greatest(id, 997) _fit", "array(0) indices", "array(1D) weights"
    )
    layout = LaneLayout(df, [997, 998, 999], 3)
    expected = [(997, 0), (997, 1), (997, 2), (998, 2), (999, 2)]
    assert_same_rows(layout.vectors("lane").select("_fit", "lane").distinct(), expected)
    assert_same_rows(
        layout.copies(spark.range(997, 1000).toDF("_fit"), "lane"), expected
    )


def test_blockwise_fit_of_partitioned_groups_matches_brute_force(
    spark, off_the_driver, configure, monkeypatch
):
    configure(MAX_BROADCAST_BYTES, 0)
    monkeypatch.setattr("topicmill.clustering.model.MIN_BLOCK_CELLS", 30)
    groups = {3: VECTORS[:20], 8: VECTORS[20:]}
    initial_centroids = {
        k: dict(enumerate(vectors[:3])) for k, vectors in groups.items()
    }
    df = make_vector_df(spark, VECTORS, k=[3] * 20 + [8] * 40)
    fits = fit(
        df, make_keyed_model(spark, initial_centroids), Settings(max_iterations=1)
    )
    for k, vectors in groups.items():
        assert fits.courses[k].errors == pytest.approx(
            slow.fit(vectors, initial_centroids[k], 1).errors
        )


def test_large_dataset_fit_rejects_empty_group(spark, off_the_driver):
    with pytest.raises(ValueError, match="no vectors for fit 2"):
        fit(
            make_vector_df(spark, [{0: 1}], k=[1]),
            make_keyed_model(spark, {2: {0: {0: 1}}}),
        )


def test_tracks_monthly_topics_without_collecting_centroids(
    spark, off_the_driver, tmp_path
):
    # Synthetic posts for this test.
    texts = [(1, "tax"), (2, "tax"), (2, "tax"), (3, "rain"), (5, "rain")]
    rows = [
        (n, datetime(2023, month, 9), text) for n, (month, text) in enumerate(texts)
    ]
    posts_df = small_table(
        spark, rows, "post_id long, created_at timestamp_ntz, text string"
    )
    run = RunFolder(spark, str(tmp_path))
    settings = Settings(max_iterations=1)
    january, february, march, may = (date(2023, month, 1) for month in (1, 2, 3, 5))
    expected = [
        (january, 0, 1, None, None, january),
        (february, 0, 2, 0, 1.0, january),
        (march, 0, 1, 0, 0.0, march),
        (may, 0, 1, None, None, may),
    ]
    assert_same_rows(track_topics(posts_df, run, Analyzer(), 1, settings), expected)
