"""Tests that long fits on small datasets switch from driver-side to executor-side aggregation."""

import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, make_vector_df
from tests.test_clustering import random_vectors
from tests.test_training import make_keyed_model
from topicmill.clustering.course import Settings
from topicmill.clustering.kmeans import fit

VECTORS = random_vectors(60)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each table of partial sums collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "entries" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    monkeypatch.setattr("topicmill.clustering.training._MIN_TASK_ENTRIES", 1)
    return sizes


def set_max_collected_bytes(monkeypatch, n_bytes):
    monkeypatch.setattr(
        "topicmill.clustering.training.MAX_COLLECTED_BYTES", n_bytes, raising=False
    )


def test_sweep_stops_collecting_at_limit_without_changing_results(
    spark, collected, monkeypatch
):
    initial_centroids = {k: dict(enumerate(VECTORS[:k])) for k in (1, 3, 5)}
    df = make_vector_df(spark, VECTORS)
    initial_model = make_keyed_model(spark, initial_centroids)
    baseline_fits = fit(df, initial_model, Settings(max_iterations=4))
    assert len(collected) == 4

    set_max_collected_bytes(monkeypatch, sum(collected[:2]))
    collected.clear()
    fits = fit(df, initial_model, Settings(max_iterations=4))
    assert len(collected) == 2
    assert fits.courses == baseline_fits.courses
    assert fits.model.held == baseline_fits.model.held
    expected = [
        (k, *row)
        for k in initial_centroids
        for row in enumerate(slow.fit(VECTORS, initial_centroids[k], 4).labels)
    ]
    assert_same_rows(fits.label(df).select("k", "doc_id", "cluster_id"), expected)


def test_groups_stay_isolated_after_collect_limit_is_reached(
    spark, collected, monkeypatch
):
    set_max_collected_bytes(monkeypatch, 1)
    groups = {3: VECTORS[:20], 8: VECTORS[20:]}
    initial_centroids = {
        k: dict(enumerate(vectors[:3])) for k, vectors in groups.items()
    }
    df = make_vector_df(spark, VECTORS, k=[3] * 20 + [8] * 40)
    fits = fit(
        df, make_keyed_model(spark, initial_centroids), Settings(max_iterations=2)
    )
    assert len(collected) == 1
    for k, vectors in groups.items():
        assert fits.courses[k].errors == pytest.approx(
            slow.fit(vectors, initial_centroids[k], 2).errors
        )
