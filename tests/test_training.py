"""Tests for training iterations that keep the centroids on the executors."""

import pytest

from tests import brute_force as slow
from tests.helpers import assert_same_rows, make_model, make_vector_df
from tests.test_clustering import random_vectors
from topicmill.clustering.course import ConvergenceWarning, Settings
from topicmill.clustering.kmeans import fit, fit_in_stages
from topicmill.clustering.mixtures import fit_mixtures
from topicmill.clustering.model import Model
from topicmill.clustering.sums import RunningSums
from topicmill.clustering.training import TrainingSet
from topicmill.session import MAX_BROADCAST_BYTES

VECTORS = random_vectors(60)
INITIAL_CENTROIDS = dict(enumerate(VECTORS[:5]))


@pytest.fixture
def large_set(monkeypatch):
    """Treat every training set as large and fail if the driver broadcasts centroids."""
    monkeypatch.setattr(
        "topicmill.clustering.training.SMALL_SET_ENTRIES", 0, raising=False
    )
    monkeypatch.setattr("topicmill.clustering.training._MIN_TASK_ENTRIES", 1)
    monkeypatch.setattr(
        Model, "broadcast", lambda _: pytest.fail("centroids were broadcast")
    )


def make_keyed_model(spark, centroids_by_k):
    keys, ids, vectors = zip(
        *(
            (k, *row)
            for k, centroids in centroids_by_k.items()
            for row in centroids.items()
        )
    )
    return Model.from_vectors(
        make_vector_df(spark, vectors, k=keys, cluster_id=ids), "k"
    )


def test_task_sums_only_dimensions_used_by_its_vectors(spark):
    class WidthCheckingSums(RunningSums):
        def __init__(self, cluster_ids, width):
            assert width == 2
            super().__init__(cluster_ids, width)

    max_index = (1 << 18) - 1
    initial_model = make_model(spark, {0: {7: 1}, 1: {3: 1, max_index: 1}})
    with TrainingSet(
        make_vector_df(spark, [{7: 1}, {max_index: 1}, {max_index: 3}]), initial_model
    ) as training:
        model, _ = training.step(initial_model, summing=WidthCheckingSums)
    assert_same_rows(model.entries(), [(0, 7, 1.0), (1, max_index, 2.0)])


def test_task_processes_concurrent_fits_in_chunks(spark, large_set, monkeypatch):
    monkeypatch.setattr("topicmill.clustering.lanes.PANEL_CELLS", 5 * 16)
    centroids_by_k = {k: dict(enumerate(VECTORS[:k])) for k in (2, 3, 7)}
    fits = fit(
        make_vector_df(spark, VECTORS),
        make_keyed_model(spark, centroids_by_k),
        Settings(max_iterations=2),
    )
    for k, centroids in centroids_by_k.items():
        assert fits.courses[k].errors == pytest.approx(
            slow.fit(VECTORS, centroids, 2).errors
        )


@pytest.fixture
def blocks_of_two(configure, monkeypatch):
    """Split 15-dimensional centroids into blocks of two and make tasks score them one at a time."""
    configure(MAX_BROADCAST_BYTES, 0)
    monkeypatch.setattr("topicmill.clustering.model.MIN_BLOCK_CELLS", 30)
    monkeypatch.setattr("topicmill.clustering.lanes.PANEL_CELLS", 0)


def test_blockwise_fit_keeps_centroids_on_executors(spark, large_set, blocks_of_two):
    fits = fit(
        make_vector_df(spark, VECTORS),
        make_model(spark, INITIAL_CENTROIDS),
        Settings(max_iterations=2),
    )
    assert fits.courses[0].errors == pytest.approx(
        slow.fit(VECTORS, INITIAL_CENTROIDS, 2).errors
    )


def test_blockwise_fit_detects_ties_relative_to_max_score(
    spark, large_set, blocks_of_two
):
    initial_model = make_model(
        spark, {n: {14: 0.5 + step * 7e-10} for n, step in enumerate([0, 1, 0, 2])}
    )
    fits = fit(
        make_vector_df(spark, [{14: 1}]), initial_model, Settings(max_iterations=1)
    )
    assert_same_rows(fits.model.entries(), [(1, 14, 1.0)])


def test_early_stopping_preserves_centroids(spark, large_set):
    centroids_by_k = {1: {0: VECTORS[0]}, 5: INITIAL_CENTROIDS}
    fits = fit(
        make_vector_df(spark, VECTORS),
        make_keyed_model(spark, centroids_by_k),
        Settings(max_iterations=3),
    )
    assert [len(history.errors) for history in fits.courses.values()] == [2, 3]
    mean = slow.means(VECTORS, [0] * len(VECTORS))[0]
    assert_same_rows(
        fits.only(1).model.entries().select("term_index", "weight"), mean.items()
    )


def test_distributed_fit_trains_each_group_on_its_own_vectors(spark, large_set):
    groups = {3: VECTORS[:20], 8: VECTORS[20:]}
    centroids_by_k = {k: dict(enumerate(vectors[:3])) for k, vectors in groups.items()}
    df = make_vector_df(spark, VECTORS, k=[3] * 20 + [8] * 40)
    fits = fit(df, make_keyed_model(spark, centroids_by_k), Settings(max_iterations=2))
    for k, vectors in groups.items():
        assert fits.courses[k].errors == pytest.approx(
            slow.fit(vectors, centroids_by_k[k], 2).errors
        )


def test_cycle_is_detected_without_collecting_centroids(spark, large_set, monkeypatch):
    vectors = [dict(enumerate(point)) for point in [(-3, -2), (-4, -1), (-2, -4)]]
    centroids = dict(enumerate(vectors[:2]))
    calls = []
    original_step = TrainingSet.step
    monkeypatch.setattr(
        TrainingSet, "step", lambda *a, **kw: calls.append(1) or original_step(*a, **kw)
    )
    fits = fit(
        make_vector_df(spark, vectors),
        make_model(spark, centroids),
        Settings(max_iterations=41),
    )
    assert len(calls) < 20
    assert fits.courses[0].errors == pytest.approx(
        slow.fit(vectors, centroids, 41).errors
    )


def test_stage_centroids_remain_readable_after_next_stage(spark, large_set):
    df = make_vector_df(spark, VECTORS)
    initial_model = make_model(spark, INITIAL_CENTROIDS)
    first, second = fit_in_stages(df, initial_model, Settings(max_iterations=2), 1)
    means = slow.means(VECTORS, slow.assign(VECTORS, INITIAL_CENTROIDS))
    entries = [
        (label, *entry) for label, mean in means.items() for entry in mean.items()
    ]
    assert_same_rows(first.model.entries().dropna(), entries)
    assert second.courses[0].errors == pytest.approx(
        slow.fit(VECTORS, INITIAL_CENTROIDS, 2).errors
    )


def test_fit_handles_group_with_no_terms_and_missing_from_partition(spark, large_set):
    df = make_vector_df(spark, [{}, *[{2: 1}] * 9], k=[1] + [2] * 9)
    initial_model = make_keyed_model(spark, {1: {0: {}}, 2: {0: {2: 5}}})
    fits = fit(df, initial_model, Settings(max_iterations=2))
    assert_same_rows(fits.model.entries(), [(1, 0, None, 0.0), (2, 0, 2, 1.0)])


def test_distributed_fit_cleans_up_temporary_tables(
    spark, large_set, tmp_path, monkeypatch
):
    paths = (str(tmp_path / str(i)) for i in range(2))
    monkeypatch.setattr(
        "topicmill.sources.folders.scratch_folder", lambda *_: next(paths)
    )
    fit(
        make_vector_df(spark, VECTORS),
        make_model(spark, INITIAL_CENTROIDS),
        Settings(max_iterations=2),
    )
    assert not list(paths) and not list(tmp_path.iterdir())


def test_cosine_includes_centroid_dimensions_absent_from_vectors(spark, large_set):
    initial_model = make_model(spark, {0: {0: 5, 4: 1, 9: 5}, 1: {4: 0.5}})
    fits = fit(
        make_vector_df(spark, [{4: 1}]),
        initial_model,
        Settings("cosine", max_iterations=1),
    )
    assert_same_rows(fits.model.entries(), [(1, 4, 1.0)])


def test_distributed_mixture_fit_matches_broadcast_fit(spark, request):
    counts = [{i: round(5 * weight) + 1 for i, weight in v.items()} for v in VECTORS]

    def fit_topics():
        with pytest.warns(ConvergenceWarning):
            return fit_mixtures(
                make_vector_df(spark, counts),
                make_model(spark, INITIAL_CENTROIDS),
                1e-4,
                2,
            )

    expected = fit_topics().entries().collect()
    request.getfixturevalue("large_set")
    assert_same_rows(fit_topics().entries(), expected)


def test_stored_model_is_refitted_without_being_loaded(spark, large_set, monkeypatch):
    monkeypatch.setattr("topicmill.clustering.kmeans.MAX_KEPT_ENTRIES", 0)
    initial_model = make_model(spark, {4: {0: 1}, 9: {1: 1}}).storing()
    fits = fit(
        make_vector_df(spark, [{0: 2}, {1: 3}]),
        initial_model,
        Settings(max_iterations=1),
    )
    assert not fits.model.held
    assert_same_rows(fits.model.entries(), [(4, 0, 2.0), (9, 1, 3.0)])
