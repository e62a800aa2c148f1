"""Tests for clustering models and fitting, with both fully broadcast and blockwise centroids."""

import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.helpers import assert_same_rows, make_model, collect_rows, make_vector_df
from topicmill.clustering import mixtures, seeds
from topicmill.clustering.course import ConvergenceWarning, FitHistory, Settings
from topicmill.clustering.estimates import estimate_run_errors
from topicmill.clustering.inverted import assign_clusters_approx, prune_centroids
from topicmill.clustering.kmeans import fit
from topicmill.clustering.model import Model
from topicmill.clustering.scorer import METRICS
from topicmill.clustering.spread import compute_ward_merges, init_kmeans_parallel
from topicmill.clustering.training import TrainingSet
from topicmill.clustering.tree import fit_topic_tree
from topicmill.operators.cluster_stats import compute_run_sse
from topicmill.operators.joins import join_distinct_labels
from topicmill.session import MAX_BROADCAST_BYTES

A = {0: 0.6, 1: 0.8}
B = {2: 1.0}
C = {3: 0.8, 4: 0.6}


@pytest.fixture(params=["whole", "in blocks"])
def either_way(request, configure, monkeypatch):
    if request.param == "in blocks":
        configure(MAX_BROADCAST_BYTES, 0)
        monkeypatch.setattr("topicmill.clustering.model.MIN_BLOCK_CELLS", 0)


def random_vectors(n, seed=3):
    rng = random.Random(seed)
    sizes = (rng.randint(0, 6) for _ in range(n))
    return [
        slow.unit({i: rng.random() for i in sorted(rng.sample(range(15), size))})
        for size in sizes
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_labels_and_scores(spark, either_way, metric):
    centroids = {2: {0: 0.5}, 5: {0: 0.6, 1: 0.8}, 6: {}, 9: {0: -1.0, 3: 0.3}}
    vectors = [{0: 1.0}, {}, {40: 1.0}, {0: -1.0}, *random_vectors(10)]
    expected = []
    for doc_id, row in enumerate(slow.scores(vectors, centroids, metric)):
        label = slow.assign([vectors[doc_id]], centroids, metric)[0]
        expected.append((doc_id, label, row.pop(label), max(row.values())))
    labelled_df = make_model(spark, centroids).label(
        make_vector_df(spark, vectors), metric
    )
    assert_same_rows(labelled_df, expected)


def test_near_ties_resolve_to_lowest_cluster_id(spark, either_way):
    model = make_model(spark, {1: {0: 0.5, 1: 0.5}, 2: {0: 0.5 + 5e-10, 1: 0.5 + 5e-9}})
    labelled_df = model.label(make_vector_df(spark, [{0: 1}, {1: 1}]))
    assert_same_rows(labelled_df.select("doc_id", "cluster_id"), [(0, 1), (1, 2)])


def test_tie_breaking_uses_global_max_score(spark, either_way):
    model = make_model(
        spark, {n: {0: 0.5 + step * 7e-10} for n, step in enumerate([0, 1, 0, 2])}
    )
    assert model.label(make_vector_df(spark, [{0: 1}])).first().cluster_id == 1


def test_tie_breaking_across_multi_cluster_blocks(spark, configure, monkeypatch):
    configure(MAX_BROADCAST_BYTES, 0)
    monkeypatch.setattr("topicmill.clustering.model.MIN_BLOCK_CELLS", 2)
    model = make_model(
        spark, {n: {0: 0.5 + step * 7e-10} for n, step in enumerate([0, 1, 0, 2])}
    )
    assert model.label(make_vector_df(spark, [{0: 1}])).first().cluster_id == 1


def test_large_high_dimensional_model_labels_without_shuffle(spark, capsys):
    def remap_to_high_indices(vector):
        return {(1 << 18) - 1 - index: weight for index, weight in vector.items()}

    centroids = dict(enumerate(map(remap_to_high_indices, random_vectors(200, seed=4))))
    vectors = list(map(remap_to_high_indices, random_vectors(50)))
    model = make_model(spark, centroids)
    assert [block.shapes[0].clusters for block in model.in_blocks()] == [30, 85, 85]
    labelled_df = model.label(make_vector_df(spark, vectors)).select(
        "doc_id", "cluster_id"
    )
    assert_same_rows(labelled_df, enumerate(slow.assign(vectors, centroids)))
    labelled_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_high_dimensional_sweep_batches_fits_into_shared_passes(spark):
    seeds_df = make_vector_df(spark, [{(1 << 18) - 1: 1}] * 50, cluster_id=range(50))
    initial_model = seeds.seeds_for_each_k(seeds_df, range(2, 51))
    with TrainingSet(seeds_df, initial_model) as training:
        batches, oversized = training.plan_waves(initial_model)
    assert len(batches) <= 20 and not oversized.shapes


def test_partition_count_scales_with_input_size_not_cores(spark, monkeypatch):
    monkeypatch.setattr("topicmill.clustering.training.TASK_ENTRIES", 10)
    for size in (300, 900):
        df = spark.range(0, size, 1, 100).selectExpr(
            "array(0) indices", "array(1D) weights"
        )
        with TrainingSet(df, make_model(spark, {0: A})) as training:
            assert training.vectors().rdd.getNumPartitions() == size // 10


def test_blockwise_fit_deletes_intermediate_centroids(
    spark, configure, tmp_path, monkeypatch
):
    configure(MAX_BROADCAST_BYTES, 0)
    paths = (str(tmp_path / str(index)) for index in count())
    monkeypatch.setattr(
        "topicmill.sources.folders.scratch_folder", lambda *_: next(paths)
    )
    vectors = random_vectors(40)
    initial_model = make_model(spark, dict(enumerate(vectors[:3])))
    fit(make_vector_df(spark, vectors), initial_model, Settings(max_iterations=2))
    assert len(list(tmp_path.iterdir())) == 1


def test_errors_are_measured_over_stored_entries(spark, either_way):
    members_df = make_vector_df(spark, [{0: 1, 9: 2}, {}, {0: 1}], cluster_id=[3, 3, 8])
    errors_df = make_model(spark, {3: {0: 0.5, 1: 0.5}}).measure(members_df)
    assert_same_rows(errors_df, [(0, 3, 4.25), (1, 3, 0.0), (2, 8, 1.0)])


def test_keyed_rows_are_scored_only_by_matching_fit_across_batches(spark, configure):
    configure(MAX_BROADCAST_BYTES, 3 * 12)
    model = Model.from_vectors(
        make_vector_df(spark, [A, B, C], k=[2, 3, 4], cluster_id=[7] * 3), "k"
    )
    batches, oversized = model.plan_waves()
    assert [list(submodel.shapes) for submodel in (*batches, oversized)] == [
        [2],
        [3],
        [4],
    ]
    scores_df = model.score(make_vector_df(spark, [A, A, C, C], k=[2, 3, 4, 5]))
    assert_same_rows(scores_df, [(2, 0, 7, 1.0), (3, 1, 7, 0.0), (4, 2, 7, 1.0)])


def test_single_cluster_and_empty_models(spark):
    df = make_vector_df(spark, [A])
    assert_same_rows(make_model(spark, {4: B}).label(df), [(0, 4, 0.0, None)])
    assert make_model(spark, {}).label(df).isEmpty()
    assert make_model(spark, {}).entries().isEmpty()


@pytest.mark.parametrize(
    ("start", "labels", "sse", "full_sse"),
    [
        ([C, B, A], [2, 1, 0], 0.0, 0.0),
        ([A, B], [0, 1, 0], 1.5, 3.0),
        ([A, A, B], [0, 2, 0], 1.5, 3.0),
    ],
    ids=["a seed in each group", "a tie at zero", "equal seeds"],
)
def test_fit_on_duplicated_orthogonal_vectors(spark, start, labels, sse, full_sse):
    df = make_vector_df(spark, [A, B, C] * 3)
    start = make_model(spark, dict(enumerate(start)))
    fits = fit(df, start)
    assert_same_rows(
        fits.label(df).select("doc_id", "cluster_id"), enumerate(labels * 3)
    )
    assert_same_rows(fits.curve(), [(sse, 2, True)])
    assert fit(df, start, Settings(error="full")).courses[0].sse == pytest.approx(
        full_sse
    )


@pytest.mark.parametrize(
    ("settings", "iterations", "reported", "converged"),
    [
        (Settings(), 4, 9, True),
        (Settings(stop="signed"), 3, 8, True),
        (Settings(max_iterations=2), 2, 8, False),
    ],
)
def test_stopping_criteria(settings, iterations, reported, converged):
    history = FitHistory()
    errors = iter([10, 8, 9, 9.00005])
    while not history.finished:
        history.record(next(errors), 1, settings)
    assert (len(history.errors), history.sse, history.converged) == (
        iterations,
        reported,
        converged,
    )


def assert_sweep_matches_brute_force(df, vectors, k_values, max_iterations):
    initial_model = seeds.seeds_for_each_k(
        seeds.sample_seeds(df, max(k_values)), k_values
    )
    fits = fit(df, initial_model, Settings(max_iterations=max_iterations))
    expected = []
    for k in k_values:
        reference_fit = slow.fit(
            vectors,
            slow.sample_centroids(range(len(vectors)), vectors, k),
            max_iterations,
        )
        assert fits.courses[k].errors == pytest.approx(reference_fit.errors)
        expected += [(k, *row) for row in enumerate(reference_fit.labels)]
    assert_same_rows(fits.label(df).select("k", "doc_id", "cluster_id"), expected)
    return fits


def test_sweep_combines_batched_and_blockwise_fits(spark, configure, monkeypatch):
    """Run a sweep with broadcasts limited to five centroids and in-memory results disabled."""
    configure(MAX_BROADCAST_BYTES, 5 * 15 * 12)
    monkeypatch.setattr("topicmill.clustering.kmeans.MAX_KEPT_ENTRIES", 0)
    monkeypatch.setattr("topicmill.clustering.model.MAX_HELD_ENTRIES", 0)
    vectors = random_vectors(60)
    fits = assert_sweep_matches_brute_force(
        make_vector_df(spark, vectors), vectors, [2, 3, 4, 7], 3
    )
    batches, oversized = fits.model.plan_waves()
    assert [list(model.shapes) for model in (*batches, oversized)] == [[2, 3], [4], [7]]
    assert not fits.model.held


def test_tree_aggregation_merges_sums_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("topicmill.clustering.training.MERGE_FAN_IN", 2)
    monkeypatch.setattr("topicmill.clustering.training.TASK_ENTRIES", 1)
    vectors = random_vectors(60)
    assert_sweep_matches_brute_force(
        make_vector_df(spark, vectors).repartition(7), vectors, [2, 5], 3
    )


def test_fit_releases_cache_and_recovers_from_eviction(spark, monkeypatch):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    original_step = TrainingSet.step

    def step_after_eviction(*args, **kwargs):
        for rdd in get_cached_rdds().values():
            rdd.unpersist(True)
        return original_step(*args, **kwargs)

    vectors = random_vectors(60)
    initial_rdd_ids = set(get_cached_rdds())
    assert_sweep_matches_brute_force(make_vector_df(spark, vectors), vectors, [3], 3)
    assert set(get_cached_rdds()) <= initial_rdd_ids
    monkeypatch.setattr(TrainingSet, "step", step_after_eviction)
    assert_sweep_matches_brute_force(make_vector_df(spark, vectors), vectors, [3], 3)


def test_cycle_detection_skips_to_max_iterations(spark, monkeypatch):
    points = [(-3, -2), (-4, -1), (-2, -4)]
    vectors = [dict(enumerate(point)) for point in points]
    initial_centroids = dict(enumerate(vectors[:2]))
    step_calls, original_step = [], TrainingSet.step
    monkeypatch.setattr(
        TrainingSet,
        "step",
        lambda *a, **kw: step_calls.append(1) or original_step(*a, **kw),
    )
    df = make_vector_df(spark, vectors)
    expected = slow.fit(vectors, initial_centroids)
    fits = fit(df, make_model(spark, initial_centroids))
    assert not expected.converged and len(step_calls) < 20
    assert fits.courses[0].errors == pytest.approx(expected.errors)
    assert_same_rows(
        fits.label(df).select("doc_id", "cluster_id"), enumerate(expected.labels)
    )


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="no vectors"):
        fit(make_vector_df(spark, []), make_model(spark, {0: A}))
    with pytest.raises(ValueError, match="no centroids"):
        fit(make_vector_df(spark, [A]), make_model(spark, {}))
    with pytest.raises(ValueError, match="metric"):
        Settings(metric="manhattan")


def test_sweep_propagates_fit_failure(spark):
    initial_model = Model.from_vectors(
        make_vector_df(spark, [A, B], k=[2, 3], cluster_id=[0, 0]), "k"
    )
    with pytest.raises(ValueError, match="fit 3"):
        fit(make_vector_df(spark, [A], k=[2]), initial_model)


def test_pruning_shrinks_model_within_error_bound(spark):
    centroid = {index: 1 / (index + 1) ** 2 for index in range(500)}
    entries = collect_rows(
        prune_centroids(make_model(spark, {0: centroid, 1: {7: 1e-9}}).entries(), 0.005)
    )
    assert len(entries) < 100 and (1, 7, 1e-9) in entries
    pruned = {index: weight for cluster_id, index, weight in entries if cluster_id == 0}
    assert slow.squared_distance(centroid, pruned) <= 0.0025**2


def test_sse_estimate_handles_skewed_ids_and_low_sse_runs(spark):
    vectors_df = spark.range(60_000).selectExpr(
        "if(id < 200, 0, id) AS doc_id",
        "array(int(id % 50)) AS indices",
        "array(1D) AS weights",
    )
    labels_df = vectors_df.selectExpr(
        "2 AS k", "doc_id % 2 AS cluster_id", "doc_id"
    ).union(
        vectors_df.filter("doc_id > 0").selectExpr(
            "3", "if(doc_id < 210, 0, doc_id % 50)", "doc_id"
        )
    )
    exact = {
        row.k: row.sse
        for row in compute_run_sse(
            join_distinct_labels(vectors_df, labels_df), ["k"]
        ).collect()
    }
    estimates = dict(
        collect_rows(estimate_run_errors(vectors_df, labels_df, 0.08).drop("rate"))
    )
    assert (
        estimates[2] == pytest.approx(exact[2], rel=0.08) and estimates[2] != exact[2]
    )
    assert estimates[3] == pytest.approx(exact[3])


def test_sse_estimate_handles_many_small_clusters(spark):
    vectors_df = spark.range(100_000).selectExpr(
        "id AS doc_id",
        "array(int(pmod(hash(id), 500))) AS indices",
        "array(1D) AS weights",
    )
    labels_df = vectors_df.selectExpr(
        "16 AS k", "doc_id % 6000 AS cluster_id", "doc_id"
    ).union(vectors_df.selectExpr("4", "doc_id % 4", "doc_id"))
    exact = {
        row.k: row.sse
        for row in compute_run_sse(
            join_distinct_labels(vectors_df, labels_df), ["k"]
        ).collect()
    }
    estimates = {
        row.k: row for row in estimate_run_errors(vectors_df, labels_df, 0.05).collect()
    }
    assert {k: row.est_sse for k, row in estimates.items()} == pytest.approx(
        exact, rel=0.05
    )
    assert estimates[4].rate < 0.25


def test_inverted_index_skips_most_centroid_comparisons(spark):
    rng = random.Random(2)

    def make_sparse_vector(size):
        return slow.unit(
            {i: rng.gauss(0, 1) ** 3 for i in rng.sample(range(400), size)}
        )

    centroids = {cluster_id: make_sparse_vector(40) for cluster_id in range(2000)}
    vectors = [{}, *(make_sparse_vector(rng.randint(1, 12)) for _ in range(60))]
    entries_df = make_model(spark, centroids).entries()
    labels = sorted(
        collect_rows(
            assign_clusters_approx(make_vector_df(spark, vectors), entries_df, 0.005)
        )
    )
    for (_, label, _), scores in zip(
        labels, slow.scores(vectors, centroids), strict=True
    ):
        assert scores[label] >= max(scores.values()) - 0.005
    n_shared_terms = sum(
        len(v.keys() & c.keys()) for v in vectors for c in centroids.values()
    )
    assert (
        sum(row[2] for row in labels)
        < n_shared_terms
        < sum(map(len, vectors)) * len(centroids) / 5
    )


def test_blockwise_mixtures_match_broadcast_mixtures(spark, configure, monkeypatch):
    counts = [
        {i: round(5 * weight) + 1 for i, weight in v.items()}
        for v in random_vectors(30)
    ]
    df = make_vector_df(spark, counts)
    initial_model = make_model(spark, {0: A, 4: B, 7: C})

    def compute_proportions():
        with pytest.warns(ConvergenceWarning):
            topics = mixtures.fit_mixtures(df, initial_model, max_iterations=2)
        proportions_df = mixtures.infer_topic_proportions(df, topics)
        return proportions_df.selectExpr("doc_id", "topic_id", "posexplode(shares)")

    expected = collect_rows(compute_proportions())
    configure(MAX_BROADCAST_BYTES, 0)
    monkeypatch.setattr("topicmill.clustering.model.MIN_BLOCK_CELLS", 30)
    assert_same_rows(compute_proportions(), expected)


def test_tree_warns_when_min_agreement_is_not_reached(spark):
    with pytest.warns(ConvergenceWarning, match="tree"):
        fit_topic_tree(
            make_vector_df(spark, [A, B, C]), 2, min_agreement=1.5, max_iterations=1
        )


def test_ward_merges_pick_smallest_sse_increase_first(spark):
    model = make_model(
        spark, {0: {0: 0.0}, 1: {0: 1.0}, 2: {0: 2.5}, 3: {0: 10.0}, 4: {0: 3.0}}
    )
    assert compute_ward_merges(model, {0: 50, 1: 50, 2: 1, 3: 1}, until=1) == [
        (1, 2),
        (0, 1),
        (0, 3),
    ]


@pytest.mark.parametrize("vector", [A, {}])
def test_identical_vectors_produce_one_seed_and_root_only_tree(spark, vector):
    df = make_vector_df(spark, [vector] * 5)
    assert init_kmeans_parallel(df, 4).shapes[0].clusters == 1
    tree, members_df = fit_topic_tree(df, 4)
    assert [row.leaf_path for row in members_df.collect()] == [""] * 5
    assert collect_rows(tree.centroids().select("path", "is_leaf").distinct()) == [
        ("", True)
    ]


def test_converged_tree_routes_vectors_to_assigned_leaves(spark):
    df = make_vector_df(spark, random_vectors(40))
    tree, members_df = fit_topic_tree(df, 4, min_agreement=1.0)
    routed_df = tree.route(df).select("doc_id", "cluster_id")
    assert_same_rows(routed_df, collect_rows(members_df.select("doc_id", "cluster_id")))
    root_df = (
        tree.centroids()
        .filter(F.col("path") == "")
        .select("term_index", "weight")
        .dropna()
    )
    assert_same_rows(root_df, slow.means(random_vectors(40), [0] * 40)[0].items())
