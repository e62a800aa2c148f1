"""Tests for the operators, focusing on code paths that only large or skewed data would trigger."""

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, make_vector_df
from tests.made_up import EDGE_CASE_TEXTS
from topicmill.functions.text import Analyzer
from topicmill.operators import (
    cluster_stats,
    comparison,
    curves,
    joins,
    ranking,
    vector_forms,
)
from topicmill.operators.components import connected_components
from topicmill.operators.term_counts import (
    count_terms,
    find_frequent_terms,
    estimate_vocabulary_growth,
)
from topicmill.operators.vectorize import Vectorizer
from topicmill.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    build_vocabulary,
    extend_vocabulary,
)
from topicmill.session import MAX_BROADCAST_BYTES
from topicmill.sources.small_tables import small_table


@pytest.fixture
def plain_shuffles(configure):
    """Use eight shuffle partitions and disable AQE and automatic broadcast joins."""
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_skew_join_salts_hot_keys_on_both_sides_without_losing_rows(
    spark, plain_shuffles
):
    def make_skewed_df(hot_key, key_type, value_col):
        key = F.when(F.col("id") < 200_000, hot_key).otherwise(F.col("id") - 200_000)
        return (
            spark.range(0, 201_000, 1, 16)
            .select(key.cast(key_type), "id")
            .toDF("key", value_col)
        )

    left = make_skewed_df(1, "int", "a")
    right = make_skewed_df(2, "long", "b")
    salted = joins.join_skewed(left, right, ["key"], many_to_many=True)
    checksum = F.count("*"), F.sum(F.hash(F.col("key").cast("long"), "a", "b"))
    assert (
        salted.agg(*checksum).first() == left.join(right, "key").agg(*checksum).first()
    )
    assert largest_partition_fraction(left.join(right, "key")) > 0.49
    assert largest_partition_fraction(salted) < 0.35


@pytest.mark.parametrize(
    ("n_keys", "copies"),
    [(1, 5000), (1200, 110)],
    ids=["one square key", "very many hot keys"],
)
def test_many_to_many_skew_join_balances_partitions(
    spark, plain_shuffles, n_keys, copies
):
    n_hot_rows = n_keys * copies
    df = spark.range(0, n_hot_rows + 5000, 1, 1).selectExpr(
        f"if(id < {n_hot_rows}, id % {n_keys}, id) AS key"
    )
    joined = joins.join_skewed(df, df, ["key"], many_to_many=True)
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == n_keys * copies**2 + 5000
    assert len(sizes) == 8 and max(sizes) < 2.5 * median(sizes)


def test_salted_join_distributes_hot_key_across_partitions(spark, plain_shuffles):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    key_counts = (
        df.filter("key < 20000")
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.min("id"))
    )
    joined = joins.salted_join(df, key_counts, "key", F.col("id"), "left")
    assert joined.exceptAll(df.join(key_counts.drop("n_rows"), "key", "left")).isEmpty()
    assert joined.count() == 30_000 and largest_partition_fraction(joined) < 0.3


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id < 999, id + 1, -1) AS a", "id AS b"
    )
    roots = connected_components(edges.filter("b != 999").repartition(6))
    components = (
        roots.groupBy("root")
        .agg(F.count("*"), F.min("node"), F.max("node"))
        .drop("root")
    )
    assert_same_rows(components, [(1000, 0, 999), (2001, -1, 2999)])
    assert connected_components(edges.limit(0)).isEmpty()


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, plain_shuffles, monkeypatch, capsys, max_rows, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", max_rows)
    joined = joins.join_lookup(
        spark.range(1, 9), spark.range(3).selectExpr("id", "-id"), ["id"]
    )
    assert_same_rows(joined, [(1, -1), (2, -2)])
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_duplicate_labels_are_aggregated_into_weight(spark):
    documents = small_table(spark, [(1,), (1,), (2,)], "doc_id long")
    labels = small_table(
        spark, [(0, 1)] * 3 + [(None, 2), (4, 9)], "cluster_id long, doc_id long"
    )
    members = joins.join_distinct_labels(documents, labels)
    assert collect_rows(members) == [(1, 0, 3)] * 2
    assert collect_rows(joins.join_all_labels(documents, labels)) == [(1, 0)] * 6


def test_add_row_number_distributes_duplicate_sort_keys(spark, plain_shuffles):
    value = (
        F.when(F.col("id") % 4 > 0, 500)
        .when(F.col("id") > 0, F.col("id"))
        .alias("value")
    )
    df = spark.range(0, 2000, 1, 16).select(value)
    numbered = ranking.add_row_number(df, [F.asc_nulls_last("value")], "place")
    sorted_values = sorted(
        (row.value for row in df.collect()), key=lambda v: (v is None, v)
    )
    assert sorted(collect_rows(numbered)) == list(enumerate(sorted_values))
    assert len(numbered.inputFiles()) >= 6


@pytest.mark.parametrize("built_in_limit", [1000, 0])
def test_top_n_per_group(spark, configure, built_in_limit):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", built_in_limit)
    df = spark.range(0, 20, 1, 4).withColumn("small", F.col("id") < 1)
    top = ranking.top_n_per_group(df, ["small"], 2, [F.desc("id")], "rank")
    assert_same_rows(top, [(0, True, 1), (19, False, 1), (18, False, 2)])


@pytest.fixture
def counts(spark):
    texts = small_table(spark, zip(["b b a c", "a d d d", "e c", None]), "text string")
    return count_terms(texts, Analyzer())


def test_vocabulary_is_truncated_by_count_then_term(counts, plain_shuffles):
    expected = [(0, "d", 3, 1), (1, "a", 2, 2), (2, "b", 2, 1)]
    assert_same_rows(build_vocabulary(counts, max_terms=3), expected)
    assert_same_rows(
        build_vocabulary(counts, min_doc_count=2), [(0, "a", 2, 2), (1, "c", 2, 2)]
    )


def test_extend_vocabulary_respects_max_terms_and_is_idempotent(spark, counts):
    existing = small_table(spark, [(0, "z"), (4, "a")], VOCABULARY_SCHEMA)
    merged = extend_vocabulary(existing, counts, max_terms=7)
    expected = [
        ("z", 0, 0, False),
        ("a", 4, 2, False),
        ("d", 5, 3, True),
        ("b", 6, 2, True),
    ]
    assert_same_rows(merged, expected)
    assert extend_vocabulary(merged, counts, max_terms=7).filter("is_new").isEmpty()
    assert (
        extend_vocabulary(extend_vocabulary(existing, counts), counts)
        .filter("is_new")
        .isEmpty()
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_unit_vectors_match_mllib(spark, configure, broadcast_bytes):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    terms = ["storm", "tax", "line", "tuition", "vali"]
    documents = small_table(
        spark, enumerate(EDGE_CASE_TEXTS * 2), "doc_id long, text string"
    )
    count_vectors = CountVectorizerModel.from_vocabulary(
        terms, "terms", "bag"
    ).transform(documents.withColumn("terms", Analyzer().terms("text")))
    expected = [
        (row.doc_id, *entry)
        for row in Normalizer(inputCol="bag", outputCol="unit")
        .transform(count_vectors)
        .collect()
        for entry in [(terms[i], row.unit[int(i)]) for i in row.unit.indices]
        or [(None, 0.0)]
    ]
    vectorizer = Vectorizer(
        small_table(spark, enumerate(terms), VOCABULARY_SCHEMA), Analyzer()
    )
    entries = vectorizer.name_terms(
        vector_forms.explode_entries(vectorizer.unit_vectors(documents))
    )
    assert_same_rows(entries.select("doc_id", "term", "weight"), expected)


def test_vector_format_conversions_round_trip(spark):
    arrays = [[0.0, 2.0, 0.0, 0.0, -1.0], [3.0, 0.0], [0.0, 0.0], []]
    dense = small_table(spark, enumerate(arrays), "doc_id long, values array<double>")
    sparse = vector_forms.drop_zeros(vector_forms.from_dense(dense, "values"))
    assert sorted(collect_rows(sparse))[0] == (0, 5, [1, 4], [2.0, -1.0])
    repacked = vector_forms.from_entries(
        vector_forms.explode_entries(sparse), "doc_id", "width"
    )
    assert_same_rows(
        vector_forms.as_dense(repacked, "values").drop("width"), enumerate(arrays)
    )


def test_frequent_terms_stay_within_error_bound_after_pruning(spark):
    rng = random.Random(1)
    words = [[f"w{int(rng.paretovariate(0.6))}" for _ in range(50)] for _ in range(400)]
    texts = small_table(
        spark, [(0, " ".join(row)) for row in words], "group long, text string"
    )
    exact_counts = Counter(word for row in words for word in row)
    results = find_frequent_terms(
        texts.repartition(8), Analyzer(), "group", 0.02, 0.01
    ).collect()
    estimates = {row.term: row.est_freq for row in results}
    assert {row.n_terms for row in results} == {20_000}
    assert estimates.keys() >= {
        word for word, count in exact_counts.items() if count >= 400
    }
    assert all(
        0 <= exact_counts[word] - count < 200 <= count
        for word, count in estimates.items()
    )


def test_vocabulary_estimates_ignore_duplicates_and_partitioning(spark):
    texts = spark.range(150_000).selectExpr(
        "id div 100000 AS period", "concat('w', id) AS text"
    )
    baseline, with_duplicates = (
        sorted(
            collect_rows(
                estimate_vocabulary_growth(df, Analyzer(), "period").drop("n_docs")
            )
        )
        for df in (texts, texts.union(texts).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline[1] == pytest.approx((1, 50_000, 150_000), rel=0.03)


@pytest.mark.parametrize(
    ("vectors", "sse", "full_sse"),
    [([{0: 1}, {1: 1}], 0.5, 1.0), ([{0: 1}, {}], 0.25, 0.5), ([{}, {}], 0.0, 0.0)],
)
def test_missing_entries_count_as_zero_in_cluster_mean(spark, vectors, sse, full_sse):
    sums = cluster_stats.aggregate_term_sums(
        make_vector_df(spark, vectors, cluster_id=[5, 5])
    )
    assert_same_rows(cluster_stats.compute_cluster_sse(sums), [(5, 2, sse, full_sse)])


def test_gain_equals_sse_explained_by_clustering(spark):
    members = make_vector_df(
        spark,
        [{0: 1}, {1: 1}, {}] * 2,
        run=[0, 0, 0, 1, 1, 1],
        cluster_id=[0, 0, 0, 0, 1, 2],
    )
    assert_same_rows(
        cluster_stats.compute_run_gains(members, ["run"]), [(0, 0.0), (1, 4 / 3)]
    )


def test_near_ties_resolve_to_smallest_k(spark):
    curve = small_table(
        spark, [(2, 5.0), (3, 1.0000005), (4, 1.0)], "k int, sse double"
    )
    assert collect_rows(
        curves.mark_lowest_error(curve).filter("is_best").select("k")
    ) == [(3,)]
    assert collect_rows(curves.mark_elbow(curve).filter("is_elbow").select("k")) == [
        (3,)
    ]
    assert collect_rows(curves.mark_elbow(curve.limit(1))) == [(2, 5.0, 0.0, True)]


def test_agreement_is_correct_for_trillions_of_documents(spark):
    n_docs = 10**12
    overlaps = [
        (2, 3, 0, 0, 3 * n_docs),
        (2, 3, 0, 1, n_docs),
        (2, 3, 1, 0, n_docs),
        (2, 3, 1, 1, 3 * n_docs),
    ]
    overlaps += [(2, 4, 0, 7, n_docs), (2, 4, 1, 5, n_docs), (3, 4, 0, 0, n_docs)]
    schema = "k_a int, k_b int, cluster_a long, cluster_b long, n_docs long"
    agreement = comparison.compute_agreement_from_overlaps(
        small_table(spark, overlaps, schema)
    )
    expected = [(2, 3, 8 * n_docs, 0.25, 0.18872187554), (2, 4, 2 * n_docs, 1.0, 1.0)]
    assert_same_rows(agreement, [*expected, (3, 4, n_docs, 1.0, 1.0)])


@pytest.mark.parametrize("rows", [[], [(2, 0, 1), (2, 1, 2)]])
def test_comparison_is_empty_with_fewer_than_two_runs(spark, rows):
    labels = small_table(spark, rows, "k int, cluster_id long, doc_id long")
    assert (
        comparison.compute_cluster_flows(labels).isEmpty()
        and comparison.compute_run_agreement(labels).isEmpty()
    )
