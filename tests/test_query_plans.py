"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from topicmill.queries import evaluation, features, ingest, scoring, summaries, text
from topicmill.queries.tables import Tables


def get_final_plan(df, capsys, mode="simple"):
    df.collect()
    df.explain(mode=mode)
    plan = capsys.readouterr().out
    return plan.partition("== Initial Plan ==")[0] if mode == "simple" else plan


@pytest.mark.parametrize(
    "query",
    [
        text.tokenize_posts,
        text.remove_stop_words,
        features.term_count_vectors,
        scoring.score_documents_centroids,
        scoring.label_new_posts,
    ],
)
def test_per_document_queries_do_not_shuffle(spark, made_up_folder, capsys, query):
    plan = get_final_plan(query(spark, made_up_folder), capsys)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("query", "needs_no_python"),
    [
        (text.rank_corpus_terms, True),
        (summaries.approx_top_terms, False),
        (summaries.distinctive_terms, True),
        (summaries.readable_top_terms, False),
        (summaries.stop_word_candidates, False),
    ],
)
def test_queries_analyze_text_once_and_limit_before_ranking(
    spark, made_up_folder, capsys, query, needs_no_python
):
    plan = get_final_plan(query(spark, made_up_folder), capsys)
    assert plan.count("MapInArrow") == (0 if needs_no_python else 1)
    assert "TakeOrderedAndProject" in plan or ", Partial" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize(
    ("query", "unread"),
    [(evaluation.cluster_sizes, "weights"), (ingest.audit_ingest_join, "text")],
)
def test_unused_wide_columns_are_pruned(spark, made_up_folder, capsys, query, unread):
    plan = get_final_plan(query(spark, made_up_folder), capsys, "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any(unread in scan for scan in scans)


def test_term_counting_and_normalization_share_one_udf(spark, made_up_folder, capsys):
    tables = Tables(spark, made_up_folder)
    plan = get_final_plan(
        tables.vectorizer.unit_vectors(tables.post_documents()), capsys
    )
    assert plan.count("ArrowEvalPython") == 1 and "lambdafunction" not in plan


def test_null_filters_are_pushed_down_to_parquet(spark, made_up_folder, capsys):
    plan = get_final_plan(
        summaries.cluster_term_counts(spark, made_up_folder), capsys, "formatted"
    )
    assert "IsNotNull(text)" in plan and "IsNotNull(cluster_id)" in plan
