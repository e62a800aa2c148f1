"""Tests for batch jobs as run by a scheduler: CLI invocation, reruns and restarts."""

import json

import pytest

from tests.helpers import assert_same_rows, with_read_counter, collect_rows, write_lines
from topicmill.cli import main
from topicmill.clustering.topics import Topics
from topicmill.functions.text import Analyzer
from topicmill.plans import ingest, learning
from topicmill.queries.tables import Tables
from topicmill.sources import csv_files, json_lines, summaries
from topicmill.sources.runs import RunFolder
from topicmill.sources.small_tables import small_table

# Three synthetic texts with no terms in common, each repeated three times in the corpus.
TEXTS = ["Harbour cranes lifting", '"Quiet, quiet libraries"', "Frozen rivers thaw"]
CORPUS = [f"{doc_id},{TEXTS[doc_id % 3]}" for doc_id in range(9)]


@pytest.fixture
def tables(spark, made_up_folder):
    return Tables(spark, made_up_folder)


def test_cli_stages_match_end_to_end_job(spark, tmp_path):
    corpus = write_lines(tmp_path / "corpus", CORPUS)
    out = str(tmp_path)
    main(["topics", corpus, out, "1", "9", "10", "2"])
    full_run = RunFolder(spark, f"{out}/v1")
    k = full_run.summary().first().k
    term_counts = {
        "crane": 3,
        "harbour": 3,
        "quiet": 6,
        "librari": 3,
        "frozen": 3,
        "river": 3,
    }
    assert_same_rows(full_run.summary().select("term", "freq"), term_counts.items())

    main(["featurize", corpus, f"{out}/staged"])
    main(
        [
            "sweep",
            f"{out}/staged/vectors",
            f"{out}/staged",
            f"--min-k={k}",
            f"--max-k={k}",
        ]
    )
    labels_path = RunFolder(spark, f"{out}/staged").path_of("labels")
    main(["describe", f"{labels_path}/k={k}", corpus, f"{out}/summary", "--top-n=2"])
    main(["label", f"{out}/staged", corpus, f"{out}/fresh", f"--k={k}"])
    summary_df = summaries.read_summary(spark, f"{out}/summary")
    assert_same_rows(summary_df, collect_rows(full_run.summary().drop("k")))
    assert_same_rows(
        csv_files.read_labels(spark, f"{out}/fresh"),
        collect_rows(full_run.labels_of(k)),
    )


def test_cli_ingests_and_clusters_json_dumps(spark, tmp_path):
    posts = [
        json.dumps({"created_at": "noon", "text": t, "user_id": "7"})
        for t in TEXTS[::2]
    ]
    accounts = ['{"id": 7, "name": "Made Up"}']
    dump_paths = write_lines(tmp_path / "posts", posts), write_lines(
        tmp_path / "accounts", accounts
    )
    main(["ingest", *dump_paths, str(tmp_path / "export"), "--single-file"])
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    assert set(csv_path.read_text().splitlines()) == {
        f"noon,{text},7,Made Up" for text in TEXTS[::2]
    }
    main(
        [
            "topics-from-dumps",
            *dump_paths,
            str(tmp_path / "run"),
            "--max-k=2",
            "--top-n=1",
        ]
    )
    summary_df = RunFolder(spark, str(tmp_path / "run")).summary()
    assert_same_rows(summary_df.select("term"), [("crane",), ("frozen",)])


def test_ingest_reads_each_dump_twice_and_compares_ids_exactly(
    spark, tmp_path, monkeypatch
):
    user_ids = [7, "7", " 7", "7\n"]
    posts = [
        json.dumps({"text": str(n), "user_id": user_id})
        for n, user_id in enumerate(user_ids)
    ]
    dump_paths = write_lines(tmp_path / "posts", posts), write_lines(
        tmp_path / "users", ['{"id": 7}']
    )
    counters = []
    read_objects = json_lines.read_objects

    def read_objects_spy(*args):
        objects_df, counter = with_read_counter(read_objects(*args))
        counters.append(counter)
        return objects_df

    monkeypatch.setattr(json_lines, "read_objects", read_objects_spy)
    exported_df = ingest.export_posts(spark, *dump_paths, str(tmp_path / "out"))
    assert sorted(row.text for row in exported_df.collect()) == ["0", "1"]
    assert [counter.value for counter in counters] == [2 * len(posts), 2]


def test_saved_classifier_can_be_reloaded(spark, tmp_path):
    train_df = small_table(
        spark, [("tax cuts", 4), ("storms", 9)], "text string, cluster_id long"
    )
    run = RunFolder(spark, str(tmp_path))
    learning.learn_classifier(train_df, run, Analyzer())
    test_df = small_table(
        spark, [(1, "a storm"), (2, "Taxes!")], "doc_id long, text string"
    )
    labelled_df = Topics.load(run, Analyzer()).label(test_df)
    assert_same_rows(labelled_df.drop("score"), [(1, 9), (2, 4)])


def test_training_on_small_samples_labels_every_document(spark, tables, tmp_path):
    vectors_df = tables.vectors().distinct()
    run = RunFolder(spark, str(tmp_path))
    labels_df = learning.fit_clusters_from_samples(vectors_df, run, 4, tables.model, 10)
    assert_same_rows(
        labels_df.select("doc_id"), collect_rows(vectors_df.select("doc_id"))
    )
    gains = dict(collect_rows(run.table("gain")))
    assert gains["learned"] > gains["baseline"] > 0
