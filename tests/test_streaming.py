"""Tests that streaming jobs neither lose nor duplicate input after a crash before commit."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.helpers import (
    assert_same_rows,
    make_model,
    collect_rows,
    make_vector_df,
    write_lines,
)
from topicmill.queries.tables import Tables
from topicmill.sources.small_tables import small_table
from topicmill.streaming import online, posts, totals
from topicmill.streaming.backfill import BackfillSource
from topicmill.streaming.files import run_available_now, read_current, read_text_stream
from topicmill.streaming.state import HistoryTable


@pytest.fixture
def tables(spark, made_up_folder):
    return Tables(spark, made_up_folder)


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Fail each micro-batch after its writes but before Spark commits it, then restart the job."""
    attempted_ids = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash_once(batch, batch_id):
            process_batch(batch, batch_id)
            if batch_id not in attempted_ids:
                attempted_ids.add(batch_id)
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_and_crash_once)

    def run_with_restart(make_job):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_available_now(make_job())
        run_available_now(make_job())

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run_with_restart


def test_ingest_is_exactly_once(spark, tmp_path, crash_and_restart):
    # The second line is intentionally truncated.
    input_path = write_lines(
        tmp_path / "in", ['{"user_id": 7, "text": "hi"}', '{"user_id": 7', " "]
    )
    accounts = small_table(spark, [(7, "Made Up")], "id long, name string")
    output = str(tmp_path / "out")
    crash_and_restart(
        lambda: posts.ingest(read_text_stream(spark, input_path), accounts, output)
    )
    assert collect_rows(posts.read_ingested(spark, output)) == [
        (None, "hi", 7, "Made Up")
    ]
    assert collect_rows(spark.read.text(f"{output}/quarantine")) == [
        ('{"user_id": 7', 0)
    ]


def test_term_counts_are_updated_exactly_once(
    spark, tables, tmp_path, crash_and_restart
):
    output = str(tmp_path / "out")
    assert read_current(spark, output, totals.TERM_COUNT_SCHEMA).isEmpty()
    for name, lines in (("a", ["1,tax taxes"]), ("b", ["id,text", "1,the tax storm"])):
        stream = read_text_stream(spark, write_lines(tmp_path / "in", lines, name))
        crash_and_restart(
            partial(totals.stream_term_counts, stream, tables.analyzer, output)
        )
    counts = read_current(spark, output, totals.TERM_COUNT_SCHEMA)
    assert_same_rows(counts, [("tax", 3, 2), ("storm", 1, 1)])


def test_labels_are_written_once_and_uncommitted_batches_ignored(
    spark, tables, tmp_path, crash_and_restart
):
    lines = read_text_stream(spark, write_lines(tmp_path / "in", ["tax"]))
    output = str(tmp_path / "out")
    stream = lines.selectExpr("5L AS post_id", "value AS text")
    crash_and_restart(lambda: posts.label(stream, tables.topics, output))
    uncommitted = small_table(spark, [(6, 1, 0.5)], posts.POST_LABEL_SCHEMA)
    uncommitted.write.parquet(f"{output}/labels/batch=1")
    assert collect_rows(posts.read_labels(spark, output)) == [(5, 1, 0.5)]


def test_daily_counts_rewrite_only_partitions_with_late_data(
    spark, tables, tmp_path, crash_and_restart
):
    march = datetime(2023, 3, 1, 12)
    june = datetime(2023, 6, 1, 12)
    rows = [(1, march, "tax", 0), (1, march, "tax", 0), (2, june, "tax", 0)]
    rows += [(1, march, "tax", 1), (1, march, "storm", 1), (3, march, "tax", 1)]
    rows += [(4, None, "tax", 2)]
    df = small_table(
        spark, rows, "post_id long, created_at timestamp_ntz, text string, n int"
    )
    source = BackfillSource(df, df.columns[:3], F.col("n"))
    files = []
    for name in source.deliveries:
        source.deliver(name)
        crash_and_restart(
            lambda: totals.stream_daily_counts(
                source.stream, tables.topics, str(tmp_path)
            )
        )
        counts = read_current(spark, str(tmp_path), totals.DAILY_COUNT_SCHEMA)
        files.append(set(counts.inputFiles()))
    assert_same_rows(
        counts, [(march.date(), 1, 2), (march.date(), 7, 1), (june.date(), 1, 1)]
    )
    assert len(files[0] & files[1]) == 1 and files[1] == files[2]
    assert not (tmp_path / "checkpoint/state").exists()


def test_centroid_means_are_updated_exactly_once(spark, tmp_path, crash_and_restart):
    vectors = make_vector_df(spark, [{0: 1}, {1: 1}, {0: 0.8, 1: 0.6}])
    source = BackfillSource(vectors, ["indices", "weights"], F.col("doc_id") > 1)
    model = make_model(spark, {0: {0: 1}, 1: {1: 1}})
    files = []
    for name in source.deliveries:
        source.deliver(name)
        crash_and_restart(
            lambda: totals.centroid_means(source.stream, model, str(tmp_path))
        )
        means = read_current(spark, str(tmp_path), totals.MEAN_SCHEMA)
        files.append(set(means.inputFiles()))
    assert_same_rows(means, [(0, 0, 0.9, 2), (0, 1, 0.3, 2), (1, 1, 1.0, 1)])
    assert len(files[0] & files[1]) == 1


def test_history_table_reads_only_requested_partitions(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "id long", F.floor(F.col("id") / 10))
    for batch_id, batch in [
        (0, spark.range(30)),
        (1, spark.range(5)),
        (1, spark.range(5)),
    ]:
        history.add(batch, batch_id)
    assert (
        history.before(1, [0]).count() == 10 and history.before(2, [0, 7]).count() == 15
    )
    assert all("_part=2" in file for file in history.before(2, [2]).inputFiles())
    assert history.before(2, []).isEmpty()


def test_online_centroids_are_updated_exactly_once(
    spark, tables, tmp_path, crash_and_restart
):
    stream = read_text_stream(
        spark, write_lines(tmp_path / "in", ["tax", "nothing known"])
    ).toDF("text")
    output = str(tmp_path / "out")
    crash_and_restart(
        lambda: online.update_topics_online(stream, tables.topics, output, 0.5, 2.0)
    )
    centroids = read_current(spark, output, online.ONLINE_CENTROID_SCHEMA)
    expected = [
        (1, 0, 0.75, 2.0),
        (1, 1, 0.15, 2.0),
        (1, 16, 0.05, 2.0),
        (9, 18, 1.0, 1.0),
    ]
    assert_same_rows(centroids.filter("cluster_id IN (1, 9)"), expected)
