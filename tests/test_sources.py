"""Tests for file readers and writers. The malformed lines in these tests are synthetic."""

import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows, make_vector_df, write_lines
from tests.made_up import EDGE_CASE_JSON_LINES
from topicmill.sources import csv_files, feature_store, json_lines, summaries
from topicmill.sources.folders import (
    Location,
    IterationCheckpointer,
    scratch_folder,
    temporary_tables,
)
from topicmill.sources.small_tables import (
    collect_if_small,
    collect_setting,
    small_table,
)
from topicmill.sources.runs import RunFolder

VALID_LINES = {
    '1,"a, b"': (1, "a, b"),
    "2,x,y": (2, "x"),
    '"3", spaces ': (3, " spaces "),
    r'4,"\"q\" \\ \n"': (4, r'"q" \ \n'),
    '5,"never closed, \\': (5, "never closed, "),
    '6,"say ""hi"" ok"': (6, '"say ""hi"" ok"'),
    '7,"a, "b" c, d"': (7, '"a, "b" c'),
    '8,"a" ': (8, "a"),
    '"11" ,"a""': (11, 'a"'),
    '12,"a""" ,more': (12, 'a""'),
    '13,"': (13, '"'),
    r'14,"a\"b"c,d': (14, '"a"b"c'),
    "9,many" + ",fields" * 30_000: (9, "many"),
    '10,"' + r"a\"" * 50_000 + '"': (10, 'a"' * 50_000),
    "-9223372036854775808,!!!": (-(1 << 63), "!!!"),
}
INVALID_LINES = [
    "id,text",
    "2,",
    '3,""',
    '4,"\\',
    "7",
    "1.5,x",
    "9223372036854775808,x",
    ",x",
]


def test_csv_lines_are_parsed_or_rejected(spark, tmp_path):
    path = write_lines(tmp_path, [*VALID_LINES, "", " \t", *INVALID_LINES])
    assert_same_rows(csv_files.read_documents(spark, path), VALID_LINES.values())
    assert_same_rows(csv_files.read_rejected_lines(spark, path), zip(INVALID_LINES))


def test_csv_export_round_trips(spark, tmp_path):
    strings = [
        "".join(s)
        for n in range(4)
        for s in itertools.product('a "\\,\n\r\t#\0', repeat=n)
    ]
    rows = [
        (a, n, b) for n, (a, b) in enumerate(zip([None, *strings], [*strings, None]))
    ]
    df = small_table(spark, rows, "a string, n long, b string")
    path = str(tmp_path / "out")
    csv_files.export_csv(df, path, single_file=True)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    assert_same_rows(csv_files.read_export(spark, path, df.schema), rows)
    with pytest.raises(AnalysisException):
        csv_files.export_csv(df, path)


def test_single_label_partition_is_readable(spark, tmp_path):
    rows = [(2, 0, (1 << 62) + 1), (2, None, 5), (3, 1, 7), (3, 1, 7)]
    labels = small_table(spark, rows, "k int, cluster_id long, doc_id long")
    csv_files.write_labels(labels, str(tmp_path / "out"), by_k=True)
    lines = [
        line
        for f in (tmp_path / "out/k=2").glob("*.csv")
        for line in f.read_text().split()
    ]
    assert sorted(lines) == [",5", f"0,{(1 << 62) + 1}"]
    assert collect_rows(csv_files.read_labels(spark, str(tmp_path / "out/k=3"))) == [
        (1, 7),
        (1, 7),
    ]


def test_summary_has_one_record_of_ranked_terms_per_cluster(spark, tmp_path):
    rows = [(4, 2, "a", 1), (4, 1, "b", 9), (6, 1, "c", 3)]
    df = small_table(
        spark, rows, "cluster_id long, term_rank int, term string, freq long"
    )
    summaries.write_summary(df, path := str(tmp_path / "out"))
    records = dict(collect_rows(summaries.read_summary_records(spark, path)))
    assert records == {4: [("b", 9), ("a", 1)], 6: [("c", 3)]}
    assert_same_rows(summaries.read_summary(spark, path), rows)


def test_json_reader_requires_one_complete_object_per_line(spark, tmp_path):
    valid = ["{}", ' {"a": [1, {"b": "]"}]} ', '{"a": 1, "a": 2}']
    invalid = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        '{"a": 1},{}',
    ]
    path = write_lines(tmp_path, valid + invalid + EDGE_CASE_JSON_LINES[:8])
    assert_same_rows(json_lines.read_objects(spark, path), zip(valid))


def test_field_types_are_inferred_from_json_literals(spark, tmp_path):
    lines = [
        '{"big": 123456789012345678901234567890, "point": 8.0, "power": 1e2, "quoted": "1"}',
        '{"point": 3, "mixed": 1, "text": "{not an object}", "Text": true, "a \\"b\\"": []}',
        '{"mixed": true, "never": null, "nested": {"inner": 1}}',
    ]
    objects = json_lines.read_objects(spark, write_lines(tmp_path, lines))
    profile = json_lines.profile_fields(objects)
    assert {field: stats for field, *stats in collect_rows(profile)} == {
        "big": ["integer", 1],
        "point": ["float", 2],
        "power": ["float", 1],
        "quoted": ["string", 1],
        "mixed": ["string", 2],
        "text": ["string", 1],
        "Text": ["boolean", 1],
        'a "b"': ["array", 1],
        "never": ["string", 0],
        "nested": ["object", 1],
    }


def test_feature_store_is_compatible_with_mllib(spark, tmp_path):
    store_path = str(tmp_path / "ours")
    mllib_path = str(tmp_path / "theirs")
    vectors = make_vector_df(spark, [{1: 0.5}, {}]).withColumn("width", F.lit(3))
    feature_store.write_vectors(vectors, store_path)
    stored = dict(collect_rows(spark.read.parquet(store_path)))
    assert stored == {0: Vectors.sparse(3, {1: 0.5}), 1: Vectors.sparse(3, {})}

    mllib_vectors = [
        Vectors.dense(0, 0.5, 0),
        Vectors.sparse(3, {0: 0.0, 1: 0.5}),
        Vectors.dense(0, 0, 0),
    ]
    spark.createDataFrame(enumerate(mllib_vectors), ["id", "bag"]).write.parquet(
        mllib_path
    )
    loaded = feature_store.read_vectors(
        spark, mllib_path, id_column="id", vector_column="bag"
    )
    assert_same_rows(loaded, [(0, 3, [1], [0.5]), (1, 3, [1], [0.5]), (2, 3, [], [])])


def test_deliveries_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    store_path = str(tmp_path)
    vectors = make_vector_df(spark, [{0: 1}]).withColumn("width", F.lit(1))
    feature_store.write_vectors(vectors, f"{store_path}/delivery=stopped")
    assert feature_store.read_deliveries(spark, store_path).count() == 0
    appended = [
        feature_store.append_delivery(vectors, store_path, name)
        for name in ("stopped", "../b", "../b")
    ]
    assert appended == [True, True, False]
    assert feature_store.read_deliveries(spark, store_path).count() == 2


def test_run_folder_overwrites_only_its_own_tables(spark, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    run.save("curve", spark.range(3))
    assert run.save("curve", spark.range(4)).count() == 4
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        RunFolder(spark, str(tmp_path)).save("curve", spark.range(5))
    assert run.table("curve").count() == 4


def test_scratch_folders_are_unique_and_share_parent_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    first, second = (scratch_folder(spark, "test").rpartition("/") for _ in range(2))
    assert first[0] == second[0] and first[2] != second[2]
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_scratch_folders_use_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared"}.get
    )
    assert scratch_folder(spark, "test").startswith("hdfs:///shared/test-")


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first = checkpointer.store(spark.range(3))
    previous_files = first.inputFiles()
    second = checkpointer.store(first.selectExpr("id + 1 AS id"))
    assert sorted(collect_rows(second)) == [(1,), (2,), (3,)]
    assert previous_files and not any(
        Location(spark, file).exists() for file in previous_files
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables() as materialize:
        files = [
            *materialize(spark.range(3)).inputFiles(),
            *materialize(spark.range(4)).inputFiles(),
        ]
        assert all(Location(spark, file).exists() for file in files)
    assert not any(Location(spark, file).exists() for file in files)


def test_collect_helpers_reject_tables_over_row_limit(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None
    with pytest.raises(ValueError, match="stop words"):
        collect_setting(spark.range(200_000), "stop words")
