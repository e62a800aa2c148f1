"""Tests for Hilbert curve indexing and sharding invariants."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import queries, sharding
from topicmill.sources.small_tables import small_table


def assert_slots_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture
def grid(spark, configure):
    configure("spark.sql.shuffle.partitions", 5)
    return spark.range(4096).selectExpr(
        "id AS doc_id",
        "repeat('x', int(id % 97)) AS text",
        "pow(1.3, id % 64) AS skewed",
        "format_string('shared prefix %02d', id div 64) AS name",
    )


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = [
        (list(cell), *cell) for cell in product(range(1 << bits), repeat=len(axes))
    ]
    cells_df = small_table(
        spark, cells, "cell array<int>, " + ", ".join(f"{a} int" for a in axes)
    )
    curve_index = sharding.hilbert_index(list(map(F.col, axes)), bits)
    rows = cells_df.withColumn("place", curve_index).orderBy("place").collect()
    assert [row.place for row in rows] == list(range(len(cells)))
    for previous, current in pairwise(rows):
        assert sum(abs(a - b) for a, b in zip(previous.cell, current.cell)) == 1


def test_filter_on_either_dimension_skips_most_files(grid, tmp_path):
    sharded_df = sharding.assign_shards(grid, ["skewed", "name"], 16)
    stored_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    bounds = sharding.compute_shard_bounds(stored_df, ["skewed", "name"]).collect()
    assert [row.n_rows for row in bounds] == [256] * 16
    assert sum(row.min_skewed <= 1.3**20 <= row.max_skewed for row in bounds) == 4
    assert (
        sum(row.min_name <= "shared prefix 40" <= row.max_name for row in bounds) == 4
    )


def test_shard_weights_are_balanced_when_one_cell_holds_most_rows(grid):
    skewed_df = grid.withColumn("name", F.when(F.col("doc_id") % 5 == 0, F.col("name")))
    rows = sharding.assign_shards(
        skewed_df, ["name"], 7, weight=F.length("text") + 8
    ).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len(row.text) + 8
    assert sorted(sizes) == list(range(7))
    assert all(abs(size - sizes.total() / 7) <= 104 for size in sizes.values())
    assert_slots_contiguous(rows)


def test_long_documents_do_not_cause_partition_skew(spark, configure):
    configure("spark.sql.shuffle.partitions", 5)
    sizes_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 3000, 10) AS n_chars"
    )
    documents = sizes_df.withColumn("text", F.expr("repeat('x', n_chars)"))
    sharded_df = sharding.assign_shards(documents, ["n_chars"], 3)
    grouped_by_file = spark.read.parquet(*sharded_df.inputFiles()).groupBy(
        "_metadata.file_name"
    )
    chars_per_file = [
        row[1] for row in grouped_by_file.agg(F.sum("row.n_chars")).collect()
    ]
    assert max(chars_per_file) < 0.4 * sum(chars_per_file)


def test_edge_case_rows_and_more_shards_than_rows(spark):
    documents = make_edge_case_documents(spark).withColumn("shard", F.lit("stale"))
    sharded_df = sharding.assign_shards(documents, ["doc_id", "weight"], 24, bits=3)
    assert_input_preserved(documents, sharded_df, ["curve_index", "shard", "slot"])
    assignments = [(row.shard, row.slot) for row in sharded_df.collect()]
    assert len(set(assignments)) == len(assignments) and set(assignments) <= set(
        product(range(24), [0])
    )


def test_empty_table(spark, tmp_path):
    sharded_df = sharding.assign_shards(make_documents(spark, []), ["doc_id"], 4)
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_hilbert_shards(spark, given_folder, given):
    rows = (
        queries.hilbert_shards(spark, given_folder).orderBy("shard", "slot").collect()
    )
    encoded_texts = given.text.map(str.encode)
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded_texts.items()
    ]
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))
    assert_slots_contiguous(rows)
