"""Tests for suffix sorting and substring deduplication against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, TextGenerator, make_documents
from topicmill.llm import queries
from topicmill.llm.fragments import (
    FragmentConfig,
    SortedFragments,
    split_into_fragments,
)
from topicmill.llm.repeats import add_deduplicated_text
from topicmill.llm.suffix_sort import deep_shallow_argsort

REPEATED_STRINGS = st.builds(
    str.__mul__, st.text("ab\0é", max_size=15), st.sampled_from([1, 1, 2, 9])
)
TEXTS = st.lists(
    st.lists(REPEATED_STRINGS, max_size=4).map("".join), min_size=1, max_size=8
)


def find_repeated_offsets(texts, length):
    """Return, for each text, the byte offsets covered by a window that occurs more than once."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (hash(data[i : i + length]) for i in range(len(data) - length + 1))

    counts = Counter(window for data in encoded_texts for window in hash_windows(data))
    starts_per_text = [
        [i for i, window in enumerate(hash_windows(data)) if counts[window] > 1]
        for data in encoded_texts
    ]
    return [
        set().union(*(range(i, i + length) for i in starts))
        for starts in starts_per_text
    ]


def assert_matches_brute_force(documents, length, **options):
    rows = add_deduplicated_text(documents, length, **options).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, documents.select("doc_id", "text").collect())
    )
    for row, repeated_offsets in zip(
        rows, find_repeated_offsets([row.text for row in rows], length)
    ):
        data = (row.text or "").encode()
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(
                range(len(data)), repeated_offsets.__contains__
            )
        ]
        kept_parts = [
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        ]
        assert row.removed_spans == [
            (run[0], run[-1] + 1) for is_removed, run in runs if is_removed
        ]
        assert row.kept_bytes == b"".join(kept_parts)
        assert row.kept_text == "".join(
            part.decode(errors="ignore") for part in kept_parts
        )
    return rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5)),
    st.integers(0, 45),
)
def test_deep_shallow_argsort_sorts_lexicographically(suffixes, prefix_length):
    strings = [bytes([7] * prefix_length + suffix) for suffix in suffixes]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, prefix_length + 5)
    assert [strings[row] for row in deep_shallow_argsort(matrix)] == sorted(strings)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 12), st.integers(1, 12))
def test_fragments_cover_each_window_once_and_detect_all_repeats(texts, length, width):
    config = FragmentConfig(length, min(width, length))
    rows, fragments = split_into_fragments(pa.array(texts), config)
    spans = list(zip(rows, fragments["start"], fragments["start"] + fragments["size"]))
    runs = [
        (
            row,
            range(start, start + repeat_count * (end - start - length + 1)),
            repeat_count,
        )
        for (row, start, end), repeat_count in zip(spans, fragments["times"])
    ]
    windows = [(row, offset) for row, starts, _ in runs for offset in starts]
    sizes = [len(text.encode()) for text in texts]
    assert windows == [
        (row, offset) for row, n in enumerate(sizes) for offset in range(n - length + 1)
    ]

    data = pa.array(
        [texts[row].encode()[start:end] for row, start, end in spans], pa.binary()
    )
    repeated_offsets = [set() for _ in texts]
    for row, starts, repeat_count in runs:
        repeated_offsets[row].update(
            range(starts[0], starts[-1] + length) if repeat_count > 1 else ()
        )
    for fragment_index, start, end in zip(
        *SortedFragments(data, fragments["pivot"], config).repeated_spans()
    ):
        row, fragment_start, _ = spans[fragment_index]
        repeated_offsets[row].update(
            range(fragment_start + start, fragment_start + end)
        )
    assert repeated_offsets == find_repeated_offsets(texts, length)


def test_shared_passages_duplicates_and_near_duplicates(spark):
    generator = TextGenerator()
    passage = generator.text(60)
    original = generator.text(400)
    texts = [f"{generator.text(50)} {passage} {generator.text(50)}" for _ in range(5)]
    texts += [original, original, generator.edit(original, 5), generator.text(300)]
    texts += [
        "x" * 199,
        "x" * 199,
        "y" * 200,
        "z" * 201,
        passage[:150],
        passage[150:300],
    ]
    assert_matches_brute_force(make_documents(spark, texts), 200)


@pytest.mark.parametrize("length, alphabet", [(20, "abé"), (200, "ab€𝄞")])
def test_splitting_skewed_groups_preserves_results(spark, length, alphabet):
    rng = random.Random(1)

    def generate_text(size):
        return "".join(rng.choices(alphabet, k=size))

    shared_text = generate_text(length // 2)
    texts = [
        generate_text(rng.randrange(length)) + shared_text + generate_text(length)
        for _ in range(40)
    ]
    texts += [generate_text(length)] * 30 + ["ab" * length]
    assert_matches_brute_force(make_documents(spark, texts), length, max_group=8)


def test_edge_case_rows_and_conflicting_column_names(spark):
    duplicate_text = "a row that is delivered twice"
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "another text under that id"),
    ]
    rows += [
        (None, "no id: éé shared tail è"),
        (0, "zero: ĩé shared tail ê"),
        (None, None),
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("own") for name in ["document", "spans", "start", "kept_bytes"]}
    )
    result = assert_matches_brute_force(documents, 10)
    assert {(row.document, row.spans, row.start) for row in result} == {("own",) * 3}


def test_very_long_texts(spark):
    generator = TextGenerator()
    passage = generator.text(50)
    texts = [f"{passage} {generator.text(60_000)} {passage}", "ab" * 5_000_000]
    first, second = (
        add_deduplicated_text(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert first.kept_text == texts[0][len(passage) : -len(passage)]
    assert second.removed_spans == [(0, 10_000_000)]


def test_empty_table(spark):
    assert add_deduplicated_text(make_documents(spark, [])).collect() == []


def test_repeat_removal_digests(spark, given_folder, given):
    expected = []
    for (doc_id, text), repeated_offsets in zip(
        given.text.items(), find_repeated_offsets(given.text, 200)
    ):
        data = text.encode()
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in repeated_offsets
        )
        n_spans = sum(offset - 1 not in repeated_offsets for offset in repeated_offsets)
        expected.append(
            (
                doc_id,
                len(data),
                len(repeated_offsets),
                n_spans,
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeat_removal_digests(spark, given_folder), expected)
