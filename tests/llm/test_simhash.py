"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents
from topicmill.llm import queries
from topicmill.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator()
    revisions = [generator.text(600)]
    for _ in range(40):
        revisions.append(generator.edit(revisions[-1], 1))
    short_texts = ["One", "one  ", "one two", "ONE\vtwo", "É", "é", "", None]
    return [
        *(generator.text(80) for _ in range(10)),
        *revisions,
        *[revisions[0].upper()] * 300,
        *short_texts,
    ]


def test_grouping_and_deduplication_match_brute_force(spark, texts):
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    component_ids = connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    documents = make_documents(spark, texts)
    groups = collect_rows(group_near_duplicates(documents))
    unsigned_rows = sorted(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in groups
    )
    assert unsigned_rows == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]
    assert_same_rows(
        drop_near_duplicates(documents),
        [(doc_id, texts[doc_id]) for doc_id in set(component_ids.values())],
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_skewed_buckets_preserve_components_with_few_edges(spark, distance):
    rng = random.Random(distance)
    bit_positions = [bit for bit in range(63) if bit % 6 < 2]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(bit_positions, 5)) for _ in range(700)
    }
    fingerprints |= {fp ^ 1 << rng.randrange(63) for fp in list(fingerprints)[:300]}
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = collect_rows(
        link_fingerprints(fingerprints_df, SimHash(max_distance=distance))
    )
    expected = find_pairs_within_distance({fp: fp for fp in fingerprints}, distance)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected
    )
    assert len(edges) < 20 * len(fingerprints)


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    groups_df = group_near_duplicates(documents).drop("fingerprint")
    blank_text_rows = [(1, 1), (2, 1), (3, 1), (None, 1)]
    assert_same_rows(
        groups_df, [*blank_text_rows, (4, 4), (4, 4), (None, None), (5, 5), (6, 6)]
    )
    deduplicated_df = drop_near_duplicates(documents)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == documents.columns and set(rows) <= set(
        documents.collect()
    )
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 4, 5, 6]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_near_duplicate_groups(spark, given_folder, given):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in given.text.items()}
    component_ids = connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    expected = [
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, given_folder), expected)
