"""Test the latent space against a dense SVD, and leak detection against brute-force search."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    TextGenerator,
    assert_input_preserved,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import queries
from topicmill.llm.decontamination import (
    LeakSearchConfig,
    LcsMatcher,
    find_leaks,
    flag_contamination,
)
from topicmill.llm.latent_space import LatentSpace, PassageEncoder, fit_latent_space
from topicmill.llm.words import HashedWords

ITEM_SCHEMA = "item_id long, text string"


def longest_common_subsequence(first, second):
    dp_row = np.zeros(len(second) + 1, int)
    for word in first:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + np.equal(second, word))
        )
    return dp_row[-1]


@given(
    st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 4), max_size=90)
)
def test_bit_parallel_lcs_matches_reference(first, second):
    assert LcsMatcher(first).longest_in(second) == longest_common_subsequence(
        first, second
    )


def test_latent_space_matches_dense_svd(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 5)
    monkeypatch.setattr("topicmill.llm.latent_space._SUM_BLOCKS", 2)
    generators = [TextGenerator(seed, vocabulary=12) for seed in range(4)]
    texts = [generator.text(40) for generator in generators * 15]
    encoder = PassageEncoder(term_bits=7)
    space = fit_latent_space(
        make_documents(spark, texts), 4, encoder, power_iterations=3
    )

    passages = encoder.cut(HashedWords(pa.array(texts)), encoder.size)[2]
    counts = np.array([np.bincount(passage, minlength=128) for passage in passages])
    idf = np.log1p(len(passages) / (1 + (counts > 0).sum(axis=0)))
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    term_mask = counts.any(axis=0)
    expected = np.linalg.svd(tfidf).Vh[:4].T[term_mask]
    expected *= (idf[term_mask] / np.linalg.norm(expected, axis=1))[:, None]
    actual = space.term_vectors[:128][term_mask]
    assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=0.02)


def test_recall_on_injected_benchmark_items(spark):
    generator = TextGenerator()
    items = [generator.text(generator.random.randint(8, 70)) for _ in range(50)]
    cases = [(n % 50, [0, 0.1, 0.2, 0.6][n // 50]) for n in range(200)]
    injected = [
        generator.edit(items[n], int(edit_rate * len(items[n].split())))
        for n, edit_rate in cases
    ]
    texts = [
        f"{generator.text(n % 40)} {p.upper()}, {generator.text(30)}"
        for n, p in enumerate(injected)
    ]
    documents = make_documents(spark, texts + [generator.text(300) for _ in range(200)])
    benchmark = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    rows = collect_by_id(
        flag_contamination(
            documents, benchmark, search=LeakSearchConfig(block_bytes=8000)
        )
    )

    outcomes = Counter(
        (edit_rate, rows[doc_id].item_ids == [n])
        for doc_id, (n, edit_rate) in enumerate(cases)
    )
    assert outcomes[0, True] == 50 and outcomes[0.1, True] + outcomes[0.2, True] >= 90
    assert outcomes[0.6, True] <= 1 and not any(
        rows[n].contaminated for n in range(200, 400)
    )
    for doc_id, (n, _) in enumerate(cases):
        lcs_length = longest_common_subsequence(
            items[n].split(), re.findall(r"\w+", texts[doc_id].lower())
        )
        assert rows[doc_id].lcs_share <= lcs_length / len(items[n].split())


def make_space_with_dominant_word(word):
    """Build a random latent space in which ``word`` dominates any passage containing it."""
    encoder = PassageEncoder()
    vectors = np.random.default_rng(0).standard_normal(
        (encoder.terms + 1, 64), np.float32
    )
    vectors[encoder.cut(HashedWords(pa.array([word])), 1)[2][0, 0]] *= 100
    vectors[encoder.terms] = 0
    return LatentSpace(encoder, vectors)


@pytest.mark.parametrize("size", [1, 7, 16, 21])
def test_sliding_sums_match_per_window_sums(size):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((9, 3))
    terms = rng.integers(0, 9, 40)
    expected = vectors[np.lib.stride_tricks.sliding_window_view(terms, size)].sum(
        axis=1
    )
    assert LatentSpace(PassageEncoder(size, 3), vectors).sliding_sums(
        terms
    ) == pytest.approx(expected)


def test_detects_exact_match_at_every_offset_regardless_of_cosine(spark):
    items = [
        " ".join(f"w{size}x{n}" for n in range(size)) for size in (5, 9, 15, 16, 20, 24)
    ]
    cases = [(n, offset) for n in range(len(items)) for offset in range(17)]
    documents = make_documents(
        spark, ["rare " * offset + items[n] + " rare" * 20 for n, offset in cases]
    )
    benchmark = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    leaks = sorted(
        find_leaks(
            documents, benchmark, make_space_with_dominant_word("rare")
        ).collect()
    )
    assert [row.item_id for row in leaks] == [n for n, _ in cases]
    assert all(row.lcs_share == 1 and -1 <= row.cosine <= 1 for row in leaks)


def test_detects_paraphrased_short_item_at_every_offset(spark):
    item = [f"word{n}" for n in range(16)]
    paraphrase = " ".join(
        "other" + word if n % 5 == 3 else word for n, word in enumerate(item)
    )
    texts = ["rare " * offset + paraphrase + " rare" * 20 for offset in range(50)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], ITEM_SCHEMA)
    flagged = flag_contamination(
        make_documents(spark, texts), benchmark, make_space_with_dominant_word("rare")
    )
    assert [(row.item_ids, row.lcs_share) for row in flagged.collect()] == [
        ([7], 13 / 16)
    ] * 50


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    generator = TextGenerator()
    question = generator.words(40)
    answer = "forty two exactly"
    filler = generator.words(12)
    partial_copy = " ".join(question[:24] + filler)
    paraphrase = " ".join(question[:12] + filler[:1] + question[12:24] + filler[1:])
    texts = [
        f"{paraphrase} {answer}",
        paraphrase,
        answer,
        partial_copy,
        *(generator.text(200) for _ in range(50)),
    ]
    item = 7, " ".join(question), answer
    benchmark = spark.createDataFrame([item], f"{ITEM_SCHEMA}, answer string")
    flagged = flag_contamination(make_documents(spark, texts), benchmark).where(
        "contaminated"
    )
    assert [(row.doc_id, row.item_ids) for row in sorted(flagged.collect())] == [
        (0, [7]),
        (3, [7]),
    ]


def test_detects_excerpt_of_long_item(spark):
    generator = TextGenerator()
    item = generator.words(600)
    excerpts = [" ".join(item[start : start + 60]) for start in (0, 271, 540)]
    injected = [*excerpts, generator.edit(excerpts[1], 6), " ".join(item[100:120])]
    injected.append(" ".join(item[100:112]))
    texts = [
        f"{generator.text(45)} {excerpt} {generator.text(45)}" for excerpt in injected
    ]
    documents = make_documents(spark, texts + [generator.text(300) for _ in range(100)])
    benchmark = spark.createDataFrame([(7, " ".join(item))], ITEM_SCHEMA)
    rows = collect_by_id(flag_contamination(documents, benchmark).where("contaminated"))
    assert sorted(rows) == [0, 1, 2, 3, 4]
    ngram_match = rows.pop(4)
    assert ngram_match.item_ids == [7] and 20 / 600 <= ngram_match.lcs_share < 0.09
    assert all(
        row.item_ids == [7] and 0.09 <= row.lcs_share <= 0.25 for row in rows.values()
    )


def test_detects_long_ngram_overlap_regardless_of_item_length(spark):
    items = [[f"w{size}x{n}" for n in range(size)] for size in (30, 50, 51, 600)]
    cases = [(1, 0, 30)] + [
        (n, start, size)
        for n, item in enumerate(items)
        for size in (12, 13, 20)
        for start in (0, 1, 6, len(item) - size)
    ]
    ngrams = [" ".join(items[n][start : start + size]) for n, start, size in cases]
    texts = [
        "rare " * (doc_id % 9) + ngram + " rare" * (doc_id % 5)
        for doc_id, ngram in enumerate(ngrams)
    ]
    benchmark = spark.createDataFrame(enumerate(map(" ".join, items)), ITEM_SCHEMA)
    flagged = flag_contamination(
        make_documents(spark, texts), benchmark, make_space_with_dominant_word("rare")
    )
    expected = [[n] if size >= 13 else [] for n, _, size in cases]
    assert [row.item_ids for row in sorted(flagged.collect())] == expected


def test_very_long_item_is_compared_without_truncation(spark):
    generator = TextGenerator()
    item = generator.text(20_000)
    documents = make_documents(
        spark, [item, generator.edit(item, 2000), generator.text(20_000)]
    )
    rows = collect_by_id(
        flag_contamination(documents, spark.createDataFrame([(7, item)], ITEM_SCHEMA))
    )
    assert [rows[n].lcs_share for n in range(3)] == pytest.approx([1, 0.9, 0], abs=0.01)


def test_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    suffix = " ".join(collect_by_id(documents)[6].text.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "twice the same"),
        (4, suffix),
        (4, suffix),
        (None, suffix),
    ]
    flagged = flag_contamination(documents, spark.createDataFrame(items, ITEM_SCHEMA))
    rows = assert_input_preserved(
        documents, flagged, ["contaminated", "item_ids", "lcs_share"]
    )
    assert rows.pop(6)[-3:] == (True, [4], 1)
    assert all(row[-3:] == (False, [], 0) for row in rows.values())


def test_empty_inputs(spark):
    text = TextGenerator().text(30)
    benchmark = spark.createDataFrame([(1, text)], ITEM_SCHEMA)
    assert flag_contamination(make_documents(spark, []), benchmark).collect() == []
    assert (
        not flag_contamination(make_documents(spark, [text]), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_benchmark_contamination(spark, given_folder, given):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark = pd.read_parquet(f"{given_folder}/benchmark.parquet").set_index(
        "item_id"
    )
    items = benchmark.text.map(normalize)
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in given.text.map(normalize).items()
    }
    rows = queries.benchmark_contamination(spark, given_folder).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected and any(
        expected.values()
    )
