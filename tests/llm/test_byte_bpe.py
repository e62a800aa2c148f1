"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from topicmill.llm import byte_bpe, queries

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,!asZ9é字𝄞\0",
    "'ll",
    "'s",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBpe.from_rank_file()


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_ids_and_offsets_match_reference_tokenizers(bpe, expected_ids, texts):
    text_array = pa.array(texts)
    ids = bpe.encode(text_array)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]
    starts, ends = (offsets.to_pylist() for offsets in bpe.spans(text_array, ids))
    for text, *token_bounds in zip(texts, starts, ends):
        assert list(zip(*token_bounds)) == bpe.tokenizer.encode(text).offsets


def test_edge_case_rows_round_trip(spark, bpe):
    documents = make_edge_case_documents(spark)
    decoded = byte_bpe.decode(byte_bpe.encode(documents, bpe, with_offsets=True), bpe)
    added_columns = [
        "token_ids",
        "token_starts",
        "token_ends",
        "decoded_bytes",
        "decoded_text",
    ]
    rows = assert_input_preserved(documents, decoded, added_columns)
    assert all(row.decoded_text == (row.text or "") for row in rows.values())
    assert rows[1].token_ids == rows[2].token_ids == []
    assert rows[6].token_ends[-1] == len(rows[6].text)


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, bpe, expected_ids):
    clef_ids = expected_ids("𝄞")
    id_lists = [clef_ids, clef_ids[:-1], [-1, None, 1 << 30], None]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, token_ids array<int>"
    )
    rows = byte_bpe.decode(encoded, bpe).orderBy("n").collect()
    assert len(clef_ids) > 1 and "𝄞".encode().startswith(rows[1].decoded_bytes)
    assert [row.decoded_text for row in rows] == ["𝄞", "\ufffd", "\ufffd" * 3, ""]


def test_malformed_utf8_is_replaced(spark, bpe):
    # The middle byte is intentionally invalid UTF-8.
    documents = spark.sql("SELECT string(X'61FF62') AS text")
    decoded = byte_bpe.encode_and_decode(documents, bpe).drop("text")
    assert decoded.first().decoded_bytes == "a\ufffdb".encode()


def test_empty_input(spark, bpe):
    assert byte_bpe.encode_and_decode(make_documents(spark, []), bpe).collect() == []


def test_token_digests(spark, given_folder, given, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = map(build_expected_row, given.index, given.text)
    assert_same_rows(queries.token_digests(spark, given_folder), expected)
