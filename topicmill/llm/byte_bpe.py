"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The library operates on characters, so each byte is mapped to a printable character, as in Radford
et al., "Language Models are Unsupervised Multitask Learners" (2019). Each task splits its Arrow
batch at boundaries that no pre-tokenizer match can cross, encodes each distinct chunk once, and
reassembles the token ids with NumPy. No shuffle is required.
"""

import base64
import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from topicmill.functions.batches import lengths_to_offsets, concat_ranges
from topicmill.llm.texts import add_computed_columns, to_binary_array, to_utf8_buffers

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Larger slices contain more duplicate chunks, which reduces the number of tokenizer calls.
_SLICE_BYTES = 3 << 20
_SLICE_IDS = 1 << 20
_PIECES_PER_CALL = 512
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def bytes_to_unicode() -> list[str]:
    """Map printable non-space bytes to themselves and the rest to code points from U+0100 up."""
    codes = iter(range(256, 512))
    return [
        c if c.isprintable() and c != " " else chr(next(codes))
        for c in map(chr, range(256))
    ]


class ByteBpe:
    """A byte-level BPE tokenizer with GPT-2 pre-tokenization and no special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        byte_encoder = bytes_to_unicode()
        token_strs = {
            token: "".join(byte_encoder[byte] for byte in token) for token in ranks
        }
        pairs = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (token_strs[pair[0]], token_strs[pair[1]])
            for pair in pairs
            if len(pair) == 2
        ]
        vocabulary = {token_strs[token]: rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a file with one base64 token and rank per line, by default in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = to_utf8_buffers(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        chunks = to_binary_array(data, split_points).dictionary_encode()
        ids, chunk_offsets = self._encode_pieces(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        counts = np.diff(chunk_offsets)[codes]
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_points, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets, ids[concat_ranges(chunk_offsets[codes], counts)]
        )

    def spans(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end character offsets of each token within its text."""
        data, text_offsets = to_utf8_buffers(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        bounds = lengths_to_offsets(self._token_lengths[ids.flatten().to_numpy()])
        base = np.repeat(
            char_offsets[text_offsets[:-1]], ids.value_lengths().to_numpy()
        )
        starts = char_offsets[bounds[:-1] + 1] - 1 - base
        ends = char_offsets[bounds[1:]] - base
        return tuple(
            pa.ListArray.from_arrays(ids.offsets, positions.astype(np.int32))
            for positions in (starts, ends)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        lookup_ids = np.where(
            flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id)
        )
        data, offsets = to_utf8_buffers(self._token_bytes.take(lookup_ids))
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _encode_pieces(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and each chunk's offset into them."""
        strings = chunks.cast(pa.large_string())
        id_batches = [np.zeros(0, np.int32)]
        for i in range(0, len(strings), _PIECES_PER_CALL):
            batch = (
                strings[i : i + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), to_utf8_buffers(chunks)[1]
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes. The last entry is used for unknown ids."""
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        vocabulary = self.tokenizer.get_vocab()
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocabulary.values()) + 2)
        for token_str, token_id in vocabulary.items():
            tokens[token_id] = token_str.translate(byte_decoder).encode("latin-1")
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()


def encode(documents: DataFrame, bpe: ByteBpe, with_offsets: bool = False) -> DataFrame:
    """Add a ``token_ids`` column. Null and empty texts yield an empty array.

    ``with_offsets`` also adds the character offsets ``token_starts`` and ``token_ends``. If a
    character is split across tokens, each of their spans includes the whole character.
    """
    output_cols = [
        "token_ids",
        *(["token_starts", "token_ends"] if with_offsets else []),
    ]

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode(texts)
        return [ids, *(bpe.spans(texts, ids) if with_offsets else [])]

    schema = ", ".join(f"{name} array<int>" for name in output_cols)
    return add_computed_columns(
        documents, schema, encode_batch, slice_size=_SLICE_BYTES
    )


def decode(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into new ``decoded_bytes`` and ``decoded_text`` columns.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    Incomplete characters become U+FFFD in the text, and null or unknown ids become U+FFFD in both
    columns. A null list is treated as empty.
    """

    def decode_batch(ids: pa.ListArray) -> list:
        decoded = bpe.decode(ids)
        return [
            decoded,
            [data.decode(errors="replace") for data in decoded.to_pylist()],
        ]

    schema = "decoded_bytes binary, decoded_text string"
    return add_computed_columns(
        encoded_df, schema, decode_batch, F.col("token_ids"), _SLICE_IDS
    )


def encode_and_decode(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``packed_ids``, as little-endian 32-bit integers, and their ``decoded_bytes``.

    A single pass produces both the format that training data loaders memory-map and the bytes
    needed to verify a lossless round trip. Both columns are empty for null or empty text.
    """

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode(texts)
        packed = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
        return [
            to_binary_array(packed, ids.offsets.to_numpy().astype(np.int64) * 4),
            bpe.decode(ids),
        ]

    schema = "packed_ids binary, decoded_bytes binary"
    return add_computed_columns(
        documents, schema, round_trip_batch, slice_size=_SLICE_BYTES
    )


def encode_and_verify(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the input text).

    Null text is treated as empty: it has no tokens and is lossless.
    """

    def verify_batch(texts: pa.Array) -> list[pa.Array]:
        ids = bpe.encode(texts)
        return [
            ids,
            ids.value_lengths(),
            pc.equal(bpe.decode(ids), texts.cast(pa.large_binary())),
        ]

    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return add_computed_columns(
        documents, schema, verify_batch, slice_size=_SLICE_BYTES
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply BPE merges in rank order and return the final pair that forms ``token``.

    If there is no such pair, the result has a length other than two.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        merges = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not merges:
            break
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are pre-token boundaries in any context, including ``text_offsets``.

    The last whitespace before a visible character always starts a match, and a newline in that
    position is a separate match. An alphanumeric run ends at any other ASCII character.
    """
    all_bytes = np.arange(256)
    is_visible = (all_bytes > ord(" ")) & ~np.isin(
        all_bytes, list(_UNICODE_SPACE_LEAD_BYTES)
    )
    is_alnum = np.array([bytes([byte]).isalnum() for byte in range(256)])[data]
    next_is_visible = is_visible[data[1:]]
    next_is_visible[
        text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
    ] = False
    is_line_end = (data[:-1] == ord("\n")) & next_is_visible

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = is_line_end | (data[:-1] == ord(" ")) & next_is_visible
    split_mask[1:-1] |= is_line_end | is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 128)
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)
