"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). The 64 bits
are split into ``3 * d`` blocks. Fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks, so for some choice of ``d`` blocks they match when joined on the remaining ones. This
requires 15 join keys per fingerprint for distance 2, and 84 for distance 3.

Only distinct fingerprints are joined, so exact duplicates collapse to one row. Each key covers two
thirds of the bits, so random collisions remain rare among trillions of documents and a bucket holds
at most about 2**22 fingerprints. Oversized buckets are split recursively in the same way, and emit
a spanning forest of their matching pairs rather than every pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.names import temp_column_name
from topicmill.llm.tables import join_on_document_key, document_key
from topicmill.llm.texts import add_computed_columns, flatten_struct
from topicmill.operators.components import connected_components, find_local_components
from topicmill.operators.joins import salted_join
from topicmill.sources.folders import materialize, temporary_tables

_ALL_BITS_MASK = (1 << 64) - 1
_BLOCKS_PER_DIFFERING_BIT = 3
_MAX_PAIRWISE_BUCKET_SIZE = 64
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprint settings and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError("need shingle_words >= 1 and max_distance >= 0")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits that are set in more than half of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a
        shingle counts as one shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

    def free_masks(self, mask: int) -> list[int]:
        """Split ``mask`` into blocks; return a mask per combination of ``max_distance`` blocks."""
        bits = [1 << position for position in range(64) if mask >> position & 1]
        num_blocks = min(_BLOCKS_PER_DIFFERING_BIT * self.max_distance, len(bits))
        blocks = [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
        return [
            sum(free_blocks) for free_blocks in combinations(blocks, self.max_distance)
        ]


def group_near_duplicates(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row; the fingerprint is a signed long.

    ``component_id`` is the minimum ``doc_id`` in the connected component. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows each produce an output row. Rows
    with a null id are included, but ``component_id`` is null only if all ids in the component are
    null. Other columns are ignored.
    """
    return _assign_components(documents, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Keep only the row with the minimum id in each component, preserving all columns.

    Null and empty texts form one component. Ties on the minimum id are broken by content hash, and
    exact duplicate rows are reduced to one.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "document")
    row_counts = (
        _assign_components(documents, config)
        .groupBy("root", "doc_id", "document")
        .count()
    )
    representative = F.min_by(F.struct("document", "doc_id", "count"), sort_key).alias(
        "winner"
    )
    temp_col = temp_column_name()
    representatives = (
        row_counts.groupBy("root")
        .agg(representative)
        .selectExpr("winner.document", f"winner AS {temp_col}")
    )
    representatives = materialize(representatives)

    def get_matching_rows(selected: DataFrame) -> DataFrame:
        is_representative = F.col(temp_col).isNotNull() & F.col("doc_id").eqNullSafe(
            F.col(temp_col)["doc_id"]
        )
        return (
            join_on_document_key(documents, selected, temp_col)
            .filter(is_representative)
            .drop(temp_col)
        )

    has_duplicates = F.col(temp_col)["count"] > 1
    if representatives.filter(has_duplicates).isEmpty():
        return get_matching_rows(representatives)
    row_struct = F.struct("*")
    duplicates = (
        get_matching_rows(representatives.filter(has_duplicates))
        .select(document_key(), row_struct)
        .toDF("key", temp_col)
    )
    deduplicated = duplicates.groupBy("key").agg(
        F.min_by(temp_col, F.xxhash64(F.to_json(temp_col))).alias(temp_col)
    )
    return get_matching_rows(representatives.filter(~has_duplicates)).union(
        flatten_struct(deduplicated.select(temp_col), temp_col)
    )


def link_fingerprints(fingerprints: DataFrame, config: SimHash) -> DataFrame:
    """Return ``(a, b)`` edges that connect distinct fingerprints as all matching pairs would."""
    masks = (
        np.array(config.free_masks(_ALL_BITS_MASK), np.uint64).view(np.int64).tolist()
    )
    buckets = (
        fingerprints.withColumn("free", F.explode(F.lit(masks).cast("array<long>")))
        .groupBy("free", F.col("fingerprint").bitwiseOR(F.col("free")))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_masks = batch["free"].to_numpy().view(np.uint64)
            for mask in np.unique(bucket_masks).tolist():
                members = (
                    batch["members"].filter(bucket_masks == mask).flatten().to_numpy()
                )
                forest = np.zeros((2, 0), np.int64)
                for pairs in _find_close_pairs(members.view(np.uint64), mask, config):
                    nodes, roots, _ = find_local_components(
                        *np.hstack([forest, pairs.view(np.int64)])
                    )
                    forest = np.stack([nodes, roots])[:, nodes != roots]
                yield pa.record_batch(dict(zip("ab", forest)))

    return buckets.select("free", "members").mapInArrow(
        verify_candidates, "a long, b long"
    )


def _assign_components(documents: DataFrame, config: SimHash) -> DataFrame:
    """Return each row's id, key and fingerprint, with its component's root and minimum id."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            list(map(config.fingerprint, texts.cast(pa.large_binary()).to_pylist()))
        ]

    keyed = documents.select("doc_id", document_key().alias("document"), "text")
    fingerprinted = materialize(
        add_computed_columns(keyed, "fingerprint long", compute_fingerprints).drop(
            "text"
        )
    )
    salt_key = F.struct("doc_id", F.spark_partition_id())
    return salted_join(
        fingerprinted,
        _compute_fingerprint_components(fingerprinted, config),
        "fingerprint",
        salt_key,
    )


def _compute_fingerprint_components(
    fingerprinted: DataFrame, config: SimHash
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``n_rows``, ``root`` and ``component_id``."""
    n_rows = F.count("*").alias("n_rows")
    with temporary_tables() as store:
        fingerprints = store(
            fingerprinted.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), n_rows
            )
        )
        roots = connected_components(link_fingerprints(fingerprints, config)).toDF(
            "fingerprint", "root"
        )
        linked = store(fingerprints.join(roots, "fingerprint"))
        components = linked.groupBy("root").agg(
            F.min("first_id").alias("component_id"), n_rows
        )
        members = linked.select("fingerprint", "root")
        assignments = salted_join(members, components, "root", F.col("fingerprint"))
        return materialize(
            fingerprints.join(assignments, "fingerprint", "left").select(
                "fingerprint",
                "n_rows",
                F.coalesce("root", "fingerprint").alias("root"),
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )


def _find_close_pairs(
    fingerprints: np.ndarray, free_mask: int, config: SimHash
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of verified pairs among fingerprints that match outside ``free_mask``."""
    members = fingerprints[np.argsort(fingerprints | np.uint64(free_mask))]
    _, bucket_starts, bucket_sizes = np.unique(
        members | np.uint64(free_mask), return_index=True, return_counts=True
    )
    if free_mask.bit_count() <= config.max_distance:
        yield np.stack([members, np.repeat(members[bucket_starts], bucket_sizes)])
        return

    is_oversized = np.repeat(bucket_sizes > _MAX_PAIRWISE_BUCKET_SIZE, bucket_sizes)
    num_following = (
        np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
        - np.arange(len(members))
        - 1
    )
    indices, pairs = np.flatnonzero(~is_oversized), []
    for offset in range(1, num_following[indices].max(initial=0) + 1):
        indices = indices[num_following[indices] >= offset]
        candidates = np.stack([members[indices], members[indices + offset]])
        pairs.append(
            candidates[
                :,
                np.bitwise_count(candidates[0] ^ candidates[1]) <= config.max_distance,
            ]
        )
        if sum(chunk.size for chunk in pairs) > len(members):
            yield np.hstack(pairs)
            pairs = []
    if pairs:
        yield np.hstack(pairs)
    if is_oversized.any():
        for mask in config.free_masks(free_mask):
            yield from _find_close_pairs(members[is_oversized], mask, config)
