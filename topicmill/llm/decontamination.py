"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Overlapping document passages are compared with item passages by cosine similarity in a
:mod:`~topicmill.llm.latent_space`. Short word n-grams are also matched exactly, so a verbatim copy
is a candidate regardless of its similarity. The context of each candidate is then verified at the
word level, using the longest common subsequence (LCS) and the presence of the item's answer. A leak
is also reported if an excerpt of a long item passes its own LCS check, or if a long n-gram of any
item matches exactly.

Benchmark items act as queries. They are sent to the tasks in size-bounded blocks, with one corpus
scan per block, so the search does not shuffle any text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.functions.batches import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from topicmill.functions.names import temp_column_name
from topicmill.llm.latent_space import LatentSpace, fit_latent_space
from topicmill.llm.tables import join_on_document_key, document_key
from topicmill.llm.texts import split_batches, text_or_empty, flatten_struct
from topicmill.llm.words import HashedWords
from topicmill.sources.folders import materialize

MATCH_SCHEMA = (
    "document struct<id: long, digest: long>, item_id long, first_word long, cosine double, "
    "lcs_share double, answer_found boolean"
)

_MAX_SCORES_PER_BATCH = 1 << 19
_SLIDING_BATCH_SIZE = 1 << 10
_MAX_PAIRS_PER_BATCH = 1 << 18
# Candidate positions are bucketed by item length / this value, with one comparison per bucket.
_MAX_POSITIONS_PER_ITEM = 128


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification.

    A leak contains ``min_share`` of the item's words in order, or ``min_share_with_answer`` plus
    the exact answer. An item without an ``answer`` is treated as a cloze test whose answer is its
    last ``ending_words`` words. For longer items, matching ``min_share`` of an excerpt of
    ``excerpt_words`` words is sufficient, as is an exact match of ``run_words`` consecutive words
    for any item. Items shorter than ``min_item_words`` words never match, because they occur in any
    corpus by chance.

    Document passages use a stride of ``document_stride`` words, or a stride of 1 for items short
    enough to fall between two passages. An exact match of ``lookup_words`` consecutive words of an
    item, or of the whole item if it is shorter, also produces a candidate.
    """

    min_cosine: float = 0.6
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    ending_words: int = 4
    excerpt_words: int = 50
    min_item_words: int = 5
    document_stride: int = 8
    item_stride: int = 4
    block_bytes: int = 2 << 20
    lookup_words: int = 5
    run_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the best match for each contaminated (document, item) pair, in ``MATCH_SCHEMA``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. Matching
    ignores case, punctuation and whitespace. ``first_word`` is the item's approximate start, and
    ``lcs_share`` is relative to the whole item, even when only an excerpt matches.
    """
    texts = documents.select(document_key().alias("document"), text_or_empty())
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    answer = F.coalesce(answer.cast("string"), F.lit("")).alias("answer")
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty(), answer
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()[0]
    n_blocks = (total_bytes or 0) // search.block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), n_blocks) == block_id
        ).toArrow()
        queries = _QueryBlock(block, space, search)
        return materialize(texts.mapInArrow(queries.match_batches, MATCH_SCHEMA))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted leaked ``item_ids`` and their maximum ``lcs_share``.

    If ``space`` is omitted, it is fitted on the documents. Null and empty texts are never flagged,
    and an empty benchmark flags nothing. Clean documents have no ids and an ``lcs_share`` of 0.
    Duplicate rows in either input do not affect matching. An item with a null id still flags
    documents but is omitted from ``item_ids``.
    """
    temp_col = temp_column_name()
    result_struct = F.struct(
        F.col(temp_col).isNotNull().alias("contaminated"),
        F.coalesce(F.col(temp_col)["item_ids"], F.array().cast("array<long>")).alias(
            "item_ids"
        ),
        F.coalesce(F.col(temp_col)["lcs_share"], F.lit(0.0)).alias("lcs_share"),
    )
    joined_df = _with_leak_summary(documents, temp_col, benchmark, space, search)
    return flatten_struct(joined_df.withColumn(temp_col, result_struct), temp_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    temp_col = temp_column_name()
    return (
        _with_leak_summary(documents, temp_col, benchmark, space, search)
        .where(F.isnull(temp_col))
        .drop(temp_col)
    )


def _with_leak_summary(
    documents: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    space: LatentSpace | None,
    search: LeakSearchConfig,
) -> DataFrame:
    """Add a struct column summarizing each document's leaks, or null if it has none."""
    leaks = find_leaks(
        documents, benchmark, space or fit_latent_space(documents), search
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    summary = F.struct(item_ids, F.max("lcs_share").alias("lcs_share"))
    return join_on_document_key(
        documents,
        materialize(leaks.groupBy("document").agg(summary.alias(output_col))),
        output_col,
    )


class LcsMatcher:
    """Precomputes bitmasks of a word sequence for repeated longest common subsequence queries.

    Uses one bit per word, as in Hyyro, "Bit-Parallel LCS-length Computation Revisited" (2004).
    """

    def __init__(self, words: Sequence[int]):
        self.length = len(words)
        self._places = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position

    def longest_in(self, other: Sequence[int]) -> int:
        """Return the length of the longest common subsequence with ``other``."""
        unmatched = full_mask = (1 << self.length) - 1
        for word_mask in filter(None, map(self._places.get, other)):
            matched = unmatched & word_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.length - unmatched.bit_count()


class _NgramIndex:
    """An index of all word n-grams of length ``size`` in the items selected by ``item_mask``."""

    def __init__(self, items: HashedWords, size: int, item_mask: np.ndarray):
        starts, hashes = items.ngrams(size)
        indices = np.flatnonzero(item_mask[items.text[starts]])
        indices = indices[np.argsort(hashes[indices])]
        self.size = size
        self.hashes = hashes[indices]
        starts = starts[indices]
        self.item = items.text[starts]
        self.before = items.hashes[starts - 1]
        self.place = starts - lengths_to_offsets(items.per_text)[self.item]
        # Prefilter on hash prefixes so that most document n-grams skip the binary search.
        self.shift = 64 - (len(indices).bit_length() + 5)
        self.present = np.zeros(1 << (64 - self.shift), bool)
        self.present[self.hashes >> self.shift] = True

    def shared_with(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Find the start of each exact match of at least ``size`` consecutive words.

        Yields arrays of (document index, item index, document position, item position).
        """
        starts, hashes = words.ngrams(self.size)
        mask = self.present.take((hashes >> self.shift).view(np.int64))
        starts = starts[mask]
        hashes = hashes[mask]
        offsets = lengths_to_offsets(words.per_text)
        low = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - low
        bounds = np.flatnonzero(
            run_start_mask(lengths_to_offsets(counts)[:-1] // _MAX_PAIRS_PER_BATCH)
        ).tolist()
        for batch in map(slice, bounds, [*bounds[1:], len(counts)]):
            pos = np.repeat(starts[batch], counts[batch])
            entry = concat_ranges(low[batch], counts[batch])
            doc, item_pos = words.text[pos], self.place[entry]
            doc_pos = pos - offsets[doc]
            is_start = (
                (doc_pos == 0)
                | (item_pos == 0)
                | (words.hashes[pos - 1] != self.before[entry])
            )
            yield doc[is_start], self.item[entry[is_start]], doc_pos[
                is_start
            ], item_pos[is_start]


class _QueryBlock:
    """Matches documents against the words, answers and passage embeddings of a block of items."""

    def __init__(self, items: pa.Table, space: LatentSpace, search: LeakSearchConfig):
        self.space = space
        self.search = search
        self.ids = items["item_id"].to_pylist()
        self.schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))
        words = HashedWords(items["text"])
        texts = _word_hashes_per_text(words)
        answers = _word_hashes_per_text(HashedWords(items["answer"]))
        self.texts = texts
        self.patterns = list(map(LcsMatcher, texts))
        self.answers = [
            ans or text[-search.ending_words :] for ans, text in zip(answers, texts)
        ]

        item, start, passages = space.passages.cut(words, search.item_stride)
        is_valid = words.per_text[item] >= search.min_item_words
        self.item = item[is_valid]
        self.start = start[is_valid]
        # Rescale items shorter than a passage, as partial coverage lowers their maximum similarity.
        coverage = np.minimum(words.per_text[self.item] / space.passages.size, 1)
        self.vectors = (space.embed(passages[is_valid]).T / np.sqrt(coverage)).astype(
            np.float32
        )
        self.short = (
            words.per_text[self.item] < space.passages.size + search.document_stride
        )

        sizes = np.minimum(words.per_text, min(search.lookup_words, search.run_words))
        sizes[words.per_text < search.min_item_words] = 0
        self.runs = [
            _NgramIndex(words, size, sizes == size)
            for size in set(sizes.tolist()) - {0}
        ]

    def match_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if matches := self._match(HashedWords(batch["text"])):
                rows, *columns = map(list, zip(*matches))
                yield pa.record_batch(
                    [batch["document"].take(rows), *columns], self.schema
                )

    def _match(self, words: HashedWords) -> list[tuple]:
        """Return the best match per (document, item) pair as a row index plus the match fields."""
        texts = np.split(words.hashes, lengths_to_offsets(words.per_text)[1:-1])
        best_matches = {}

        @cache
        def score_candidate(row: int, item: int, start: int) -> tuple[float, bool]:
            return self._compare(texts[row], item, start)

        for row, item, item_pos, start, cosine in self._candidates(words):
            length = self.patterns[item].length
            bucket_size = length // _MAX_POSITIONS_PER_ITEM + 1
            share, answer_found = score_candidate(
                row, item, start - start % bucket_size
            )
            is_leak = answer_found or share >= self.search.min_share
            is_leak = is_leak or self._holds_run(texts[row], item, item_pos, start)
            # The LCS length of the whole item is an upper bound for that of any excerpt.
            try_excerpt = (
                round(share * length) / self.search.excerpt_words
                >= self.search.min_share
            )
            if is_leak or (
                try_excerpt and self._holds_excerpt(texts[row], item, item_pos, start)
            ):
                match = (share, answer_found, min(cosine, 1.0), max(start, 0))
                best_matches[row, item] = max(
                    best_matches.get((row, item), match), match
                )
        return [
            (row, self.ids[item], start, cosine, share, answer_found)
            for (row, item), (
                share,
                answer_found,
                cosine,
                start,
            ) in best_matches.items()
        ]

    def _compare(self, text: np.ndarray, item: int, start: int) -> tuple[float, bool]:
        """Return the item's LCS share near ``start`` and whether its answer confirms the match."""
        matcher = self.patterns[item]
        answer = self.answers[item]
        window = self._around(text, start, matcher.length, len(answer))
        share = matcher.longest_in(window) / matcher.length
        if share < min(self.search.min_share, self.search.min_share_with_answer):
            return share, False
        starts = (pos for pos, word in enumerate(window) if word == answer[0])
        return share, any(window[pos : pos + len(answer)] == answer for pos in starts)

    def _holds_run(
        self, text: np.ndarray, item: int, item_pos: int, start: int
    ) -> bool:
        """Check for an exact match of ``run_words`` item words starting at ``item_pos``."""
        size = self.search.run_words
        doc_pos = start + item_pos
        ngram = self.texts[item][item_pos : item_pos + size]
        return len(ngram) == size and text[doc_pos : doc_pos + size].tolist() == ngram

    def _holds_excerpt(
        self, text: np.ndarray, item: int, item_pos: int, start: int
    ) -> bool:
        """Check for an LCS match of a long item's excerpt around the passage at ``item_pos``."""
        words = self.texts[item]
        size = self.search.excerpt_words
        if len(words) <= size:
            return False
        offset = min(
            max(0, item_pos - (size - self.space.passages.size) // 2), len(words) - size
        )
        excerpt = words[offset : offset + size]
        window = self._around(text, start + offset, size)
        return LcsMatcher(excerpt).longest_in(window) / size >= self.search.min_share

    def _around(
        self, text: np.ndarray, start: int, length: int, extra_words: int = 0
    ) -> list[int]:
        """Return a window of ``length`` words from ``start``, widened to allow for paraphrasing."""
        margin = length // 2 + self.search.document_stride
        return text[
            max(0, start - margin) : start + length + extra_words + margin
        ].tolist()

    def _candidates(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield candidates from passage similarity search and exact n-gram lookup.

        Each is (document index, item index, item position, estimated start in document, cosine).
        """
        for batch in chain(
            self._strided(words), self._sliding(words), self._looked_up(words)
        ):
            yield from zip(*(column.tolist() for column in batch))

    def _strided(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates for items long enough to span a full document passage at any offset."""
        queries = np.flatnonzero(~self.short)
        query_vectors = self.vectors[:, queries]
        doc, start, passages = self.space.passages.cut(
            words, self.search.document_stride
        )
        batch_size = max(64, _MAX_SCORES_PER_BATCH // max(1, len(queries)))
        score_buffer = np.empty(
            (min(batch_size, len(passages)), len(queries)), np.float32
        )
        for pos in range(0, len(passages), batch_size):
            embeddings = self.space.embed(passages[pos : pos + batch_size])
            cosines = np.matmul(
                embeddings, query_vectors, out=score_buffer[: len(embeddings)]
            )
            hits = np.flatnonzero(
                cosines.max(axis=1, initial=-1) >= self.search.min_cosine
            )
            yield self._close(
                doc[pos + hits], start[pos + hits], queries, cosines[hits]
            )

    def _sliding(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates for short items using a sliding window with a stride of one word."""
        queries = np.flatnonzero(self.short)
        passages = self.space.passages
        if not len(queries):
            return
        query_vectors = self.vectors.T[queries]
        # Concatenate the texts, padding each to at least one passage.
        offsets = lengths_to_offsets(np.maximum(words.per_text, passages.size))
        term_ids = np.full(offsets[-1], passages.terms)
        term_ids[concat_ranges(offsets[:-1], words.per_text)] = passages.numbers(words)
        batch_size = min(
            _SLIDING_BATCH_SIZE, max(64, _MAX_SCORES_PER_BATCH // len(queries))
        )
        for pos in range(0, len(term_ids) - passages.size + 1, batch_size):
            sums = self.space.sliding_sums(
                term_ids[pos : pos + batch_size + passages.size - 1]
            )
            dot_products = query_vectors @ sums.T
            norms = np.sqrt(np.vecdot(sums, sums))
            norms[norms == 0] = 1
            hits = np.flatnonzero(
                dot_products.max(axis=0) / norms >= self.search.min_cosine
            )
            if len(hits):
                doc = np.searchsorted(offsets, pos + hits, "right") - 1
                in_bounds = pos + hits + passages.size <= offsets[doc + 1]
                doc, hits = doc[in_bounds], hits[in_bounds]
                cosines = (dot_products[:, hits] / norms[hits]).T
                yield self._close(doc, pos + hits - offsets[doc], queries, cosines)

    def _close(
        self,
        doc: np.ndarray,
        start: np.ndarray,
        queries: np.ndarray,
        cosines: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Select candidates that reach ``min_cosine`` in a passage-by-query similarity matrix."""
        row, column = np.nonzero(cosines >= self.search.min_cosine)
        item = self.item[queries[column]]
        item_pos = self.start[queries[column]]
        return doc[row], item, item_pos, start[row] - item_pos, cosines[row, column]

    def _looked_up(self, words: HashedWords) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact n-gram match candidates with the cosine similarity of their passages."""
        for ngram_index in self.runs:
            for doc, item, doc_pos, item_pos in ngram_index.shared_with(words):
                query = (
                    np.searchsorted(self.item, item)
                    + item_pos // self.search.item_stride
                )
                query = np.minimum(query, np.searchsorted(self.item, item, "right") - 1)
                starts = np.maximum(doc_pos - item_pos + self.start[query], 0)
                embeddings = self.space.embed(
                    self.space.passages.at(words, doc, starts)
                )
                yield doc, item, item_pos, doc_pos - item_pos, np.vecdot(
                    embeddings, self.vectors.T[query]
                )


def _word_hashes_per_text(words: HashedWords) -> list[list[int]]:
    return [
        words.hashes[start:end].tolist()
        for start, end in pairwise(lengths_to_offsets(words.per_text))
    ]
