"""Tests for scoring within a single task."""

import tracemalloc

import pyarrow as pa

from topicmill.clustering.scorer import Scorer


def test_scoring_large_batch_uses_bounded_memory():
    def make_vectors(n):
        return {"indices": [[row % 64] for row in range(n)], "weights": [[1.0]] * n}

    scorer = Scorer(
        {0: pa.record_batch({"cluster_id": range(64), **make_vectors(64)})}, "cosine"
    )
    batch = pa.record_batch(make_vectors(64 * 600))
    tracemalloc.start()
    try:
        label_sum = sum(scored.label()[0].sum() for scored in scorer.score(batch))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert label_sum == 600 * sum(range(64)) and peak_bytes < 32 << 20
