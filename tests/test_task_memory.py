"""Tests for the memory a Python worker retains after a task."""

import re
from pathlib import Path

import pyarrow as pa

from topicmill.functions.batches import with_memory_release


def get_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_task_releases_working_memory():
    @with_memory_release
    def run_task(batches):
        arrays = [pa.repeat(1.0, 1 << 17) for _ in range(200)]
        for _ in batches:
            yield get_rss_mb(), len(arrays)

    pool_backend = pa.default_memory_pool().backend_name
    ((task_rss_mb, allocated_mb),) = run_task(iter([None]))
    assert task_rss_mb - get_rss_mb() > 0.9 * allocated_mb
    assert pa.default_memory_pool().backend_name == pool_backend
