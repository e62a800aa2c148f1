"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_STAT = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, join_path(self.path, name))

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self.resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self.resolve()
        return fs.getFileStatus(path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        fs, path = self.resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target`` on the same file system."""
        fs, path = self.resolve()
        if not fs.rename(path, target.resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_note(self, metadata: dict) -> None:
        """Write a small JSON metadata file, overwriting any existing one."""
        fs, path = self.resolve()
        stream = fs.create(path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> dict | None:
        """Read metadata written by :meth:`write_note`, or return None if missing or truncated."""
        fs, path = self.resolve()
        if not fs.exists(path) or self.size() == 0:
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        finally:
            stream.close()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def join_path(parent: str, name: str) -> str:
    """Return the path of ``name`` under ``parent``."""
    return f"{parent.rstrip('/')}/{name}"


def input_file_sizes(table: DataFrame) -> list[int] | None:
    """Return the sizes of a table's input files, or None if there are too many to stat."""
    # Count the array in the JVM to avoid copying potentially millions of paths to Python.
    files = table._jdf.inputFiles()
    if len(files) > _MAX_FILES_TO_STAT:
        return None
    return [Location(table.sparkSession, unquote(file)).size() for file in files]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting shares one temporary folder. A cluster must name one that
    all executors can reach, and its retention rules decide when the contents go.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_temp_dir()
    return join_path(root, f"{prefix}-{uuid.uuid4().hex}")


@cache
def _create_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="topicmill-")).as_uri()


def save_table(table: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as Parquet and return a DataFrame backed by the written files."""
    table.write.mode(mode).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends, instead of at garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a table to shared storage, so it is computed once and survives executor loss."""
    return IterationCheckpointer(table.sparkSession).store(table)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose checkpoints are deleted on exit."""
    checkpointers = []

    def checkpoint(table: DataFrame) -> DataFrame:
        checkpointers.append(IterationCheckpointer(table.sparkSession))
        return checkpointers[-1].store(table)

    try:
        yield checkpoint
    finally:
        for checkpointer in checkpointers:
            checkpointer.clear()


class IterationCheckpointer:
    """Checkpoints the results of an iterative computation, retaining only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark, self._latest = spark, None

    def store(self, table: DataFrame) -> DataFrame:
        """Checkpoint a table like :func:`materialize`, then delete the previous checkpoint."""
        path = scratch_folder(self._spark, "table")
        with eager_shuffle_cleanup(table.sparkSession):
            checkpointed_df = save_table(table, path)
        self.clear()
        self._latest = Location(self._spark, path)
        return checkpointed_df

    def clear(self) -> None:
        """Delete this instance's latest checkpoint, if any."""
        if self._latest is not None:
            fs, path = self._latest.resolve()
            fs.delete(path, True)
            self._latest = None
