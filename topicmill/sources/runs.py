"""Job output directories, versioned by run."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources import csv_files, feature_store, summaries
from topicmill.sources.folders import Location, join_path, save_table

_PREFIX = "run-"
_STARTED, _FINISHED = "_STARTED", "_FINISHED"


@dataclass(frozen=True)
class RunFolder:
    """Reads and writes a job's output datasets.

    ``labels`` (CSV) and ``summary`` (JSON Lines) are partitioned by k. All others, such as
    ``vocabulary``, ``vectors``, ``centroids`` and ``curve``, are Parquet.

    A rerunnable job writes each run to its own numbered directory and publishes it with a final
    commit marker. Readers resolve all datasets through the latest published run, never an older or
    incomplete one. Nothing is deleted; :meth:`superseded` lists the runs that are safe to remove.

    A dataset can be overwritten only by the run that wrote it. Any other overwrite fails.
    """

    spark: SparkSession
    path: str
    _created: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @contextmanager
    def replacing(self, arguments: dict | None = None) -> Iterator["RunFolder"]:
        """Yield a run from :meth:`begin` and publish it if the block succeeds."""
        run = self.begin(arguments)
        yield run
        run.publish()

    def begin(
        self, arguments: dict | None = None, reuse: Sequence[str] = ()
    ) -> "RunFolder":
        """Start a new run, or resume the last one if it is incomplete and ``arguments`` match.

        The existing datasets named in ``reuse`` are included in the new run by reference.
        """
        runs = self._runs()
        if runs and arguments is not None and not _is_published(runs[-1]):
            if ((runs[-1] / _STARTED).read_note() or {}).get("arguments") == arguments:
                return RunFolder(self.spark, runs[-1].path)
        run_number = _number(runs[-1].path) + 1 if runs else 1
        run_dir = Location(self.spark, self.path) / f"{_PREFIX}{run_number:06d}"
        reused_paths = {name: self._place_of(name, self._published()) for name in reuse}
        (run_dir / _STARTED).write_note({"arguments": arguments, "kept": reused_paths})
        return RunFolder(self.spark, run_dir.path)

    def publish(self) -> None:
        """Commit a run returned by :meth:`begin`, making it the current run for readers."""
        (Location(self.spark, self.path) / _FINISHED).write_note({})

    def is_complete(self, arguments: dict | None = None) -> bool:
        """Return whether the last run is published and, if given, used the same ``arguments``."""
        runs = self._runs()
        if not runs or not _is_published(runs[-1]):
            return False
        return (
            arguments is None
            or (runs[-1] / _STARTED).read_note()["arguments"] == arguments
        )

    def superseded(self) -> list[str]:
        """Return the paths of older runs that the latest published run does not reference."""
        runs, current = self._runs(), self._published()
        if current is None:
            return []
        reused_paths = (current / _STARTED).read_note()["kept"].values()
        in_use = {
            join_path(self.path, rel_path.partition("/")[0])
            for rel_path in reused_paths
        }
        return [
            run.path for run in runs[: runs.index(current)] if run.path not in in_use
        ]

    def path_of(self, name: str) -> str:
        """Return a dataset's read path. Fails if runs exist but none is published."""
        current = self._published()
        if current is None and self._runs():
            raise ValueError(f"the runs into {self.path} did not finish")
        return join_path(self.path, self._place_of(name, current))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet dataset and return a DataFrame backed by the written files."""
        return save_table(df, self._target(name), self._mode(name))

    def table(self, name: str) -> DataFrame:
        """Read a dataset written by :meth:`save`."""
        return self.spark.read.parquet(self.path_of(name))

    def save_vectors(self, vectors: DataFrame, extra_cols: Sequence[str] = ()) -> None:
        """Write vectors and any ``extra_cols`` using :func:`feature_store.write_vectors`."""
        feature_store.write_vectors(
            vectors, self._target("vectors"), self._mode("vectors"), extra_cols
        )

    def vectors(self) -> DataFrame:
        """Read the stored vectors."""
        return feature_store.read_vectors(self.spark, self.path_of("vectors"))

    def save_labels(self, labels: DataFrame, append: bool = False) -> None:
        """Write ``(k, cluster_id, doc_id)`` rows. Set ``append`` to add more values of k."""
        mode = "append" if append else self._mode("labels")
        csv_files.write_labels(labels, self._target("labels"), by_k=True, mode=mode)

    def labels(self) -> DataFrame:
        """Read the labels for all values of k."""
        return csv_files.read_labels(self.spark, self.path_of("labels"), by_k=True)

    def labels_of(self, k: int) -> DataFrame:
        """Read the ``(cluster_id, doc_id)`` rows for one k without listing other partitions."""
        return csv_files.read_labels(
            self.spark, join_path(self.path_of("labels"), f"k={k}")
        )

    def save_summary(self, top_terms: DataFrame) -> None:
        """Write the ``(k, cluster_id, term_rank, term, freq)`` rows."""
        mode = self._mode("summary")
        summaries.write_summary(
            top_terms, self._target("summary"), by_k=True, mode=mode
        )

    def summary(self) -> DataFrame:
        """Read the stored summary as one row per term."""
        return summaries.read_summary(self.spark, self.path_of("summary"), by_k=True)

    def inventory(self) -> DataFrame:
        """Count the stored vectors, labels and summary records per ``dataset`` and k."""
        records = summaries.read_summary_records(
            self.spark, self.path_of("summary"), by_k=True
        )
        combined_df = (
            self.vectors()
            .selectExpr("'vectors' AS dataset", "CAST(NULL AS int) AS k")
            .union(self.labels().selectExpr("'labels'", "k"))
            .union(records.selectExpr("'summary'", "k"))
        )
        return (
            combined_df.groupBy("dataset", "k")
            .count()
            .withColumnRenamed("count", "n_rows")
        )

    def _runs(self) -> list[Location]:
        root = Location(self.spark, self.path)
        names = [name for name in root.names() if re.fullmatch(rf"{_PREFIX}\d+", name)]
        return [root / name for name in sorted(names, key=_number)]

    def _published(self) -> Location | None:
        return next(filter(_is_published, reversed(self._runs())), None)

    def _place_of(self, name: str, run: Location | None) -> str:
        """Return a dataset's path relative to this directory."""
        if run is None:
            return name
        default_path = f"{run.path.rpartition('/')[2]}/{name}"
        return (run / _STARTED).read_note()["kept"].get(name, default_path)

    def _target(self, name: str) -> str:
        if self._runs():
            raise ValueError(
                f"{self.path} holds whole runs; begin another one to write there"
            )
        return join_path(self.path, name)

    def _mode(self, name: str) -> str:
        """Choose a save mode that overwrites only data from this instance or its unpublished run."""
        run = Location(self.spark, self.path)
        if not (run / name).exists():
            self._created.add(name)
            return "errorifexists"
        in_progress = (run / _STARTED).exists() and not _is_published(run)
        return "overwrite" if in_progress or name in self._created else "errorifexists"


def _is_published(run: Location) -> bool:
    return (run / _FINISHED).exists()


def _number(path: str) -> int:
    return int(path.rpartition(_PREFIX)[2])
