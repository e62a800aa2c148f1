"""K-means training that runs multiple fits together and stops each one independently."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from topicmill.clustering.course import FitHistory, Settings, warn_not_converged
from topicmill.clustering.model import Model
from topicmill.clustering.sums import IterationResult
from topicmill.clustering.training import MAX_CONCURRENT_WAVES, TrainingSet
from topicmill.operators.curves import SSE_TOLERANCE
from topicmill.sources.folders import IterationCheckpointer, eager_shuffle_cleanup
from topicmill.sources.small_tables import small_table

# Maximum total entries that concurrent waves may collect when the training set is small.
_MAX_ENTRIES_IN_FLIGHT = 1 << 26
# Finished waves stay in memory up to this many total entries, then spill to shared storage.
MAX_KEPT_ENTRIES = 1 << 23


@dataclass(frozen=True)
class Fits:
    """Fitted centroids and their iteration histories, keyed by fit."""

    model: Model
    courses: dict[int, FitHistory]
    settings: Settings

    def label(self, vectors: DataFrame) -> DataFrame:
        """Assign vectors to the latest centroids using the training metric."""
        return self.model.label(vectors, self.settings.metric)

    def best(self) -> int:
        """Return the key of the fit with the lowest SSE, breaking near ties by smallest key."""
        min_sse = min(history.sse for history in self.courses.values())
        return min(
            key for key, h in self.courses.items() if h.sse <= min_sse + SSE_TOLERANCE
        )

    def settled(self) -> "Fits":
        """Warn if any fit has not converged, and return ``self``."""
        if not all(history.converged for history in self.courses.values()):
            warn_not_converged("a fit", self.settings.max_iterations)
        return self

    def only(self, key: int) -> "Fits":
        """Return only the fit with the given key."""
        return Fits(self.model.select([key]), {key: self.courses[key]}, self.settings)

    def curve(self) -> DataFrame:
        """Return one row per fit with its reported ``sse``, iteration count and ``converged``."""
        rows = [
            (key, h.sse, len(h.errors), h.converged) for key, h in self.courses.items()
        ]
        return self._table(rows, "sse double, rounds int, converged boolean")

    def history(self) -> DataFrame:
        """Return one row per fit and iteration, flagging the one whose error is ``reported``."""
        rows = [
            (key, iteration, *metrics, iteration == history.reported_iteration)
            for key, history in self.courses.items()
            for iteration, metrics in enumerate(
                zip(history.errors, history.cluster_counts), start=1
            )
        ]
        return self._table(
            rows, "round_no int, sse double, n_clusters int, reported boolean"
        )

    def _table(self, rows: Sequence[tuple], schema: str) -> DataFrame:
        key_field = self.model.key
        if key_field is None:
            return small_table(self.model.spark, [row[1:] for row in rows], schema)
        key_ddl = f"{key_field.name} {key_field.dataType.simpleString()}"
        return small_table(self.model.spark, rows, f"{key_ddl}, {schema}")


def fit(vectors: DataFrame, start: Model, settings: Settings = Settings()) -> Fits:
    """Train every fit in ``start`` until it meets the stopping criteria.

    Each iteration assigns vectors to their best-scoring centroid and updates each centroid to the
    unnormalized mean of its members. Empty clusters are dropped permanently, so ids can have gaps.
    Vectors that have the model's key column are used only by the fit with the matching key.
    """
    (fits,) = fit_in_stages(vectors, start, settings, settings.max_iterations)
    return fits


def fit_in_stages(
    vectors: DataFrame,
    start: Model,
    settings: Settings,
    stage_iterations: int,
    histories: dict[int, FitHistory] | None = None,
    stage_seconds: float = 0.0,
) -> Iterator[Fits]:
    """Like :func:`fit`, but yield the updated fits every ``stage_iterations`` iterations.

    A stage keeps iterating until at least ``stage_seconds`` have elapsed. When resuming,
    ``histories`` holds the earlier iterations that produced ``start``.
    """
    if stage_iterations < 1:
        raise ValueError("stage_iterations must be at least 1")
    model, histories = start, histories or {}
    with TrainingSet(vectors, start) as training_set:
        if not start.shapes:
            raise ValueError("there are no centroids to start from")
        while model.shapes:
            histories = {
                key: deepcopy(histories.get(key, FitHistory())) for key in model.shapes
            }
            budget = _StageBudget(stage_iterations, time.monotonic() + stage_seconds)
            model = _run_stage(training_set, model, histories, settings, budget)
            yield Fits(model, histories, settings)
            model = model.select(
                [key for key in histories if not histories[key].finished]
            )


@dataclass(frozen=True)
class _StageBudget:
    iterations: int
    not_before: float

    def is_over(self, iterations_done: int) -> bool:
        return (
            iterations_done >= self.iterations and time.monotonic() >= self.not_before
        )


def _run_stage(
    training_set: TrainingSet,
    model: Model,
    histories: dict[int, FitHistory],
    settings: Settings,
    budget: _StageBudget,
) -> Model:
    waves, oversized = training_set.plan_waves(model)
    max_wave_entries = (
        max(map(training_set.max_entries, waves), default=0)
        if training_set.is_small
        else 0
    )
    n_threads = min(
        MAX_CONCURRENT_WAVES, max(1, _MAX_ENTRIES_IN_FLIGHT // (max_wave_entries + 1))
    )
    persist = (
        Model.loaded
        if training_set.max_entries(model) <= MAX_KEPT_ENTRIES
        else Model.storing
    )

    def run_wave(wave: Model) -> Model:
        checkpointer = IterationCheckpointer(model.spark)
        step = partial(training_set.step, metric=settings.metric, relay=checkpointer)
        try:
            fitted = _iterate(step, wave, histories, settings, budget, persist)
        finally:
            checkpointer.clear()
        return (
            fitted
            if fitted.n_held * len(waves) <= MAX_KEPT_ENTRIES
            else fitted.storing()
        )

    pool = ThreadPoolExecutor(n_threads)
    with eager_shuffle_cleanup(model.spark):
        try:
            inherit_properties = inheritable_thread_target(model.spark)
            futures = [
                pool.submit(inherit_properties(run_wave), wave) for wave in waves
            ]
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    fitted_models = [future.result() for future in futures]
    for key in oversized.shapes:
        centroid_checkpointer = IterationCheckpointer(model.spark)
        step = partial(
            training_set.step_in_blocks,
            metric=settings.metric,
            centroids=centroid_checkpointer,
        )
        fitted_models.append(
            _iterate(step, oversized.select([key]), histories, settings, budget)
        )
    return model.select([]).union(fitted_models)


def _iterate(
    step: Callable,
    model: Model,
    histories: dict[int, FitHistory],
    settings: Settings,
    budget: _StageBudget,
    persist: Callable[[Model], Model] | None = None,
) -> Model:
    """Iterate a model's fits and update ``histories``, excluding finished fits from later passes.

    ``persist`` copies finished fits out of the checkpoint table before ``step`` replaces it.
    Fits that continue in a later stage are written to their own table to keep them off the driver.
    """

    def persist_if_needed(fits: Model, persist_fn: Callable | None = persist) -> Model:
        return fits if persist is None or fits.stored is None else persist_fn(fits)

    finished = []
    cycle_detectors = {key: _CycleDetector() for key in model.shapes}
    for iterations_done in count():
        if not (active_keys := list(model.shapes)) or budget.is_over(iterations_done):
            break
        model, results = step(model)
        for key in active_keys:
            if key not in results:
                raise ValueError(f"there are no vectors for fit {key}")
            history, result = histories[key], results[key]
            error = result.sse if settings.error == "stored" else result.full_sse
            history.record(error, result.n_clusters, settings)
            if history.finished:
                finished.append(persist_if_needed(model.select([key])))
            elif period := cycle_detectors[key].period(result, model.held.get(key)):
                history.skip_cycles(period, settings)
        model = model.select(
            [key for key in active_keys if not histories[key].finished]
        )
    return persist_if_needed(model, Model.storing).union(finished)


class _CycleDetector:
    """Brent's cycle detection: compare each state with a snapshot taken at doubling intervals."""

    def __init__(self) -> None:
        self._remembered = None
        self._age = 0
        self._span = 1

    def period(
        self, result: IterationResult, centroids: pa.RecordBatch | None
    ) -> int | None:
        """Return the cycle length if this state is known to match the snapshot, else ``None``."""
        self._age += 1
        is_comparable = centroids is not None or result.digest
        if is_comparable and (result, centroids) == self._remembered:
            return self._age
        if self._age >= self._span:
            self._remembered, self._age, self._span = (
                (result, centroids),
                0,
                2 * self._span,
            )
        return None
