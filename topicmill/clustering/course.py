"""Fit settings, iteration history and stopping criteria."""

import warnings
from dataclasses import dataclass, field

from topicmill.clustering.scorer import METRICS

ERROR_TYPES = ("stored", "full")
STOP_RULES = ("absolute", "signed")


class ConvergenceWarning(UserWarning):
    """Training reached the iteration limit without converging."""


def warn_not_converged(model_name: str, max_iterations: int) -> None:
    """Warn that the returned model has not converged."""
    message = f"{model_name} had not converged after max_iterations = {max_iterations}"
    warnings.warn(message, ConvergenceWarning, stacklevel=3)


@dataclass(frozen=True)
class Settings:
    """Assignment metric, error measure and stopping criteria for a fit.

    metric: ``dot`` scores against unnormalized means and so favours tight clusters; ``cosine`` does
        not; ``euclidean`` gives standard k-means.
    error: ``stored`` sums squared differences over each vector's stored entries only, ``full``
        over all dimensions.
    stop: ``absolute`` stops once the error changes by at most ``tolerance``; ``signed`` also
        stops on any increase.
    """

    metric: str = "dot"
    error: str = "stored"
    stop: str = "absolute"
    tolerance: float = 1e-4
    max_iterations: int = 1001

    def __post_init__(self) -> None:
        for name, choices in (
            ("metric", METRICS),
            ("error", ERROR_TYPES),
            ("stop", STOP_RULES),
        ):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")


@dataclass
class FitHistory:
    """The error and number of non-empty clusters after each iteration of one fit."""

    errors: list[float] = field(default_factory=list)
    cluster_counts: list[int] = field(default_factory=list)
    converged: bool = False
    finished: bool = False

    @property
    def reported_iteration(self) -> int:
        """The 1-based iteration to report: the last, or the second to last if the fit converged."""
        return len(self.errors) - self.converged

    @property
    def sse(self) -> float:
        """The sum of squared errors (SSE) at the reported iteration."""
        return self.errors[self.reported_iteration - 1]

    def record(self, error: float, n_clusters: int, settings: Settings) -> None:
        """Record an iteration and evaluate the stopping criteria."""
        if self.errors:
            improvement = self.errors[-1] - error
            delta = improvement if settings.stop == "signed" else abs(improvement)
            self.converged = delta <= settings.tolerance
        self.errors.append(error)
        self.cluster_counts.append(n_clusters)
        self.finished = self.converged or len(self.errors) >= settings.max_iterations

    def skip_cycles(self, period: int, settings: Settings) -> None:
        """Record all complete cycles remaining before the final iteration without running them.

        Dot-product assignment is not guaranteed to converge. A fit with the same centroids and
        error as ``period`` iterations ago would repeat that cycle until ``max_iterations``.
        """
        n_cycles = (settings.max_iterations - 1 - len(self.errors)) // period
        self.errors += self.errors[-period:] * n_cycles
        self.cluster_counts += self.cluster_counts[-period:] * n_cycles
