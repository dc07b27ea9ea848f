"""The history of an iterative fit."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stratafit.local import create_local_dataframe

log = logging.getLogger(__name__)

_SCHEMA = """
    iteration int, position int, term string, estimate double, abs_change double,
    rmse double, step_size double, n_rows bigint
"""


@dataclass(frozen=True)
class Iteration:
    """Solver state after one iteration. ``change`` is the L1 norm of the coefficient update."""

    coefficients: np.ndarray
    change: float
    rmse: float | None = None
    step_size: float | None = None
    n_rows: int | None = None


@dataclass
class Trace:
    """Iteration history and convergence status of a fit initialised at ``start``."""

    start: np.ndarray
    iterations: list[Iteration] = field(default_factory=list)
    converged: bool = False
    diverged: bool = False

    def __len__(self) -> int:
        return len(self.iterations)

    @property
    def coefficients(self) -> np.ndarray:
        return self.iterations[-1].coefficients if self.iterations else self.start

    def record(self, coefficients: np.ndarray, **metrics: float) -> Iteration:
        change = float(np.abs(coefficients - self.coefficients).sum())
        self.iterations.append(Iteration(coefficients, change, **metrics))
        log.debug(
            "iteration %d changed the coefficients by %g %s", len(self), change, metrics
        )
        return self.iterations[-1]

    def table(self, spark: SparkSession, terms: Sequence[str]) -> DataFrame:
        """Return one row per iteration (1-based) and term. Untracked metrics are null."""
        rows = [
            (
                iteration,
                position,
                term,
                estimate,
                it.change,
                it.rmse,
                it.step_size,
                it.n_rows,
            )
            for iteration, it in enumerate(self.iterations, 1)
            for position, (term, estimate) in enumerate(
                zip(terms, it.coefficients, strict=True)
            )
        ]
        return create_local_dataframe(spark, _SCHEMA, rows)


@dataclass(frozen=True)
class LikelihoodFit:
    """Result of a likelihood fit on ``n`` rows. ``covariance`` is set only if it converged."""

    n: int
    trace: Trace
    covariance: np.ndarray | None = None

    @property
    def converged(self) -> bool:
        return self.trace.converged

    @property
    def coefficients(self) -> np.ndarray:
        return self.trace.coefficients
