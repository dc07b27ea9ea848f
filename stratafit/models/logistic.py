"""Logistic regression by iteratively reweighted least squares (IRLS).

The input is first aggregated to one row per distinct combination of predictors, with counts of
trials and successes. Each iteration is then one Spark pass over that cached table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stratafit.models.common_slope import LOGISTIC, fit_common_slope, has_common_slope
from stratafit.models.design import Design, VectorDesign
from stratafit.models.moments import compute_column_moments
from stratafit.models.quadratic import (
    NO_PENALTY,
    NoUniqueSolutionError,
    Penalty,
    invert,
)
from stratafit.models.trace import LikelihoodFit, Trace
from stratafit.operators.blocks import cached_blocks, reduce_blocks
from stratafit.operators.layout import working_set

log = logging.getLogger(__name__)

# A relative increase in the objective below this is rounding error and does not reject a step.
_ROUNDING_TOLERANCE = 1e-12
_MAX_HALVINGS = 40


@dataclass(frozen=True)
class Expansion:
    """Second-order expansion at a point: mean loss, negative gradient (``pull``) and Hessian."""

    loss: float
    pull: np.ndarray
    hessian: np.ndarray

    def pack(self) -> np.ndarray:
        return np.vstack([np.full_like(self.pull, self.loss), self.pull, self.hessian])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Expansion":
        return cls(packed[0, 0], packed[1], packed[2:])

    @classmethod
    def over(
        cls,
        cells: DataFrame,
        summarise: Callable[[pa.RecordBatch], "Expansion"],
        size: int,
        n: int,
    ) -> "Expansion":
        """Sum the per-block results of ``summarise`` and divide by the row count ``n``."""
        means = (
            reduce_blocks(
                cells, lambda batch: summarise(batch).pack(), (size + 2, size)
            )
            / n
        )
        return cls.unpack(means)


def binomial_terms(
    log_odds: np.ndarray, trials: np.ndarray | float, successes: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return total log loss and per-cell residuals and IRLS weights, stable in both tails."""
    success_loss = np.logaddexp(0, -log_odds)
    failure_loss = np.logaddexp(0, log_odds)
    p = np.exp(-success_loss)
    q = np.exp(-failure_loss)
    failures = trials - successes
    loss = successes @ success_loss + failures @ failure_loss
    return loss, successes * q - failures * p, trials * p * q


def run_damped_newton(
    evaluate: Callable[[np.ndarray], Expansion],
    propose: Callable[[np.ndarray, Expansion], np.ndarray],
    start: np.ndarray,
    tolerance: float,
    max_iterations: int,
    penalty: Penalty = NO_PENALTY,
) -> tuple[Trace, Expansion]:
    """Run Newton iterations, halving the step whenever the penalised loss would increase.

    Converges when a proposed step changes the log odds by less than ``tolerance``, measured with
    the initial weights. Using later weights would mask diverging coefficients.
    """
    trace, expansion = Trace(start), evaluate(start)
    initial_hessian = expansion.hessian
    while len(trace) < max_iterations and not trace.converged:
        current = trace.coefficients
        try:
            candidate = propose(current, expansion)
        except NoUniqueSolutionError:
            break
        step = candidate - current
        trace.converged = bool(step @ initial_hessian @ step < tolerance**2)
        max_objective = (expansion.loss + penalty.cost(current)) * (
            1 + _ROUNDING_TOLERANCE
        )
        for _ in range(0 if trace.converged else _MAX_HALVINGS):
            expansion = evaluate(candidate)
            if expansion.loss + penalty.cost(candidate) <= max_objective:
                break
            candidate = (current + candidate) / 2
        trace.record(candidate)
    return trace, expansion


def fit_logistic(
    df: DataFrame, design: Design, tolerance: float = 1e-9, max_iterations: int = 100
) -> LikelihoodFit:
    """Fit an unpenalised logistic regression to a 0/1 response by maximum likelihood.

    No unique finite solution exists, and the fit does not converge, if the design is rank
    deficient or the predictors separate the two labels. This is checked exactly for one slope and
    one factor; for other designs it is detected during iteration.
    """
    patterns = (
        design.usable(df)
        .groupBy(*(predictor.column for predictor in design.predictors))
        .agg(count("*").alias("_trials"), F.sum(design.response).alias(design.response))
    )
    if has_common_slope(design):
        return fit_common_slope(
            patterns, design, "_trials", LOGISTIC, tolerance, max_iterations
        )
    patterns = patterns.select(*design.columns(), "_trials", design.response)
    start = np.zeros(len(design.terms))
    with working_set(patterns, "_trials", design.response) as (cells, n, n_successes):
        if n_successes in (0, n):
            log.warning("no logistic fit on %d rows: only one label occurs", n)
            return LikelihoodFit(n, Trace(start))
        start[0] = np.log(n_successes / (n - n_successes))

        def evaluate(coefficients: np.ndarray) -> Expansion:
            def summarise(batch: pa.RecordBatch) -> Expansion:
                *columns, trials, successes = (
                    column.to_numpy() for column in batch.columns
                )
                x = np.column_stack(columns)
                loss, residual, weight = binomial_terms(
                    x @ coefficients, trials, successes
                )
                return Expansion(loss, residual @ x, (x.T * weight) @ x)

            return Expansion.over(cells, summarise, len(start), n)

        def irls_update(beta: np.ndarray, expansion: Expansion) -> np.ndarray:
            return beta + invert(expansion.hessian) @ expansion.pull

        trace, final = run_damped_newton(
            evaluate, irls_update, start, tolerance, max_iterations
        )
    if not trace.converged:
        log.warning(
            "no logistic fit after %d iterations: no unique finite maximum", len(trace)
        )
        return LikelihoodFit(n, trace)
    return LikelihoodFit(n, trace, invert(final.hessian * n))


def fit_vector_logistic(
    df: DataFrame,
    design: VectorDesign,
    ridge: float = 0.0,
    tolerance: float = 1e-8,
    max_iterations: int = 100,
) -> tuple[LikelihoodFit, float | None]:
    """Fit on an array of predictors and return the original-scale fit and its mean log loss.

    Minimises the total log loss plus ``ridge`` times half the sum of squared standardised slopes;
    ``ridge=0`` gives the maximum-likelihood fit. Constant predictors get a coefficient of 0.
    """
    usable_df = design.usable(df).select(design.features, design.response)
    moments = compute_column_moments(usable_df, design)
    n = moments.n
    base_rate = moments.mean[-1]
    size = design.width + 1
    if moments.squares[-1] == 0:
        log.warning("no logistic fit on %d rows: only one label occurs", n)
        return LikelihoodFit(n, Trace(np.zeros(size))), None
    # Any positive ridge penalty keeps the coefficient of a constant predictor at 0.
    l2 = np.append(0.0, np.where(moments.scale > 0, ridge / n, 1.0))

    def irls_update(beta: np.ndarray, expansion: Expansion) -> np.ndarray:
        return beta + invert(expansion.hessian + np.diag(l2)) @ (
            expansion.pull - l2 * beta
        )

    with cached_blocks(usable_df, n * design.width) as blocks:

        def evaluate(coefficients: np.ndarray) -> Expansion:
            def summarise(batch: pa.RecordBatch) -> np.ndarray:
                matrix = design.matrix(batch)
                x = np.c_[
                    np.ones(len(matrix)),
                    (matrix - moments.mean)[:, :-1] * moments.scale,
                ]
                loss, residual, weight = binomial_terms(
                    x @ coefficients, 1.0, matrix[:, -1]
                )
                return Expansion(loss, residual @ x, (x.T * weight) @ x).pack()

            return Expansion.unpack(blocks.reduce(summarise, (size + 2, size)) / n)

        start = np.append(np.log(base_rate / (1 - base_rate)), np.zeros(design.width))
        penalty = Penalty(l2, mixing=0.0)
        steps, final = run_damped_newton(
            evaluate, irls_update, start, tolerance, max_iterations, penalty
        )
    trace = Trace(start, converged=steps.converged)
    for step in steps.iterations:
        trace.record(moments.unstandardise(step.coefficients[1:], step.coefficients[0]))
    if not trace.converged:
        log.warning(
            "no logistic fit after %d iterations: no unique finite optimum", len(trace)
        )
    return LikelihoodFit(n, trace), float(final.loss)
