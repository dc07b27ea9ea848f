"""Coordinate and gradient descent for squared error, with a trace of every iteration.

The iterates match those of a solver that scans the rows for each update, but are computed from
moments collected in a single scan. Empty input produces no iterations.
"""

import logging
from collections.abc import Callable

import numpy as np

from stratafit.models.moments import ColumnMoments, Moments
from stratafit.models.quadratic import NO_PENALTY, Penalty, sweep
from stratafit.models.trace import Trace

log = logging.getLogger(__name__)


def coordinate_descent(
    moments: Moments,
    max_sweeps: int,
    penalty: Penalty = NO_PENALTY,
    standardised: bool = False,
    tolerance: float = 0.0,
) -> Trace:
    """Run coordinate descent from zero, stopping early if a sweep's change is below ``tolerance``.

    The terms are the intercept and the predictors, or only the predictors if ``standardised``.
    """
    trace = Trace(np.zeros(len(moments.mean) - standardised))
    problem = moments.standardised_problem() if standardised else moments.problem()
    while moments.n and len(trace) < max_sweeps and not trace.converged:
        new_coefs = sweep(
            problem.xx, problem.pull(trace.coefficients), trace.coefficients, penalty
        )
        trace.converged = (
            trace.record(new_coefs, rmse=problem.rmse(new_coefs)).change < tolerance
        )
    return trace


def gradient_descent(
    moments: Moments,
    max_steps: int,
    step_size: float,
    downhill_only: bool = False,
    standardised: bool = False,
    tolerance: float = 0.0,
) -> Trace:
    """Run gradient descent, starting from the intercept-only model.

    If a step would increase the error, the step size is too large. With ``downhill_only`` it is
    halved permanently; otherwise the fit continues and is marked ``diverged``. The terms are the
    intercept and the predictors, optionally ``standardised``. The fit stops early if a step's
    change is below ``tolerance``.
    """
    problem = moments.problem(scaling=moments if standardised else None)
    neg_gradient = problem.pull(moments.mean_only())
    gram_matvec = problem.xx.dot
    return run_gradient_steps(
        moments,
        neg_gradient,
        gram_matvec,
        max_steps,
        step_size,
        downhill_only,
        tolerance,
    )


def run_gradient_steps(
    moments: ColumnMoments,
    neg_gradient: np.ndarray,
    gram_matvec: Callable[[np.ndarray], np.ndarray],
    max_steps: int,
    step_size: float,
    downhill_only: bool,
    tolerance: float,
) -> Trace:
    """Run the ``gradient_descent`` loop from an initial negative gradient and a Gram operator."""
    if step_size <= 0:
        raise ValueError(f"step_size must be positive, not {step_size}")
    trace = Trace(moments.mean_only())
    mse = moments.sd[-1] ** 2
    with np.errstate(over="ignore", invalid="ignore"):
        while moments.n and len(trace) < max_steps and not trace.converged:
            gram_product = gram_matvec(neg_gradient)
            # A step of size s changes the MSE by exactly s * (s * curvature - 2 * sq_norm).
            sq_norm, curvature = (
                neg_gradient @ neg_gradient,
                neg_gradient @ gram_product,
            )
            while downhill_only and step_size * curvature > 2 * sq_norm:
                step_size /= 2
            trace.diverged |= bool(step_size * curvature > 2 * sq_norm)
            mse = np.maximum(
                mse + step_size * (step_size * curvature - 2 * sq_norm), 0.0
            )
            new_coefs, neg_gradient = (
                trace.coefficients + step_size * neg_gradient,
                neg_gradient - step_size * gram_product,
            )
            step = trace.record(
                new_coefs, rmse=float(np.sqrt(mse)), step_size=step_size
            )
            trace.converged = step.change < tolerance
    if trace.diverged:
        log.warning(
            "gradient descent diverges with step size %g; use a smaller one", step_size
        )
    return trace
