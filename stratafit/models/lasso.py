"""Lasso regression from moments: regularisation paths, cross-validation and confidence intervals.

Predictors are standardised by their population standard deviation. The intercept is not penalised.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from stratafit.models.moments import Moments, pool_leave_one_out, pool_moments
from stratafit.models.quadratic import Penalty, QuadraticLoss, minimise

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LassoFit:
    """A lasso fit with ``standardised`` and original-scale ``coefficients``, intercept first."""

    penalty: Penalty
    standardised: np.ndarray
    coefficients: np.ndarray
    sweeps: int
    converged: bool

    @property
    def selected(self) -> np.ndarray:
        """Indices of the predictors with a non-zero coefficient."""
        return np.flatnonzero(self.standardised[1:])


@dataclass(frozen=True)
class CrossValidation:
    """Held-out ``rmse`` per penalty, the index of the best penalty and its refit on all rows."""

    rmse: list[float]
    chosen: int
    refit: LassoFit


class DebiasedInterval(NamedTuple):
    """A predictor's debiased coefficient and confidence interval, on the original scale."""

    position: int
    estimate: float
    std_error: float
    bounds: tuple[float, float]


def fit_path(moments: Moments, penalties: Sequence[Penalty]) -> list[LassoFit]:
    """Fit the regularisation path with warm starts. Return an empty list if there are no rows."""
    if moments.n == 0:
        return []
    problem = moments.standardised_problem()
    slopes = None
    fits = []
    for penalty in penalties:
        trace = minimise(problem, penalty, slopes)
        if not trace.converged:
            log.warning("%s has not converged after %d sweeps", penalty, len(trace))
        slopes = trace.coefficients
        coefficient_pair = np.append(moments.mean[-1], slopes), moments.unstandardise(
            slopes
        )
        fits.append(LassoFit(penalty, *coefficient_pair, len(trace), trace.converged))
    return fits


def fit_lasso(moments: Moments, penalty: Penalty) -> LassoFit | None:
    """Fit the model for a single penalty. Return None if there are no rows."""
    return next(iter(fit_path(moments, [penalty])), None)


def cross_validate(
    folds: Sequence[Moments], penalties: Sequence[Penalty]
) -> CrossValidation | None:
    """Select a penalty by cross-validation. Return None with fewer than two non-empty folds.

    Each training set is standardised by its own moments. Ties go to the stronger penalty.
    """
    folds = [fold for fold in folds if fold.n]
    if len(folds) < 2:
        return None
    squared_errors = np.zeros(len(penalties))
    for test, train in zip(folds, pool_leave_one_out(folds)):
        fits = fit_path(train, penalties)
        squared_errors += [
            test.n * test.mean_squared_error(fit.coefficients) for fit in fits
        ]
    pooled = pool_moments(folds)
    rmse = np.sqrt(squared_errors / pooled.n).tolist()
    best_index = min(
        range(len(penalties)), key=lambda k: (rmse[k], -penalties[k].strength)
    )
    return CrossValidation(rmse, best_index, fit_lasso(pooled, penalties[best_index]))


def compute_debiased_intervals(
    moments: Moments, indices: Sequence[int], confidence: float = 0.95
) -> list[DebiasedInterval]:
    """Compute confidence intervals for the coefficients of the predictors at ``indices``.

    Uses the debiased lasso of Zhang and Zhang (2014) and van de Geer et al. (2014), which assumes
    a sparse true model but does not need more rows than predictors. The intervals are simultaneous
    over all predictors, so they stay valid when the indices were selected on the same data.
    """
    problem = moments.standardised_problem()
    n = moments.n
    n_varying = max(np.count_nonzero(moments.scale), 2)
    base_penalty = math.sqrt(2 * math.log(n_varying) / n)
    slopes, noise_sd = _fit_scaled_lasso(problem, n, base_penalty)
    neg_gradient = problem.pull(slopes)
    z_critical = NormalDist().inv_cdf(1 - (1 - confidence) / (2 * n_varying))
    intervals = []
    for j in indices:
        # A small penalty trades a slightly wider interval for much less bias.
        weights = _nodewise_residual_weights(problem.xx, j, Penalty(base_penalty / 8))
        normaliser = weights @ problem.xx[j]
        score_sd = math.sqrt(weights @ problem.xx @ weights / n)
        estimate = (slopes[j] + weights @ neg_gradient / normaliser) * moments.scale[j]
        std_error = noise_sd * score_sd / normaliser * moments.scale[j]
        bounds = estimate - z_critical * std_error, estimate + z_critical * std_error
        intervals.append(DebiasedInterval(j, estimate, std_error, bounds))
    return intervals


def _fit_scaled_lasso(
    problem: QuadraticLoss, n: int, base_penalty: float
) -> tuple[np.ndarray, float]:
    """Estimate slopes and noise level by the scaled lasso, whose penalty scales with its RMSE."""
    slopes = np.zeros(len(problem.xy))
    rmse = math.sqrt(problem.yy)
    for _ in range(20):
        slopes = minimise(
            problem, Penalty(rmse * base_penalty, mixing=1.0), slopes
        ).coefficients
        rmse, previous_rmse = problem.rmse(slopes), rmse
        if rmse >= 0.999 * previous_rmse:
            break
    return slopes, rmse * math.sqrt(n / max(n - 1 - np.count_nonzero(slopes), 1))


def _nodewise_residual_weights(
    gram: np.ndarray, j: int, penalty: Penalty
) -> np.ndarray:
    """Return the weights that give the residual of predictor j's sparse fit on the others."""
    others = np.delete(np.arange(len(gram)), j)
    fit = minimise(
        QuadraticLoss(gram[np.ix_(others, others)], gram[others, j]), penalty
    )
    return np.insert(-fit.coefficients, j, 1.0)
