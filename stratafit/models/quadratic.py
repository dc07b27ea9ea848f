"""Driver-side solvers for the quadratic problem built from Spark-aggregated statistics.

The elastic net follows Friedman, Hastie and Tibshirani, "Regularization Paths for Generalized
Linear Models via Coordinate Descent" (2010), in its covariance-update form.
"""

from dataclasses import dataclass, replace

import numpy as np

from stratafit.models.trace import Trace

# Eigenvalues at or below this fraction of the largest one are treated as rounding noise.
RANK_TOLERANCE = 1e-13


class NoUniqueSolutionError(ValueError):
    """Raised when the data does not determine a unique, finite set of coefficients."""


@dataclass(frozen=True)
class QuadraticLoss:
    """Mean squared error as a function of the coefficients, from the means of xx', xy and yy."""

    xx: np.ndarray
    xy: np.ndarray
    yy: float = 0.0

    def pull(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the negative gradient of MSE / 2: the mean of each term times the residual."""
        return self.xy - self.xx @ coefficients

    def error(self, coefficients: np.ndarray) -> float:
        return self.yy - coefficients @ (self.xy + self.pull(coefficients))

    def rmse(self, coefficients: np.ndarray) -> float:
        return float(np.sqrt(np.maximum(self.error(coefficients), 0.0)))


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty: the sum of ``strength * (mixing * |b| + (1 - mixing) * b**2 / 2)``.

    ``strength`` is a scalar or one value per coefficient. The default mixing is a lasso with just
    enough ridge to make its solution unique. Each b is a coefficient times its entry in ``scales``.
    """

    strength: float | np.ndarray
    mixing: float = 0.99
    scales: float | np.ndarray = 1.0

    def __post_init__(self) -> None:
        if np.any(np.less(self.strength, 0.0)) or not 0.0 <= self.mixing <= 1.0:
            raise ValueError(
                "strength must not be negative, and mixing must lie between 0 and 1"
            )

    def weights(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the L1 (lasso) and L2 (ridge) weights of each coefficient."""
        strength = np.broadcast_to(self.strength * self.scales, size)
        return strength * self.mixing, strength * self.scales * (1.0 - self.mixing)

    def scaled(self, scales: np.ndarray) -> "Penalty":
        """Return a copy with the given scales. A coefficient with scale 0 is not penalised."""
        return replace(self, scales=scales)

    def cost(self, coefficients: np.ndarray) -> float:
        lasso, ridge = self.weights(len(coefficients))
        return float(lasso @ np.abs(coefficients) + ridge @ coefficients**2 / 2)


NO_PENALTY = Penalty(0.0)


def invert(gram: np.ndarray) -> np.ndarray:
    inverse_root = compute_inverse_root(gram)
    return inverse_root @ inverse_root.T


def compute_inverse_root(gram: np.ndarray) -> np.ndarray:
    """Return H such that HH' is the inverse of ``gram``. The rank check is scale-invariant."""
    norms = np.sqrt(np.diag(gram))
    if not (norms > 0).all() or not np.isfinite(gram).all():
        raise NoUniqueSolutionError(
            "the design is rank deficient: a term does not vary"
        )
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    if eigenvalues.size and eigenvalues[0] <= RANK_TOLERANCE * eigenvalues[-1]:
        raise NoUniqueSolutionError(
            "the design is rank deficient: a term is a combination of others"
        )
    return eigenvectors / np.sqrt(eigenvalues) / norms[:, None]


def sweep(
    xx: np.ndarray,
    neg_gradient: np.ndarray,
    start: np.ndarray,
    penalty: Penalty = NO_PENALTY,
) -> np.ndarray:
    """Run one sweep of cyclic coordinate descent and return the updated coefficients."""
    coefficients = start.copy()
    neg_gradient = neg_gradient.copy()
    lasso, ridge = penalty.weights(len(start))
    for j, (curvature, l1, l2) in enumerate(np.c_[np.diag(xx), lasso, ridge].tolist()):
        if curvature + l2 == 0.0:
            continue
        rho = neg_gradient[j] + curvature * coefficients[j]
        updated = (rho - max(-l1, min(l1, rho))) / (curvature + l2)
        if updated != coefficients[j]:
            neg_gradient -= xx[j] * (updated - coefficients[j])
            coefficients[j] = updated
    return coefficients


def minimise(
    loss: QuadraticLoss,
    penalty: Penalty,
    start: np.ndarray | None = None,
    tolerance: float = 1e-11,
    max_sweeps: int = 10_000,
) -> Trace:
    """Minimise MSE / 2 plus the penalty until a sweep's relative change is within ``tolerance``.

    Coordinate descent sweeps identify the active set. Between sweeps, one linear solve optimises
    the active coefficients, since sweeps alone converge slowly when predictors are correlated.
    """
    trace = Trace(np.zeros(len(loss.xy)) if start is None else start)
    while len(trace) < max_sweeps and not trace.converged:
        current = trace.coefficients
        updated = sweep(loss.xx, loss.pull(current), current, penalty)
        trace.converged = bool(
            np.abs(updated - current).sum() <= tolerance * np.abs(updated).sum()
        )
        trace.record(
            updated if trace.converged else _solve_active_set(loss, penalty, updated)
        )
    return trace


def _solve_active_set(
    loss: QuadraticLoss, penalty: Penalty, start: np.ndarray
) -> np.ndarray:
    """Move the non-zero coefficients towards their joint optimum, stopping where one hits zero."""
    lasso, ridge = penalty.weights(len(start))
    active = np.flatnonzero(start)
    hessian = loss.xx[np.ix_(active, active)] + np.diag(ridge[active])
    neg_gradient = loss.pull(start) - lasso * np.sign(start) - ridge * start
    step = np.zeros_like(start)
    try:
        step[active] = np.linalg.solve(hessian, neg_gradient[active])
    except np.linalg.LinAlgError:
        return start
    crosses_zero = (lasso > 0) & (start * (start + step) < 0)
    step *= np.min(-start[crosses_zero] / step[crosses_zero], initial=1.0)
    # Without a ridge penalty the Hessian can be singular, making the step numerical noise.
    improvement = step @ neg_gradient - step[active] @ hessian @ step[active] / 2
    return start + step if improvement > 0 else start
