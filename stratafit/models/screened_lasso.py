"""Sparse logistic regression on categorical columns, using the proximal Newton method.

The gradient for a factor level is bounded by its relative frequency, so a level rarer than the
lasso weight has a coefficient of exactly 0 and can be screened out. That leaves at most 1 / weight
levels per factor, few enough to build a Hessian, and the fit converges in a few passes. For very
weak penalties use ``additive.fit_path``, which needs no Hessian.
"""

import logging
import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratafit.models.additive import AdditiveFit
from stratafit.models.indicators import Block, indicators
from stratafit.models.logistic import Expansion, binomial_terms, run_damped_newton
from stratafit.models.quadratic import Penalty, QuadraticLoss, minimise

log = logging.getLogger(__name__)


def fit_logistic_lasso(
    df: DataFrame,
    factors: Sequence[str],
    label_col: str,
    penalty: Penalty,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> AdditiveFit | None:
    """Minimise the mean log loss plus ``penalty``. Return None unless both classes are present."""
    with indicators(df, {name: col(name) for name in factors}, col(label_col)) as data:
        base_rate = data.mean_response
        if base_rate in (0.0, 1.0):
            return None
        selected = np.union1d(
            [0],
            np.flatnonzero(data.counts > penalty.strength * penalty.mixing * data.n),
        )
        penalty = penalty.scaled(selected > 0)

        def expand_loss(coefficients: np.ndarray) -> Expansion:
            def summarise(block: Block) -> np.ndarray:
                return _compute_loss_expansion(block, selected, coefficients).pack()

            return Expansion.unpack(
                data.sum(summarise, len(selected) + 2, len(selected)) / data.n
            )

        def solve_subproblem(current: np.ndarray, expansion: Expansion) -> np.ndarray:
            loss = QuadraticLoss(
                expansion.hessian, expansion.pull + expansion.hessian @ current
            )
            return minimise(loss, penalty, current).coefficients

        start = np.where(selected, 0.0, math.log(base_rate / (1 - base_rate)))
        trace, _ = run_damped_newton(
            expand_loss, solve_subproblem, start, tolerance, max_iterations, penalty
        )
    if not trace.converged:
        log.warning("the model has not converged after %d iterations", len(trace))
    coefficients = np.bincount(selected, trace.coefficients, len(data.terms))
    return AdditiveFit(data.terms, coefficients, True, len(trace), trace.converged)


def _compute_loss_expansion(
    block: Block, selected: np.ndarray, coefficients: np.ndarray
) -> Expansion:
    """Sum the loss, negative gradient and Hessian of the selected terms over one block."""
    size = len(selected)
    index_map = np.full(block.size + 1, len(selected))
    index_map[selected] = np.arange(size)
    block = Block(
        block.numbers, [index_map[indices] for indices in block.positions], size
    )
    loss, residuals, weights = binomial_terms(
        block.linear(coefficients), 1.0, block["response"]
    )
    upper = np.zeros((size + 1, size + 1))
    diagonal = block.by_term(weights)
    for a, b in combinations(block.positions, 2):
        np.add.at(upper.ravel(), a * (size + 1) + b, weights)
    upper[0, 1:-1] = diagonal[1:]
    hessian = (upper + upper.T)[:-1, :-1] + np.diag(diagonal)
    return Expansion(loss, block.by_term(residuals), hessian)
