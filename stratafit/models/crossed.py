"""Ridge regression on two crossed high-cardinality factors, such as routes and aircraft.

The solver is matrix-free. Let N be the row counts per pair of levels, D and E the per-level row
counts plus the ridge penalty, and a and b the per-level sums of deviations from the mean. The
effects u and v satisfy

    D u + N v = a        N'u + E v = b.

The conjugate gradient method, preconditioned by D and E, solves this with one pass per iteration
over the cached observed pairs. Pairs are partitioned by both factors, so a skewed level does not
end up in a single task.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, isnotnull, struct, to_json

from stratafit.models.indicators import Indicators, build_estimates_table, indicators
from stratafit.operators.layout import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossedFit:
    """The ``mean`` response and, per factor, a DataFrame of its keys, ``n_used`` and ``effect``.

    ``changes`` holds the maximum absolute effect change per iteration. If the fit ``converged``,
    every effect is guaranteed to be within the tolerance of its exact value.
    """

    mean: float
    first: DataFrame
    second: DataFrame
    changes: list[float]
    converged: bool


def fit_crossed_effects(
    df: DataFrame,
    first_keys: Sequence[str],
    second_keys: Sequence[str],
    response: str,
    ridge: float,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> CrossedFit:
    """Model the response as its mean plus one effect per factor, identified by its key columns.

    The effects minimise the residual sum of squares plus ``ridge`` times their squared L2 norm.
    """
    if ridge <= 0:
        raise ValueError(
            "ridge must be positive: without it the effects are not unique"
        )
    keys = {"first": first_keys, "second": second_keys}
    factors = {name: to_json(struct(*columns)) for name, columns in keys.items()}
    summary_df = (
        df.where(isnotnull(response))
        .groupBy(*first_keys, *second_keys)
        .agg(count("*").alias("_n"), F.sum(response).alias("_total"))
    )
    with cached(summary_df), indicators(
        summary_df, factors, col("_total"), col("_n")
    ) as pairs:
        effects, changes, converged = _solve(pairs, ridge, tolerance, max_iterations)
    if not converged:
        log.warning("the effects have not converged after %d iterations", len(changes))
    estimates_df = df.sparkSession.createDataFrame(
        build_estimates_table(pairs.terms, effects)
    )

    def select_effects(factor: str) -> DataFrame:
        key = from_json("factor_value", df.select(*keys[factor]).schema)
        factor_df = estimates_df.where(col("factor") == factor).withColumn("key", key)
        return factor_df.select("key.*", "n_used", col("estimate").alias("effect"))

    return CrossedFit(
        pairs.mean_response, *map(select_effects, keys), changes, converged
    )


def _solve(
    pairs: Indicators, ridge: float, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, list[float], bool]:
    """Solve by conjugate gradients. The intercept entry stays 0 because the mean is not fitted."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        sums = pairs.sum(
            lambda b: b.by_term(b["weight"] * b.linear(vector)), len(vector)
        )
        return np.append(0.0, sums[1:]) + ridge * vector

    diagonal = pairs.counts + ridge
    residual = np.append(0.0, (pairs.totals - pairs.mean_response * pairs.counts)[1:])
    effects = np.zeros(len(residual))
    direction = residual / diagonal
    changes = []
    # The system is diagonally dominant by a margin equal to the ridge penalty, so the error in any
    # effect is bounded by the largest residual divided by that penalty.
    while not (converged := bool(np.abs(residual).max() <= tolerance * ridge)):
        if len(changes) == max_iterations:
            break
        product = matvec(direction)
        prev_sq_norm = residual @ (residual / diagonal)
        step_size = prev_sq_norm / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        changes.append(float(np.abs(step_size * direction).max()))
        log.info(
            "iteration %d changed an effect by up to %g", len(changes), changes[-1]
        )
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / prev_sq_norm * direction
        )
    return effects, changes, converged
