"""Penalised linear and logistic regression with one effect per level of each categorical column.

Every observed level gets an effect, regardless of its frequency or the column's cardinality.
Fitting makes repeated passes over ``Indicators`` and stores only a few numbers per level.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit

from stratafit.local import collect_as_arrow, create_local_dataframe
from stratafit.models.design import INTERCEPT
from stratafit.models.indicators import (
    Block,
    Indicators,
    build_estimates_table,
    indicators,
)
from stratafit.models.logistic import binomial_terms
from stratafit.models.proximal import ProximalDescent
from stratafit.models.quadratic import Penalty
from stratafit.operators.joins import attach

log = logging.getLogger(__name__)

_MODEL_SCHEMA = "factor string, factor_value string, estimate double, logistic boolean"
# Log odds are clipped to this bound so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and effects keyed by column and string level. Other levels have zero effect."""

    intercept: float
    effects: Mapping[str, Mapping[str, float]]
    logistic: bool

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted response or probability. Null and unseen levels contribute zero."""
        scored_df = df.withColumn(output_col, lit(self.intercept))
        total = col(output_col) + coalesce("_effect", lit(0.0))
        for factor, effects in self.effects.items():
            lookup_df = create_local_dataframe(
                df.sparkSession, "_value string, _effect double", effects.items()
            )
            keyed_df = scored_df.withColumn("_value", col(factor).cast("string"))
            scored_df = attach(keyed_df, lookup_df, ["_value"]).select(
                *df.columns, total.alias(output_col)
            )
        if not self.logistic:
            return scored_df
        log_odds = greatest(least(output_col, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        return scored_df.withColumn(output_col, 1.0 / (1.0 + exp(-log_odds)))

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame. The intercept row has a null ``factor_value``."""
        rows = [(INTERCEPT, None, self.intercept, self.logistic)]
        for factor, effects in self.effects.items():
            rows += [
                (factor, level, effect, self.logistic)
                for level, effect in effects.items()
            ]
        return create_local_dataframe(spark, _MODEL_SCHEMA, rows)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "AdditiveModel":
        table = collect_as_arrow(model_df)
        (intercept_row,) = table.filter(pc.field("factor_value").is_null()).to_pylist()
        return cls.of(
            intercept_row["estimate"], table.drop_null(), intercept_row["logistic"]
        )

    @classmethod
    def of(
        cls, intercept: float, estimates: pa.Table, logistic: bool
    ) -> "AdditiveModel":
        effects: dict[str, dict[str, float]] = {}
        for row in estimates.filter(pc.field("estimate") != 0).to_pylist():
            effects.setdefault(row["factor"], {})[row["factor_value"]] = row["estimate"]
        return cls(float(intercept), effects, logistic)

    def coefficients_for(self, terms: pa.Table) -> np.ndarray:
        factor_levels = zip(
            terms["factor"].to_pylist()[1:], terms["factor_value"].to_pylist()[1:]
        )
        effects = (
            self.effects.get(factor, {}).get(level, 0.0)
            for factor, level in factor_levels
        )
        return np.array([self.intercept, *effects])


@dataclass(frozen=True)
class AdditiveFit:
    """Fitted ``coefficients`` for ``Indicators.terms``, with convergence diagnostics."""

    terms: pa.Table
    coefficients: np.ndarray
    logistic: bool
    n_passes: int
    converged: bool

    @property
    def model(self) -> AdditiveModel:
        estimates = build_estimates_table(self.terms, self.coefficients)
        return AdditiveModel.of(self.coefficients[0], estimates[1:], self.logistic)

    @property
    def mean_response(self) -> float:
        return self.terms["total"][0].as_py() / self.terms["n_used"][0].as_py()

    def estimates(self, spark: SparkSession, standardised: bool = False) -> DataFrame:
        """Return ``n_used`` and ``estimate`` per term, optionally for standardised indicators."""
        means = _indicator_means(self.terms)
        estimates = self.coefficients
        if standardised:
            estimates = np.append(
                means @ estimates, (_indicator_stddevs(means) * estimates)[1:]
            )
        return spark.createDataFrame(build_estimates_table(self.terms, estimates))


def fit_additive(
    df: DataFrame,
    factors: Sequence[str],
    response: str,
    logistic: bool,
    penalty: Penalty,
    per_row: bool = True,
    tolerance: float = 1e-2,
) -> AdditiveFit | None:
    """Fit a single model on the named columns, as in ``fit_path``. Return None for empty input.

    With ``per_row=False`` the loss is summed rather than averaged, so the penalty acts as a prior
    whose influence decreases as the row count grows.
    """
    with indicators(
        df, {name: col(name) for name in factors}, col(response)
    ) as encoded:
        if encoded.n == 0:
            return None
        scaled_penalty = (
            penalty
            if per_row
            else Penalty(penalty.strength / encoded.n, penalty.mixing)
        )
        return _fit_penalty_batch(
            encoded, logistic, [scaled_penalty], False, None, tolerance
        )[0]


def fit_path(
    df: DataFrame,
    factors: Mapping[str, Column],
    response: Column,
    penalties: Sequence[Penalty],
    logistic: bool = False,
    standardised: bool = False,
    start: AdditiveModel | None = None,
    tolerance: float = 5e-4,
    max_passes: int = 1000,
) -> list[AdditiveFit]:
    """Fit a regularisation path, minimising each penalty plus the mean log loss or half the MSE.

    If ``standardised``, penalties apply to the coefficients of indicators scaled to unit variance.
    All fits warm-start from ``start`` and share passes over the data, so the path needs no more
    passes than its slowest fit. A fit has converged when its optimality gap is below roughly
    ``tolerance`` times the achievable improvement over the intercept-only model. Empty input
    returns an empty list.
    """
    with indicators(df, factors, response) as encoded:
        if encoded.n == 0:
            return []
        return _fit_penalty_batch(
            encoded, logistic, penalties, standardised, start, tolerance, max_passes
        )


def _fit_penalty_batch(
    encoded: Indicators,
    logistic: bool,
    penalties: Sequence[Penalty],
    standardised: bool,
    start: AdditiveModel | None,
    tolerance: float,
    max_passes: int = 1000,
) -> list[AdditiveFit]:
    """Fit one model per penalty, centring the indicators to decouple effects from the intercept."""
    mean = encoded.mean_response
    indicator_means = _indicator_means(encoded.terms)
    stddevs, initial_coefs = _indicator_stddevs(indicator_means), np.zeros(
        len(indicator_means)
    )
    if logistic and mean in (0.0, 1.0):
        log.warning(
            "only one label occurs in %d rows, so the model is a constant", encoded.n
        )
        initial_coefs[0] = _MAX_LOG_ODDS if mean else -_MAX_LOG_ODDS
        return [
            AdditiveFit(encoded.terms, initial_coefs, logistic, 0, False)
            for _ in penalties
        ]
    initial_coefs[0] = math.log(mean / (1 - mean)) if logistic else mean
    baseline_loss = _compute_loss_and_residuals(
        initial_coefs[:1], np.array([mean]), logistic, mean
    )[0]
    if start is not None:
        start_coefs = start.coefficients_for(encoded.terms)
        initial_coefs = np.append(
            indicator_means @ start_coefs, (start_coefs * (stddevs > 0))[1:]
        )
    curvatures = np.where(stddevs > 0, stddevs**2, 1.0) * (
        mean * (1 - mean) if logistic else 1.0
    )
    scales = stddevs if standardised else np.sign(stddevs)
    solvers = [
        ProximalDescent(initial_coefs, curvatures, penalty.scaled(scales))
        for penalty in penalties
    ]

    def uncentre(centred: np.ndarray) -> np.ndarray:
        return np.append(centred[0] - indicator_means[1:] @ centred[1:], centred[1:])

    active = solvers
    while active and len(active[0].objectives) < max_passes:
        candidates = [uncentre(solver.probe) for solver in active]
        for solver, stats in zip(
            active, _compute_losses_and_neg_gradients(encoded, candidates, logistic)
        ):
            loss = stats[0]
            mean_residual = stats[1]
            neg_gradient = stats[2:]
            centred = (neg_gradient - indicator_means[1:] * mean_residual) * (
                stddevs[1:] > 0
            )
            solver.advance(loss, -np.append(mean_residual, centred))
        active = [
            solver
            for solver in active
            if not solver.has_settled(baseline_loss, tolerance)
        ]
    if active:
        log.warning(
            "%d fits have not converged after %d passes", len(active), max_passes
        )
    return [
        AdditiveFit(
            encoded.terms,
            uncentre(s.coefficients),
            logistic,
            len(s.objectives),
            s not in active,
        )
        for s in solvers
    ]


def _compute_losses_and_neg_gradients(
    encoded: Indicators, models: list[np.ndarray], logistic: bool
) -> np.ndarray:
    """Return one row per model: its mean loss followed by the negative gradient for each term."""
    mean = encoded.mean_response

    def summarise_block(block: Block) -> np.ndarray:
        results = (
            _compute_loss_and_residuals(
                block.linear(m), block["response"], logistic, mean
            )
            for m in models
        )
        return np.array(
            [np.append(loss, block.by_term(residuals)) for loss, residuals in results]
        )

    return encoded.sum(summarise_block, len(models), len(encoded.terms) + 1) / encoded.n


def _compute_loss_and_residuals(
    linear: np.ndarray, response: np.ndarray, logistic: bool, mean: float
) -> tuple[float, np.ndarray]:
    """Return the total loss and residuals. Squared loss is relative to the intercept-only model."""
    if logistic:
        return binomial_terms(linear, 1.0, response)[:2]
    return (linear - mean) @ (linear + mean - 2 * response) / 2, response - linear


def _indicator_means(terms: pa.Table) -> np.ndarray:
    counts = terms["n_used"].to_numpy()
    return counts / counts[0]


def _indicator_stddevs(means: np.ndarray) -> np.ndarray:
    return np.sqrt(means * (1 - means))
