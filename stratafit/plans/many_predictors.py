"""Models with one predictor per route, aircraft and date, too many to form a Gram matrix."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from stratafit import airline
from stratafit.functions.draws import DEFAULT_SEED
from stratafit.local import create_local_dataframe
from stratafit.models.additive import AdditiveModel, fit_path
from stratafit.models.indicators import ESTIMATES_SCHEMA, build_estimates_table
from stratafit.models.quadratic import Penalty
from stratafit.models.stochastic import MiniBatchSampler, fit_indicator_sgd
from stratafit.plans.tables import read_table

log = logging.getLogger(__name__)

FACTOR_COLUMNS = {
    "route": airline.ROUTE_COLUMNS,
    "aircraft": ("tail_num",),
    "date": ("flight_year", "flight_month", "day_of_month"),
}
PENALTY_PATH = tuple(0.5 / 2**step for step in range(6))
LATE_RIDGE = 10.0

_PATH_SCHEMA = """
    path_step int, factor string, factor_value string,
    penalty double, n_used bigint, estimate double
"""


def flight_factors() -> dict[str, Column]:
    """Return each factor as its hyphen-joined columns, or null if any of them is null."""

    def concat_columns(columns: Sequence[str]) -> Column:
        parts = (col(name).cast("string") for name in columns)
        return reduce(lambda left, right: concat(left, lit("-"), right), parts)

    return {
        factor: concat_columns(columns) for factor, columns in FACTOR_COLUMNS.items()
    }


def many_predictor_lasso_path(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = PENALTY_PATH,
    initial_model: AdditiveModel | None = None,
) -> DataFrame:
    """Fit the lasso path of standardised route, aircraft and date effects on the delay."""
    flights = read_table(spark, data_dir, "flights")
    path_df = create_local_dataframe(spark, _PATH_SCHEMA)
    delay = airline.plausible_delay()
    penalty_configs = [Penalty(strength) for strength in penalties]
    fits = fit_path(
        flights,
        flight_factors(),
        delay,
        penalty_configs,
        standardised=True,
        start=initial_model,
    )
    for step, (penalty, fit) in enumerate(zip(penalties, fits)):
        log.info(
            "penalty %g took %d passes; converged: %s",
            penalty,
            fit.n_passes,
            fit.converged,
        )
        step_cols = {"path_step": lit(step), "penalty": lit(float(penalty))}
        path_df = path_df.unionByName(
            fit.estimates(spark, standardised=True).withColumns(step_cols)
        )
    return path_df


def many_predictor_sgd(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.25,
    n_updates: int = 12,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit route, aircraft and date effects on the log odds of a late departure using SGD."""
    flights = read_table(spark, data_dir, "flights")
    sampler = MiniBatchSampler("flight_id", fraction, n_updates, seed)
    fit = fit_indicator_sgd(
        flights, flight_factors(), airline.late_label(), LATE_RIDGE, sampler
    )
    if fit is None:
        return create_local_dataframe(spark, ESTIMATES_SCHEMA)
    terms, trace = fit
    for step, update in enumerate(trace.iterations, 1):
        log.info(
            "update %d on %d flights: change %g", step, update.n_rows, update.change
        )
    return spark.createDataFrame(build_estimates_table(terms, trace.coefficients))
