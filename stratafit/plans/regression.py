"""Regression of arrival delay on distance and weekday: solvers, standard errors and diagnostics.

Unless documented otherwise, a query with no unique solution logs the reason and returns no rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from stratafit.airline import (
    DELAY_DESIGN,
    STANDARD_DELAY_MODEL,
    filter_valid_flights,
    parse_valid_records,
)
from stratafit.functions.draws import DEFAULT_SEED
from stratafit.local import create_local_dataframe
from stratafit.models import least_squares, periods, products
from stratafit.models.bootstrap import bootstrap
from stratafit.models.descent import coordinate_descent, gradient_descent
from stratafit.models.design import Design, Numeric
from stratafit.models.moments import (
    Moments,
    compute_cell_moments,
    compute_design_moments,
)
from stratafit.operators.quantiles import quantiles_by
from stratafit.plans.enrichment import MODEL_COLUMNS, with_log_departures
from stratafit.plans.tables import read_table
from stratafit.sources.text import balanced_file_partitions, read_lines

TERMS = DELAY_DESIGN.terms
TRAFFIC_DESIGN = Design(
    "arr_delay", (*DELAY_DESIGN.predictors, Numeric("log_departures"))
)


def fit_delay_model(
    valid_flights: DataFrame, design: Design = DELAY_DESIGN
) -> DataFrame:
    """Fit OLS on valid flights and return the result of ``build_coefficient_table``."""
    fit = least_squares.solve_or_none(compute_design_moments(valid_flights, design))
    return least_squares.build_coefficient_table(
        valid_flights.sparkSession, design.terms, fit
    )


def regress_flight_files(spark: SparkSession, source: str) -> DataFrame:
    """Fit the delay regression in a single scan of raw files, without storing intermediate data."""
    lines = read_lines(spark, source, literal=True)
    with balanced_file_partitions(lines):
        coefficients = fit_delay_model(parse_valid_records(lines))
    return coefficients.select("term", "estimate", "n_used")


def ols_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients with classical standard errors, or no rows if those are undefined."""
    coefficients = fit_delay_model(_read_screened_flights(spark, data_dir)).where(
        isnotnull("std_error")
    )
    return coefficients.select("term", "estimate", "std_error", "t_value", "n_used")


def ols_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full coefficient covariance matrix, for standard errors of weekday contrasts."""
    fit = least_squares.solve_or_none(
        compute_design_moments(_read_screened_flights(spark, data_dir), DELAY_DESIGN)
    )
    return least_squares.build_covariance_table(
        spark, TERMS, fit.covariance if fit else None
    )


def ols_log_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay regression with the origin's log departure count as an extra predictor.

    Departures are counted before invalid flights are filtered out.
    """
    flights = with_log_departures(
        read_table(spark, data_dir, "flights").select(*MODEL_COLUMNS)
    )
    coefficients = fit_delay_model(filter_valid_flights(flights), TRAFFIC_DESIGN)
    return coefficients.select("term", "estimate", "n_used")


def ols_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per carrier. Estimates are null where the solution is not unique."""
    return least_squares.fit_by_group(
        _read_screened_flights(spark, data_dir), DELAY_DESIGN, ["carrier"]
    )


def ols_leave_year_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-year-out cross-validation, computing all folds from a single scan."""
    cell_moments = compute_cell_moments(
        _read_screened_flights(spark, data_dir), DELAY_DESIGN, ["flight_year"]
    )
    return periods.cross_validate_by_period(cell_moments, DELAY_DESIGN, "flight_year")


def ols_coordinate_descent(
    spark: SparkSession, data_dir: str, sweeps: int = 99, tolerance: float = 0.0
) -> DataFrame:
    """Return each sweep of cyclic coordinate descent on the raw lines, initialised at zero."""
    trace = coordinate_descent(
        _compute_moments_from_lines(spark, data_dir), sweeps, tolerance=tolerance
    )
    sweep = col("iteration").alias("sweep")
    return trace.table(spark, TERMS).select(sweep, "term", "estimate", "abs_change")


def ols_gradient_descent(
    spark: SparkSession, data_dir: str, step_size: float = 0.4, steps: int = 299
) -> DataFrame:
    """Return each step of fixed-step gradient descent on the raw lines. Divergence is logged."""
    trace = gradient_descent(
        _compute_moments_from_lines(spark, data_dir), steps, step_size
    )
    step = col("iteration").alias("step")
    return trace.table(spark, TERMS).select(
        step, "term", "estimate", "abs_change", "rmse"
    )


def flight_crossproduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return X'X and X'y, the sufficient statistics for fitting the regression elsewhere."""
    return products.crossproduct(_read_screened_flights(spark, data_dir), DELAY_DESIGN)


def gradient_and_loss(
    spark: SparkSession,
    data_dir: str,
    coefficients: Sequence[float] = STANDARD_DELAY_MODEL,
) -> DataFrame:
    """Compute the loss and the per-term gradient at the given coefficients."""
    return products.gradient(
        _read_screened_flights(spark, data_dir), DELAY_DESIGN, coefficients
    )


def carrier_residual_quantiles(
    spark: SparkSession,
    data_dir: str,
    coefficients: Sequence[float] = STANDARD_DELAY_MODEL,
) -> DataFrame:
    """Compute a given model's exact residual quantiles per carrier, for prediction intervals."""
    scored = DELAY_DESIGN.score(_read_screened_flights(spark, data_dir), coefficients)
    return quantiles_by(
        scored, ["carrier"], "residual", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def bootstrap_standard_errors(
    spark: SparkSession, data_dir: str, n_resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute bootstrap standard errors, which do not assume constant error variance."""
    result = bootstrap(
        _read_screened_flights(spark, data_dir),
        DELAY_DESIGN,
        "flight_id",
        n_resamples,
        seed,
    )
    rows = zip(TERMS, result.coefficients, result.std_errors) if result else []
    return create_local_dataframe(
        spark, "term string, estimate double, boot_std_error double", rows
    )


def bootstrap_resamples(
    spark: SparkSession, data_dir: str, n_resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the coefficients of each resample, for confidence intervals of derived quantities."""
    result = bootstrap(
        _read_screened_flights(spark, data_dir),
        DELAY_DESIGN,
        "flight_id",
        n_resamples,
        seed,
    )
    fits = result.resamples.items() if result else []
    rows = [
        (resample, *pair)
        for resample, estimates in fits
        for pair in zip(TERMS, estimates)
    ]
    return create_local_dataframe(
        spark, "resample int, term string, estimate double", rows
    )


def _read_screened_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_flights(read_table(spark, data_dir, "flights"))


def _compute_moments_from_lines(spark: SparkSession, data_dir: str) -> Moments:
    lines = read_table(spark, data_dir, "flight_lines")
    return compute_design_moments(parse_valid_records(lines), DELAY_DESIGN)
