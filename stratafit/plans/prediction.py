"""Flight delay prediction: logistic regression, route and aircraft effects, and forecasts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from stratafit import airline
from stratafit.airline import LATE_DESIGN, ROUTE_COLUMNS, WEEKDAY, with_late_label
from stratafit.local import create_local_dataframe
from stratafit.models.additive import AdditiveModel, fit_additive
from stratafit.models.crossed import CrossedFit, fit_crossed_effects
from stratafit.models.evaluation import classifier_quality, regression_quality
from stratafit.models.indicators import ESTIMATES_SCHEMA
from stratafit.models.least_squares import build_covariance_table
from stratafit.models.logistic import fit_logistic
from stratafit.models.quadratic import Penalty
from stratafit.models.screened_lasso import fit_logistic_lasso
from stratafit.models.trace import LikelihoodFit
from stratafit.plans.tables import read_table

LAST_TRAINING_YEAR = 2005

SELECTION_FACTORS = ("carrier", "origin", "flight_month", "day_of_week")
SELECTION_PENALTY = Penalty(0.001, mixing=0.99)
EFFECTS_RIDGE = 10.0


@dataclass(frozen=True)
class Target:
    """A forecast target. ``name`` is the prediction column; ``outcome`` is null if invalid."""

    name: str
    outcome: Callable[[], Column]
    logistic: bool
    ridge: float


# The ridge penalties assume effect sizes of about 0.2 in log odds and 3 minutes, respectively.
LATE_DEPARTURE = Target("p_late", airline.late_label, logistic=True, ridge=25.0)
ARRIVAL_DELAY = Target(
    "predicted_delay", airline.plausible_delay, logistic=False, ridge=100.0
)


@dataclass(frozen=True)
class Forecast:
    """A ``model`` trained on earlier years, with holdout ``predictions`` and ``quality`` metrics.

    If the training set is empty, the model is None and there are no predictions. Save
    ``model.table`` and use ``predict_from_schedule`` to score other flights.
    """

    model: AdditiveModel | None
    predictions: DataFrame
    quality: Callable[[], DataFrame]


def schedule_factors() -> dict[str, Column]:
    """Return the categorical features known at scheduling time. Out-of-range values become null."""

    def bucketize(name: str, low: int, high: int, width: int = 1) -> Column:
        return when(col(name).between(low, high), floor(col(name) / width))

    # Scheduled minutes beyond the flight time at 8 miles per minute. More slack absorbs more delay.
    slack = col("crs_elapsed_time") - col("distance") / 8
    return {
        "airline": col("carrier"),
        "from_airport": col("origin"),
        "to_airport": col("dest"),
        "month": bucketize("flight_month", 1, 12),
        "weekday": when(WEEKDAY.is_known(), col("day_of_week")),
        "hour": bucketize("crs_dep_time", 0, 2400, 100) % 24,
        "slack": when(slack.between(0, 120), floor(slack / 10)),
    }


def predict_from_schedule(
    flights: DataFrame, model: AdditiveModel, output_col: str
) -> DataFrame:
    """Score flights with a forecast model, adding the prediction as ``output_col``."""
    factors = schedule_factors()
    return model.score(flights.withColumns(factors), output_col).drop(*factors)


def forecast(
    flights: DataFrame, target: Target, last_year: int = LAST_TRAINING_YEAR
) -> Forecast:
    """Train on flights through ``last_year`` and predict the target for later flights."""
    factors = schedule_factors()
    flights = flights.withColumn("outcome", target.outcome())
    holdout = flights.where(col("flight_year") > last_year)
    fit = fit_additive(
        flights.where(col("flight_year") <= last_year).withColumns(factors),
        list(factors),
        "outcome",
        target.logistic,
        Penalty(target.ridge, mixing=0.0),
        per_row=False,
    )
    if fit is None:
        model = None
        baseline = 0.0
        scored = holdout.limit(0).withColumn(target.name, lit(0.0))
    else:
        model, baseline = fit.model, fit.mean_response
        scored = predict_from_schedule(holdout, model, target.name)
    evaluate = classifier_quality if target.logistic else regression_quality
    quality = partial(evaluate, scored, target.name, "outcome", baseline)
    return Forecast(model, scored.select("flight_id", target.name), quality)


def fit_route_aircraft_effects(
    flights: DataFrame, ridge: float = EFFECTS_RIDGE
) -> CrossedFit:
    """Fit crossed route and aircraft effects on flights with a plausible arrival delay."""
    valid_flights = flights.where(airline.has_plausible_delay()).dropna(
        subset=[*ROUTE_COLUMNS, "tail_num"]
    )
    return fit_crossed_effects(
        valid_flights, ROUTE_COLUMNS, ["tail_num"], "arr_delay", ridge
    )


def logistic_late_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of late departure on distance and weekday from raw lines.

    Returns the coefficients in log odds, or no rows if the fit does not converge.
    """
    fit = _fit_late_departure_from_lines(spark, data_dir)
    estimates = zip(LATE_DESIGN.terms, fit.coefficients) if fit.converged else []
    rows = [(term, estimate, fit.n) for term, estimate in estimates]
    return create_local_dataframe(
        spark, "term string, estimate double, n_used bigint", rows
    )


def logistic_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-departure coefficients and their change per iteration, with a converged flag."""
    fit = _fit_late_departure_from_lines(spark, data_dir)
    converged = lit(fit.converged).alias("converged")
    history = fit.trace.table(spark, LATE_DESIGN.terms)
    return history.select("iteration", "term", "estimate", "abs_change", converged)


def logistic_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covariance and standard errors of the late-departure coefficients.

    The result is empty if the model cannot be fitted.
    """
    flights = airline.filter_valid_flights(read_table(spark, data_dir, "flights"))
    fit = fit_logistic(with_late_label(flights), LATE_DESIGN)
    return build_covariance_table(spark, LATE_DESIGN.terms, fit.covariance)


def logistic_lasso(
    spark: SparkSession, data_dir: str, penalty: Penalty = SELECTION_PENALTY
) -> DataFrame:
    """Use the lasso to select carriers, origins, months and weekdays that predict late departure.

    Unselected levels have a coefficient of 0.
    """
    flights = with_late_label(read_table(spark, data_dir, "flights"))
    fit = fit_logistic_lasso(flights, SELECTION_FACTORS, "late", penalty)
    return (
        fit.estimates(spark) if fit else create_local_dataframe(spark, ESTIMATES_SCHEMA)
    )


def route_aircraft_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each route and each aircraft on arrival delay, in minutes."""
    fit = fit_route_aircraft_effects(read_table(spark, data_dir, "flights"))
    routes = fit.first.withColumn("kind", lit("route"))
    aircraft = fit.second.withColumn("kind", lit("aircraft"))
    effects = routes.unionByName(aircraft, allowMissingColumns=True)
    return effects.select("kind", *ROUTE_COLUMNS, "tail_num", "n_used", "effect")


def late_departure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-departure probability of each holdout flight from its schedule."""
    return forecast(read_table(spark, data_dir, "flights"), LATE_DEPARTURE).predictions


def late_departure_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout log loss and ROC AUC of the late-departure model."""
    return forecast(read_table(spark, data_dir, "flights"), LATE_DEPARTURE).quality()


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay of each holdout flight from its schedule."""
    return forecast(read_table(spark, data_dir, "flights"), ARRIVAL_DELAY).predictions


def arrival_delay_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error of the arrival-delay model and of the training-mean baseline."""
    return forecast(read_table(spark, data_dir, "flights"), ARRIVAL_DELAY).quality()


def _fit_late_departure_from_lines(spark: SparkSession, data_dir: str) -> LikelihoodFit:
    valid_flights = airline.parse_valid_records(
        read_table(spark, data_dir, "flight_lines"), also=["dep_delay"]
    )
    return fit_logistic(with_late_label(valid_flights), LATE_DESIGN)
