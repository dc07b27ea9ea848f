"""Cancellation analysis: a materialised airport-day table and a count regression fitted to it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, try_divide

from stratafit.airline import DISTANCE, WEEKDAY
from stratafit.local import create_local_dataframe
from stratafit.models.common_slope import POISSON, fit_common_slope
from stratafit.models.design import Design
from stratafit.plans.tables import read_table
from stratafit.session import new_scratch_path
from stratafit.sources.outputs import job_signature, write_once

AIRPORT_DAY = ("origin", "flight_year", "flight_month", "day_of_month", "day_of_week")
CANCELLATION_DESIGN = Design("n_cancelled", (DISTANCE, WEEKDAY))

_ESTIMATES_SCHEMA = """
    term string, estimate double, std_error double, n_airport_days bigint, dispersion double
"""


def save_airport_days(flights: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``n_flights``, ``n_cancelled`` and the mean ``distance`` per airport-day."""
    valid_df = flights.where(
        col("cancelled").isin(0, 1) & DISTANCE.is_known() & WEEKDAY.is_known()
    )
    airport_days = valid_df.groupBy(*AIRPORT_DAY).agg(
        count("*").alias("n_flights"),
        F.sum("cancelled").alias("n_cancelled"),
        (F.sum("distance") / count("*")).alias("distance"),
    )
    spark = flights.sparkSession
    write_once(
        spark,
        output_path,
        job_signature(flights, "airport days"),
        airport_days.write.parquet,
    )
    return spark.read.schema(airport_days.schema).parquet(output_path)


def fit_cancellation_model(airport_days: DataFrame) -> DataFrame:
    """Fit a Poisson regression of cancellations per flight on mean distance and weekday.

    A ``dispersion`` well above 1 means that cancellations are clustered and the standard errors
    are underestimated by a factor of its square root. A failed fit is logged and returns no rows.
    """
    design, rows = CANCELLATION_DESIGN, []
    fit = fit_common_slope(airport_days, design, "n_flights", POISSON)
    if fit.converged:
        expected = col("n_flights") * exp(design.predict(fit.coefficients))
        pearson_term = try_divide((col("n_cancelled") - expected) ** 2, expected)
        n_days, chi_squared = airport_days.agg(count("*"), F.sum(pearson_term)).first()
        if (residual_dof := n_days - len(design.terms)) > 0:
            std_errors = map(math.sqrt, fit.covariance.diagonal())
            estimates = zip(design.terms, fit.coefficients, std_errors)
            rows = [
                (*estimate, n_days, chi_squared / residual_dof)
                for estimate in estimates
            ]
    return create_local_dataframe(airport_days.sparkSession, _ESTIMATES_SCHEMA, rows)


def cancellation_count_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights by airport and day, and fit the cancellation model."""
    flights = read_table(spark, data_dir, "flights")
    return fit_cancellation_model(
        save_airport_days(flights, new_scratch_path(spark, "airport-days"))
    )
