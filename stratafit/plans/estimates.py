"""Fast approximate statistics with known error bounds, used to plan the exact jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from stratafit.airline import ROUTE_COLUMNS, STRATUM_COLUMNS
from stratafit.local import create_local_dataframe
from stratafit.operators.selection import element_percentiles
from stratafit.operators.sketches import approx_distinct, approx_median, frequent_keys
from stratafit.plans.tables import WIDE_DESIGN, read_table

SCREENING_PERCENTS = (1, 25, 50, 75, 99)


def approx_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median arrival delay for each carrier and month."""
    flights = read_table(spark, data_dir, "flights").where(isnotnull("arr_delay"))
    return flights.groupBy("carrier", "flight_month").agg(
        count("*").alias("n_valid"), approx_median("arr_delay").alias("approx_median")
    )


def approx_distinct_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of routes, strata and aircraft per year."""
    by_year = read_table(spark, data_dir, "flights").groupBy("flight_year")
    return by_year.agg(
        count("*").alias("n_flights"),
        approx_distinct(ROUTE_COLUMNS).alias("approx_routes"),
        approx_distinct(STRATUM_COLUMNS).alias("approx_strata"),
        approx_distinct(["tail_num"], where=isnotnull("tail_num")).alias(
            "approx_aircraft"
        ),
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.004, error: float = 0.0005
) -> DataFrame:
    """Find routes with more than ``min_share`` of all flights, without counting every route."""
    flights = read_table(spark, data_dir, "flights").dropna(subset=list(ROUTE_COLUMNS))
    return frequent_keys(flights, ROUTE_COLUMNS, min_share, error, "approx_flights")


def approx_predictor_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.004
) -> DataFrame:
    """Estimate each predictor's quartiles and tail percentiles, to set bounds before fitting."""
    valid_df = WIDE_DESIGN.usable(read_table(spark, data_dir, "observations"))
    percentiles = element_percentiles(
        valid_df,
        WIDE_DESIGN.features,
        WIDE_DESIGN.width,
        SCREENING_PERCENTS,
        rank_error,
    )
    rows = [
        (j, percent, percentiles.n, value)
        for j, values in enumerate(percentiles.values)
        for percent, value in zip(SCREENING_PERCENTS, values)
    ]
    return create_local_dataframe(
        spark, "j int, pct int, n_used bigint, approx_value double", rows
    )
