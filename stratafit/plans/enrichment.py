"""Enrich flights with lookup names, group aggregates, model features, scores and random values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log

from stratafit import airline
from stratafit.airline import (
    DELAY_DESIGN,
    FLIGHT_LAYOUT,
    ROUTE_COLUMNS,
    STANDARD_DELAY_MODEL,
    STRATUM_COLUMNS,
)
from stratafit.functions.draws import DEFAULT_SEED, normal, uniform
from stratafit.operators.joins import attach, with_group_size
from stratafit.operators.quantiles import quantiles_by
from stratafit.operators.records import filter_records
from stratafit.operators.screening import sample_rows
from stratafit.plans.tables import read_table

MODEL_COLUMNS = (
    "flight_id",
    "origin",
    "day_of_week",
    "distance",
    "arr_delay",
    "dep_delay",
)


def with_log_departures(flights: DataFrame) -> DataFrame:
    """Add ``log_departures``, the logarithm of the number of flights from the same origin."""
    enriched_df = with_group_size(flights, ["origin"], "log_departures")
    return enriched_df.withColumn("log_departures", log("log_departures"))


def with_carrier_and_airport_names(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add the carrier name, and the name and state of the origin and destination airports.

    Carriers with multiple names are deduplicated to the first name in alphabetical order.
    """
    valid_carriers = carriers.where(isnotnull("carrier_code"))
    carriers_by_code = valid_carriers.groupBy(col("carrier_code").alias("carrier"))
    enriched_df = attach(
        flights,
        carriers_by_code.agg(F.min("carrier_name").alias("carrier_name")),
        ["carrier"],
    )
    airport_lookup = airports.where(isnotnull("airport_code"))
    airport_lookup = airport_lookup.select("airport_code", "airport_name", "state_code")
    for join_key in ROUTE_COLUMNS:
        enriched_df = attach(
            enriched_df,
            airport_lookup.toDF(join_key, f"{join_key}_name", f"{join_key}_state"),
            [join_key],
        )
    return enriched_df


def join_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join carrier and airport names to every flight."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "carrier", *ROUTE_COLUMNS
    )
    airports, carriers = (
        read_table(spark, data_dir, name) for name in ("airports", "carriers")
    )
    return with_carrier_and_airport_names(flights, airports, carriers)


def join_origin_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin airport's departure count to every raw record."""
    records_df = filter_records(
        read_table(spark, data_dir, "flight_lines"), FLIGHT_LAYOUT
    )
    keyed_df = records_df.select(
        "line_id", "line", FLIGHT_LAYOUT.text("origin").alias("origin")
    )
    return with_group_size(keyed_df, ["origin"], "n_departures")


def delay_above_stratum_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's arrival delay minus the median for its carrier, month and route."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", *STRATUM_COLUMNS, "arr_delay"
    )
    medians_df = quantiles_by(
        flights, STRATUM_COLUMNS, "arr_delay", {"stratum_median": 0.5}
    ).drop("n_valid")
    excess_delay = (col("arr_delay") - col("stratum_median")).alias("excess_delay")
    return attach(flights, medians_df, STRATUM_COLUMNS).select(
        "flight_id", "stratum_median", excess_delay
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric design matrix from the valid flights, usable by any modelling tool."""
    flights = with_log_departures(
        read_table(spark, data_dir, "flights").select(*MODEL_COLUMNS)
    )
    valid_df = airline.with_late_label(airline.filter_valid_flights(flights))
    delay = col("arr_delay").cast("double").alias("y")
    matrix_df = valid_df.select(
        "flight_id", *DELAY_DESIGN.columns(), "log_departures", delay, "late"
    )
    return matrix_df.withColumnRenamed("distance", "distance_k")


def score_flights(
    spark: SparkSession,
    data_dir: str,
    coefficients: Sequence[float] = STANDARD_DELAY_MODEL,
) -> DataFrame:
    """Compute each flight's predicted delay and residual from the given model coefficients."""
    scored_df = DELAY_DESIGN.score(read_table(spark, data_dir, "flights"), coefficients)
    return scored_df.select("flight_id", "predicted", "residual")


def seeded_random_columns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reproducible uniform (``u``) and normal (``z``) random values for each flight."""
    return read_table(spark, data_dir, "flights").select(
        "flight_id",
        uniform("flight_id", seed).alias("u"),
        normal("flight_id", seed).alias("z"),
    )


def sample_flights(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of the flights."""
    sample_df = sample_rows(
        read_table(spark, data_dir, "flights"), "flight_id", fraction, seed
    )
    return sample_df.select(
        "flight_id", "origin", "day_of_week", "distance", "arr_delay"
    )
