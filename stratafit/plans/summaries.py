"""Traffic and delay aggregates by route, airport and stratum (carrier, month and route)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
)

from stratafit.airline import (
    FLIGHT_LAYOUT,
    ROUTE_COLUMNS,
    STRATUM_COLUMNS,
    is_late_departure,
)
from stratafit.functions.keys import key_label
from stratafit.operators.joins import attach
from stratafit.operators.ordering import top_k_per_group
from stratafit.operators.quantiles import Histogram, quantiles_by
from stratafit.operators.records import filter_records
from stratafit.operators.summaries import count_by, mean_by, values_by
from stratafit.plans.tables import read_table
from stratafit.session import checkpoint, new_scratch_path
from stratafit.sources.exports import write_report
from stratafit.sources.outputs import job_signature, write_once

DELAY_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# Rename mapping for the output columns of ``mean_by`` when aggregating arrival delay.
DELAY_TOTALS = {"total": "sum_delay", "mean": "mean_delay"}


def count_routes(lines: DataFrame) -> DataFrame:
    """Count flights per directed route as ``n_flights``, from batch or streaming raw lines."""
    return count_by(
        filter_records(lines, FLIGHT_LAYOUT, literal=ROUTE_COLUMNS),
        ROUTE_COLUMNS,
        "n_flights",
    )


def stratum_delays(lines: DataFrame) -> DataFrame:
    """Return records with a non-null arrival delay, keeping the stratum columns as raw strings."""
    records = filter_records(
        lines, FLIGHT_LAYOUT, literal=STRATUM_COLUMNS, typed=["arr_delay"]
    )
    return records.where(isnotnull("arr_delay"))


def summarise_strata(flights: DataFrame) -> DataFrame:
    """Aggregate non-null delays per stratum to ``n_valid``, ``mean_delay`` and ``median_delay``."""
    histogram = Histogram(
        flights.where(isnotnull("arr_delay")), STRATUM_COLUMNS, "arr_delay"
    )
    return histogram.agg(
        histogram.n_valid().alias("n_valid"),
        histogram.mean().alias("mean_delay"),
        histogram.median().alias("median_delay"),
    )


def save_airport_report(
    flights: DataFrame, airports: DataFrame, output_path: str
) -> DataFrame:
    """Write traffic and delay metrics per origin and year to one CSV file, and return them."""
    histogram = Histogram(
        flights,
        ["origin", "flight_year"],
        "arr_delay",
        count("dep_delay").alias("n_departed"),
        count_if(is_late_departure()).alias("n_late"),
    )
    metrics = histogram.agg(
        histogram.n_rows().alias("n_flights"),
        histogram.mean().alias("mean_delay"),
        histogram.median().alias("median_delay"),
        try_divide(F.sum("n_late"), F.sum("n_departed")).alias("late_share"),
    )
    airport_names = airports.select(col("airport_code").alias("origin"), "airport_name")
    origin, year, *metric_cols = metrics.columns
    report = checkpoint(
        attach(metrics, airport_names, ["origin"]).select(
            origin, year, "airport_name", *metric_cols
        )
    )
    signature = job_signature(
        flights, "airport report", names=job_signature(airports, "names")
    )
    write_once(
        flights.sparkSession,
        output_path,
        signature,
        lambda path: write_report(report, path),
    )
    return report


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per directed route from the raw lines."""
    counts = count_routes(read_table(spark, data_dir, "flight_lines"))
    return counts.select(
        *ROUTE_COLUMNS, key_label(ROUTE_COLUMNS).alias("route"), "n_flights"
    )


def busiest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed route with the most flights, breaking ties by origin and then dest."""
    counts = count_routes(read_table(spark, data_dir, "flight_lines"))
    return counts.orderBy(desc("n_flights"), *ROUTE_COLUMNS).limit(1)


def busiest_routes_by_year(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each year's top ``k`` directed routes by flight count, with mean arrival delay."""
    keys = ["flight_year", *ROUTE_COLUMNS]
    flights = read_table(spark, data_dir, "flights").dropna(subset=keys)
    routes = flights.groupBy(*keys).agg(
        count("*").alias("n_flights"), avg("arr_delay").alias("mean_delay")
    )
    ranked = top_k_per_group(
        routes, ["flight_year"], [desc("n_flights"), *ROUTE_COLUMNS], k, "route_rank"
    )
    return ranked.select(
        "flight_year", "route_rank", *ROUTE_COLUMNS, "n_flights", "mean_delay"
    )


def global_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with flight counts, total and mean arrival delay, and late departures."""
    return read_table(spark, data_dir, "flights").agg(
        count("*").alias("n_flights"),
        count("arr_delay").alias("n_valid"),
        F.sum("arr_delay").alias("sum_delay"),
        (F.sum("arr_delay") / count("arr_delay")).alias("mean_delay"),
        count_if(is_late_departure()).alias("n_late_departures"),
    )


def list_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights (``n_flights``) and non-null delays (``n_valid``) per observed stratum."""
    strata = read_table(spark, data_dir, "flights").groupBy(*STRATUM_COLUMNS)
    return strata.agg(
        count("*").alias("n_flights"), count("arr_delay").alias("n_valid")
    )


def distinct_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of origins, routes and strata, for sizing a grouped job.

    Strata nest within routes and routes within origins, so each level rolls up the previous one.
    """
    routes = (
        list_strata(spark, data_dir)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            count("*").alias("n_strata"),
            count_if(col("n_valid") > 0).alias("n_valid_strata"),
        )
    )
    origins = routes.groupBy("origin").agg(
        count("*").alias("n_routes"),
        F.sum("n_strata").alias("n_strata"),
        F.sum("n_valid_strata").alias("n_valid_strata"),
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in origins.columns[1:])
    return origins.agg(count("*").alias("n_origins"), *totals)


def stratum_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per stratum from the raw lines."""
    delays = stratum_delays(read_table(spark, data_dir, "flight_lines"))
    means = mean_by(delays, STRATUM_COLUMNS, "arr_delay").withColumnsRenamed(
        DELAY_TOTALS
    )
    label = key_label(STRATUM_COLUMNS).alias("stratum")
    return means.select(*STRATUM_COLUMNS, label, "n_valid", "sum_delay", "mean_delay")


def stratum_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median arrival delay per stratum from the raw lines."""
    delays = stratum_delays(read_table(spark, data_dir, "flight_lines"))
    return quantiles_by(delays, STRATUM_COLUMNS, "arr_delay", {"median_delay": 0.5})


def stratum_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median arrival delay per stratum, to identify long-tailed distributions."""
    return summarise_strata(stratum_delays(read_table(spark, data_dir, "flight_lines")))


def stratum_delay_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each stratum's arrival delays into an array sorted in ascending order."""
    return values_by(
        read_table(spark, data_dir, "flights"), STRATUM_COLUMNS, "arr_delay", "delays"
    )


def origin_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, p90 and p99 of arrival delay per origin airport."""
    flights = read_table(spark, data_dir, "flights")
    quantiles = quantiles_by(flights, ["origin"], "arr_delay", DELAY_QUANTILES)
    return quantiles.withColumns({name: F.round(name, 2) for name in DELAY_QUANTILES})


def airport_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly report per origin airport and save it as one CSV file in a scratch path."""
    flights, airports = (
        read_table(spark, data_dir, name) for name in ("flights", "airports")
    )
    return save_airport_report(
        flights, airports, new_scratch_path(spark, "airport-report")
    )
