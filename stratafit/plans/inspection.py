"""Profile incoming data before analysis: contents, malformed records and missing values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    pmod,
    substring,
    when,
)

from stratafit.airline import (
    FIELDS,
    FLIGHT_LAYOUT,
    REGRESSION_FIELDS,
    ROUTE_COLUMNS,
    STRATUM_COLUMNS,
    delay_validation_rules,
)
from stratafit.functions.delimited import to_text
from stratafit.functions.keys import key_label
from stratafit.local import create_local_dataframe
from stratafit.operators.ordering import take_first_matching
from stratafit.operators.records import (
    BAD_NUMBER,
    HEADER,
    VALID,
    WRONG_WIDTH,
    explode_records,
    filter_records,
    with_fields,
)
from stratafit.operators.screening import count_by_outcome
from stratafit.operators.summaries import frequency_tables, missing_by
from stratafit.plans.tables import read_table

Month = tuple[int, int]

# The first and last (year, month) of the calendar years that the archive spans.
ARCHIVE_SPAN = (1987, 1), (2008, 12)
ANALYSIS_FIELDS = (
    "flight_year",
    "flight_month",
    "day_of_week",
    "carrier",
    "arr_delay",
    "origin",
    "dest",
    "distance",
)
CANDIDATE_KEYS = ("carrier", "origin", "dest", "tail_num")
INVALID_STRATUM = "0"


def take_first_records(
    spark: SparkSession, data_dir: str, n_records: int = 2
) -> DataFrame:
    """Return the first records and their routes as sample data, reading only nearby lines."""
    lines = read_table(spark, data_dir, "flight_lines").select("line_id", "line")
    first_records = take_first_matching(
        lines, "line_id", FLIGHT_LAYOUT.is_record(), n_records
    )
    keyed_df = with_fields(first_records, FLIGHT_LAYOUT, literal=ROUTE_COLUMNS)
    return keyed_df.select("line_id", "line", key_label(ROUTE_COLUMNS).alias("route"))


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by parse status, and its valid records from a different year."""
    is_other_year = to_text(FLIGHT_LAYOUT.text("flight_year")) != substring(
        "file_name", 1, 4
    )
    classified_df = read_table(spark, data_dir, "flight_lines").select(
        "file_name",
        FLIGHT_LAYOUT.status().alias("status"),
        is_other_year.alias("other_year"),
    )
    status = col("status")
    return classified_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(status == HEADER).alias("n_headers"),
        count_if(status == WRONG_WIDTH).alias("n_wrong_width"),
        count_if(status == BAD_NUMBER).alias("n_bad_number"),
        count_if(status == VALID).alias("n_valid"),
        count_if((status == VALID) & col("other_year")).alias("n_other_year"),
    )


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines ingestion would quarantine, with reasons, to report to the data provider."""
    classified_df = read_table(spark, data_dir, "flight_lines").withColumn(
        "reason", FLIGHT_LAYOUT.status()
    )
    return classified_df.where(~col("reason").isin(VALID, HEADER))


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the analysis fields of every record. Unparseable values become null."""
    lines = read_table(spark, data_dir, "flight_lines")
    return filter_records(lines, FLIGHT_LAYOUT, typed=ANALYSIS_FIELDS).select(
        "line_id", *ANALYSIS_FIELDS
    )


def explode_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode whole-file rows into one row per flight record."""
    return explode_records(
        read_table(spark, data_dir, "flight_files"), "file_text", FLIGHT_LAYOUT
    )


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that reach the delay regression and those rejected by each rule."""
    lines = read_table(spark, data_dir, "flight_lines")
    typed_df = with_fields(lines, FLIGHT_LAYOUT, typed=REGRESSION_FIELDS)
    rules = {
        "header": ~FLIGHT_LAYOUT.is_header(),
        "malformed": FLIGHT_LAYOUT.has_all_fields(),
        **delay_validation_rules(),
    }
    return count_by_outcome(typed_df, rules, "n_lines")


def flag_valid_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line's stratum, delay and weight, zero-filled for lines without a delay."""
    lines = read_table(spark, data_dir, "flight_lines")
    typed_df = with_fields(
        lines, FLIGHT_LAYOUT, literal=STRATUM_COLUMNS, typed=["arr_delay"]
    )
    is_valid = isnotnull("arr_delay") & FLIGHT_LAYOUT.is_record()
    return typed_df.select(
        "line_id",
        when(is_valid, key_label(STRATUM_COLUMNS))
        .otherwise(INVALID_STRATUM)
        .alias("stratum"),
        when(is_valid, col("arr_delay")).otherwise(0.0).alias("delay"),
        when(is_valid, 1.0).otherwise(0.0).alias("weight"),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by field and year, to show which fields are reliable for analysis."""
    profile = missing_by(
        read_table(spark, data_dir, "flights"), ["flight_year"], FIELDS
    )
    return profile.withColumnRenamed("n_rows", "n_flights")


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables of candidate stratification keys, to check cardinality and skew."""
    frequencies = frequency_tables(
        read_table(spark, data_dir, "flights"), CANDIDATE_KEYS
    )
    return frequencies.withColumnsRenamed(
        {"n_rows": "n_flights", "share": "flight_share"}
    )


def month_range(spark: SparkSession, first: Month, last: Month) -> DataFrame:
    """Return ``flight_year`` and ``flight_month`` rows from ``first`` to ``last``, inclusive."""
    start, end = (12 * year + month - 1 for year, month in (first, last))
    return spark.range(start, end + 1, numPartitions=1).select(
        floor(col("id") / 12).cast("int").alias("flight_year"),
        (pmod("id", 12) + 1).cast("int").alias("flight_month"),
    )


def month_list(spark: SparkSession, months: Iterable[Month]) -> DataFrame:
    """Return the distinct (year, month) pairs with the same columns as ``month_range``."""
    return create_local_dataframe(
        spark, "flight_year int, flight_month int", sorted(set(months))
    )


def count_flights_per_month(flights: DataFrame, months: DataFrame) -> DataFrame:
    """Count flights and non-null delays for each of ``months``, zero-filling empty months."""
    counts = flights.groupBy(*months.columns).agg(
        count("*").alias("n_flights"), count("arr_delay").alias("n_valid")
    )
    return months.join(counts, months.columns, "left").fillna(0)


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights for every month in the archive's date range, to reveal missing months."""
    flights = read_table(spark, data_dir, "flights")
    return count_flights_per_month(flights, month_range(spark, *ARCHIVE_SPAN))
