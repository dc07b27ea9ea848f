"""Restartable batch pipeline for the delay study, from raw files to a per-carrier report."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, when

from stratafit.airline import (
    DELAY_DESIGN,
    FLIGHT_LAYOUT,
    REGRESSION_FIELDS,
    STRATUM_COLUMNS,
    filter_valid_flights,
)
from stratafit.local import create_local_dataframe
from stratafit.models.least_squares import solve_min_norm, solve_or_none
from stratafit.models.moments import compute_design_moments
from stratafit.operators.records import WRONG_WIDTH, with_fields
from stratafit.plans.summaries import summarise_strata
from stratafit.sources.outputs import job_signature, write_once
from stratafit.sources.text import balanced_file_partitions, read_lines

RECORD = "record"


def run_delay_study(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the following Parquet tables under ``output`` and return ``carrier_residuals``:

    - ``lines``: all non-header lines with the study's fields, partitioned by ``status``;
    - ``quarantine``: the malformed lines, with file name and reason;
    - ``stratum_delays``: mean and median delay per carrier, month and route;
    - ``coefficients``: the delay regression estimates, with an ``is_unique`` flag;
    - ``scored_flights``: the training records, with ``predicted`` and ``residual``;
    - ``carrier_residuals``: goodness-of-fit metrics per carrier.

    The raw files are decompressed once. Each step reads the output of earlier steps, and a
    restart skips completed steps.
    """
    raw_lines = read_lines(spark, source, literal=True).drop("file_path")
    signature = job_signature(raw_lines, "delay study")

    def run_step(
        name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> str:
        table_path = f"{output}/{name}"
        write_once(
            spark,
            table_path,
            signature,
            lambda path: build().write.parquet(path, partitionBy=partition_by),
        )
        return table_path

    parsed = _parse_study_fields(raw_lines)
    with balanced_file_partitions(raw_lines):
        lines = spark.read.schema(parsed.schema).parquet(
            run_step("lines", lambda: parsed, partition_by="status")
        )
    flights = lines.where(col("status") == RECORD).drop("status")
    malformed = lines.where(col("status") != RECORD).withColumnRenamed(
        "status", "reason"
    )
    valid_flights = filter_valid_flights(flights)

    run_step(
        "quarantine",
        lambda: malformed.select("file_name", "reason", "line").hint("rebalance"),
    )
    run_step("stratum_delays", lambda: summarise_strata(flights))
    coefficients = spark.read.parquet(
        run_step("coefficients", lambda: _fit_study_model(valid_flights))
    )
    scored = spark.read.parquet(
        run_step("scored_flights", lambda: _score(valid_flights, coefficients))
    )
    return spark.read.parquet(
        run_step("carrier_residuals", lambda: _summarise_by_carrier(scored))
    )


def _parse_study_fields(raw_lines: DataFrame) -> DataFrame:
    status = when(FLIGHT_LAYOUT.has_all_fields(), RECORD).otherwise(WRONG_WIDTH)
    lines = raw_lines.where(~FLIGHT_LAYOUT.is_header()).withColumn("status", status)
    return with_fields(
        lines, FLIGHT_LAYOUT, literal=STRATUM_COLUMNS, typed=REGRESSION_FIELDS
    )


def _fit_study_model(valid_flights: DataFrame) -> DataFrame:
    """Fit the delay regression, falling back to the minimum-norm solution if it is not unique.

    A rank-deficient design still has unique fitted values, so the study can continue.
    """
    moments = compute_design_moments(valid_flights, DELAY_DESIGN)
    rows = []
    if moments.n:
        fit = solve_or_none(moments)
        estimates = fit.coefficients if fit else solve_min_norm(moments)
        rows = [
            (*pair, moments.n, fit is not None)
            for pair in zip(DELAY_DESIGN.terms, estimates)
        ]
    schema = "term string, estimate double, n_used bigint, is_unique boolean"
    return create_local_dataframe(valid_flights.sparkSession, schema, rows).coalesce(1)


def _score(valid_flights: DataFrame, coefficients: DataFrame) -> DataFrame:
    estimates = dict(coefficients.select("term", "estimate").collect())
    return DELAY_DESIGN.score(
        valid_flights, [estimates.get(term, 0.0) for term in DELAY_DESIGN.terms]
    )


def _summarise_by_carrier(scored: DataFrame) -> DataFrame:
    return scored.groupBy("carrier").agg(
        count("*").alias("n_used"),
        avg("arr_delay").alias("mean_delay"),
        avg("predicted").alias("mean_predicted"),
        sqrt(avg(col("residual") * col("residual"))).alias("rmse"),
    )
