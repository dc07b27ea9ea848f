"""Structured Streaming jobs for flight data.

Functions that take a stream and a folder return a ``StreamingJob`` to start or drain. The query
functions run one to completion over a table's files and return its final result.

A redelivered message is an exact duplicate row. Jobs therefore parse and filter first, and shuffle
only the fields they need when deduplicating.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, sqrt, when

from stratafit import airline
from stratafit.airline import (
    DELAY_DESIGN,
    FIELDS,
    FLIGHT_LAYOUT,
    ROUTE_COLUMNS,
    STANDARD_DELAY_MODEL,
    STRATUM_COLUMNS,
)
from stratafit.functions.keys import utc_day
from stratafit.operators.layout import choose_partition_count
from stratafit.operators.records import HEADER, VALID, parse, filter_records
from stratafit.operators.summaries import mean_by
from stratafit.plans.exports import read_by_origin
from stratafit.plans.summaries import DELAY_TOTALS, count_routes, stratum_delays
from stratafit.plans.tables import (
    FLIGHT_COLUMNS,
    SCHEMAS,
    WIDE_DESIGN,
    read_table,
    stream_table,
)
from stratafit.session import new_scratch_path
from stratafit.streaming import jobs
from stratafit.streaming.inputs import deduplicate_by_key, read_parquet_stream
from stratafit.streaming.jobs import StreamingJob, read_latest_table, get_table_path
from stratafit.streaming.models import (
    fit_online_gradient_descent,
    fit_incremental_least_squares,
)


def load_feed(feed: DataFrame, folder: str, many_copies: bool = False) -> StreamingJob:
    """Deduplicate messages and append them to the typed table or quarantine in one atomic write.

    Set ``many_copies`` if duplicates of a single message can make up much of a micro-batch.
    """
    messages = deduplicate_by_key(feed, "message_id", thin_first=many_copies)
    parsed_df = parse(messages, FLIGHT_LAYOUT).where(col("status") != HEADER)
    output_df = parsed_df.withColumn("line", when(col("status") != VALID, col("line")))
    return jobs.append_files(output_df, folder, "parquet", by="status")


def read_loaded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid, typed messages written by ``load_feed``."""
    valid_df = _read_feed_table(spark, folder).where(col("status") == VALID)
    return valid_df.select("message_id", "sent_at", *FIELDS)


def read_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages quarantined by ``load_feed``, each with its rejection ``reason``."""
    rejected_df = _read_feed_table(spark, folder).where(col("status") != VALID)
    return rejected_df.select(
        "message_id", "sent_at", col("status").alias("reason"), "line"
    )


def split_by_origin(lines: DataFrame, folder: str) -> StreamingJob:
    """Append records as text partitioned by origin. Hub airports are written by multiple tasks."""
    return jobs.append_by_key(
        filter_records(lines, FLIGHT_LAYOUT).select("line"),
        FLIGHT_LAYOUT.text("origin"),
        folder,
    )


def track_route_counts(lines: DataFrame, folder: str) -> StreamingJob:
    """Upsert the running flight count for each directed route."""
    return jobs.upsert_table(count_routes(lines), folder, ROUTE_COLUMNS)


def track_stratum_means(feed: DataFrame, folder: str) -> StreamingJob:
    """Upsert the running mean arrival delay per stratum, deduplicating by ``message_id``."""
    delays = stratum_delays(feed).select("message_id", *STRATUM_COLUMNS, "arr_delay")
    means = mean_by(
        deduplicate_by_key(delays, "message_id"), STRATUM_COLUMNS, "arr_delay"
    )
    return jobs.upsert_table(
        means.withColumnsRenamed(DELAY_TOTALS), folder, STRATUM_COLUMNS
    )


def track_model_error(
    feed: DataFrame, folder: str, coefficients: Sequence[float] = STANDARD_DELAY_MODEL
) -> StreamingJob:
    """Upsert a delay model's error per UTC day. Late messages update the day they were sent."""
    valid_df = airline.parse_valid_records(feed.where(isnotnull("sent_at")))
    scored_df = DELAY_DESIGN.score(valid_df, coefficients).select(
        "message_id", utc_day(col("sent_at")).alias("sent_day"), "residual"
    )
    by_day = deduplicate_by_key(scored_df, "message_id").groupBy("sent_day")
    error_metrics = by_day.agg(
        count("*").alias("n_used"),
        avg("residual").alias("mean_residual"),
        sqrt(avg(col("residual") * col("residual"))).alias("rmse"),
    )
    return jobs.upsert_table(error_metrics, folder, ["sent_day"])


def track_delay_regression(flights: DataFrame, folder: str) -> StreamingJob:
    """Incrementally fit the delay regression on all valid flights received so far."""
    return fit_incremental_least_squares(
        airline.filter_valid_flights(flights), DELAY_DESIGN, folder
    )


def learn_wide_model(observations: DataFrame, folder: str) -> StreamingJob:
    """Train an online model on the wide table, taking one gradient step per micro-batch."""
    return fit_online_gradient_descent(observations, WIDE_DESIGN, folder)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed and return the typed table."""
    return read_loaded_messages(
        spark, _run_stream_to_completion(spark, data_dir, "flight_feed", load_feed)
    )


def stream_export_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines into a dataset partitioned by origin and read the output back."""
    folder = _run_stream_to_completion(spark, data_dir, "flight_lines", split_by_origin)
    return read_by_origin(spark, get_table_path(folder)).select("origin", "line")


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the final route counts."""
    folder = _run_stream_to_completion(
        spark, data_dir, "flight_lines", track_route_counts
    )
    return read_latest_table(
        spark, folder, "origin string, dest string, n_flights bigint"
    )


def stream_stratum_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole feed and return the final mean delay per stratum."""
    folder = _run_stream_to_completion(
        spark, data_dir, "flight_feed", track_stratum_means
    )
    key_schema = ", ".join(f"{name} string" for name in STRATUM_COLUMNS)
    return read_latest_table(
        spark, folder, f"{key_schema}, n_valid bigint, mean_delay double"
    )


def stream_daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard delay model's daily error on the feed, to monitor drift."""
    folder = _run_stream_to_completion(
        spark, data_dir, "flight_feed", track_model_error
    )
    schema = "sent_day date, n_used bigint, mean_residual double, rmse double"
    return read_latest_table(spark, folder, schema)


def stream_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flights and return the final delay regression fit."""
    folder = _run_stream_to_completion(
        spark, data_dir, "flights", track_delay_regression
    )
    return read_latest_table(
        spark, folder, "term string, estimate double, n_used bigint, rmse double"
    )


def update_model_from_files(
    spark: SparkSession, input_dir: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Update and return the wide model in ``folder`` using new Parquet files in ``input_dir``."""
    stream_df = read_parquet_stream(
        spark, input_dir, SCHEMAS["observations"], files_per_batch
    )
    learn_wide_model(stream_df, folder).drain()
    schema = "term string, estimate double, n_used bigint, n_updates bigint, batch_rmse double"
    return read_latest_table(spark, folder, schema)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    build_job: Callable[[DataFrame, str], StreamingJob],
) -> str:
    """Run a streaming job over all files of a table and return its new output folder."""
    folder = new_scratch_path(spark, "stream")
    target_partitions = choose_partition_count(read_table(spark, data_dir, table))
    max_partitions = int(spark.conf.get(jobs.STATE_PARTITIONS))
    build_job(stream_table(spark, data_dir, table), folder).drain(
        min(target_partitions, max_partitions)
    )
    return folder


def _read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{SCHEMAS['flight_feed']}, {FLIGHT_COLUMNS}, status string"
    return spark.read.schema(schema).parquet(get_table_path(folder))
