"""Examples of user-defined Python functions, one for each way of applying them."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from stratafit.airline import ROUTE_COLUMNS
from stratafit.operators import custom
from stratafit.plans.tables import WIDE_DESIGN, read_table


def is_clock_time(hhmm: pd.Series) -> pd.Series:
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def minute_of_day(hhmm: pd.Series) -> pd.Series:
    return (hhmm // 100 * 60 + hhmm % 100) % 1440


def cosine_scores(matrix: np.ndarray, others: custom.Columns) -> custom.Columns:
    """Project each row's predictors onto the first three non-constant cosine basis vectors."""
    width = matrix.shape[1]
    phase = np.pi * (np.arange(width) + 0.5) / width
    return {**others, **{f"score_{k}": matrix @ np.cos(k * phase) for k in (1, 2, 3)}}


def merge_delay_ranges(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Merge two partial delay summaries. Ties for the worst flight go to the lower flight ID."""
    left_wins_tie = (left.max_delay == right.max_delay) & (
        left.worst_flight_id < right.worst_flight_id
    )
    left_is_worse = (left.max_delay > right.max_delay) | left_wins_tie
    return pd.DataFrame(
        {
            "n_valid": left.n_valid + right.n_valid,
            "min_delay": np.minimum(left.min_delay, right.min_delay),
            "max_delay": np.maximum(left.max_delay, right.max_delay),
            "worst_flight_id": left.worst_flight_id.where(
                left_is_worse, right.worst_flight_id
            ),
        }
    )


def robust_delay(
    group: custom.Columns, counts: np.ndarray
) -> Iterator[tuple[int, float, float]]:
    """Yield the count, trimmed mean (10% per tail) and median absolute deviation of the delays."""
    order = np.argsort(group["arr_delay"])
    delays = group["arr_delay"][order].astype(float)
    counts = counts[order]
    n = int(counts.sum())
    n_trimmed = n // 10
    trimmed_counts = np.diff(
        np.cumsum(counts).clip(n_trimmed, n - n_trimmed), prepend=n_trimmed
    )
    deviations = np.abs(delays - _weighted_median(delays, counts))
    yield n, delays @ trimmed_counts / (n - 2 * n_trimmed), _weighted_median(
        deviations, counts
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cum_counts = np.cumsum(counts[order])
    low, high = values[
        order[
            cum_counts.searchsorted(
                [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], "right"
            )
        ]
    ]
    return (low + high) / 2


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduled departures to minutes since midnight with a row predicate and mapper."""
    flights = read_table(spark, data_dir, "flights")
    valid_df = custom.filter_rows(flights, is_clock_time, ["crs_dep_time"])
    minute = custom.map_rows(minute_of_day, ["crs_dep_time"], "int")
    return valid_df.select("flight_id", minute.alias("minute_of_day"))


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each observation's predictors as three scores with a matrix function."""
    observations = WIDE_DESIGN.usable(read_table(spark, data_dir, "observations")).drop(
        "response"
    )
    schema = "obs_id bigint, score_1 double, score_2 double, score_3 double"
    return custom.map_blocks(
        observations, WIDE_DESIGN.features, WIDE_DESIGN.width, cosine_scores, schema
    )


def reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's arrival delay range and most delayed flight with a merge function."""
    partials_df = _read_arrived_flights(spark, data_dir).select(
        *ROUTE_COLUMNS,
        lit(1).cast("bigint").alias("n_valid"),
        col("arr_delay").alias("min_delay"),
        col("arr_delay").alias("max_delay"),
        col("flight_id").alias("worst_flight_id"),
    )
    return custom.reduce_groups(partials_df, ROUTE_COLUMNS, merge_delay_ranges)


def apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust delay statistics per route with a grouped map function."""
    delays = _read_arrived_flights(spark, data_dir).select(*ROUTE_COLUMNS, "arr_delay")
    schema = "n_valid bigint, trimmed_mean double, mad double"
    return custom.apply_groups(delays, ROUTE_COLUMNS, robust_delay, schema)


def _read_arrived_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").where(isnotnull("arr_delay"))
