"""Global sorting and top-k selection without moving all rows into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stratafit.local import create_local_dataframe
from stratafit.operators.layout import choose_partition_count
from stratafit.session import checkpoint

# File names use a five-digit partition number; more partitions would break their sort order.
MAX_SORTED_PARTITIONS = 100_000
# The lower 33 bits of ``monotonically_increasing_id`` are the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
# Candidate rows to test per requested row, tried in order before falling back to a full scan.
_SCAN_LIMIT_MULTIPLIERS = (16, 1024)


def sort_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort. Each action resamples the bounds unless the result is cached.

    End ``order_by`` with a unique column so that a skewed key can be split across partitions.
    """
    n_partitions = min(choose_partition_count(df), MAX_SORTED_PARTITIONS)
    return df.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def sort_and_checkpoint(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Checkpoint the result of ``sort_by_range`` so that every reader sees the same partitions."""
    return checkpoint(sort_by_range(df, order_by))


def take_first_matching(
    df: DataFrame, key: str, condition: Column, n: int
) -> DataFrame:
    """Return the first ``n`` rows, ordered by unique ``key``, that match an expensive condition.

    An upper bound is computed from the keys alone, pushed down into the scan, and widened until
    enough rows match.
    """
    for n_keys in (n * multiplier for multiplier in _SCAN_LIMIT_MULTIPLIERS):
        smallest_keys = df.select(key).orderBy(key).take(n_keys)
        if not 0 < n_keys == len(smallest_keys):
            break
        matched_df = df.where((col(key) <= smallest_keys[-1][key]) & condition)
        if matched_df.count() >= n:
            return matched_df.orderBy(key).limit(n)
    return df.where(condition).orderBy(key).limit(n)


def with_row_numbers(sorted_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add consecutive 1-based row numbers to a DataFrame with stable range partitions.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. Only
    these offsets, at most ``MAX_SORTED_PARTITIONS`` values, are collected and broadcast.
    """
    offsets, offset = [], 0
    for partition_id, n_rows in sorted(
        sorted_df.groupBy(spark_partition_id()).count().collect()
    ):
        offsets.append((partition_id, offset))
        offset += n_rows
    offsets_df = create_local_dataframe(
        sorted_df.sparkSession, "_partition int, _before bigint", offsets
    )
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return (
        sorted_df.withColumns({"_partition": spark_partition_id(), "_row": row_index})
        .join(broadcast(offsets_df), "_partition")
        .select(
            *sorted_df.columns, (col("_before") + col("_row") + 1).alias(output_col)
        )
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Tasks shuffle only their local top k."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, rank).where(col(output_col) <= k)
