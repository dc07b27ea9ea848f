"""Approximate aggregates from mergeable sketches, using a single scan and bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from stratafit.functions.keys import key_hash

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters overcounts by at most this factor times rows / m.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 256


def approx_median(value: str, rank_error: float = 0.002) -> Column:
    """Return an aggregate that picks a value whose rank is within ``rank_error`` of the median."""
    return percentile_approx(value, 0.5, math.ceil(1 / rank_error))


def approx_distinct(columns: Sequence[str], where: Column | None = None) -> Column:
    """Return an aggregate that estimates the distinct key count. Null counts as a value."""
    hashed_key = key_hash(columns) if where is None else when(where, key_hash(columns))
    return hll_sketch_estimate(hll_sketch_agg(hashed_key, DISTINCT_SKETCH_BITS))


def frequent_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_share: float,
    error: float,
    output_col: str = "approx_rows",
) -> DataFrame:
    """Return every key with more than ``min_share`` of the rows, and its estimated row count.

    Estimates never undercount, and overcount by at most ``error`` times the total row count, so
    a key whose share is below ``min_share - error`` is never returned.
    """
    if not 0.0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    n_counters = math.ceil(FREQUENT_ITEMS_ERROR / error)
    max_keys = math.ceil(1 / (min_share - error))
    items_df = df.select(to_json(struct(*keys)).alias("item"))
    # Merge sketches in two stages so that no task receives one from every other task.
    sketches_df = items_df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(item, {n_counters})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_keys})"
    )
    return (
        sketches_df.groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("n_rows"))
        .select(inline("top"), "n_rows")
        .where(col("count") > min_share * col("n_rows"))
        .select(from_json("item", df.select(*keys).schema).alias("key"), "count")
        .select("key.*", col("count").alias(output_col))
    )
