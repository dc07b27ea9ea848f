"""Exact quantiles for groups of any size.

Rows are first aggregated to a count per group and value. For low-cardinality measures, such as
whole minutes, each group is then small enough to rank in a single task. Continuous measures are
range-partitioned before ranking, so that a large group spans many tasks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from stratafit.operators.joins import attach
from stratafit.operators.ordering import sort_and_checkpoint


class Histogram:
    """Per-group frequencies of ``value``, and the aggregates derived from them.

    ``partials`` are additional partial aggregates to be combined in ``agg``, which avoids a
    second scan. Nulls count only towards ``n_rows``. Unless ``continuous`` is set, integer columns
    are treated as low-cardinality and all others as continuous; the result is the same either way.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        value: str,
        *partials: Column,
        continuous: bool | None = None,
    ):
        if continuous is None:
            continuous = not isinstance(df.schema[value].dataType, IntegralType)
        counts = df.groupBy(*by, value).agg(count("*").alias("_count"), *partials)
        counts = counts.withColumn("_valid", when(isnotnull(value), col("_count")))
        accumulate = (
            _with_cumulative_counts_by_range if continuous else _with_cumulative_counts
        )
        self._value = col(value)
        self._groups = accumulate(counts, by, value).groupBy(*by)

    def agg(self, *aggregates: Column) -> DataFrame:
        """Compute the aggregates, returning one row per group."""
        return self._groups.agg(*aggregates)

    def n_rows(self) -> Column:
        return F.sum("_count")

    def n_valid(self) -> Column:
        return coalesce(F.sum("_valid"), lit(0))

    def mean(self) -> Column:
        return F.sum(self._value * col("_count")) / F.sum("_valid")

    def rank_sum(self, partial_col: str) -> Column:
        """Sum the 1-based ranks of the rows counted by ``partial_col``, averaging tied ranks."""
        return F.sum(col(partial_col) * (col("_through") - (col("_valid") - 1) / 2))

    def median(self) -> Column:
        return self.quantile(0.5)

    def quantile(self, probability: float) -> Column:
        """Return the linearly interpolated value at position ``probability * (n_valid - 1)``."""
        if not 0.0 <= probability <= 1.0:
            raise ValueError(f"probability must lie between 0 and 1, not {probability}")
        # Positions are integer multiples of 1/denominator, which is exact for any row count.
        numerator, denominator = (
            Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
        )
        position = (col("_total") - 1) * numerator
        end = col("_through") * denominator
        lower = F.min(when(end > position, self._value)).cast("double")
        upper = F.min(when(end - denominator >= position, self._value)).cast("double")
        return lower + (upper - lower) * (F.max(position) % denominator) / denominator


def quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    continuous: bool | None = None,
) -> DataFrame:
    """Compute ``n_valid`` and one column per named quantile, omitting all-null groups."""
    histogram = Histogram(df.where(isnotnull(value)), by, value, continuous=continuous)
    return histogram.agg(
        histogram.n_valid().alias("n_valid"),
        *(histogram.quantile(p).alias(name) for name, p in probabilities.items()),
    )


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Add the per-group running sum (``_through``) and total (``_total``) of ``_valid``."""
    window = Window.partitionBy(*by).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_valid = F.sum("_valid")
    return counts.withColumns(
        {"_through": n_valid.over(running_window), "_total": n_valid.over(full_window)}
    )


def _with_cumulative_counts_by_range(
    counts: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Like ``_with_cumulative_counts``, but sum within range partitions and add their offsets."""
    sorted_df = sort_and_checkpoint(counts, [*by, value])
    range_keys = [*by, "_range"]
    sorted_df = sorted_df.withColumn("_range", spark_partition_id())
    range_counts_df = sorted_df.groupBy(*range_keys).agg(
        F.sum("_valid").alias("_valid")
    )
    offset = (col("_through") - col("_valid")).alias("_before")
    offsets_df = _with_cumulative_counts(range_counts_df, by, "_range").select(
        *range_keys, offset, "_total"
    )
    ranked_df = attach(
        _with_cumulative_counts(sorted_df, range_keys, value).drop("_total"),
        offsets_df,
        range_keys,
    )
    return ranked_df.withColumn("_through", col("_before") + col("_through"))
