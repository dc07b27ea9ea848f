"""Exact per-group summaries. Map-side aggregation keeps the shuffle small for skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    create_map,
    explode,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)


def count_by(df: DataFrame, by: Sequence[str], output_col: str = "n_rows") -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*by).agg(count("*").alias(output_col))


def mean_by(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``n_valid``, ``total`` and ``mean`` per group, omitting nulls and all-null groups."""
    partials = lit(1).alias("n_valid"), col(value).alias("total")
    return merge_means(df.where(isnotnull(value)).select(*by, *partials), by)


def merge_means(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial ``mean_by`` results from separate inputs into one row per group."""
    merged_df = partials_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("n_valid", "total"))
    )
    return merged_df.withColumn("mean", col("total") / col("n_valid"))


def values_by(
    df: DataFrame, by: Sequence[str], value: str, output_col: str = "values"
) -> DataFrame:
    """Return ``n_valid`` and the sorted non-null values per group, omitting all-null groups.

    Values are shuffled and sorted as (value, count) pairs and expanded only in the result, so
    only a group's final array must fit in a row. For statistics on larger groups, see
    ``quantiles`` and ``custom.apply_groups``.
    """
    counts_df = count_by(df.where(isnotnull(value)), [*by, value], "_count")
    runs = sort_array(collect_list(struct(value, "_count")))
    expanded = transform(
        runs, lambda run: array_repeat(run[value], run["_count"].cast("int"))
    )
    n_valid = F.sum("_count").alias("n_valid")
    return counts_df.groupBy(*by).agg(n_valid, flatten(expanded).alias(output_col))


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``share`` per column (``key_name``) and string ``key_value``."""
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot([], list(columns), "key_name", "key_value")
    n_rows = df.agg(count("*")).scalar()
    return count_by(unpivoted_df, unpivoted_df.columns).withColumn(
        "share", col("n_rows") / n_rows
    )


def missing_by(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_share`` per group and ``field_name``."""
    non_null_counts = create_map(
        *(expr for name in columns for expr in (lit(name), count(name)))
    )
    n_missing = col("n_rows") - col("n_present")
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), non_null_counts.alias("_present"))
        .select(*by, explode("_present").alias("field_name", "n_present"), "n_rows")
        .withColumns(
            {"n_missing": n_missing, "missing_share": n_missing / col("n_rows")}
        )
        .drop("n_present")
    )
