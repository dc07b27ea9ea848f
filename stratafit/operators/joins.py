"""Skew-aware joins between a large fact table and a lookup table of any size."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from stratafit.operators.layout import estimate_size_bytes
from stratafit.session import checkpoint

BROADCAST_BYTES = 64 << 20
# Stored sizes are compressed, so trust them only if they are this many times below the threshold.
COMPRESSION_FACTOR = 8
# A key is skewed if it has over 1 / MAX_SKEWED_KEYS of the rows, which bounds how many there are.
MAX_SKEWED_KEYS = 10_000


def attach(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``fact_df`` to ``lookup_df`` using null-safe equality on the join keys.

    The lookup must have one row per key. It is broadcast if its estimated size, or failing that its
    measured size, is within ``broadcast_bytes``, which avoids shuffling the fact table. A larger
    lookup uses a shuffle join with salting for skewed keys.
    """
    if estimate_size_bytes(lookup_df) * COMPRESSION_FACTOR > broadcast_bytes:
        lookup_df = checkpoint(lookup_df)
        if measure_size_bytes(lookup_df) > broadcast_bytes:
            return _salted_join(fact_df, lookup_df, on)
    return _join(fact_df, broadcast(lookup_df), on, "left")


def with_group_size(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Add a column with the row count of each row's group.

    A window would sort each whole group in one task; aggregating first shuffles only the counts.
    """
    return attach(df, df.groupBy(*by).agg(count("*").alias(output_col)), by)


def anti_join(fact_df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``fact_df`` whose key is not in ``other_df``, using null-safe equality."""
    keys_df = other_df.select(*on).distinct().withColumn("_known", lit(True))
    return attach(fact_df, keys_df, on).where(isnull("_known")).drop("_known")


def measure_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` for its in-memory size: 16 bytes per value, plus string length if non-numeric."""
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(lengths, lit(16 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in on}
    conditions = (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join, splitting each skewed key into salt buckets and replicating its lookup row.

    The salt is a hash of the row and its partition ID. Duplicate rows therefore stay as spread out
    as in the input, and a retried task assigns the same salts.
    """
    rows_per_bucket = fact_df.count() // MAX_SKEWED_KEYS + 1
    skewed_df = checkpoint(
        fact_df.groupBy(*on)
        .agg(ceil(count("*") / rows_per_bucket).alias("_slices"))
        .where(col("_slices") > 1)
    )
    n_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            _join(df, broadcast(skewed_df), on, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    hashable_cols = [
        name
        for name, dtype in fact_df.dtypes
        if not re.search(r"map<|\bvariant\b", dtype)
    ]
    hashed_df = fact_df.withColumn(
        "_salt", xxhash64(spark_partition_id(), *hashable_cols)
    )
    left = add_salt(hashed_df, pmod("_salt", n_buckets))
    right = add_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return _join(left, right.hint("merge"), [*on, "_salt"], "left").drop("_salt")
