"""Utilities for partition sizing, repartitioning and caching."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from stratafit.session import session_defaults

BYTES_PER_PARTITION = 64 << 20
BYTES_PER_WRITER = 256 << 20
ROWS_PER_ITERATION_TASK = 40_000
# Spark reports an unknown size as a value near the 64-bit limit.
_UNKNOWN_SIZE = 1 << 60


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df`` from file listings, without a scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the larger of the optimizer's size estimate for ``df`` and its input size."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(int(estimated_bytes), get_input_bytes(df))


def choose_partition_count(
    df: DataFrame, bytes_per_partition: int = BYTES_PER_PARTITION
) -> int:
    """Choose a partition count that scales with the input size and uses every core.

    Intended for shuffles whose partitions become files or state, which Spark cannot resize later.
    """
    spark = df.sparkSession
    input_bytes = get_input_bytes(df)
    if input_bytes >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / bytes_per_partition),
    )


def configure_rebalance(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes ``rebalance`` hint partitions for writing ``df``.

    Targets a good output file size, capped so that every core has work. With a fixed size, a
    smaller table would send a skewed key or many small files to a single task.
    """
    target_bytes = (
        2 * get_input_bytes(df) // df.sparkSession.sparkContext.defaultParallelism
    )
    advisory_bytes = min(max(target_bytes, 1 << 20), BYTES_PER_WRITER)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return session_defaults(df.sparkSession, settings)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for a ``with`` block. Lost partitions are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def working_set(df: DataFrame, *totals: str) -> Iterator[tuple]:
    """Cache a DataFrame for an iterative fit and coalesce it according to its row count.

    Yields the DataFrame and the sum of each column in ``totals``, computed in the caching pass.
    """
    with cached(df):
        n_rows, *sums = df.agg(count("*"), *map(F.sum, totals)).first()
        n_tasks = max(1, math.ceil(n_rows / ROWS_PER_ITERATION_TASK))
        yield df.coalesce(n_tasks), *(total or 0 for total in sums)


class Partitioned:
    """A DataFrame repartitioned into ``n_partitions``, round-robin or hashed on the keys ``by``.

    Downstream jobs read ``table``. A ``with`` block persists it and unpersists it on exit.
    Hash partitioning puts all rows of a key into one partition regardless of skew; this library's
    operators never need that, because they aggregate before shuffling.
    """

    def __init__(self, df: DataFrame, n_partitions: int, by: Sequence[str] = ()):
        self.n_partitions = n_partitions
        self.by = list(by)
        self.table = df.repartition(n_partitions, *by)

    def keep(
        self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
    ) -> "Partitioned":
        self.table.persist(level)
        return self

    def release(self) -> None:
        self.table.unpersist()

    def __enter__(self) -> "Partitioned":
        return self if self.table.is_cached else self.keep()

    def __exit__(self, *_: object) -> None:
        self.release()

    def partition(self, partition_id: int) -> DataFrame:
        """Return the rows of one partition."""
        return self.table.where(spark_partition_id() == partition_id)

    def sizes(self, output_col: str = "n_rows") -> DataFrame:
        """Count rows per ``partition_id``, including empty partitions."""
        rows_df = self.table.select(
            spark_partition_id().alias("partition_id"), lit(1).alias(output_col)
        )
        partition_ids_df = self.table.sparkSession.range(
            self.n_partitions, numPartitions=1
        )
        zero_counts_df = partition_ids_df.select(col("id").cast("int"), lit(0))
        return (
            rows_df.union(zero_counts_df)
            .groupBy("partition_id")
            .agg(F.sum(output_col).alias(output_col))
        )

    def key_locations(self, output_col: str = "n_rows") -> DataFrame:
        """Return the ``partition_id`` and row count of each key."""
        tagged_df = self.table.withColumn("partition_id", spark_partition_id())
        return tagged_df.groupBy(*self.by, "partition_id").agg(
            count("*").alias(output_col)
        )
