"""Streaming sources and input deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratafit.sources.storage import Location, escape_wildcards

# Limit the micro-batch size so that little work is lost if a job stops while processing a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def read_parquet_stream(
    spark: SparkSession,
    address: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or the rows of a single file."""
    # By default, Spark ignores newly arrived files whose timestamp is more than a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, address)
    if source.exists() and not source.is_folder():
        # The file source only accepts directories and glob patterns.
        folder, _, name = source.uri.rpartition("/")
        address = f"{escape_wildcards(folder)}/{{{escape_wildcards(name)}}}"
    return reader.parquet(address)


def deduplicate_by_key(
    messages: DataFrame, key: str, thin_first: bool = True
) -> DataFrame:
    """Deduplicate messages by ``key``, no matter how late the duplicates arrive.

    A watermark would bound the state but either miss late duplicates or drop late originals, so
    all keys stay in state. Only the keys are stored, hash-partitioned and on disk. Spark shuffles
    all duplicates of a key to one task, so ``thin_first`` deduplicates each Arrow batch before the
    shuffle. This passes rows through Python, which is worthwhile for narrow rows or many duplicates.
    """
    if not thin_first:
        return messages.dropDuplicates([key])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(codes, return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [key]
    )
