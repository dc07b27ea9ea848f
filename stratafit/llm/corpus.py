"""Utilities for reading, splitting, sampling and filtering corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from stratafit.llm.batches import BLOCK_BYTES
from stratafit.operators.joins import attach, with_group_size
from stratafit.operators.layout import get_input_bytes

# Lookup tables up to this measured size are broadcast. Larger ones are joined with hot keys salted.
BROADCAST_BYTES = 32 << 20
# Spark's minimum file split size. Small tables may have too few splits to use every core.
SMALLEST_SPLIT_BYTES = 4 << 20
# Arrow batches slightly exceed this limit, so leave headroom for each to fit in one block.
BATCH_BYTES = BLOCK_BYTES * 15 // 16

_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before heavy work. Large tables are unchanged.

    Also sets a small Arrow batch size if the session has none configured. By default, Spark sends
    Python up to 64 MB of text at once and holds several copies of it. The setting is not restored
    because results are evaluated lazily.
    """
    spark = rows.sparkSession
    spark.conf.set(_BATCH_SIZE, spark.conf.get(_BATCH_SIZE, str(BATCH_BYTES)))
    cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if get_input_bytes(rows) < cores * SMALLEST_SPLIT_BYTES
        else rows
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``text``, ``label`` and ``place``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are skipped. Documents are
    sampled by a hash of their id, so the result is independent of partitioning. ``place`` is the
    1-based position in sampling order. If ``balanced``, labels are sampled round-robin so that rare
    ones are represented. Only the sampled texts are shuffled.
    """
    sample_key = pmod(xxhash64("doc_id"), 1 << 52) / (1 << 52)
    stratum = col("label") if balanced else lit(0)
    rows = labels.select("doc_id", "label", stratum.alias("stratum")).dropna()
    # Downsample first so the sorts below see only a few times the sample size per stratum.
    candidates = with_group_size(rows, ["stratum"], "size").where(
        sample_key * col("size") < 2 * max_rows + 30
    )
    stratum_rank = row_number().over(
        Window.partitionBy("stratum").orderBy(sample_key, "doc_id", "label")
    )
    sampled = (
        candidates.distinct()
        .withColumn("turn", stratum_rank)
        .orderBy("turn", "stratum")
        .limit(max_rows)
    )
    sorted_rows = sort_array(collect_list(struct("turn", "label", "doc_id")))
    indexed = sampled.agg(sorted_rows.alias("rows")).select(posexplode("rows"))
    sampled_labels = indexed.select(
        "col.doc_id", "col.label", (col("pos") + 1).alias("place")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sampled_docs.groupBy("place", "label").agg(
        F.max("text").cast("string").alias("text")
    )
    return sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def join_lookup(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per join key. Unmatched rows get nulls."""
    return attach(facts, lookup, on, BROADCAST_BYTES)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs`` (null-safe)."""
    excluded_ids = (
        excluded_docs.select("doc_id").distinct().withColumn("unwanted", lit(True))
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        join_lookup(rows, excluded_ids, ["doc_id"])
        .where(isnull("unwanted"))
        .select("row.*")
    )
