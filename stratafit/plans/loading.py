"""Ingest raw flight files into a table, or compact small files."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, when

from stratafit.airline import FIELDS, FLIGHT_LAYOUT
from stratafit.functions.delimited import split_lines
from stratafit.operators.layout import configure_rebalance, get_input_bytes
from stratafit.operators.records import HEADER, VALID, parse
from stratafit.operators.summaries import count_by
from stratafit.plans.tables import FLIGHT_COLUMNS
from stratafit.sources.exports import write_lines
from stratafit.sources.outputs import job_signature, write_once
from stratafit.sources.text import (
    balanced_file_partitions,
    read_lines,
    read_whole_files,
)

SOURCE_BYTES_PER_FILE = 64 << 20


@dataclass(frozen=True)
class LoadedFlights:
    """Parquet output of ``ingest_flight_files``, partitioned by ``status`` and ``flight_year``."""

    spark: SparkSession
    folder: str

    def flights(self) -> DataFrame:
        """Return the valid, typed flights. Filtering on ``flight_year`` prunes partitions."""
        return self._all_lines().where(col("status") == VALID).select(*FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as ``file_name``, ``reason`` and ``line``."""
        rejected_df = self._all_lines().where(~col("status").isin(VALID, HEADER))
        return rejected_df.select("file_name", col("status").alias("reason"), "line")

    def tally(self) -> DataFrame:
        """Return ``n_lines`` for each ``status``. The counts sum to the source line count."""
        return count_by(self._all_lines(), ["status"], "n_lines")

    def _all_lines(self) -> DataFrame:
        schema = f"status string, file_name string, line string, {FLIGHT_COLUMNS}"
        return self.spark.read.schema(schema).parquet(self.folder)


def ingest_flight_files(spark: SparkSession, source: str, target: str) -> LoadedFlights:
    """Load raw files into a typed table partitioned by year, quarantining unparseable lines.

    Decompression dominates the cost, so one pass writes both the table and the quarantine.
    Rebalancing splits large years across files without fragmenting small ones. Idempotent on rerun.
    """
    lines = read_lines(spark, source, literal=True).drop("file_path")
    quarantine_cols = {
        name: when(col("status") != VALID, col(name)) for name in lines.columns
    }
    partition_cols = ["status", "flight_year"]
    parsed_df = (
        parse(lines, FLIGHT_LAYOUT)
        .withColumns(quarantine_cols)
        .hint("rebalance", *partition_cols)
    )
    write = parsed_df.write.partitionBy(partition_cols).parquet
    with balanced_file_partitions(lines), configure_rebalance(lines):
        write_once(spark, target, job_signature(lines, "ingest"), write)
    return LoadedFlights(spark, target)


def compact_small_files(
    spark: SparkSession,
    source: str,
    target: str,
    bytes_per_file: int = SOURCE_BYTES_PER_FILE,
) -> DataFrame:
    """Compact text files into evenly sized bz2 files, dropping only headers; return their lines."""
    files = read_whole_files(spark, source)
    lines = files.select(explode(split_lines(col("file_text"))).alias("line"))
    n_files = 1 + get_input_bytes(lines) // bytes_per_file
    data_lines = lines.where(~FLIGHT_LAYOUT.is_header())
    write = partial(write_lines, data_lines, compression="bzip2", n_files=n_files)
    with balanced_file_partitions(lines):
        write_once(
            spark, target, job_signature(lines, "compact", n_files=n_files), write
        )
    return read_lines(spark, target, literal=True).select("line")
