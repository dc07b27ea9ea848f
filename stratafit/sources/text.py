"""Read plain or compressed text datasets from a file, directory tree or glob pattern.

All files are read regardless of name, except for the metadata files defined in ``listing``.
Credentials come from the session's ``spark.hadoop.*`` settings or from ``storage_options``, which
holds additional Hadoop settings.
"""

import codecs
import os
from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    substr,
)

from stratafit.local import create_local_dataframe
from stratafit.operators.layout import get_input_bytes
from stratafit.session import session_defaults
from stratafit.sources.listing import FileSet
from stratafit.sources.storage import Location, StorageOptions, escape_wildcards
from stratafit.sources.task_files import Tree, is_reachable, flat_map_names

COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
TASKS_PER_CORE = 4

# Codecs a task can decode to read a file's first bytes. The others use Hadoop-specific framing.
_CODECS = {
    ".bz2": "bz2",
    ".gz": "gzip",
    ".gzip": "gzip",
    ".zst": "zstd",
    ".zstd": "zstd",
}


def read_lines(
    spark: SparkSession,
    address: str,
    storage_options: StorageOptions = None,
    **read_options: bool,
) -> DataFrame:
    """Read a dataset with ``lines_of``. A glob that matches no files returns no rows."""
    return lines_of(FileSet.at(spark, address, storage_options), **read_options)


def lines_of(
    files: FileSet, literal: bool = False, numbered: bool = False
) -> DataFrame:
    """Return one row per line, with columns ``file_path``, ``file_name`` and ``line``.

    Files are decompressed on read, and large bz2 files are split across tasks. Spark strips a
    U+FEFF at the start of a file as a byte order mark (BOM); set ``literal`` to preserve it.
    Set ``numbered`` to add a ``line_id`` struct that orders lines by file, then by position.
    """
    scan = files.scan("text")
    lines = scan.rows.select(
        "file_path", "file_name", col("value").alias("line"), "split_start"
    )
    if literal and (bom_files := _find_files_with_bom(files, scan.files)):
        lines = _restore_bom(lines, bom_files)
    if numbered:
        position = monotonically_increasing_id().alias("place")
        lines = lines.withColumn(
            "line_id", struct("file_path", "split_start", position)
        )
    return lines.drop("split_start")


def balanced_file_partitions(lines: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that balances the input files of ``lines`` across partitions.

    Spark's default file open cost of 4 MB is far too high for bz2. It assigns a large compressed
    file to a single task and packs only 32 small files into each task.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(get_input_bytes(lines) >> 20, cores), TASKS_PER_CORE * cores)
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.minPartitionNum": str(n_tasks),
    }
    return session_defaults(lines.sparkSession, settings)


def read_whole_files(
    spark: SparkSession, address: str, storage_options: StorageOptions = None
) -> DataFrame:
    """Return one row per non-empty file, with ``file_name``, raw ``file_text`` and ``n_bytes``."""
    files = FileSet.at(spark, address, storage_options)
    # The binary reader opens files ten times faster, but does not decompress them.
    scan, text = files.scan("binaryFile"), col("content").cast("string")
    if any(name.endswith(COMPRESSED_SUFFIXES) for name in scan.files):
        scan, text = files.scan("text", wholetext=True), col("value")
    non_empty_df = scan.rows.where(col("n_bytes") > 0)
    return non_empty_df.select("file_name", text.alias("file_text"), "n_bytes")


def count_lines(
    spark: SparkSession, address: str, storage_options: StorageOptions = None
) -> DataFrame:
    """Return one row with ``n_files`` and ``n_lines``, as an initial check on incoming data."""
    scan = FileSet.at(spark, address, storage_options).scan("text")
    with balanced_file_partitions(scan.rows):
        counts = len(scan.files), scan.rows.count()
    return create_local_dataframe(spark, "n_files bigint, n_lines bigint", [counts])


def count_matching_lines(
    spark: SparkSession, root: str, pattern: str, storage_options: StorageOptions = None
) -> DataFrame:
    """Return ``file_name`` (relative to ``root``) and ``n_lines`` per file matching ``pattern``.

    Only directories that match the pattern are listed, and only matching files are counted.
    """
    lines = read_lines(spark, f"{escape_wildcards(root)}/{pattern}", storage_options)
    root_uri = Location(spark, root, storage_options).uri.rstrip("/")
    return (
        lines.groupBy("file_path")
        .agg(count("*").alias("n_lines"))
        .select(
            substr("file_path", lit(len(root_uri) + 2)).alias("file_name"), "n_lines"
        )
        .where(size(split("file_name", "/")) == len(pattern.split("/")))
    )


def _find_files_with_bom(files: FileSet, addresses: list[str]) -> list[str]:
    """Return the files that start with a UTF-8 BOM. Tasks read only the first bytes of each."""
    if not addresses:
        return []
    spark = files.spark
    root_uri = os.path.commonprefix(addresses).rpartition("/")[0] + "/"
    if not is_reachable(
        spark, root_uri, "byte order marks are dropped", files.storage_options
    ):
        return []
    tree = Tree.at(spark, root_uri, files.storage_options)

    def emit_if_has_bom(address: str) -> list[tuple[str]]:
        codec = _CODECS.get("." + address.rpartition(".")[2])
        with tree.files.open_input_stream(
            tree.path(address.removeprefix(root_uri)), codec
        ) as stream:
            return [(address,)] if stream.read(3) == codecs.BOM_UTF8 else []

    names_df = create_local_dataframe(spark, "name string", zip(addresses))
    return [
        address
        for (address,) in flat_map_names(
            names_df, emit_if_has_bom, "name string"
        ).collect()
    ]


def _restore_bom(lines: DataFrame, bom_files: list[str]) -> DataFrame:
    """Prepend U+FEFF to the first line of each file in ``bom_files``."""

    def prepend_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = pa.array(bom_files)
        previous_index = -1
        for batch in filter(len, batches):
            file_indices = (
                pc.index_in(batch["file_path"], addresses).fill_null(-1).to_numpy()
            )
            file_indices = np.where(
                batch["split_start"].to_numpy() == 0, file_indices, -1
            )
            is_first_line = (file_indices >= 0) & (
                np.diff(file_indices, prepend=previous_index) != 0
            )
            previous_index = file_indices[-1]
            restored = pc.binary_join_element_wise(
                pc.if_else(is_first_line, "\ufeff", ""), batch["line"], ""
            )
            yield batch.set_column(
                batch.schema.get_field_index("line"), "line", restored
            )

    return lines.mapInArrow(prepend_bom, lines.schema.toNullable())
