"""Write the ``line`` column of a DataFrame as a text dataset.

The output directory must not exist yet. Jobs call these writers through
``outputs.write_once``, which makes the write atomic and idempotent.

Files too large for one task are written as parts in parallel and then concatenated as raw bytes,
so no single task receives, sorts, encodes or compresses all lines of a large file.
On a mounted file system, ``write_lines`` copies each part to its offset in a separate task.
HDFS and object stores do not support offset writes, so one task copies all parts of each file.
On storage accessible only through Spark, one task writes each file and a warning is logged.
"""

import logging
import math
from collections import Counter
from itertools import accumulate, chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from stratafit.functions.delimited import MISSING
from stratafit.functions.keys import from_folder_name, to_folder_name
from stratafit.local import create_local_dataframe
from stratafit.operators.joins import attach
from stratafit.operators.layout import configure_rebalance
from stratafit.session import session_defaults
from stratafit.sources.outputs import staging_folder
from stratafit.sources.task_files import (
    Tree,
    WritableTree,
    for_each_name,
    is_reachable,
    writable_tree,
)

log = logging.getLogger(__name__)

# Partitioned datasets consist of directories named ``key=<name>``.
PARTITION_COLUMN = "key"

_SINGLE_WRITER_MESSAGE = "a single task writes each file"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_lines(
    lines: DataFrame,
    folder: str,
    compression: str | None = None,
    n_files: int | None = None,
) -> None:
    """Write one file per partition without a shuffle, or ``n_files`` equally sized files if set."""
    spark = lines.sparkSession
    text_df = lines.select("line")
    n_cores = spark.sparkContext.defaultParallelism
    if n_files is None:
        text_df.write.text(folder, compression)
    elif n_files >= n_cores or not is_reachable(spark, folder, _SINGLE_WRITER_MESSAGE):
        _single_file_writer(text_df.repartition(n_files)).text(folder, compression)
    else:
        n_parts = n_files * math.ceil(n_cores / n_files)
        with staging_folder(spark, folder) as staging:
            text_df.repartition(n_parts).write.text(staging.uri, compression)
            _concat_part_files(spark, staging.uri, folder, n_files)


def write_report(report: DataFrame, folder: str) -> None:
    """Write a summary with any schema as a single CSV file with a header, for use outside Spark."""
    _single_file_writer(
        report.repartition(1).sortWithinPartitions(*report.columns)
    ).csv(
        folder,
        header=True,
        nullValue=MISSING,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def rebalance_by_key(lines: DataFrame, key: Column) -> DataFrame:
    """Derive the partition column from the non-null string ``key`` and rebalance on it for writing.

    Rows for a small key go to a single task, while skewed keys are split across several.
    """
    return lines.select(to_folder_name(key).alias(PARTITION_COLUMN), "line").hint(
        "rebalance", PARTITION_COLUMN
    )


def write_by_key(
    lines: DataFrame, key: Column, folder: str, one_file: bool = False
) -> None:
    """Write lines partitioned by ``key`` in a single shuffle, with one file per key if ``one_file``."""
    spark = lines.sparkSession
    keyed_df = rebalance_by_key(lines, key)
    with configure_rebalance(lines):
        if not one_file:
            keyed_df.write.partitionBy(PARTITION_COLUMN).text(folder)
        elif not is_reachable(spark, folder, _SINGLE_WRITER_MESSAGE):
            _single_file_writer(keyed_df.repartition(PARTITION_COLUMN)).partitionBy(
                PARTITION_COLUMN
            ).text(folder)
        else:
            with staging_folder(spark, folder) as staging:
                keyed_df.write.partitionBy(PARTITION_COLUMN).text(staging.uri)
                _concat_parts_per_folder(spark, staging.uri, folder)


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move part files from ``source`` into the matching partitions of ``target``. Idempotent."""
    source_tree = Tree.at(spark, source)
    with writable_tree(spark, target) as target_tree:

        def move_partition(folder: str) -> None:
            for name in _list_part_files(source_tree, f"{folder}/"):
                target_tree.adopt(name, source_tree.path(name))

        for_each_name(_list_partition_folders(spark, source_tree), move_partition)


def read_by_key(
    spark: SparkSession, folder: str, key_name: str, key: Column
) -> DataFrame:
    """Read a partitioned dataset, returning the key (as ``key_name``), ``line`` and ``n_files``.

    ``key`` is the expression on ``line`` that the dataset was partitioned by. It is evaluated only
    for keys that cannot be recovered from the directory name.
    """
    # By default, Spark would launch one listing task per directory.
    with session_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        lines = spark.read.schema(f"line string, {PARTITION_COLUMN} string").text(
            folder
        )
    file_counts = Counter(map(_decode_folder_name, lines.inputFiles()))
    if not file_counts:
        return create_local_dataframe(
            spark, f"{key_name} string, line string, n_files bigint"
        )
    file_counts_df = create_local_dataframe(
        spark, f"{PARTITION_COLUMN} string, n_files bigint", file_counts.items()
    )
    return attach(lines, file_counts_df, [PARTITION_COLUMN]).select(
        from_folder_name(col(PARTITION_COLUMN), key).alias(key_name), "line", "n_files"
    )


def _single_file_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that never rolls over to a new file, ignoring the session's record limit."""
    return df.write.option("maxRecordsPerFile", 0)


def _concat_part_files(
    spark: SparkSession, source: str, target: str, n_files: int
) -> None:
    """Concatenate part files round-robin into ``n_files`` files. Compressed streams remain valid."""
    source_tree = Tree.at(spark, source)
    part_names = _list_part_files(source_tree, "")
    part_groups = [
        part_names[index::n_files] for index in range(min(n_files, len(part_names)))
    ]
    with writable_tree(spark, target) as target_tree:

        def concat_group(index: int) -> None:
            target_tree.write(
                part_groups[index][0],
                chain.from_iterable(map(source_tree.read, part_groups[index])),
            )

        if target_tree.can_write_at_offsets():
            _copy_parts_at_offsets(spark, source_tree, part_groups, target_tree)
        else:
            log.warning(
                "%s cannot be written at an offset, so %s",
                target,
                _SINGLE_WRITER_MESSAGE,
            )
            for_each_name(_create_task_range(spark, len(part_groups)), concat_group)


def _copy_parts_at_offsets(
    spark: SparkSession,
    source_tree: Tree,
    part_groups: list[list[str]],
    target_tree: WritableTree,
) -> None:
    """Copy each part to its byte offset in the output file, using one task per part."""
    sizes = {name: size for name, _, size in source_tree.children("")}
    temp_files, copy_tasks = {}, []
    for part_names in part_groups:
        *offsets, total_bytes = accumulate(
            (sizes[part_name] for part_name in part_names), initial=0
        )
        temp_file = temp_files[part_names[0]] = target_tree.shared_draft(total_bytes)
        copy_tasks += [
            (part_name, temp_file, offset)
            for part_name, offset in zip(part_names, offsets)
        ]

    def copy_part(index: int) -> None:
        part_name, temp_file, offset = copy_tasks[index]
        target_tree.write_at(temp_file, offset, source_tree.read(part_name))

    for_each_name(_create_task_range(spark, len(copy_tasks)), copy_part)
    for name, temp_file in temp_files.items():
        target_tree.adopt(name, temp_file)


def _create_task_range(spark: SparkSession, n_tasks: int) -> DataFrame:
    return spark.range(n_tasks, numPartitions=max(n_tasks, 1)).toDF("name")


def _concat_parts_per_folder(spark: SparkSession, source: str, target: str) -> None:
    """Concatenate each partition's parts into one file. A single part is moved instead of copied."""
    source_tree = Tree.at(spark, source)
    with writable_tree(spark, target) as target_tree:

        def concat_partition(folder: str) -> None:
            output_name = f"{folder}/part-00000.txt"
            part_names = _list_part_files(source_tree, f"{folder}/")
            if len(part_names) == 1:
                target_tree.adopt(output_name, source_tree.path(part_names[0]))
            # The list is empty if a previous task attempt already moved the only part.
            elif part_names:
                target_tree.write(
                    output_name, chain.from_iterable(map(source_tree.read, part_names))
                )

        for_each_name(_list_partition_folders(spark, source_tree), concat_partition)


def _list_partition_folders(spark: SparkSession, tree: Tree) -> DataFrame:
    return tree.entries(spark).where(col("name").startswith(f"{PARTITION_COLUMN}="))


def _list_part_files(tree: Tree, folder: str) -> list[str]:
    return [name for name in tree.files_in(folder) if name.startswith(f"{folder}part-")]


def _decode_folder_name(file_uri: str) -> str:
    """Extract a file's partition value, decoding both URI and Spark partition path escaping."""
    return unquote(unquote(file_uri.split("/")[-2])).removeprefix(
        f"{PARTITION_COLUMN}="
    )
