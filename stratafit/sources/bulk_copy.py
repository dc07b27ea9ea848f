"""Distributed byte-for-byte copy of a directory tree between storage locations."""

import hashlib
import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, pmod

from stratafit.local import create_local_dataframe
from stratafit.session import ScratchSpace, stored
from stratafit.sources.storage import StorageOptions
from stratafit.sources.task_files import Tree, flat_map_names, writable_tree

TASKS_PER_CORE = 2
GREEDY_FILES_PER_TASK = 32
# Approximate cost of opening a file, expressed as the equivalent number of bytes copied.
FILE_OPEN_COST_BYTES = 128 << 10

_ENTRIES_SCHEMA = "name string, is_file boolean, n_bytes bigint"


def copy_tree(
    spark: SparkSession,
    source: str,
    target: str,
    storage_options: StorageOptions = None,
) -> DataFrame:
    """Copy all files under ``source`` and return their ``file_name``, ``n_lines`` and ``n_bytes``.

    Counts are read from the target. A rerun resumes an interrupted copy by verifying existing files
    and copying missing ones. A checksum mismatch is an error. Source and target are both accessed
    with the session's Hadoop configuration and any ``storage_options``.
    """
    source_tree = Tree.at(spark, source, storage_options)
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with ScratchSpace(spark) as scratch:
        files_df = _list_files_recursively(spark, source_tree, n_tasks, scratch)
        with writable_tree(spark, target, storage_options) as target_tree:

            def copy_file(name: str) -> Iterator[tuple[str, int, int]]:
                if not target_tree.has_file(name):
                    target_tree.write(name, source_tree.read(name))
                elif _compute_checksum(target_tree.read(name)) != _compute_checksum(
                    source_tree.read(name)
                ):
                    raise FileExistsError(
                        f"{target_tree.path(name)} exists and differs from its source"
                    )
                yield name, *_count_lines_and_bytes(target_tree.read(name))

            schema = "file_name string, n_lines bigint, n_bytes bigint"
            return stored(
                flat_map_names(
                    balance_files_by_size(files_df, n_tasks), copy_file, schema
                )
            )


def balance_files_by_size(files_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition files so that each task gets roughly the same total ``n_bytes``.

    The largest files are assigned greedily to the least-loaded task. The rest are too small to
    cause skew individually and are hash-partitioned by ``name``.
    """
    largest_files = files_df.orderBy(desc("n_bytes"), "name").take(
        GREEDY_FILES_PER_TASK * n_tasks
    )
    load_heap = [(0, task_id) for task_id in range(n_tasks)]
    assignments = []
    for file in largest_files:
        load, task_id = load_heap[0]
        heapq.heapreplace(
            load_heap, (load + file.n_bytes + FILE_OPEN_COST_BYTES, task_id)
        )
        assignments.append((file.name, task_id))
    assignments_df = create_local_dataframe(
        files_df.sparkSession, "name string, task int", assignments
    )
    task_id = coalesce("task", pmod(F.hash("name"), n_tasks))
    return files_df.join(broadcast(assignments_df), "name", "left").repartitionById(
        n_tasks, task_id
    )


def _list_files_recursively(
    spark: SparkSession, tree: Tree, n_tasks: int, scratch: ScratchSpace
) -> DataFrame:
    """List files breadth-first, distributing each level's directories across tasks."""
    entries_df = level_df = create_local_dataframe(
        spark, _ENTRIES_SCHEMA, tree.children("")
    )
    while not (dirs_df := level_df.where(~col("is_file"))).isEmpty():
        level_df = scratch.store(
            flat_map_names(dirs_df.repartition(n_tasks), tree.children, _ENTRIES_SCHEMA)
        )
        entries_df = entries_df.union(level_df)
    return entries_df.where("is_file")


def _compute_checksum(chunks: Iterable[bytes]) -> bytes:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.digest()


def _count_lines_and_bytes(chunks: Iterable[bytes]) -> tuple[int, int]:
    """Count a file's lines and bytes, including a final line with no trailing newline."""
    n_lines = 0
    n_bytes = 0
    has_unterminated_line = False
    for chunk in chunks:
        n_lines += chunk.count(b"\n")
        n_bytes += len(chunk)
        has_unterminated_line = not chunk.endswith(b"\n")
    return n_lines + has_unterminated_line, n_bytes
