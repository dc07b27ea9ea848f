"""Matrix operations on blocks of rows, for data too wide for column expressions."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from stratafit.operators.layout import cached

# Each task emits one partial result. Inputs with more partitions are coalesced to this limit.
MAX_TASKS = 32_768
# Limits on the partial results merged by one task or collected to the driver.
MERGE_PARTS = 64
COLLECT_BYTES = 32 << 20
# Target size of a cached block, and the minimum number of values that justifies a separate task.
BLOCK_BYTES = 8 << 20
NUMBERS_PER_TASK = 500_000

Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a zero-copy, read-only matrix view of an ``array<double>`` column."""
    values = vectors.flatten()
    lengths = vectors.value_lengths().fill_null(-1).to_numpy()
    if values.null_count or (lengths != width).any():
        raise ValueError(
            f"every vector must have {width} non-null elements; screen the rows first"
        )
    return values.to_numpy().reshape(-1, width)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def reduce_blocks(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: Merge = np.add,
    max_partitions: int | None = None,
) -> np.ndarray:
    """Summarise each block of rows as an array of ``shape`` and merge the results.

    ``merge`` must be associative and commutative. Each task emits a single array, and these are
    combined by tree aggregation, so memory per process is bounded regardless of the task count.
    Empty input returns zeros. ``max_partitions`` is a known upper bound on the partition count,
    which avoids querying Spark for it.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(
            merge_nullable,
            (summarise(batch) for batch in batches if batch.num_rows),
            None,
        )
        if total is not None:
            yield pa.record_batch({"numbers": [np.asarray(total, float).tobytes()]})

    def merge_nullable(
        left: np.ndarray | None, right: np.ndarray | None
    ) -> np.ndarray | None:
        if left is None or right is None:
            return right if left is None else left
        return merge(left, right)

    def merge_row(acc: np.ndarray | None, row: Row) -> np.ndarray:
        return merge_nullable(acc, np.frombuffer(row.numbers).reshape(shape))

    partials_df = df.mapInArrow(reduce_partition, "numbers binary")
    # Getting the partition count runs the upstream shuffles. Both branches below reuse that plan,
    # whereas another DataFrame transformation would create a new plan and rerun them.
    n_tasks = max_partitions or partials_df.rdd.getNumPartitions()
    fan_in = min(MERGE_PARTS, max(2, COLLECT_BYTES // max(1, 8 * math.prod(shape))))
    if n_tasks <= fan_in:
        total = reduce(merge_row, partials_df.collect(), None)
    else:
        depth = math.ceil(math.log(min(n_tasks, MAX_TASKS), fan_in))
        partials_rdd = partials_df.rdd.coalesce(min(n_tasks, MAX_TASKS))
        total = partials_rdd.treeAggregate(
            None, merge_row, merge_nullable, max(depth, 1)
        )
    return np.zeros(shape) if total is None else total


@dataclass(frozen=True)
class CachedBlocks:
    """Rows cached as serialised Arrow blocks, which Python reads without per-row conversion."""

    packed: DataFrame
    most_tasks: int

    def reduce(
        self,
        summarise: Callable[[pa.RecordBatch], np.ndarray],
        shape: tuple[int, ...],
        merge: Merge = np.add,
    ) -> np.ndarray:
        """Aggregate the cached blocks in one pass. See ``reduce_blocks``."""

        def summarise_packed(batch: pa.RecordBatch) -> np.ndarray:
            blocks = (
                pa.ipc.open_stream(data.as_buffer()).read_next_batch()
                for data in batch[0]
            )
            return reduce(merge, map(summarise, blocks))

        return reduce_blocks(
            self.packed, summarise_packed, shape, merge, self.most_tasks
        )


@contextmanager
def cached_blocks(
    df: DataFrame,
    n_numbers: int,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
) -> Iterator[CachedBlocks]:
    """Cache a DataFrame of about ``n_numbers`` values as Arrow blocks while the context is open.

    ``prepare`` is applied to each block once. Blocks lost by an executor are recomputed.
    """

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(prepare, _coalesce_batches(batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write(block)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    with cached(df.mapInArrow(serialise_blocks, "block binary")) as packed_df:
        packed_df.write.format("noop").mode("append").save()
        n_tasks = min(1 + n_numbers // NUMBERS_PER_TASK, MAX_TASKS)
        yield CachedBlocks(packed_df.coalesce(n_tasks), n_tasks)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
