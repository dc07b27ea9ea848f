"""Run a caller's own Python functions over rows, dense blocks and groups.

Data reaches Python in Arrow batches, and functions work on whole columns unless they ask for one
value at a time. Both group operators shrink each group before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, pandas_udf, struct, udf
from pyspark.sql.types import StructType

from stratafit.local import ddl_to_arrow_schema, rows_to_arrow
from stratafit.operators.blocks import as_matrix, as_vectors
from stratafit.operators.summaries import count_by

# A task merges the values that it has buffered when they reach this number.
MERGE_BUFFER_ROWS = 250_000

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray]
Merge = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
GroupFunction = Callable[[Columns, np.ndarray], Iterable[Sequence]]


def map_rows(
    function: Callable,
    columns: Sequence[str],
    result_type: str,
    vectorized: bool = True,
) -> Column:
    """The result of ``function`` on the given columns of each row.

    A vectorized function takes and returns pandas Series. Otherwise it takes the plain values of
    one row, with None for null, and returns one value.
    """
    if vectorized:
        return pandas_udf(lambda *series: function(*series), result_type)(*columns)
    return udf(function, result_type, useArrow=True)(*columns)


def filter_rows(
    df: DataFrame, predicate: Callable, columns: Sequence[str], vectorized: bool = True
) -> DataFrame:
    """The rows for which ``predicate``, called as in ``map_rows``, is true."""
    return df.where(map_rows(predicate, columns, "boolean", vectorized))


def map_blocks(
    df: DataFrame,
    vectors: str,
    width: int,
    function: Callable[[np.ndarray, Columns], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function(matrix, others)`` to blocks of rows; it returns the columns of ``schema``.

    ``matrix`` holds the ``vectors`` column and ``others`` the remaining columns of ``df``. The
    result may have any number of rows, and a matrix in it becomes an array column. A block is an
    Arrow batch, not a partition: its size is bounded and its borders are arbitrary.
    """
    result_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            others = _to_numpy(batch.drop_columns(vectors))
            result = function(as_matrix(batch[vectors], width), others)
            columns = [result[name] for name in result_schema.names]
            columns = [
                as_vectors(c) if getattr(c, "ndim", 1) == 2 else c for c in columns
            ]
            yield pa.record_batch(columns, schema=result_schema)

    return df.mapInArrow(apply, schema)


def reduce_groups(
    df: DataFrame, by: Sequence[str], merge: Merge, buffer_rows: int = MERGE_BUFFER_ROWS
) -> DataFrame:
    """Merge each group's values, its columns other than ``by``, into one row.

    ``merge(left, right)`` must be associative and commutative. It gets two pandas frames of equal
    length and merges them row by row; ``one_pair_at_a_time`` adapts a function of two plain values.
    Tasks merge what they read before the shuffle, and both stages stream in bounded memory.
    """
    by = list(by)

    def merge_stream(batches: Batches, is_sorted: bool) -> Batches:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < buffer_rows:
                continue
            merged = _reduce_by_key(pa.Table.from_batches(held), by, merge)
            if is_sorted:
                # Only the last key can go on in the next batch.
                n_finished = len(merged) - 1
            else:
                # Partial results stay for further merging unless they crowd the buffer.
                n_finished = len(merged) if len(merged) > buffer_rows // 2 else 0
            yield from merged.slice(0, n_finished).to_batches()
            held = merged.slice(n_finished).to_batches()
        if sum(map(len, held)):
            yield from _reduce_by_key(
                pa.Table.from_batches(held), by, merge
            ).to_batches()

    return (
        df.mapInArrow(lambda batches: merge_stream(batches, is_sorted=False), df.schema)
        .repartition(*by)
        .sortWithinPartitions(*by)
        .mapInArrow(lambda batches: merge_stream(batches, is_sorted=True), df.schema)
    )


def vectorize_merge(merge: Callable[[tuple, tuple], Sequence]) -> Merge:
    """Adapt a function of two values, each a named tuple of columns, for ``reduce_groups``."""

    def merge_frames(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        merged = map(merge, left.itertuples(index=False), right.itertuples(index=False))
        return pd.DataFrame(list(merged), columns=left.columns, dtype=object)

    return merge_frames


def apply_groups(
    df: DataFrame, by: Sequence[str], function: GroupFunction, schema: str
) -> DataFrame:
    """Call ``function(values, counts)`` on each whole group; it returns rows of ``schema``.

    The group arrives as a frequency table: ``values`` holds its distinct rows by column, without
    ``by``, and ``counts`` says how often each occurs. Nothing is lost, yet a group of any size
    takes only the memory of its distinct rows. ``with_repeats`` adapts a function of plain rows.
    """
    by = list(by)
    values = [name for name in df.columns if name not in by]
    result = StructType.fromDDL(schema)
    result_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            columns = _to_numpy(
                pa.RecordBatch.from_struct_array(batch["_group"].flatten())
            )
            counts = columns.pop("_count")
            owners, rows, start = [], [], 0
            for owner, size in enumerate(batch["_group"].value_lengths().to_pylist()):
                span = slice(start, start + size)
                start += size
                for row in function(
                    {name: c[span] for name, c in columns.items()}, counts[span]
                ):
                    owners.append(owner)
                    rows.append(row)
            keys = batch.select(by).take(pa.array(owners, pa.int64()))
            columns = keys.columns + rows_to_arrow(rows, result_schema).columns
            yield from pa.table(columns, by + result_schema.names).to_batches()

    return (
        count_by(df, df.columns, "_count")
        .groupBy(*by)
        .agg(collect_list(struct(*values, "_count")).alias("_group"))
        .mapInArrow(apply, StructType(df.select(*by).schema.fields + result.fields))
    )


def with_expanded_rows(
    function: Callable[[Columns], Iterable[Sequence]],
) -> GroupFunction:
    """Adapt a function that needs every row spelt out. Each group must then fit in memory."""

    def expand(values: Columns, counts: np.ndarray) -> Iterable[Sequence]:
        return function(
            {name: np.repeat(column, counts) for name, column in values.items()}
        )

    return expand


def _to_numpy(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Columns with nulls become object arrays, as floats would lose the digits of large ids."""
    return {
        name: (
            np.fromiter(column.to_pylist(), dtype=object)
            if column.null_count
            else column.to_numpy(zero_copy_only=False)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    }


def _reduce_by_key(table: pa.Table, by: list[str], merge: Merge) -> pa.Table:
    """One row per key, in order of first appearance. Each call of ``merge`` halves every group."""
    group = np.zeros(len(table), dtype=np.int64)
    for name in by:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        group = pd.factorize(
            group * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    keys = table.select(by).take(np.unique(group, return_index=True)[1])
    values = table.drop_columns(by)

    def frame(rows: np.ndarray) -> pd.DataFrame:
        return values.take(rows).to_pandas(integer_object_nulls=True, use_threads=False)

    while len(group) > len(keys):
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        starts = np.cumsum(sizes) - sizes
        seconds = np.flatnonzero((np.arange(len(group)) - np.repeat(starts, sizes)) % 2)
        left, right = order[seconds - 1], order[seconds]
        unpaired = order[(starts + sizes - 1)[sizes % 2 == 1]]
        merged = merge(frame(left), frame(right))
        columns = [pa.array(merged[field.name], field.type) for field in values.schema]
        values = pa.concat_tables(
            [pa.table(columns, schema=values.schema), values.take(unpaired)]
        )
        group = group[np.concatenate([left, unpaired])]
    values = values.take(np.argsort(group))
    columns = [(keys if name in by else values)[name] for name in table.column_names]
    return pa.table(columns, schema=table.schema).combine_chunks()
