"""Tests for user-defined functions beyond those in the worked examples."""

import operator
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit

from stratafit.operators import custom
from stratafit.session import session_settings

LARGE_INT = 2**60 + 1


@pytest.fixture
def small_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def test_filter_and_map_rows_support_non_vectorized_functions(spark):
    df = spark.createDataFrame(
        [("a", 2), ("b", None), (None, 1), ("c", 0)], "text string, n int"
    )
    filtered_df = custom.filter_rows(
        df, lambda t, n: bool(t and n), ["text", "n"], vectorized=False
    )
    repeated = custom.map_rows(
        lambda text, n: text * n, ["text", "n"], "string", vectorized=False
    )
    assert [row[0] for row in filtered_df.select(repeated).collect()] == ["aa"]


def test_map_blocks_can_return_any_number_of_rows(spark, small_batches):
    df = spark.range(40, numPartitions=2).withColumn(
        "v", array(col("id") * 1.0, lit(2.0))
    )

    def filter_and_repeat(matrix, other_columns):
        indices = np.repeat(np.flatnonzero(matrix[:, 0] >= 38), 3)
        return {"id": other_columns["id"][indices], "doubled": 2 * matrix[indices]}

    actual = custom.map_blocks(
        df, "v", 2, filter_and_repeat, "id bigint, doubled array<double>"
    )
    assert (
        sorted(map(tuple, actual.collect()))
        == [(38, [76.0, 4.0])] * 3 + [(39, [78.0, 4.0])] * 3
    )


def test_map_blocks_rejects_ragged_vectors(spark):
    ragged_df = spark.createDataFrame(
        [([1.0],), ([1.0, 2.0, 3.0],)], "v array<double>"
    ).coalesce(1)
    with pytest.raises(PythonException, match="screen the rows"):
        custom.map_blocks(
            ragged_df, "v", 2, lambda m, _: {"x": m[:, 0]}, "x double"
        ).collect()


@pytest.mark.parametrize("buffer_rows", [4, 60, 10_000])
def test_reduce_groups_is_independent_of_buffer_size(spark, small_batches, buffer_rows):
    keys = [
        (None, None),
        (None, "a"),
        (LARGE_INT, None),
        (LARGE_INT + 1, None),
        *((k, "") for k in range(9)),
    ]
    rows = [
        (*keys[n % 13 if n % 3 else 0], n, LARGE_INT + n if n % 5 else None)
        for n in range(200)
    ]
    df = spark.createDataFrame(
        rows, "k bigint, t string, total bigint, most bigint"
    ).coalesce(3)

    def merge(a, b):
        return a.total + b.total, max(filter(None, [a.most, b.most]), default=None)

    groups = defaultdict(list)
    for row in rows:
        groups[row[:2]].append(row)
    expected = {
        (*k, sum(r[2] for r in g), max(r[3] or 0 for r in g)) for k, g in groups.items()
    }
    actual = custom.reduce_groups(
        df, ["k", "t"], custom.vectorize_merge(merge), buffer_rows
    )
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "merge", [operator.add, custom.vectorize_merge(lambda a, b: [a.v + b.v])]
)
def test_reduce_groups_merges_vectors(spark, merge):
    df = spark.range(100).selectExpr("id % 2 AS key", "array(1d, double(id)) AS v")
    actual = custom.reduce_groups(df, ["key"], merge)
    assert dict(actual.collect()) == {0: [50.0, 2450.0], 1: [50.0, 2500.0]}


def test_apply_groups_passes_large_groups_as_distinct_rows_with_counts(spark):
    df = spark.range(90_000).selectExpr("nullif(id % 3, 0) AS key", "id % 10 AS value")

    def count_rows(group, counts):
        yield len(group["value"]), counts.sum()

    actual = custom.apply_groups(df, ["key"], count_rows, "n_distinct int, n bigint")
    assert set(map(tuple, actual.collect())) == {
        (key, 10, 30_000) for key in (None, 1, 2)
    }


def test_apply_groups_supports_expanded_rows_and_variable_output_size(
    spark, small_batches
):
    rows = [
        (key, text) for key in range(20) for text in ["b", "a", "b", None][: key % 5]
    ]
    df = spark.createDataFrame(rows, "key int, text string")

    def sort_and_drop_first(group):
        return zip(sorted(map(str, group["text"]))[1:])

    group_func = custom.with_expanded_rows(sort_and_drop_first)
    actual = custom.apply_groups(df, ["key"], group_func, "text string")
    expected_by_size = {2: ["b"], 3: ["b", "b"], 4: ["a", "b", "b"]}
    expected = [
        (key, text) for key in range(20) for text in expected_by_size.get(key % 5, [])
    ]
    assert sorted(map(tuple, actual.collect())) == expected
