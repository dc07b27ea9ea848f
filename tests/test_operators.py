"""Test joins, ordering, partitioning and block reductions with skewed keys and task failures."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import StorageLevel, TaskContext
from pyspark.sql.functions import array, col, expr, lit, repeat, spark_partition_id

from stratafit.functions import delimited
from stratafit.local import (
    Subset,
    TooManyRowsError,
    collect_as_arrow,
    create_local_dataframe,
)
from stratafit.operators import blocks, joins
from stratafit.operators.layout import Partitioned
from stratafit.operators.ordering import (
    take_first_matching,
    sort_and_checkpoint,
    with_row_numbers,
)
from stratafit.plans import exports, inspection
from stratafit.plans.tables import read_table
from stratafit.session import session_settings
from tests import brute


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with a single hot key and a third with a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 'heavy' WHEN 1 THEN string(id % 2000) END")
    return spark.range(30_000).withColumn("key", key)


def get_partition_sizes(df):
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


@settings(max_examples=10)
@given(
    st.lists(st.text(",a\u00e9\U0001f6eb\r\n", max_size=10), min_size=50, max_size=100)
)
def test_text_expressions_match_python(spark, texts):
    text_col = col("text")
    result = create_local_dataframe(spark, "text string", zip(texts)).select(
        text_col,
        array(
            *(delimited.has_field_count(text_col, n_fields) for n_fields in (1, 2, 4))
        ),
        delimited.extract_field_range(text_col, 1, 2),
        delimited.split_lines(text_col),
    )
    for text, count_matches, field_range, lines in result.collect():
        fields = text.split(",")
        assert count_matches == [len(fields) == n_fields for n_fields in (1, 2, 4)]
        assert len(fields) < 3 or field_range == ",".join(fields[1:3])
        assert lines == text.splitlines()


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 30, 200_000, 0], ids=["stored", "measured", "salted"]
)
def test_all_join_strategies_return_same_rows(skewed, broadcast_bytes):
    lookup_df = skewed.where("key IS DISTINCT FROM '1'").groupBy("key").count()
    counts_by_key = dict(lookup_df.collect())
    joined_df = joins.attach(skewed, lookup_df, ["key"], broadcast_bytes)
    expected = [(*row, counts_by_key.get(row.key)) for row in skewed.collect()]
    assert sorted(map(tuple, joined_df.collect())) == expected


def test_join_above_broadcast_threshold_balances_skewed_keys(spark, skewed):
    lookup_df = skewed.groupBy("key").count()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = get_partition_sizes(
            joins.attach(skewed, lookup_df, ["key"], broadcast_bytes=0)
        )
    assert len(sizes) == 8 and max(sizes) < 1.2 * 30_000 / 8


def test_lookup_size_includes_string_bytes(spark):
    long_text_df = spark.range(10).withColumn("text", repeat(lit("\u00e9"), 1000))
    assert joins.measure_size_bytes(long_text_df) == 10 * (32 + 2000)


def test_row_numbers_are_consecutive_when_hot_key_spans_partitions(skewed):
    sorted_df = sort_and_checkpoint(skewed, ["key", "id"])
    assert max(get_partition_sizes(sorted_df)) < 10_000
    expected = sorted(skewed.collect(), key=lambda row: (row.key or "", row.id))
    actual = dict(with_row_numbers(sorted_df).select("id", "position").collect())
    assert actual == {row.id: position for position, row in enumerate(expected, 1)}


def test_rebalanced_lines_are_evenly_partitioned(spark, filled_dir):
    total = len(brute.table(filled_dir, "flight_lines"))
    rows = exports.rebalance_flight_lines(spark, filled_dir).collect()
    assert sorted(row.partition_id for row in rows) == list(range(192))
    assert (
        {row.total_lines for row in rows}
        == {total}
        == {sum(row.n_lines for row in rows)}
    )
    assert all(abs(row.n_lines - total / 192) <= 8 for row in rows)


def test_persisted_partitions_can_be_fetched_and_unpersisted(spark):
    duplicates_df = spark.range(500, numPartitions=2).select(lit("same").alias("line"))
    with Partitioned(duplicates_df, 7).keep(StorageLevel.DISK_ONLY) as partitioned:
        sizes = dict(partitioned.sizes().collect())
        assert partitioned.table.storageLevel == StorageLevel.DISK_ONLY
        assert (
            partitioned.partition(3).count() == sizes[3] and max(sizes.values()) <= 73
        )
    assert partitioned.table.storageLevel == StorageLevel.NONE


def test_each_route_maps_to_one_partition(spark, filled_dir):
    flights = brute.table(filled_dir, "flights")
    expected = Counter(zip(flights.origin, flights.dest))
    rows = exports.partition_by_route(spark, filled_dir).collect()
    assert (
        len(rows) == len(expected)
        and {row[:2]: row.n_flights for row in rows} == expected
    )
    partition_ids = {row.partition_id for row in rows}
    assert partition_ids <= set(range(192)) and len(partition_ids) >= min(
        96, len(expected) / 2
    )


def test_tree_reduction_recovers_from_task_failures(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_PARTS", 3)
    monkeypatch.setattr(blocks, "MAX_TASKS", 13)

    def fail_on_first_attempt():
        task = TaskContext.get()
        if task is not None and task.partitionId() == 1 and task.attemptNumber() == 0:
            raise RuntimeError("a task fails on purpose")

    def summarise(batch):
        fail_on_first_attempt()
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    def merge(a, b):
        fail_on_first_attempt()
        return a + b

    actual = blocks.reduce_blocks(
        spark.range(1000, numPartitions=20), summarise, (2,), merge
    )
    assert actual.tolist() == [1000, 499_500]


def test_tree_reduction_does_not_recompute_upstream_stages(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MERGE_PARTS", 3)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = (
        spark.range(1000, numPartitions=2)
        .mapInArrow(count_rows, "id bigint")
        .repartition(70)
    )
    assert blocks.reduce_blocks(df, lambda batch: np.array([len(batch)]), (1,)) == 1000
    assert rows_processed.value == 1000


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    facts_df = spark.range(15_000, numPartitions=12).selectExpr("int(id / 1e9) AS key")
    lookup_df = spark.range(3).selectExpr("int(id) AS key", "id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.attach(facts_df, lookup_df, ["key"], broadcast_bytes=0)
        sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 15_000 and max(sizes) <= 7500


def test_take_first_matching_skips_any_number_of_nonmatching_rows(spark):
    df = spark.range(5000).repartition(3)
    for min_id in 0, 100, 4000, 4999:
        actual = take_first_matching(df, "id", col("id") >= min_id, 2).collect()
        assert [row.id for row in actual] == list(range(min_id, 5000))[:2]


def test_rebalanced_lines_stay_cached_until_released(spark, tiny_dir):
    sizes = dict(
        row[:2] for row in exports.rebalance_flight_lines(spark, tiny_dir, 4).collect()
    )
    cached = Partitioned(read_table(spark, tiny_dir, "flight_lines"), 4)
    assert (
        cached.table.storageLevel.useMemory and cached.partition(2).count() == sizes[2]
    )
    cached.release()
    assert not cached.table.storageLevel.useMemory


def test_monthly_counts_accept_custom_month_list(spark, awkward_dir):
    months = inspection.month_list(spark, [(2009, 1), (1950, 6), (2009, 1)])
    result = inspection.count_flights_per_month(
        read_table(spark, awkward_dir, "flights"), months
    )
    assert sorted(map(tuple, result.collect())) == [(1950, 6, 0, 0), (2009, 1, 1, 1)]


def test_collect_returns_all_rows_or_raises_above_row_limit(spark):
    subset = Subset(spark.range(10))
    assert subset.size == len(subset.to_pandas()) == len(list(subset)) == 10
    assert len(collect_as_arrow(subset.rows, 10)) == 10
    with pytest.raises(TooManyRowsError):
        subset.to_pandas(max_rows=9)
    with pytest.raises(TooManyRowsError):
        collect_as_arrow(subset.rows, 9)
