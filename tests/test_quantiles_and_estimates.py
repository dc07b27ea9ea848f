"""Test exact order statistics against sorted data and approximations against error bounds."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    percentile,
    struct,
)

from stratafit.operators import selection
from stratafit.operators.quantiles import Histogram, quantiles_by
from stratafit.operators.sketches import frequent_keys
from stratafit.plans import estimates
from tests import brute

MAX_FLOAT = np.finfo(float).max


def vectors(spark, matrix):
    return spark.createDataFrame([(row,) for row in matrix.tolist()], "v array<double>")


@settings(max_examples=8)
@given(
    groups=st.lists(
        st.lists(st.integers(-(2**31), 2**31 - 1) | st.integers(0, 3)), max_size=30
    ),
    percent=st.integers(0, 100),
)
def test_grouped_quantiles_match_exact_arithmetic(spark, groups, percent):
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "key int, value int")
    actual = quantiles_by(df, ["key"], "value", {"q": percent / 100}).collect()
    assert sorted(row.key for row in actual) == [
        key for key, values in enumerate(groups) if values
    ]
    for key, n_valid, quantile in actual:
        assert n_valid == len(groups[key])
        lower_rank, weight_pct = divmod(percent * (n_valid - 1), 100)
        neighbours = sorted(groups[key])[lower_rank : lower_rank + 2]
        expected = (
            neighbours[0] * (100 - weight_pct) + neighbours[-1] * weight_pct
        ) / 100
        assert quantile == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("continuous", [True, False])
def test_histogram_handles_skewed_groups_with_duplicates_and_nulls(spark, continuous):
    input_df = spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'heavy' WHEN id % 7 > 0 THEN string(id % 10) END AS key",
        "CASE WHEN id % 4 = 1 THEN 0.25d WHEN id % 10 <> 2 THEN sin(id) END AS value",
    )
    histogram = Histogram(input_df, ["key"], "value", continuous=continuous)
    actual_df = histogram.agg(
        histogram.n_rows(),
        histogram.n_valid(),
        histogram.median(),
        histogram.quantile(0.9),
    )
    expected_df = input_df.groupBy("key").agg(
        count("*"), count("value"), F.median("value"), percentile("value", 0.9)
    )
    pairs = zip(
        *(df.orderBy("key").collect() for df in (actual_df, expected_df)), strict=True
    )
    assert all(
        tuple(actual) == pytest.approx(tuple(expected)) for actual, expected in pairs
    )


def test_select_ranks_is_exact_with_small_initial_sample(spark, monkeypatch):
    monkeypatch.setattr(selection, "GUIDE_ROWS", 2)
    rng, n = np.random.default_rng(0), 3000
    matrix = np.column_stack(
        [
            np.sort(rng.normal(size=n)),
            rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 308, n),
            1 + rng.integers(0, 500, n) * np.finfo(float).eps,
            rng.choice([-MAX_FLOAT, -0.0, 0.0, 5e-324, MAX_FLOAT], n),
            np.where(rng.random(n) < 1 / 3, 7.0, rng.exponential(10, n)),
        ]
    )
    ranks = [0, 1, 777, 1500, n - 1]
    actual = selection.select_ranks(
        vectors(spark, matrix), "v", 5, lambda _: ranks, n_cuts=16
    )
    assert actual.n == n
    assert (actual.values == np.sort(matrix, axis=0)[ranks].T).all()


def test_medians_do_not_overflow_or_underflow(spark):
    matrix = np.array([[MAX_FLOAT, 5e-324, 1.0], [MAX_FLOAT / 2, 5e-324, 2.0]])
    actual = selection.element_medians(vectors(spark, matrix), "v", 3)
    assert actual.values.ravel().tolist() == [MAX_FLOAT * 0.75, 5e-324, 1.5]


def test_approx_predictor_quantiles_are_within_rank_tolerance(spark, filled_dir):
    x, _, _ = brute.load_wide_matrix(filled_dir)
    rows = sorted(estimates.approx_predictor_quantiles(spark, filled_dir).collect())
    assert [row[:2] for row in rows] == [
        (j, p) for j in range(100) for p in (1, 25, 50, 75, 99)
    ]
    for j, percent, n_used, value in rows:
        assert n_used == len(x) and value in x[:, j]
        assert 100 * np.mean(x[:, j] < value) <= percent + 0.5
        assert 100 * np.mean(x[:, j] <= value) >= percent - 0.5
    assert (
        np.diff(np.reshape([row.approx_value for row in rows], (100, 5))) >= 0
    ).all()


def test_approx_medians_are_within_rank_tolerance(spark, filled_dir):
    flights = spark.read.parquet(f"{filled_dir}/flights.parquet").dropna(
        subset="arr_delay"
    )
    delays_df = flights.groupBy("carrier", "flight_month").agg(
        collect_list("arr_delay")
    )
    delays_by_key = {row[:2]: np.array(row[2]) for row in delays_df.collect()}
    actual = estimates.approx_median_delay(spark, filled_dir).collect()
    assert len(actual) == len(delays_by_key)
    for *key, n_valid, median in actual:
        group = delays_by_key[tuple(key)]
        assert n_valid == len(group) and median in group
        assert max(np.mean(group < median), np.mean(group > median)) <= 0.51


def test_approx_distinct_counts_are_within_tolerance(spark, filled_dir):
    flights = spark.read.parquet(f"{filled_dir}/flights.parquet")
    exact_df = flights.groupBy("flight_year").agg(
        count("*"),
        count_distinct(struct("origin", "dest")),
        count_distinct(struct("carrier", "flight_month", "origin", "dest")),
        count_distinct("tail_num"),
    )
    expected = {row[0]: row[1:] for row in exact_df.collect()}
    rows = estimates.approx_distinct_strata(spark, filled_dir).collect()
    actual = {row[0]: row[1:] for row in rows}
    assert actual.keys() == expected.keys()
    for year, counts in actual.items():
        assert counts[0] == expected[year][0]
        assert counts[1:] == pytest.approx(expected[year][1:], rel=0.03)


def test_approx_frequent_routes_are_complete_and_within_tolerance(spark, filled_dir):
    counts = brute.table(filled_dir, "flights").groupby(["origin", "dest"]).size()
    rows = estimates.approx_frequent_routes(spark, filled_dir).collect()
    actual = {row[:2]: row.approx_flights for row in rows}
    shares = counts / counts.sum()
    assert (
        set(shares[shares > 0.004].index)
        <= actual.keys()
        <= set(shares[shares >= 0.003].index)
    )
    assert all(
        abs(n - counts[route]) <= 0.001 * counts.sum() for route, n in actual.items()
    )


def test_frequent_keys_handles_cardinality_far_above_sketch_capacity(spark):
    key = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END")
    df = spark.range(300_000, numPartitions=12).select(key.alias("key"))
    actual = dict(frequent_keys(df, ["key"], min_share=0.013, error=0.004).collect())
    assert actual.keys() == {-1, -2}
    assert 100_000 <= actual[-1] <= 101_200 and 4000 <= actual[-2] <= 5200
