"""Physical plan tests for scalability: scans, shuffles and Python execution."""

import re

import pytest

from stratafit.cli import discover_queries
from stratafit.operators import joins
from stratafit.plans.tables import read_table

QUERIES = discover_queries()


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_plan(query):
        df = QUERIES[query](spark, tiny_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_plan_operators(plan):
    """Return the plan's operator names from the scan upwards, excluding Project nodes."""
    return re.findall(r"^\(\d+\) (?!Project)(\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, n_shuffles",
    {
        "project_fields": 0,
        "flag_valid_delays": 0,
        "explode_file_records": 0,
        "collect_sfo_subset": 0,
        "take_first_records": 0,
        "score_flights": 0,
        "sample_flights": 0,
        "seeded_random_columns": 0,
        "audit_flight_files": 1,
        "screen_funnel": 1,
        "route_counts": 1,
        "busiest_route": 1,
        "stratum_mean_delay": 1,
        "missing_value_profile": 1,
        "flight_crossproduct": 1,
        "gradient_and_loss": 1,
        "approx_distinct_strata": 1,
        "stratum_delay_summary": 2,
        "origin_delay_quantiles": 2,
        "busiest_routes_by_year": 2,
    }.items(),
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    explain, name, n_shuffles
):
    nodes = get_plan_operators(explain(name))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, n_shuffles)
    assert not re.search("Python|Arrow|Pandas|Join", " ".join(nodes))
    shuffle_inputs = {
        nodes[i - 1] for i, node in enumerate(nodes) if node == "Exchange"
    }
    assert shuffle_inputs <= {
        "HashAggregate",
        "ObjectHashAggregate",
        "WindowGroupLimit",
    }


@pytest.mark.parametrize(
    "name", ["stratum_mean_delay", "screen_funnel", "project_fields"]
)
def test_line_is_split_only_once(explain, name):
    assert explain(name).count("split(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("flight_crossproduct")
    assert "GreaterThan(arr_delay,-30), LessThan(arr_delay,720)" in plan
    assert "ReadSchema: struct<day_of_week:int,arr_delay:int,distance:int>" in plan


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 50_000])
def test_small_lookup_is_broadcast_without_shuffle(
    spark, tiny_dir, explain, broadcast_bytes
):
    airports = read_table(spark, tiny_dir, "airports").withColumnRenamed(
        "airport_code", "origin"
    )
    flights = read_table(spark, tiny_dir, "flights")
    nodes = get_plan_operators(
        explain(joins.attach(flights, airports, ["origin"], broadcast_bytes))
    )
    assert "BroadcastHashJoin" in nodes and "Exchange" not in nodes


def test_take_first_records_pushes_down_line_id_filter(explain):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(line_id", explain("take_first_records")
    )
