"""Compare queries with their reference SQL, where defined, on typical and edge-case data."""

import importlib
import importlib.util

import pytest

from stratafit.cli import discover_queries
from tests.compare import assert_matches_sql


def sql_of(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(filter(sql_of, QUERIES))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))
FIXED_ROW_COUNTS = {
    "rebalance_flight_lines": 192,
    "late_departure_holdout": 1,
    "arrival_delay_holdout": 1,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(QUERIES[name](spark, any_dir), sql_of(name), any_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_preserves_schema_on_empty_input(
    spark, tiny_dir, empty_dir, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
    assert result_df.dtypes == QUERIES[name](spark, tiny_dir).dtypes
