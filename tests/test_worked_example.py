"""Test queries against hand-computed results for five flights and eight raw CSV lines."""

import pytest

from stratafit.cli import discover_queries
from tests import samples
from tests.samples import HEADER, make_flight, line

FLIGHTS = [
    make_flight(arr_delay=1),
    make_flight(arr_delay=2, dep_delay=31),
    make_flight(arr_delay=9),
    make_flight(arr_delay=None, dest="SEA", dep_delay=None),
    make_flight(
        arr_delay=800, carrier="BB", origin="ORD", flight_year=1993, dep_delay=790
    ),
]
LINES = [
    HEADER,
    *(line(**flight) for flight in FLIGHTS),
    "cut,short",
    line(distance="1.5"),
]

# Query name -> (filter condition, columns to select, expected rows).
EXPECTED = {
    "audit_flight_files": ("true", "*", [("1992-00.csv.bz2", 8, 1, 1, 1, 5, 1)]),
    "rejected_flight_lines": (
        "true",
        "line_id, reason",
        [(7, "wrong_width"), (8, "bad_number")],
    ),
    "take_first_records": ("true", "line_id, route", [(2, "SFO-MCI"), (3, "SFO-MCI")]),
    "project_fields": (
        "line_id = 8",
        "*",
        [(8, 1992, 1, 1, "AA", 5, "SFO", "MCI", None)],
    ),
    "flag_valid_delays": (
        "line_id BETWEEN 4 AND 5",
        "*",
        [(4, "AA-1-SFO-MCI", 9.0, 1.0), (5, "0", 0.0, 0.0)],
    ),
    "month_coverage": ("n_flights > 0", "*", [(1992, 1, 4, 3), (1993, 1, 1, 1)]),
    "route_counts": (
        "true",
        "route, n_flights",
        [("ORD-MCI", 1), ("SFO-MCI", 4), ("SFO-SEA", 1)],
    ),
    "busiest_route": ("true", "*", [("SFO", "MCI", 4)]),
    "busiest_routes_by_year": (
        "flight_year = 1992",
        "route_rank, dest, n_flights, mean_delay",
        [(1, "MCI", 3, 4.0), (2, "SEA", 1, None)],
    ),
    "global_delay_totals": ("true", "*", [(5, 4, 812, 203.0, 2)]),
    "distinct_strata": ("true", "*", [(2, 3, 3, 2)]),
    "stratum_delay_summary": (
        "carrier = 'AA'",
        "n_valid, mean_delay, median_delay",
        [(4, 4.25, 3.5)],
    ),
    "stratum_delay_values": ("true", "delays", [([1, 2, 9],), ([800],)]),
    "airport_delay_report": (
        "true",
        "*",
        [
            ("ORD", 1993, None, 1, 800.0, 800.0, 1.0),
            ("SFO", 1992, "Bay", 4, 4.0, 2.0, 1 / 3),
        ],
    ),
    "join_lookups": (
        "flight_id > 3",
        "flight_id, carrier_name, origin_name, dest_name",
        [(4, "Alpha", "Bay", None), (5, None, None, None)],
    ),
    "join_origin_departures": (
        "line_id > 5",
        "origin, n_departures",
        [("ORD", 1), ("SFO", 5)],
    ),
    "delay_above_stratum_median": (
        "flight_id BETWEEN 3 AND 5",
        "*",
        [(3, 2.0, 7.0), (4, None, None), (5, 800.0, 0.0)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("example"),
        flights=samples.to_flight_rows(FLIGHTS),
        flight_lines=samples.to_line_rows(LINES),
        airports=[("SFO", "Bay", None, "CA", None, None)],
        carriers=[("AA", "Beta"), ("AA", "Alpha")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, example_dir, name):
    condition, columns, expected_rows = EXPECTED[name]
    df = (
        discover_queries()[name](spark, example_dir)
        .where(condition)
        .select(columns.split(", "))
    )
    assert sorted(df.collect()) == expected_rows
