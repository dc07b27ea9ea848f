"""Tests for the two-factor crossed effects model against single-node reference solutions."""

import numpy as np
import pandas as pd
import pytest

from stratafit.models.crossed import fit_crossed_effects
from stratafit.plans.prediction import route_aircraft_effects
from tests import brute, samples


def backfit(first, second, y, ridge):
    """Return the count and effect per level of both factors, using alternating ridge updates."""
    (a, first_keys), (b, second_keys) = (
        pd.Series(first).factorize(),
        pd.Series(second).factorize(),
    )
    y = np.asarray(y - np.mean(y))
    v = np.zeros(len(second_keys))
    for _ in range(1000):
        u = np.bincount(a, y - v[b]) / (np.bincount(a) + ridge)
        v = np.bincount(b, y - u[a]) / (np.bincount(b) + ridge)
    return dict(
        zip(
            [*first_keys, *second_keys],
            zip([*np.bincount(a), *np.bincount(b)], [*u, *v]),
        )
    )


def assert_effects(rows, expected, tolerance):
    assert len(rows) == len(expected)
    for *key, n_used, effect in rows:
        assert (n_used, effect) == pytest.approx(expected[tuple(key)], abs=tolerance)


def test_route_and_aircraft_effects_match_reference(spark, filled_dir):
    flights = brute.table(filled_dir, "flights").query("-30 < arr_delay < 720")
    flights = flights.dropna(subset=["origin", "dest", "tail_num"])
    routes = [("route", *route, None) for route in zip(flights.origin, flights.dest)]
    aircraft = [("aircraft", None, None, tail_num) for tail_num in flights.tail_num]
    expected = backfit(routes, aircraft, flights.arr_delay, 10)
    assert_effects(route_aircraft_effects(spark, filled_dir).collect(), expected, 0.005)


def test_fit_handles_null_and_skewed_levels(spark):
    flights = [
        *samples.make_random_flights(300),
        samples.make_flight(origin=None, tail_num=None),
    ]
    flights += [
        samples.make_flight(dest=str(n), tail_num="UNKNOWN", arr_delay=n % 90)
        for n in range(900)
    ]
    df = spark.createDataFrame(
        samples.to_arrow_table("flights", samples.to_flight_rows(flights))
    )
    pdf = pd.DataFrame(flights)
    expected = backfit(
        [*zip(pdf.origin, pdf.dest)], [*zip(pdf.tail_num)], pdf.arr_delay, 2
    )
    fit = fit_crossed_effects(df, ["origin", "dest"], ["tail_num"], "arr_delay", 2.0)
    assert fit.converged
    assert_effects(fit.first.collect() + fit.second.collect(), expected, 0.005)


def test_fit_matches_exact_solution_after_many_iterations(spark):
    # Chained levels converge slowly because updates propagate one link per iteration.
    chain_df = spark.range(30).selectExpr(
        "id DIV 2 AS a", "(id + 1) DIV 2 AS b", "id * id % 17 AS y"
    )
    fit = fit_crossed_effects(chain_df, ["a"], ["b"], "y", 0.01, 1e-6)
    assert fit.converged and len(fit.changes) >= 14
    pdf = chain_df.toPandas()
    x = pd.get_dummies(pdf[["a", "b"]], columns=["a", "b"]).to_numpy(float)
    expected = np.linalg.solve(
        x.T @ x + 0.01 * np.eye(31), x.T @ (pdf.y - pdf.y.mean())
    )
    actual = [
        row.effect for df in (fit.first, fit.second) for row in sorted(df.collect())
    ]
    assert actual == pytest.approx(expected, abs=1e-6)


def test_fit_reports_non_convergence_at_max_iterations(spark, awkward_dir, caplog):
    flights = spark.read.parquet(f"{awkward_dir}/flights.parquet")
    fit = fit_crossed_effects(
        flights, ["origin"], ["tail_num"], "dep_delay", 1.0, max_iterations=1
    )
    assert not fit.converged and len(fit.changes) == 1
    assert "not converged" in caplog.text
