"""Test moments, least squares and descent solvers against row-level NumPy references."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from stratafit.airline import DELAY_DESIGN
from stratafit.models import moments as moments_module
from stratafit.models.descent import coordinate_descent, gradient_descent
from stratafit.models.design import Design, Factor, Numeric, VectorDesign
from stratafit.models.least_squares import solve_min_norm, solve
from stratafit.models.moments import (
    Moments,
    pool_leave_one_out,
    compute_design_moments,
    pool_moments,
    compute_vector_moments,
)
from stratafit.models.quadratic import NoUniqueSolutionError
from stratafit.models.scaling import standardise
from stratafit.plans import (
    incremental,
    incremental_sql,
    regression,
    regression_sql,
    wide,
)
from tests import brute, samples
from tests.brute import TERMS, WIDE_TERMS, by_term, pivot_history
from tests.compare import assert_matches_sql


def write_flight_tables(data_dir, flights):
    lines = samples.to_line_rows(samples.line(**flight) for flight in flights)
    return samples.write_tables(
        data_dir, flights=samples.to_flight_rows(flights), flight_lines=lines
    )


@given(st.lists(st.integers(0, 50), max_size=5))
def test_moments_are_independent_of_partitioning(split_points):
    rows = np.random.default_rng(0).normal(1e9, 1, size=(50, 3))
    rows[:, 1] = 0.1
    merged = pool_moments(
        [Moments.of(partition) for partition in np.split(rows, sorted(split_points))]
    )
    assert merged.n == 50
    assert_allclose(
        merged.scatter, 50 * np.cov((rows - rows[0]).T, bias=True), atol=1e-4
    )
    assert (merged.mean[1], merged.sd[1]) == (0.1, 0.0)


def test_leave_one_out_sd_is_zero_when_column_varies_only_in_held_out_fold():
    folds = [
        np.array([[0.1, 1.0], [0.1, 2.0]]),
        np.array([[0.7, 5.0]]),
        np.array([[0.1, 4.0]]),
    ]
    training_moments = pool_leave_one_out([Moments.of(fold) for fold in folds])
    assert [moments.n for moments in training_moments] == [2, 3, 3]
    assert training_moments[1].sd[0] == 0.0
    assert_allclose(training_moments[0].mean, [0.4, 4.5])


@pytest.mark.parametrize("max_local_cells", [1000, 1])
def test_design_and_vector_moments_match_local_moments(
    spark, monkeypatch, max_local_cells
):
    monkeypatch.setattr(moments_module, "MAX_LOCAL_CELLS", max_local_cells)
    flights_df = spark.createDataFrame(
        samples.to_arrow_table(
            "flights", samples.to_flight_rows(samples.make_random_flights(300))
        )
    )
    carrier = Factor("carrier", ("AA", "BB"), "carrier_")
    design = Design(
        "arr_delay", (carrier, *DELAY_DESIGN.predictors, Numeric("dep_delay"))
    )
    matrix = np.array(
        design.usable(flights_df).select(*design.columns()[1:], "arr_delay").collect()
    )
    vectors_df = spark.createDataFrame(
        [(r[:-1], r[-1]) for r in matrix.tolist()], ["x", "y"]
    )
    for actual in (
        compute_design_moments(flights_df, design),
        compute_vector_moments(vectors_df.repartition(13), VectorDesign("y", "x", 9)),
    ):
        assert_allclose(Moments.pack(actual), Moments.of(matrix).pack(), atol=1e-8)


def test_rank_deficient_design_raises_but_has_min_norm_fit():
    x = np.random.default_rng(0).normal(size=(30, 3))
    x[:, 2] = x[:, 0] - 3 * x[:, 1]
    y = x[:, 0] + np.sin(np.arange(30))
    moments = Moments.of(np.c_[x, y])
    with_intercept = np.c_[np.ones(30), x]
    with pytest.raises(NoUniqueSolutionError, match="rank deficient"):
        solve(moments)
    expected = with_intercept @ np.linalg.lstsq(with_intercept, y)[0]
    assert_allclose(with_intercept @ solve_min_norm(moments), expected)


def test_one_mile_of_variation_makes_the_fit_unique(spark, tmp_path):
    same_distance = [
        samples.make_flight(day_of_week=1 + n % 7, arr_delay=n % 11)
        for n in range(7000)
    ]
    assert regression.ols_standard_errors(
        spark, write_flight_tables(tmp_path / "same", same_distance)
    ).isEmpty()
    varied_dir = write_flight_tables(
        tmp_path / "varied",
        [*same_distance, samples.make_flight(distance=1500, arr_delay=9)],
    )
    expected = np.linalg.lstsq(
        *brute.build_arrival_delay_matrix(brute.table(varied_dir, "flights"))
    )[0]
    assert_allclose(
        by_term(regression.ols_standard_errors(spark, varied_dir)), expected, rtol=1e-6
    )


def test_exact_fit_has_zero_standard_errors_and_requires_more_rows_than_terms(
    spark, tmp_path
):
    flights = [
        samples.make_flight(
            day_of_week=1 + n % 7, distance=300 * n, arr_delay=3 * n + n % 7
        )
        for n in range(9)
    ]
    rows = regression.ols_standard_errors(
        spark, write_flight_tables(tmp_path / "nine", flights)
    ).collect()
    assert {(row.std_error, row.t_value) for row in rows} == {(0.0, None)}
    too_few_rows_dir = write_flight_tables(tmp_path / "eight", flights[:8])
    assert regression.ols_standard_errors(spark, too_few_rows_dir).isEmpty()


def test_yearly_fits_match_sql_for_extreme_and_null_years(spark, tmp_path):
    years = [-(2**31), -1, 0, 1999, 2000, 65_535, 65_536, 2**31 - 1, None]
    flights = [
        flight | {"flight_year": years[n % 9]}
        for n, flight in enumerate(samples.make_random_flights(150))
    ]
    data_dir = write_flight_tables(tmp_path, flights)
    for query, sql in [
        (regression.ols_leave_year_out, regression_sql.OLS_LEAVE_YEAR_OUT),
        (incremental.ols_yearly_refit, incremental_sql.OLS_YEARLY_REFIT),
    ]:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_ols_covariance_matches_numpy(spark, filled_dir):
    x, y = brute.build_arrival_delay_matrix(brute.table(filled_dir, "flights"))
    expected = np.linalg.lstsq(x, y)[1] / (len(y) - 8) * np.linalg.inv(x.T @ x)
    actual = regression.ols_covariance(spark, filled_dir).collect()
    assert len(actual) == 64
    for term_a, term_b, covariance, std_error in actual:
        assert covariance == pytest.approx(
            expected[TERMS.index(term_a), TERMS.index(term_b)]
        )
        assert std_error == (
            pytest.approx(covariance**0.5) if term_a == term_b else None
        )


def test_coordinate_descent_sweeps_match_reference_solver(spark, filled_dir):
    x, y = brute.build_arrival_delay_matrix(brute.parse_numeric_fields(filled_dir))
    beta, expected = np.zeros(8), []
    for _ in range(99):
        for j, column in enumerate(x.T):
            beta[j] += column @ (y - x @ beta) / (column @ column)
        expected.append(beta.copy())
    result = regression.ols_coordinate_descent(spark, filled_dir)
    assert_allclose(
        pivot_history(result, "sweep", "term", "estimate", TERMS), expected, atol=1e-9
    )
    changes = np.abs(np.diff(expected, axis=0, prepend=0)).sum(axis=1)
    assert_allclose(
        pivot_history(result, "sweep", "term", "abs_change", TERMS)[:, 0],
        changes,
        atol=1e-9,
    )


def test_coordinate_descent_leaves_absent_terms_at_zero_and_can_stop_early(
    spark, tmp_path
):
    weekday_flights = [
        flight
        for flight in samples.make_random_flights(200)
        if flight["day_of_week"] < 6
    ]
    result = regression.ols_coordinate_descent(
        spark, write_flight_tables(tmp_path, weekday_flights), 999, 1e-3
    )
    assert not pivot_history(
        result, "sweep", "term", "estimate", ["day6", "day7"]
    ).any()
    changes = pivot_history(result, "sweep", "term", "abs_change", TERMS)[:, 0]
    assert changes[-1] < 1e-3 <= changes[:-1].min()


def test_gradient_descent_steps_match_reference_solver(spark, filled_dir):
    x, y = brute.build_arrival_delay_matrix(brute.parse_numeric_fields(filled_dir))
    path = [np.append(y.mean(), np.zeros(7))]
    for _ in range(299):
        path.append(path[-1] + 0.4 * x.T @ (y - x @ path[-1]) / len(y))
    result = regression.ols_gradient_descent(spark, filled_dir)
    assert_allclose(
        pivot_history(result, "step", "term", "estimate", TERMS), path[1:], 1e-8, 1e-9
    )
    rmses = [np.sqrt(np.mean((y - x @ beta) ** 2)) for beta in path[1:]]
    assert_allclose(
        pivot_history(result, "step", "term", "rmse", TERMS)[:, 0], rmses, 1e-9
    )
    changes = np.abs(np.diff(path, axis=0)).sum(axis=1)
    assert_allclose(
        pivot_history(result, "step", "term", "abs_change", TERMS)[:, 0], changes, 1e-7
    )


def test_gradient_descent_reports_divergence(caplog):
    moments = Moments.of(np.random.default_rng(0).normal(3, 1, size=(50, 3)))
    assert not gradient_descent(moments, 5000, 0.05).diverged
    assert gradient_descent(moments, 5000, 0.4).diverged
    assert "diverges" in caplog.text


def test_all_solvers_agree():
    moments = Moments.of(np.random.default_rng(0).normal(1, 1, size=(50, 4)))
    for trace in (
        coordinate_descent(moments, 10_000, tolerance=1e-13),
        gradient_descent(moments, 10_000, 8.0, downhill_only=True, tolerance=1e-13),
    ):
        assert trace.converged
        assert_allclose(trace.coefficients, solve(moments).coefficients)


def test_backtracking_halves_step_size_when_loss_would_increase(spark, filled_dir):
    x, y, _ = brute.load_wide_matrix(filled_dir)
    z = np.c_[np.ones(len(y)), brute.standardised(x)]
    beta = np.append(y.mean(), np.zeros(100))
    step_size = 0.4
    expected = []
    for _ in range(50):
        neg_gradient = z.T @ (y - z @ beta) / len(y)
        while np.sum((y - z @ (beta + step_size * neg_gradient)) ** 2) > np.sum(
            (y - z @ beta) ** 2
        ):
            step_size /= 2
        beta = beta + step_size * neg_gradient
        expected.append([*beta, step_size, np.sqrt(np.mean((y - z @ beta) ** 2))])
    result = wide.gradient_descent_downhill(spark, filled_dir)
    estimates, step_sizes, rmses = (
        pivot_history(result, "step", "term", c, WIDE_TERMS)
        for c in ("estimate", "step_size", "rmse")
    )
    assert_allclose(
        np.c_[estimates, step_sizes[:, 0], rmses[:, 0]], expected, atol=1e-9
    )
    assert step_size < 0.4 and (np.diff(rmses[:, 0]) <= 0).all()


def test_multi_pass_descent_matches_moment_based_descent(spark, filled_dir):
    by_passes = wide.gradient_descent_by_passes(spark, filled_dir, step_size=3.0)
    by_moments = wide.gradient_descent_downhill(spark, filled_dir, step_size=3.0)
    for column in "estimate", "step_size", "rmse":
        actual, expected = (
            pivot_history(df, "step", "term", column, WIDE_TERMS)
            for df in (by_passes, by_moments)
        )
        assert_allclose(actual, expected, atol=1e-9)


def test_wide_ols_excludes_constant_predictors(spark, filled_dir):
    x, y, _ = brute.load_wide_matrix(filled_dir)
    is_fitted = np.append(True, np.ptp(x, axis=0) > 0)
    design = np.c_[np.ones(len(y)), x][:, is_fitted]
    estimates, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.linalg.norm(np.linalg.pinv(design), axis=1) * np.sqrt(
        rss / (len(y) - is_fitted.sum())
    )
    result = wide.ols_wide(spark, filled_dir)
    for column, expected in ("estimate", estimates), ("std_error", std_errors):
        actual = by_term(result, column, WIDE_TERMS)
        assert_allclose(actual[is_fitted], expected, rtol=1e-6)
        assert np.isnan(actual[~is_fitted]).all() and not is_fitted.all()


@pytest.mark.parametrize("n_rows", [1, 50, 100])
def test_wide_ols_requires_more_rows_than_terms(spark, tmp_path, n_rows):
    rows = samples.to_observation_rows(*samples.make_random_observations(n_rows))
    assert wide.ols_wide(
        spark, samples.write_tables(tmp_path, observations=rows)
    ).isEmpty()


def test_new_rows_can_be_standardised_with_training_moments(spark):
    design = VectorDesign("y", "x", 2)
    schema = "id int, x array<double>, y double"
    training_df = spark.createDataFrame(
        [(1, [1.0, 0.1], 0.0), (2, [5.0, 0.1], 9.0)], schema
    )
    moments = standardise(training_df, design).moments
    assert (moments.mean[:2].tolist(), moments.sd[:2].tolist()) == (
        [3.0, 0.1],
        [2.0, 0.0],
    )
    scaled = standardise(
        spark.createDataFrame([(3, [7.0, 0.1], 4.0)], schema), design, moments
    )
    assert tuple(scaled.rows.first()) == (3, 4.0, [4.0, 0.0], [2.0, 0.0])


def test_slope_is_recovered_despite_distance_outlier(spark, tmp_path):
    inliers = [
        samples.make_flight(
            day_of_week=day, distance=500 + 10 * step, arr_delay=day + 3 * step
        )
        for day in range(1, 7)
        for step in range(3)
    ]
    flights = [*inliers, samples.make_flight(day_of_week=7, distance=999_999_999)]
    flights += [flight | {"flight_year": 2000} for flight in flights]
    data_dir = samples.write_tables(tmp_path, flights=samples.to_flight_rows(flights))
    for query in (
        regression.ols_by_carrier,
        regression.ols_standard_errors,
        regression.bootstrap_resamples,
        incremental.ols_yearly_refit,
    ):
        slopes = [
            row.estimate
            for row in query(spark, data_dir).where("term = 'distance'").collect()
        ]
        assert slopes and slopes == pytest.approx([300] * len(slopes), rel=1e-6)
    rmses = [
        row.test_rmse
        for row in regression.ols_leave_year_out(spark, data_dir).collect()
    ]
    assert rmses == pytest.approx([0, 0], abs=1e-4)


def test_large_distances_collinear_with_weekday_give_null_estimates(spark, tmp_path):
    flights = [
        samples.make_flight(
            flight_year=year,
            day_of_week=day,
            distance=999_999_990 + day,
            arr_delay=year,
        )
        for year in range(1, 8)
        for day in range(1, 8)
    ]
    data_dir = samples.write_tables(tmp_path, flights=samples.to_flight_rows(flights))
    assert {
        row.estimate for row in incremental.ols_yearly_refit(spark, data_dir).collect()
    } == {None}


def test_influence_measures_match_hat_matrix_reference(spark, filled_dir):
    x, y, ids = brute.load_wide_matrix(filled_dir)
    basis = np.linalg.qr(
        np.c_[np.ones(len(y)), brute.standardised(x)[:, np.ptp(x, axis=0) > 0]]
    ).Q
    leverages = (basis**2).sum(axis=1)
    residuals = y - basis @ (y @ basis)
    p = basis.shape[1]
    std_residuals = residuals / np.sqrt(
        residuals @ residuals / (len(y) - p) * (1 - leverages)
    )
    expected = np.c_[
        leverages, std_residuals, std_residuals**2 * leverages / (p * (1 - leverages))
    ]
    actual = wide.regression_influence(spark, filled_dir).toPandas().set_index("obs_id")
    assert len(actual) == len(y)
    assert_allclose(actual.loc[ids], expected, rtol=1e-6, atol=1e-10)


def test_sole_row_varying_a_predictor_has_unit_leverage_and_null_residual(
    spark, tmp_path
):
    x, y = samples.make_random_observations(120)
    x[0, -1] = 5.0
    data_dir = samples.write_tables(
        tmp_path, observations=samples.to_observation_rows(x, y)
    )
    assert tuple(min(wide.regression_influence(spark, data_dir).collect())) == (
        0,
        pytest.approx(1),
        None,
        None,
    )
