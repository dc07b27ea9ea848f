"""Test logistic and additive models against optimality conditions and held-out outcomes."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, when

from stratafit.airline import DISTANCE, LATE_DESIGN, with_late_label
from stratafit.models.additive import AdditiveModel, fit_additive
from stratafit.models.design import Design, VectorDesign
from stratafit.models.evaluation import classifier_quality
from stratafit.models.logistic import fit_logistic, fit_vector_logistic
from stratafit.models.quadratic import Penalty
from stratafit.plans import cancellations, prediction, wide
from stratafit.plans.tables import read_table
from tests import brute, samples
from tests.brute import TERMS, by_term, pivot_history


def probability(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def reference_newton_fit(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(x @ beta)
        information = (x.T * p * (1 - p)) @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    return beta, np.linalg.inv(information)


def make_flights_df(spark, flights):
    return spark.createDataFrame(
        samples.to_arrow_table("flights", samples.to_flight_rows(flights))
    )


def test_late_departure_fit_matches_maximum_likelihood_estimate(spark, filled_dir):
    x, y = brute.build_late_departure_matrix(brute.parse_numeric_fields(filled_dir))
    result = prediction.logistic_late_departure(spark, filled_dir)
    assert_allclose(by_term(result), reference_newton_fit(x, y)[0], atol=1e-10)
    assert set(by_term(result, "n_used")) == {len(y)}


def test_iterations_converge_to_reference_fit(spark, data_dir):
    iterations = prediction.logistic_iterations(spark, data_dir)
    expected = reference_newton_fit(
        *brute.build_late_departure_matrix(brute.parse_numeric_fields(data_dir))
    )[0]
    assert_allclose(
        pivot_history(iterations, "iteration", "term", "estimate", TERMS)[-1], expected
    )
    assert (
        pivot_history(iterations, "iteration", "term", "abs_change", TERMS)[-1, 0]
        < 1e-7
    )
    assert iterations.first().converged


def test_covariance_is_inverse_fisher_information(spark, filled_dir):
    expected = reference_newton_fit(
        *brute.build_late_departure_matrix(brute.table(filled_dir, "flights"))
    )[1]
    rows = prediction.logistic_covariance(spark, filled_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert len(actual) == 64
    for (term_a, term_b), (covariance, std_error) in actual.items():
        assert covariance == pytest.approx(
            expected[TERMS.index(term_a), TERMS.index(term_b)], rel=1e-7
        )
        assert covariance == actual[term_b, term_a][0]
        assert std_error == (
            pytest.approx(covariance**0.5) if term_a == term_b else None
        )


@pytest.mark.parametrize(
    "change",
    [
        lambda flight: {"dep_delay": 0},
        lambda flight: {"distance": 777},
        lambda flight: {"day_of_week": max(flight["day_of_week"], 2)},
        lambda flight: {"dep_delay": 0} if flight["day_of_week"] == 1 else {},
        lambda flight: {"dep_delay": 99} if flight["day_of_week"] == 4 else {},
        lambda flight: {"dep_delay": 99 if flight["distance"] > 1500 else 0},
    ],
    ids=[
        "one label",
        "one distance",
        "no Monday",
        "punctual day",
        "late day",
        "far is late",
    ],
)
def test_fit_does_not_converge_without_unique_finite_mle(spark, caplog, change):
    flights_df = make_flights_df(
        spark, [flight | change(flight) for flight in samples.make_random_flights(300)]
    )
    fit = fit_logistic(with_late_label(flights_df), LATE_DESIGN)
    assert not fit.converged and fit.covariance is None
    assert "no logistic fit" in caplog.text


@pytest.mark.parametrize("dep_delay", [0, 99])
def test_fit_converges_despite_distance_outlier(spark, dep_delay):
    outlier = samples.make_flight(distance=999_999_999, dep_delay=dep_delay)
    flights = [
        flight
        for flight in [*samples.make_random_flights(300), outlier]
        if flight["arr_delay"] > -30
    ]
    fit = fit_logistic(with_late_label(make_flights_df(spark, flights)), LATE_DESIGN)
    x, y = brute.build_late_departure_matrix(pd.DataFrame(flights))
    assert fit.converged
    assert_allclose(x.T @ (y - probability(x @ fit.coefficients)), 0, atol=1e-6)


def test_fit_converges_when_probabilities_for_one_weekday_saturate_double_precision(
    spark,
):
    non_sunday_flights = [
        flight
        | {"dep_delay": flight["dep_delay"] + flight["distance"] // 100, "arr_delay": 0}
        for flight in samples.make_random_flights(300)
        if flight["day_of_week"] < 7
    ]
    sunday_flights = [
        samples.make_flight(day_of_week=7, distance=d, dep_delay=d - 500)
        for d in (500, 999_999_500)
    ]
    fit = fit_logistic(
        with_late_label(make_flights_df(spark, non_sunday_flights + sunday_flights)),
        LATE_DESIGN,
    )
    x, y = brute.build_late_departure_matrix(pd.DataFrame(non_sunday_flights))
    beta = reference_newton_fit(x[:, :-1], y)[0]
    assert fit.converged
    # Sunday's log-odds are zero at the midpoint of its two flight distances.
    assert_allclose(fit.coefficients, [*beta, -500_000 * beta[1] - beta[0]], rtol=1e-8)


def test_custom_design_is_fitted_by_reweighted_least_squares(spark):
    flights = [
        flight
        for flight in samples.make_random_flights(300)
        if flight["arr_delay"] > -30
    ]
    fit = fit_logistic(
        with_late_label(make_flights_df(spark, flights)), Design("late", (DISTANCE,))
    )
    x, y = brute.build_late_departure_matrix(pd.DataFrame(flights))
    for actual, expected in zip(
        (fit.coefficients, fit.covariance), reference_newton_fit(x[:, :2], y)
    ):
        assert_allclose(actual, expected, rtol=1e-6)


def test_wide_logistic_fit_satisfies_ridge_optimality_conditions(spark, filled_dir):
    x, y, _ = brute.load_wide_matrix(filled_dir)
    result = wide.logistic_wide(spark, filled_dir)
    beta = by_term(result, terms=brute.WIDE_TERMS)
    p = probability(beta[0] + x @ beta[1:])
    neg_gradient = ((y > 0) - p) @ np.c_[np.ones(len(y)), brute.standardised(x)]
    assert_allclose(neg_gradient, [0, *(beta[1:] * x.std(axis=0))], atol=1e-6)
    assert result.first()[2:] == pytest.approx(
        (len(y), -np.log(np.where(y > 0, p, 1 - p)).mean())
    )


def test_unpenalised_fit_does_not_converge_on_separable_data(spark):
    df = spark.range(20).selectExpr("array(id * 1d, 3d) AS x", "id")
    design = VectorDesign("y", "x", 2)
    nonseparable_fit, _ = fit_vector_logistic(
        df.selectExpr("x", "double(id * id % 7 < id / 3) AS y"), design
    )
    ids = np.arange(20)
    assert_allclose(
        nonseparable_fit.coefficients,
        [*reference_newton_fit(np.c_[ids**0, ids], ids**2 % 7 < ids / 3)[0], 0],
    )
    separable_fit, _ = fit_vector_logistic(
        df.selectExpr("x", "double(id > 9) AS y"), design, max_iterations=15
    )
    assert nonseparable_fit.converged and not separable_fit.converged


def test_cancellation_study_matches_poisson_fit_on_airport_days(spark, filled_dir):
    flights = brute.table(filled_dir, "flights").query(
        "cancelled in (0, 1) and 1 <= day_of_week <= 7"
    )
    grouped = flights.dropna(subset="distance").groupby(
        [*cancellations.AIRPORT_DAY], dropna=False
    )
    airport_days = grouped.agg(
        n=("cancelled", "size"), k=("cancelled", "sum"), distance=("distance", "mean")
    )
    x, _ = brute.build_arrival_delay_matrix(
        airport_days.reset_index().assign(arr_delay=0)
    )
    result = cancellations.cancellation_count_study(spark, filled_dir)
    y = airport_days.k.to_numpy()
    mu = airport_days.n.to_numpy() * np.exp(x @ by_term(result))
    assert_allclose((y - mu) @ x, 0, atol=1e-8)
    assert_allclose(
        by_term(result, "std_error") ** 2, np.diag(np.linalg.inv(x.T * mu @ x))
    )
    assert result.first()[3:] == pytest.approx(
        (len(y), ((y - mu) ** 2 / mu).sum() / (len(y) - 8))
    )


def test_auc_distinguishes_very_small_probabilities(spark):
    df = spark.createDataFrame(
        [(9e-6, 1), (1e-6, 0), (1e-6, 0), (0.5, None)], "p double, y int"
    )
    assert classifier_quality(df, "p", "y", 0.5).first().auc == 1.0


def test_logistic_lasso_satisfies_kkt_conditions(spark, filled_dir):
    flights = (
        brute.table(filled_dir, "flights").dropna(subset="dep_delay").convert_dtypes()
    )
    rows = prediction.logistic_lasso(spark, filled_dir).collect()
    (intercept_row,) = [
        row for row in rows if row.factor == row.factor_value == "intercept"
    ]
    rows.remove(intercept_row)
    factor_values = {
        name: flights[name].astype("string") for name in prediction.SELECTION_FACTORS
    }
    observed_levels = [
        (name, value)
        for name, values in factor_values.items()
        for value in values.dropna().unique()
    ]
    assert sorted(row[:2] for row in rows) == sorted(observed_levels)
    indicators = (factor_values[row.factor] == row.factor_value for row in rows)
    x = np.column_stack(
        [indicator.to_numpy(float, na_value=0) for indicator in indicators]
    )
    assert [intercept_row.n_used, *(row.n_used for row in rows)] == [
        len(x),
        *x.sum(axis=0),
    ]
    beta = np.array([row.estimate for row in rows])
    residual = (flights.dep_delay > 30).to_numpy(float) - probability(
        intercept_row.estimate + x @ beta
    )
    neg_gradient = x.T @ residual / len(x) - 0.001 * 0.01 * beta
    assert abs(residual.mean()) < 1e-7 and beta.any()
    assert_allclose(
        neg_gradient[beta != 0], 0.00099 * np.sign(beta[beta != 0]), atol=1e-7
    )
    assert (np.abs(neg_gradient[beta == 0]) < 0.00099 + 1e-7).all()


def test_single_class_labels_give_empty_lasso_result_but_valid_forecast(
    spark, tmp_path
):
    on_time_flights = [
        flight | {"dep_delay": 0} for flight in samples.make_random_flights(60)
    ]
    data_dir = samples.write_tables(
        tmp_path, flights=samples.to_flight_rows(on_time_flights)
    )
    assert prediction.logistic_lasso(spark, data_dir).isEmpty()
    probabilities = [
        row.p_late for row in prediction.late_departure_model(spark, data_dir).collect()
    ]
    assert probabilities and all(0 < p < 0.05 for p in probabilities)


def test_linear_additive_model_matches_ridge_regression_on_indicators(spark):
    flights = [*samples.make_random_flights(200), samples.make_flight(carrier=None)]
    factors = ["carrier", "day_of_week"]
    flights_df = make_flights_df(spark, flights)
    ridge = Penalty(7.0, mixing=0.0)
    fit = fit_additive(
        flights_df, factors, "arr_delay", False, ridge, per_row=False, tolerance=0
    )
    flights_pdf = pd.DataFrame(flights)
    x = np.c_[
        np.ones(len(flights_pdf)), pd.get_dummies(flights_pdf[factors], columns=factors)
    ]
    beta = np.linalg.solve(
        x.T @ x + np.diag([0] + [7] * 10), x.T @ flights_pdf.arr_delay
    )
    predicted = (
        fit.model.score(flights_df, "p").orderBy("flight_id").select("p").collect()
    )
    assert_allclose(np.ravel(predicted), x @ beta)


def join_outcomes(predictions, data_dir):
    holdout = brute.table(data_dir, "flights").query("flight_year >= 2006")
    scored = predictions.toArrow().to_pandas()
    assert sorted(scored.flight_id) == sorted(holdout.flight_id)
    assert np.isfinite(scored.iloc[:, 1]).all()
    return holdout.merge(scored)


def test_late_departure_forecast_beats_training_rate_baseline(spark, data_dir):
    flights = brute.table(data_dir, "flights").dropna(subset="dep_delay")
    base_rate = (flights.query("flight_year <= 2005").dep_delay > 30).mean()
    holdout = join_outcomes(prediction.late_departure_model(spark, data_dir), data_dir)
    holdout = holdout.dropna(subset="dep_delay")
    is_late = holdout.dep_delay > 30
    loss, baseline = (
        -np.log(np.where(is_late, p, 1 - p)).mean() for p in (holdout.p_late, base_rate)
    )
    auc = (holdout.p_late.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc >= 0.62 and loss <= 0.98 * baseline
    reported = prediction.late_departure_holdout(spark, data_dir).first()
    assert tuple(reported) == pytest.approx(
        (len(holdout), loss, baseline, auc), rel=1e-9
    )


def test_arrival_delay_forecast_beats_training_mean_baseline(spark, data_dir):
    delay_filter = "-30 < arr_delay < 720"
    training = brute.table(data_dir, "flights").query(
        f"flight_year <= 2005 and {delay_filter}"
    )
    holdout = join_outcomes(
        prediction.arrival_delay_model(spark, data_dir), data_dir
    ).query(delay_filter)
    rmse, baseline = (
        np.sqrt(np.mean((holdout.arr_delay - predicted) ** 2))
        for predicted in (holdout.predicted_delay, training.arr_delay.mean())
    )
    assert rmse <= 0.99 * baseline
    reported = prediction.arrival_delay_holdout(spark, data_dir).first()
    assert tuple(reported) == pytest.approx((len(holdout), rmse, baseline))


def test_forecasts_cover_flights_with_nulls_and_unseen_codes(spark, awkward_dir):
    join_outcomes(prediction.arrival_delay_model(spark, awkward_dir), awkward_dir)
    probabilities = join_outcomes(
        prediction.late_departure_model(spark, awkward_dir), awkward_dir
    ).p_late
    assert probabilities.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize(
    "target", [prediction.LATE_DEPARTURE, prediction.ARRIVAL_DELAY]
)
def test_saved_model_reproduces_predictions_without_holdout_leakage(
    spark, awkward_dir, tmp_path, target
):
    flights_df = read_table(spark, awkward_dir, "flights")
    expected = dict(prediction.forecast(flights_df, target).predictions.collect())
    is_holdout = col("flight_year") >= 2006
    masked_df = flights_df.withColumns(
        {
            name: when(is_holdout, 444).otherwise(col(name))
            for name in ("arr_delay", "dep_delay")
        }
    )
    prediction.forecast(masked_df, target).model.table(spark).write.parquet(
        str(tmp_path / "model")
    )
    model = AdditiveModel.from_table(spark.read.parquet(str(tmp_path / "model")))
    scored_df = prediction.predict_from_schedule(
        masked_df.where(is_holdout), model, "p"
    )
    assert dict(scored_df.select("flight_id", "p").collect()) == pytest.approx(expected)
