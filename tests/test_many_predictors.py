"""Test models with route, aircraft and date effects against local block coordinate descent."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from stratafit import airline
from stratafit.models.additive import fit_additive, fit_path
from stratafit.models.quadratic import Penalty
from stratafit.models.stochastic import MiniBatchSampler, fit_indicator_sgd
from stratafit.plans import many_predictors, prediction
from stratafit.plans.tables import read_table
from tests import brute


def positions(flights, terms):
    """Return each flight's row index in ``terms`` per factor, and the flight count per index.

    Null factor values map to the sentinel index ``len(terms)``.
    """
    index_by_level = {
        key: n for n, key in enumerate(zip(terms.factor, terms.factor_value))
    }
    term_indices = []
    for factor, columns in many_predictors.FACTOR_COLUMNS.items():
        parts = flights[list(columns)].convert_dtypes().astype("string")
        values = sum(("-" + parts[name] for name in columns[1:]), parts[columns[0]])
        term_indices.append(
            [
                len(terms) if value is pd.NA else index_by_level[factor, value]
                for value in values
            ]
        )
    counts = np.bincount(np.ravel(term_indices), minlength=len(terms) + 1)
    assert (counts[:-1] == terms.n_used).all()
    return np.array(term_indices), counts


def split_intercept(terms):
    is_intercept = terms.factor == "intercept"
    return terms[is_intercept].iloc[0], terms[~is_intercept]


def test_every_lasso_path_step_is_near_optimal(spark, filled_dir):
    flights = brute.table(filled_dir, "flights").query("-30 < arr_delay < 720")
    y = (flights.arr_delay - flights.arr_delay.mean()).to_numpy()
    n = len(flights)
    path = (
        many_predictors.many_predictor_lasso_path(spark, filled_dir)
        .toArrow()
        .to_pandas()
    )
    assert (
        path.penalty == 0.5 / 2**path.path_step
    ).all() and path.path_step.nunique() == 6
    for strength, step in path.groupby("penalty"):
        intercept_row, terms = split_intercept(step)
        assert (intercept_row.n_used, intercept_row.estimate) == pytest.approx(
            (n, flights.arr_delay.mean())
        )
        term_indices, counts = positions(flights, terms)
        scales = np.append(1 / np.sqrt(counts[:-1] / n * (1 - counts[:-1] / n)), 0)

        def compute_residuals(beta, term_indices=term_indices, scales=scales):
            fitted = (beta * scales)[term_indices].sum(axis=0)
            return y - fitted + fitted.mean()

        reference_beta = np.zeros(len(counts))
        for indices in [*term_indices] * 300:
            unpenalised = (
                reference_beta
                + np.bincount(
                    indices, compute_residuals(reference_beta), len(reference_beta)
                )
                * scales
                / n
            )
            soft_thresholded = unpenalised - unpenalised.clip(
                -0.99 * strength, 0.99 * strength
            )
            reference_beta[indices] = soft_thresholded[indices] / (1 + 0.01 * strength)
        actual_gain, optimal_gain = (
            (y.var() - compute_residuals(beta).var()) / 2 - Penalty(strength).cost(beta)
            for beta in (np.append(terms.estimate, 0), reference_beta)
        )
        assert actual_gain >= 0.999 * optimal_gain > 0


def test_fit_path_supports_warm_start(spark, awkward_dir):
    flights_df = read_table(spark, awkward_dir, "flights")
    factors = many_predictors.flight_factors()
    fit_args = (flights_df, factors, airline.plausible_delay(), [Penalty(0.1)])
    (initial_fit,) = fit_path(*fit_args)
    (warm_start_fit,) = fit_path(*fit_args, start=initial_fit.model, max_passes=1)
    assert initial_fit.converged and not warm_start_fit.converged
    assert_allclose(warm_start_fit.coefficients, initial_fit.coefficients)


def test_sgd_achieves_near_optimal_loss_reduction(spark, filled_dir):
    flights = brute.table(filled_dir, "flights").dropna(subset="dep_delay")
    intercept_row, terms = split_intercept(
        many_predictors.many_predictor_sgd(spark, filled_dir).toPandas()
    )
    (term_indices, counts), y = positions(flights, terms), (
        flights.dep_delay > 30
    ).to_numpy(float)

    def compute_loss(intercept, beta):
        log_odds = intercept + beta[term_indices].sum(axis=0)
        return (np.logaddexp(0, log_odds) - y * log_odds).sum() + 5 * beta @ beta

    intercept, reference_beta = np.log(y.mean() / (1 - y.mean())), np.zeros(len(counts))
    initial_loss = compute_loss(intercept, reference_beta)
    for indices in [*term_indices, None] * 200:
        residuals = y - 1 / (
            1 + np.exp(-intercept - reference_beta[term_indices].sum(axis=0))
        )
        if indices is None:
            intercept += 4 * residuals.mean()
        else:
            reference_beta[indices] += (
                (
                    np.bincount(indices, residuals, len(reference_beta))
                    - 10 * reference_beta
                )
                / (counts / 4 + 10)
            )[indices]
            reference_beta[-1] = 0
    sgd_loss = compute_loss(intercept_row.estimate, np.append(terms.estimate, 0))
    assert intercept_row.n_used == len(y) and initial_loss - sgd_loss >= 0.95 * (
        initial_loss - compute_loss(intercept, reference_beta)
    )


def test_sgd_is_independent_of_partitioning(spark, awkward_dir):
    flights_df = read_table(spark, awkward_dir, "flights")
    factors = many_predictors.flight_factors()
    original_trace, repartitioned_trace = (
        fit_indicator_sgd(
            df,
            factors,
            airline.late_label(),
            10.0,
            MiniBatchSampler("flight_id", 0.5, 2),
        )[1]
        for df in (flights_df, flights_df.repartition(5))
    )
    assert_allclose(
        original_trace.coefficients, repartitioned_trace.coefficients, atol=1e-12
    )
    assert (
        sum(it.n_rows for it in original_trace.iterations)
        == flights_df.dropna(subset="dep_delay").count()
    )


def test_effects_cover_rare_levels_and_high_cardinality_factors(spark, awkward_dir):
    df = spark.range(6000).withColumn("y", col("id") % 2 * 4)
    effects = fit_additive(
        df, ["id"], "y", False, Penalty(1.0, 0.0), per_row=False
    ).model.effects
    assert effects["id"] == pytest.approx(
        {str(n): n % 2 * 2 - 1 for n in range(6000)}, abs=1e-3
    )
    forecast = prediction.forecast(
        read_table(spark, awkward_dir, "flights"), prediction.ARRIVAL_DELAY
    )
    assert "KSFO" in forecast.model.effects["from_airport"]
