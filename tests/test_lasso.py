"""Test sparse linear models against a row-level reference solver and the KKT conditions."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from stratafit.models.descent import coordinate_descent
from stratafit.models.design import VectorDesign
from stratafit.models.lasso import cross_validate, compute_debiased_intervals, fit_lasso
from stratafit.models.moments import (
    Moments,
    compute_column_moments,
    compute_vector_moments,
)
from stratafit.models.quadratic import Penalty
from stratafit.models.very_wide import coordinate_descent_by_blocks, path_by_blocks
from stratafit.plans import wide
from stratafit.plans.tables import read_table
from tests import brute, samples
from tests.brute import WIDE_TERMS, by_term, pivot_history

POSITIONS = list(range(100))


def assert_optimal(z, y, beta, penalty, mixing=0.99):
    neg_gradient = (
        z.T @ (y - y.mean() - z @ beta) / len(y) - penalty * (1 - mixing) * beta
    )
    assert_allclose(
        neg_gradient[beta != 0], penalty * mixing * np.sign(beta[beta != 0]), atol=1e-8
    )
    assert (np.abs(neg_gradient[beta == 0]) <= penalty * mixing + 1e-9).all()


@pytest.mark.parametrize(
    "query", [wide.lasso_coordinate_descent, wide.lasso_by_column_blocks]
)
def test_sweeps_match_reference_solver(spark, filled_dir, query):
    x, y, _ = brute.load_wide_matrix(filled_dir)
    expected = brute.reference_elastic_net_sweeps(brute.standardised(x), y, 0.5, 6)
    result = query(spark, filled_dir)
    assert_allclose(
        pivot_history(result, "sweep", "j", "estimate", POSITIONS), expected, atol=1e-9
    )
    changes = np.abs(np.diff(expected, axis=0, prepend=0)).sum(axis=1)
    reported = pivot_history(result, "sweep", "j", "abs_change", POSITIONS)[:, 0]
    assert_allclose(reported, changes, atol=1e-9)


def test_block_width_need_not_divide_predictor_count(spark, tiny_dir):
    blockwise_df = wide.lasso_by_column_blocks(
        spark, tiny_dir, 0.1, 0.5, sweeps=2, block_width=33
    )
    expected_df = wide.lasso_coordinate_descent(spark, tiny_dir, 0.1, 0.5, sweeps=2)
    assert_allclose(
        *(
            pivot_history(df, "sweep", "j", "estimate", POSITIONS)
            for df in (blockwise_df, expected_df)
        )
    )


def test_table_too_wide_for_moments_is_fitted_blockwise_and_scored(spark):
    x, y = samples.make_random_observations(40, width=5001)
    df = spark.createDataFrame(
        samples.to_arrow_table("observations", samples.to_observation_rows(x, y))
    )
    design = VectorDesign("response", "features", 5001)
    with pytest.raises(ValueError, match="very_wide"):
        compute_vector_moments(df, design)
    slopes = coordinate_descent_by_blocks(df, design, 2, Penalty(0.5), 700).coefficients
    assert_allclose(
        slopes,
        brute.reference_elastic_net_sweeps(brute.standardised(x), y, 0.5, 2)[-1],
        atol=1e-9,
    )
    scored_df = design.score(
        df, compute_column_moments(df, design).unstandardise(slopes)
    )
    residuals = scored_df.orderBy("obs_id").toPandas().residual
    assert_allclose(residuals, y - y.mean() - brute.standardised(x) @ slopes, atol=1e-8)


def test_residuals_match_converged_fit(spark, filled_dir):
    x, y, ids = brute.load_wide_matrix(filled_dir)
    beta = by_term(wide.lasso_converged(spark, filled_dir), terms=WIDE_TERMS)
    actual = dict(
        wide.lasso_residuals(spark, filled_dir).select("obs_id", "residual").collect()
    )
    assert actual == pytest.approx(dict(zip(ids, y - beta[0] - x @ beta[1:])))


def test_six_sweeps_on_autoregressive_design_match_published_coefficients():
    true_beta = np.append(
        [-2, -1.5, -1, -0.5, -0.3, -0.1, 0.3, 0.5, 1, 1.5], np.zeros(90)
    )
    loadings = np.tril(0.7 ** np.abs(np.subtract.outer(POSITIONS, POSITIONS)))
    with_response = np.vstack([loadings, true_beta @ loadings])
    population_moments = Moments(1, np.zeros(101), with_response @ with_response.T)
    last_sweep = coordinate_descent(
        population_moments, 6, Penalty(0.5), standardised=True
    ).iterations[-1]
    # The published coefficients of this experiment after six sweeps over ten million rows.
    published = [-1.6828, -1.7237, -1.2242, -0.4569, 0, 0, 0, 0.3251, 1.3952, 1.7756]
    assert_allclose(
        last_sweep.coefficients, np.append(published, np.zeros(90)), atol=2e-3
    )
    assert last_sweep.change == pytest.approx(0.18568, abs=1e-3)


def test_converged_fit_is_optimal_and_predictions_match_on_both_scales(
    spark, filled_dir
):
    x, y, _ = brute.load_wide_matrix(filled_dir)
    result = wide.lasso_converged(spark, filled_dir)
    std_beta, beta = (
        by_term(result, c, WIDE_TERMS) for c in ("std_estimate", "estimate")
    )
    z = brute.standardised(x)
    assert_optimal(z, y, std_beta[1:], 0.5)
    assert std_beta[0] == pytest.approx(y.mean())
    assert_allclose(beta[0] + x @ beta[1:], std_beta[0] + z @ std_beta[1:], atol=1e-8)


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir", "awkward_dir"])
def test_every_lasso_path_step_is_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y, _ = brute.load_wide_matrix(data_dir)
    result = wide.lasso_path(spark, data_dir)
    path = pivot_history(result, "path_step", "j", "estimate", POSITIONS)
    for step, beta in enumerate(path):
        assert_optimal(brute.standardised(x), y, beta, 4 / 2**step)
    nonzero_counts = pivot_history(result, "path_step", "j", "n_nonzero", POSITIONS)[
        :, 0
    ]
    assert (
        nonzero_counts.tolist() == np.count_nonzero(path, axis=1).tolist()
        and len(nonzero_counts) == 10
    )


@pytest.mark.parametrize("mixing", [0.0, 0.99, 1.0])
@pytest.mark.parametrize("n_rows", [1, 2, 20, 90])
def test_fit_converges_with_few_rows_and_duplicate_predictors(n_rows, mixing):
    x, y = samples.make_random_observations(n_rows)
    x[:, 5] = x[:, 3]
    fit = fit_lasso(Moments.of(np.c_[x, y]), Penalty(0.01, mixing))
    assert fit.converged and fit.sweeps < 1000
    assert_optimal(brute.standardised(x), y, fit.standardised[1:], 0.01, mixing)


def test_cross_validation_matches_refitting_each_fold(spark, filled_dir):
    x, y, ids = brute.load_wide_matrix(filled_dir)
    sse = np.zeros(10)
    for is_test in (ids % 5 == fold for fold in range(5)):
        for step in range(10):
            beta = fit_lasso(
                Moments.of(np.c_[x, y][~is_test]), Penalty(4 / 2**step)
            ).standardised[1:]
            assert_optimal(
                brute.standardised(x[~is_test]), y[~is_test], beta, 4 / 2**step
            )
            predicted = (
                y[~is_test].mean()
                + brute.standardised(x[is_test], like=x[~is_test]) @ beta
            )
            sse[step] += np.sum((y[is_test] - predicted) ** 2)
    rows = sorted(wide.lasso_cross_validation(spark, filled_dir).collect())
    assert_allclose([row.cv_rmse for row in rows], np.sqrt(sse / len(y)))
    assert [row.path_step for row in rows if row.chosen] == [sse.argmin()]
    refit = wide.choose_penalty(read_table(spark, filled_dir, "observations")).refit
    assert_optimal(
        brute.standardised(x), y, refit.standardised[1:], 4 / 2 ** sse.argmin()
    )


def test_cross_validation_requires_two_folds_and_breaks_ties_towards_stronger_penalty():
    rows = np.random.default_rng(0).normal(size=(20, 4))
    folds = [Moments.of(rows[:10]), Moments.empty(4), Moments.of(rows[10:])]
    penalties = [Penalty(50.0), Penalty(100.0), Penalty(20.0)]
    assert cross_validate(folds[:2], penalties) is None
    assert cross_validate(folds, penalties).chosen == 1


@pytest.mark.parametrize("n_rows", [80, 1000])
def test_debiased_intervals_have_simultaneous_coverage(n_rows):
    true_beta = np.append([-2.0, -1.0, 0.5, 3.0], np.zeros(96)) / np.linspace(
        0.5, 3, 100
    )
    covered = []
    for seed in range(60):
        moments = Moments.of(
            np.column_stack(samples.make_random_observations(n_rows, seed=seed))
        )
        intervals = compute_debiased_intervals(
            moments, fit_lasso(moments, Penalty(0.3)).selected
        )
        assert intervals and all(ci.std_error < 6 / np.sqrt(n_rows) for ci in intervals)
        covered.append(
            all(
                ci.bounds[0] < true_beta[ci.position] < ci.bounds[1] for ci in intervals
            )
        )
    assert np.mean(covered) >= 0.9


def test_uncertainty_is_reported_for_exactly_the_selected_predictors(spark, filled_dir):
    selected_df = wide.lasso_converged(spark, filled_dir).where(
        "term <> 'intercept' AND estimate <> 0"
    )
    rows = wide.lasso_uncertainty(spark, filled_dir).collect()
    expected = dict(selected_df.select("term", "estimate").collect())
    assert {row.term: row.lasso_estimate for row in rows} == pytest.approx(expected)
    assert all(row.lower < row.estimate - 2 * row.std_error < row.upper for row in rows)


def test_blockwise_path_warm_starts_from_previous_fit(spark):
    x, y = samples.make_random_observations(100, width=6)
    df = spark.createDataFrame(
        samples.to_arrow_table("observations", samples.to_observation_rows(x, y))
    )
    design = VectorDesign("response", "features", 6)
    strengths = [2.0, 1.0]
    path = path_by_blocks(df, design, list(map(Penalty, strengths)), tolerance=1e-4)
    assert (path[1].start == path[0].coefficients).all()
    for trace, strength in zip(path, strengths):
        expected = brute.reference_elastic_net_sweeps(
            brute.standardised(x), y, strength, 200
        )[-1]
        assert trace.converged
        assert_allclose(trace.coefficients, expected, atol=1e-3)
