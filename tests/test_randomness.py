"""Correctness and reproducibility tests for random draws, sampling, SGD and the bootstrap."""

from statistics import NormalDist

import numpy as np
import pytest
from numpy.testing import assert_allclose

from stratafit.airline import DELAY_DESIGN, filter_valid_flights
from stratafit.functions.draws import normal, generate_random_words, row_seed, uniform
from stratafit.models import stochastic
from stratafit.models.bootstrap import bootstrap
from stratafit.models.design import VectorDesign
from stratafit.operators.screening import sample_rows
from stratafit.plans import enrichment, regression, wide
from stratafit.plans.tables import WIDE_DESIGN, read_table
from tests import brute, samples
from tests.brute import TERMS, WIDE_TERMS, by_term, pivot_history


def test_draws_match_distributions_and_are_uncorrelated(spark, data_dir):
    draws = (
        enrichment.seeded_random_columns(spark, data_dir)
        .orderBy("flight_id")
        .toPandas()
    )
    n = len(draws)
    uniform_quantiles = np.linspace(0, 1, len(draws))
    assert n == len(brute.table(data_dir, "flights"))
    assert draws.u.between(0, 1, inclusive="neither").all()
    assert np.abs(np.sort(draws.u) - uniform_quantiles).max() < 2 / np.sqrt(n)
    assert np.abs(
        np.sort(draws.z.map(NormalDist().cdf)) - uniform_quantiles
    ).max() < 2 / np.sqrt(n)
    for other in draws.z, draws.z**2, draws.u.shift(1), draws.z.shift(1):
        assert abs(draws.u.corr(other)) < 4 / np.sqrt(n)


def test_draws_depend_only_on_seed_and_key(spark):
    def collect_draws(df, seed):
        return set(df.select("id", uniform("id", seed), normal("id", seed)).collect())

    all_draws = collect_draws(spark.range(-50, 50), seed=7)
    assert collect_draws(spark.range(0, 50).repartition(5), seed=7) < all_draws
    assert collect_draws(spark.range(-50, 50), seed=8).isdisjoint(all_draws)


def test_random_words_resume_from_offset():
    seeds = np.array([0, -1, 2**63 - 1])
    assert (
        generate_random_words(seeds, 5)[:, 2:]
        == generate_random_words(seeds, 3, skip=2)
    ).all()
    # The first output of SplitMix64 for seed 0.
    assert generate_random_words(seeds, 1)[0, 0] == 0xE220A8397B1DCDAF


def test_sample_returns_about_ten_percent_of_each_group_unmodified(spark, data_dir):
    flights = brute.table(data_dir, "flights")
    sample = enrichment.sample_flights(spark, data_dir)
    assert sample.exceptAll(
        read_table(spark, data_dir, "flights").select(sample.columns)
    ).isEmpty()
    is_sampled = flights.flight_id.isin(sample.toPandas().flight_id)
    for group_keys in flights.origin, flights.flight_year, np.zeros(len(flights)):
        n_rows, n_sampled = (
            is_sampled.groupby(group_keys).agg(func) for func in ("size", "sum")
        )
        assert ((n_sampled - n_rows / 10).abs() <= 1.5 * np.sqrt(n_rows) + 3).all()


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_ids(df, fraction, seed):
        return {row.id for row in sample_rows(df, "id", fraction, seed).collect()}

    df = spark.range(500)
    assert (
        sample_ids(df, 0.2, 1)
        == sample_ids(df.repartition(7), 0.2, 1)
        != sample_ids(df, 0.2, 2)
    )
    assert (len(sample_ids(df, 0.0, 1)), len(sample_ids(df, 1.0, 1))) == (0, 500)
    with pytest.raises(ValueError):
        sample_ids(df, 1.5, 1)


def assert_near_least_squares(spark, data_dir):
    x, y, _ = brute.load_wide_matrix(data_dir)
    design = np.c_[np.ones(len(y)), brute.standardised(x)]
    ols_mse = np.mean((y - design @ np.linalg.lstsq(design, y)[0]) ** 2)
    result_df = wide.ols_sgd(spark, data_dir)
    beta = by_term(result_df, terms=WIDE_TERMS)
    sgd_mse = np.mean((y - beta[0] - x @ beta[1:]) ** 2)
    assert result_df.first().rmse == pytest.approx(np.sqrt(sgd_mse), abs=1e-6)
    assert result_df.first().n_used == len(y)
    assert sgd_mse <= ols_mse + 0.02 * (y.var() - ols_mse) + 1e-12


@pytest.mark.parametrize("folder", ["tiny_dir", "data_dir", "awkward_dir"])
def test_sgd_approximates_least_squares(spark, request, folder):
    assert_near_least_squares(spark, request.getfixturevalue(folder))


@pytest.mark.parametrize("n_rows, n_copies", [(1, 0), (3, 0), (30, 0), (600, 300)])
def test_sgd_handles_small_inputs_and_duplicate_rows(spark, tmp_path, n_rows, n_copies):
    x, y = samples.make_random_observations(n_rows)
    idx = [*range(n_rows), *[0] * n_copies]
    input_dir = samples.write_tables(
        tmp_path, observations=samples.to_observation_rows(x[idx], y[idx])
    )
    assert_near_least_squares(spark, input_dir)


def test_sgd_updates_follow_mini_batch_gradients(spark, awkward_dir):
    x, y, ids = brute.load_wide_matrix(awkward_dir)
    z = np.c_[np.ones(len(y)), brute.standardised(x)]
    observations = read_table(spark, awkward_dir, "observations")
    seeds = dict(observations.select("obs_id", row_seed("obs_id", 5, "sgd")).collect())
    sampler = stochastic.MiniBatchSampler("obs_id", fraction=0.25, updates=8, seed=5)
    batch_masks = np.array(
        [sampler.members(np.array([seeds[i] for i in ids]), k) for k in range(8)]
    )
    assert (batch_masks.sum(axis=0) == 2).all() and len(
        np.unique(batch_masks, axis=0)
    ) == 8
    beta, velocity = np.zeros(100), np.zeros(100)
    for mask, update in zip(
        batch_masks,
        stochastic.fit_sgd(observations, WIDE_DESIGN, sampler).trace.iterations,
    ):
        batch = z[mask, 1:]
        scaled_step_size = update.step_size / mask.sum()
        gradient_step = scaled_step_size * (y[mask] - y.mean() - batch @ beta) @ batch
        momentum_step = velocity - scaled_step_size * (batch @ velocity) @ batch
        velocity = update.coefficients[1:] * x.std(axis=0) - beta
        momentum = (
            (velocity - gradient_step)
            @ momentum_step
            / (momentum_step @ momentum_step or 1)
        )
        assert 0 <= momentum < 1
        assert_allclose(velocity, gradient_step + momentum * momentum_step, atol=1e-9)
        beta = beta + velocity
    reported_updates = sorted(
        wide.sgd_updates(spark, awkward_dir, 0.25, 8, 5).collect()
    )
    assert [row.n_rows for row in reported_updates] == batch_masks.sum(axis=1).tolist()


def test_sgd_depends_on_seed_not_partitioning(spark, data_dir):
    input_df = read_table(spark, data_dir, "observations")

    def fit(df, seed):
        return stochastic.fit_sgd(
            df, WIDE_DESIGN, stochastic.MiniBatchSampler("obs_id", 0.25, 12, seed)
        )

    baseline = fit(input_df, 1)
    reseeded = fit(input_df, 2)
    assert_allclose(
        fit(input_df.repartition(5), 1).coefficients, baseline.coefficients, atol=1e-9
    )
    assert not np.allclose(reseeded.coefficients, baseline.coefficients)
    batch_sizes = [update.n_rows for update in baseline.trace.iterations]
    assert len(batch_sizes) == 12 and len(set(batch_sizes)) > 6
    assert_allclose(batch_sizes, baseline.n / 4, rtol=0.2)
    assert all(update.change > 0 for update in baseline.trace.iterations)


def test_sgd_supports_more_predictors_than_matrix_solvers(spark):
    x, y = samples.make_random_observations(200, width=5001)
    df = spark.createDataFrame(
        samples.to_arrow_table("observations", samples.to_observation_rows(x, y))
    )
    design = VectorDesign("response", "features", 5001)
    assert (
        stochastic.fit_sgd(
            df, design, stochastic.MiniBatchSampler("obs_id", 0.5, 12)
        ).rmse
        < 0.2 * y.std()
    )


def test_bootstrap_standard_errors_match_sandwich_estimator(spark, data_dir):
    x, y = brute.build_arrival_delay_matrix(brute.table(data_dir, "flights"))
    beta = np.linalg.lstsq(x, y)[0]
    sandwich_std_errors = np.linalg.norm(np.linalg.pinv(x) * (y - x @ beta), axis=1)
    result_df = regression.bootstrap_standard_errors(spark, data_dir)
    assert_allclose(by_term(result_df), beta)
    assert_allclose(by_term(result_df, "boot_std_error"), sandwich_std_errors, rtol=0.2)
    resamples = regression.bootstrap_resamples(spark, data_dir)
    estimates = pivot_history(resamples, "resample", "term", "estimate", TERMS)
    assert estimates.shape == (200, 8)
    assert_allclose(estimates.std(axis=0, ddof=1), by_term(result_df, "boot_std_error"))


def test_bootstrap_depends_on_seed_not_partitioning(spark, awkward_dir):
    flights = filter_valid_flights(read_table(spark, awkward_dir, "flights"))
    baseline, repartitioned, reseeded = (
        bootstrap(df, DELAY_DESIGN, "flight_id", 21, seed).std_errors
        for df, seed in [(flights, 1), (flights.repartition(5), 1), (flights, 2)]
    )
    assert repartitioned == pytest.approx(baseline) != reseeded


def test_bootstrap_skips_rank_deficient_resamples(spark, tmp_path):
    non_sunday_flights = [
        row for row in samples.make_random_flights(200) if row["day_of_week"] < 7
    ]
    flights = samples.to_flight_rows(
        [*non_sunday_flights, samples.make_flight(day_of_week=7)]
    )
    input_dir = samples.write_tables(tmp_path, flights=flights)
    resamples = regression.bootstrap_resamples(spark, input_dir)
    # The only Sunday flight is drawn in 63% of the resamples.
    assert 100 < resamples.count() / 8 < 150
