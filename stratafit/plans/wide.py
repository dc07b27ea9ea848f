"""Summary statistics and dense and sparse regression models for the 100-predictor wide table.

A row is valid if its response and all predictors are finite. Queries return no rows if none are valid.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from stratafit.functions.draws import DEFAULT_SEED
from stratafit.local import create_local_dataframe
from stratafit.models import lasso, least_squares, very_wide
from stratafit.models.descent import coordinate_descent, gradient_descent
from stratafit.models.influence import MEASURES, with_influence
from stratafit.models.logistic import fit_vector_logistic
from stratafit.models.moments import (
    Moments,
    compute_column_moments,
    compute_subset_moments,
    compute_vector_moments,
)
from stratafit.models.products import vector_crossproduct
from stratafit.models.quadratic import Penalty
from stratafit.models.scaling import standardise
from stratafit.models.stochastic import MiniBatchSampler, fit_sgd
from stratafit.models.trace import Trace
from stratafit.operators.selection import element_medians
from stratafit.plans.tables import WIDE_DESIGN, read_table

log = logging.getLogger(__name__)

TERMS = WIDE_DESIGN.terms
# Elastic net penalty strength and its L1 (lasso) ratio; the remainder is L2 (ridge).
PENALTY = 0.5
MIXING = 0.99
PENALTY_PATH = tuple(4 / 2**step for step in range(10))
SGD_FRACTION = 0.25
SGD_UPDATES = 24


def predictor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's sum, mean, sum of squares and population standard deviation."""
    moments = compute_column_moments(_read_observations(spark, data_dir), WIDE_DESIGN)
    n = moments.n
    predictor_stats = zip(moments.mean[:-1], moments.squares, moments.sd) if n else []
    rows = [
        (j, n, n * mean, mean, squares + n * mean**2, sd)
        for j, (mean, squares, sd) in enumerate(predictor_stats)
    ]
    schema = (
        "j int, n_used bigint, sum_x double, mean_x double, sum_sq double, sd_x double"
    )
    return create_local_dataframe(spark, schema, rows)


def predictor_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each predictor."""
    valid_df = WIDE_DESIGN.usable(_read_observations(spark, data_dir))
    medians = element_medians(valid_df, WIDE_DESIGN.features, WIDE_DESIGN.width)
    rows = [(j, medians.n, median) for j, (median,) in enumerate(medians.values)]
    return create_local_dataframe(spark, "j int, n_used bigint, median_x double", rows)


def standardize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with centred and standardised predictors, leaving the response unchanged."""
    return standardise(_read_observations(spark, data_dir), WIDE_DESIGN).rows


def wide_crossproduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncentred cross-products of all predictors and the response (index 100)."""
    return vector_crossproduct(_read_observations(spark, data_dir), WIDE_DESIGN)


def ols_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS with standard errors. Constant predictors are excluded and reported as null."""
    fit = least_squares.solve_or_none(
        _compute_moments(spark, data_dir), skip_constants=True
    )
    has_std_errors = fit is not None and fit.degrees_of_freedom > 0
    coefficients_df = least_squares.build_coefficient_table(
        spark, TERMS, fit if has_std_errors else None
    )
    return coefficients_df.select("term", "estimate", "std_error", "n_used")


def regression_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's leverage, standardised residual and Cook's distance for the OLS fit."""
    return with_influence(_read_observations(spark, data_dir), WIDE_DESIGN).select(
        "obs_id", *MEASURES
    )


def logistic_wide(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a logistic regression with a ridge ``penalty`` for the log odds of a positive response."""
    response = col(WIDE_DESIGN.response)
    label = when(F.abs(response) < math.inf, (response > 0).cast("double"))
    labelled_df = _read_observations(spark, data_dir).withColumn(
        WIDE_DESIGN.response, label
    )
    fit, loss = fit_vector_logistic(labelled_df, WIDE_DESIGN, penalty)
    estimates = zip(TERMS, fit.coefficients) if fit.converged else []
    schema = "term string, estimate double, n_used bigint, log_loss double"
    return create_local_dataframe(
        spark, schema, [(*pair, fit.n, loss) for pair in estimates]
    )


def gradient_descent_downhill(
    spark: SparkSession, data_dir: str, step_size: float = 0.4, steps: int = 50
) -> DataFrame:
    """Run gradient descent on standardised predictors, halving steps that would increase the loss."""
    moments = _compute_moments(spark, data_dir)
    trace = gradient_descent(
        moments, steps, step_size, downhill_only=True, standardised=True
    )
    return _build_step_table(spark, trace)


def gradient_descent_by_passes(
    spark: SparkSession, data_dir: str, step_size: float = 0.4, steps: int = 50
) -> DataFrame:
    """Like ``gradient_descent_downhill``, but rescan the data to scale to thousands of predictors."""
    df = _read_observations(spark, data_dir)
    trace = very_wide.gradient_descent_by_passes(
        df, WIDE_DESIGN, steps, step_size, True
    )
    return _build_step_table(spark, trace)


def ols_sgd(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SGD_FRACTION,
    updates: int = SGD_UPDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a linear model by stochastic gradient descent and report its RMSE on the full dataset."""
    sampler = MiniBatchSampler("obs_id", fraction, updates, seed)
    fit = fit_sgd(_read_observations(spark, data_dir), WIDE_DESIGN, sampler)
    rows = (
        [(*pair, fit.rmse, fit.n) for pair in zip(TERMS, fit.coefficients)]
        if fit
        else []
    )
    return create_local_dataframe(
        spark, "term string, estimate double, rmse double, n_used bigint", rows
    )


def sgd_updates(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SGD_FRACTION,
    updates: int = SGD_UPDATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mini-batch size, step size and coefficient change of each ``ols_sgd`` update."""
    sampler = MiniBatchSampler("obs_id", fraction, updates, seed)
    fit = fit_sgd(_read_observations(spark, data_dir), WIDE_DESIGN, sampler)
    steps = enumerate(fit.trace.iterations, 1) if fit else []
    rows = [
        (step_number, step.n_rows, step.step_size, step.change)
        for step_number, step in steps
    ]
    return create_local_dataframe(
        spark, "step int, n_rows bigint, step_size double, abs_change double", rows
    )


def lasso_coordinate_descent(
    spark: SparkSession,
    data_dir: str,
    penalty: float = PENALTY,
    mixing: float = MIXING,
    sweeps: int = 6,
) -> DataFrame:
    """Return each sweep of soft-thresholded coordinate descent on the standardised predictors."""
    moments = _compute_moments(spark, data_dir)
    trace = coordinate_descent(
        moments, sweeps, Penalty(penalty, mixing), standardised=True
    )
    return _build_sweep_table(spark, trace)


def lasso_by_column_blocks(
    spark: SparkSession,
    data_dir: str,
    penalty: float = PENALTY,
    mixing: float = MIXING,
    sweeps: int = 6,
    block_width: int = 50,
) -> DataFrame:
    """Like ``lasso_coordinate_descent``, but rescan the data to scale to thousands of predictors."""
    df = _read_observations(spark, data_dir)
    regularisation = Penalty(penalty, mixing)
    trace = very_wide.coordinate_descent_by_blocks(
        df, WIDE_DESIGN, sweeps, regularisation, block_width
    )
    return _build_sweep_table(spark, trace)


def lasso_converged(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY, mixing: float = MIXING
) -> DataFrame:
    """Return the lasso coefficients on both the standardised and the original scale."""
    fit = lasso.fit_lasso(_compute_moments(spark, data_dir), Penalty(penalty, mixing))
    rows = []
    if fit is not None:
        log.info("the fit took %d sweeps; converged: %s", fit.sweeps, fit.converged)
        rows = zip(TERMS, fit.standardised, fit.coefficients)
    return create_local_dataframe(
        spark, "term string, std_estimate double, estimate double", rows
    )


def lasso_residuals(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Return each row's lasso prediction and residual for error analysis."""
    valid_df = WIDE_DESIGN.usable(_read_observations(spark, data_dir))
    fit = lasso.fit_lasso(
        compute_vector_moments(valid_df, WIDE_DESIGN), Penalty(penalty, MIXING)
    )
    scored_df = WIDE_DESIGN.score(
        valid_df, fit.coefficients if fit else [0.0] * len(TERMS)
    )
    return scored_df.select("obs_id", "predicted", "residual")


def lasso_path(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTY_PATH
) -> DataFrame:
    """Return standardised coefficients per penalty, showing the order predictors enter the model."""
    fits = lasso.fit_path(
        _compute_moments(spark, data_dir), [Penalty(p, MIXING) for p in penalties]
    )
    rows = [
        (step, j, fit.penalty.strength, estimate, len(fit.selected))
        for step, fit in enumerate(fits)
        for j, estimate in enumerate(fit.standardised[1:])
    ]
    schema = "path_step int, j int, penalty double, estimate double, n_nonzero int"
    return create_local_dataframe(spark, schema, rows)


def choose_penalty(
    observations: DataFrame, penalties: Sequence[float] = PENALTY_PATH, n_folds: int = 5
) -> lasso.CrossValidation | None:
    """Cross-validate with folds keyed on ``obs_id`` and refit with the best penalty, in one scan."""
    fold_moments = compute_subset_moments(
        observations, WIDE_DESIGN, pmod("obs_id", n_folds), n_folds
    )
    return lasso.cross_validate(fold_moments, [Penalty(p, MIXING) for p in penalties])


def lasso_cross_validation(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = PENALTY_PATH
) -> DataFrame:
    """Return each penalty's five-fold cross-validation RMSE, flagging the best as ``chosen``."""
    result = choose_penalty(_read_observations(spark, data_dir), penalties)
    cv_errors = enumerate(result.rmse) if result else []
    rows = [
        (step, penalties[step], rmse, step == result.chosen) for step, rmse in cv_errors
    ]
    return create_local_dataframe(
        spark, "path_step int, penalty double, cv_rmse double, chosen boolean", rows
    )


def lasso_uncertainty(
    spark: SparkSession,
    data_dir: str,
    penalty: float = PENALTY,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute a confidence interval for each coefficient selected by the lasso.

    Intervals are centred on the debiased ``estimate``, so the intentionally shrunk ``lasso_estimate``
    may fall outside them. The confidence level applies to all intervals simultaneously.
    """
    moments = _compute_moments(spark, data_dir)
    fit = lasso.fit_lasso(moments, Penalty(penalty, MIXING))
    intervals = (
        lasso.compute_debiased_intervals(moments, fit.selected, confidence)
        if fit
        else []
    )
    rows = [
        (TERMS[1 + j], fit.coefficients[1 + j], estimate, std_error, *bounds)
        for j, estimate, std_error, bounds in intervals
    ]
    schema = """
        term string, lasso_estimate double, estimate double, std_error double,
        lower double, upper double
    """
    return create_local_dataframe(spark, schema, rows)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _compute_moments(spark: SparkSession, data_dir: str) -> Moments:
    return compute_vector_moments(_read_observations(spark, data_dir), WIDE_DESIGN)


def _build_step_table(spark: SparkSession, trace: Trace) -> DataFrame:
    step = col("iteration").alias("step")
    return trace.table(spark, TERMS).select(
        step, "term", "estimate", "step_size", "rmse"
    )


def _build_sweep_table(spark: SparkSession, trace: Trace) -> DataFrame:
    sweep = col("iteration").alias("sweep")
    j = col("position").alias("j")
    return trace.table(spark, TERMS[1:]).select(sweep, j, "estimate", "abs_change")
