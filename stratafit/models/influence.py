"""Per-row influence diagnostics for a least-squares fit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, sqrt, try_divide, when

from stratafit.models.design import VectorDesign
from stratafit.models.least_squares import solve_or_none
from stratafit.models.moments import compute_vector_moments
from stratafit.operators.blocks import as_matrix

MEASURES = ("leverage", "std_residual", "cooks_distance")
# Treat leverage this close to 1 as 1: the row is fitted exactly regardless of its response.
_FULL_LEVERAGE = 1 - 1e-9


def with_influence(df: DataFrame, design: VectorDesign) -> DataFrame:
    """Add the ``MEASURES`` columns to the usable rows, using one scan to fit and one to score.

    Constant predictors are excluded. The standardised residual and Cook's distance are null where
    the leverage is 1 or the fit is exact. The result is empty unless the fit is unique and there
    are more rows than terms.
    """
    usable_df = design.usable(df)
    moments = compute_vector_moments(df, design)
    fit = solve_or_none(moments, skip_constants=True)
    if fit is None or fit.degrees_of_freedom <= 0:
        return usable_df.limit(0).withColumns(dict.fromkeys(MEASURES, lit(0.0)))
    means = moments.mean
    n_terms = int(fit.fitted.sum())

    @arrow_udf("leverage double, explained double")
    def compute_leverage_and_fit(features: pa.Array) -> pa.Array:
        centred = as_matrix(features, design.width) - means[:-1]
        leverages = 1 / fit.n + np.square(centred @ fit.whitener[1:, 1:]).sum(axis=1)
        columns = [leverages.clip(max=1.0), centred @ fit.coefficients[1:]]
        return pa.StructArray.from_arrays(columns, ["leverage", "explained"])

    leverage = col("_placed.leverage")
    one_minus_leverage = when(leverage < _FULL_LEVERAGE, 1 - leverage)
    residual = col(design.response) - float(means[-1]) - col("_placed.explained")
    std_residual = try_divide(
        residual, sqrt(fit.rss / fit.degrees_of_freedom * one_minus_leverage)
    )
    measure_cols = (
        leverage,
        std_residual,
        std_residual * std_residual * leverage / (n_terms * one_minus_leverage),
    )
    scored_df = usable_df.withColumn(
        "_placed", compute_leverage_and_fit(design.features)
    )
    return scored_df.withColumns(dict(zip(MEASURES, measure_cols))).drop("_placed")
