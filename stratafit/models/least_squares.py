"""Ordinary least squares from moments: a single fit with standard errors, or one fit per group."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratafit.local import create_local_dataframe
from stratafit.models.design import Design
from stratafit.models.moments import Moments, compute_cell_moments, pool_cells
from stratafit.models.quadratic import RANK_TOLERANCE, NoUniqueSolutionError

log = logging.getLogger(__name__)

# An RSS below this fraction of the total sum of squares is rounding error from an exact fit.
_EXACT_FIT_TOLERANCE = 1e-14
_COEFFICIENTS_SCHEMA = """
    term string, estimate double, std_error double, t_value double, n_used bigint, rmse double
"""


@dataclass(frozen=True)
class LeastSquaresFit:
    """An OLS fit, intercept first. All entries are zero for terms that are not ``fitted``.

    The design matrix times the ``whitener`` has orthonormal columns, the first of them constant.
    """

    n: int
    coefficients: np.ndarray
    rss: float
    whitener: np.ndarray
    fitted: np.ndarray

    @property
    def rmse(self) -> float:
        return math.sqrt(self.rss / self.n)

    @property
    def inverse_products(self) -> np.ndarray:
        return self.whitener @ self.whitener.T

    @property
    def degrees_of_freedom(self) -> int:
        return self.n - int(self.fitted.sum())

    @property
    def covariance(self) -> np.ndarray | None:
        """Classical coefficient covariance, or None with no residual degrees of freedom."""
        if self.degrees_of_freedom <= 0:
            return None
        return self.inverse_products * (self.rss / self.degrees_of_freedom)


def solve(moments: Moments, skip_constants: bool = False) -> LeastSquaresFit:
    """Fit OLS with an intercept. Raise ``NoUniqueSolutionError`` for a rank-deficient design."""
    if moments.n == 0:
        raise NoUniqueSolutionError("there are no rows to fit")
    mask = (
        moments.squares[:-1] > 0
        if skip_constants
        else np.full(len(moments.mean) - 1, True)
    )
    inv_root = np.zeros((len(mask), mask.sum()))
    means = moments.mean[:-1]
    inv_root[mask], coordinates = moments.whitened(mask)
    slopes = inv_root @ coordinates
    rss = moments.scatter_along(np.append(-slopes, 1.0))
    return LeastSquaresFit(
        n=moments.n,
        coefficients=np.append(moments.mean[-1] - slopes @ means, slopes),
        rss=float(rss) if rss > _EXACT_FIT_TOLERANCE * moments.squares[-1] else 0.0,
        whitener=np.block(
            [[moments.n**-0.5, -means @ inv_root], [np.zeros((len(mask), 1)), inv_root]]
        ),
        fitted=np.append(True, mask),
    )


def solve_or_none(
    moments: Moments, skip_constants: bool = False
) -> LeastSquaresFit | None:
    """Like ``solve``, but log a warning and return None for a rank-deficient design."""
    try:
        return solve(moments, skip_constants)
    except NoUniqueSolutionError as exc:
        log.warning("no least-squares fit on %d rows: %s", moments.n, exc)
        return None


def estimates_or_nulls(moments: Moments) -> list[float | None]:
    """Return the coefficients, or nulls if rank deficient, which is routine among many fits."""
    try:
        return solve(moments).coefficients.tolist()
    except NoUniqueSolutionError:
        return [None] * len(moments.mean)


def solve_min_norm(moments: Moments) -> np.ndarray:
    """Solve least squares by pseudoinverse for any design. The fitted values are always unique."""
    problem = moments.standardised_problem()
    slopes = np.linalg.pinv(problem.xx, RANK_TOLERANCE, hermitian=True) @ problem.xy
    return moments.unstandardise(slopes)


def build_coefficient_table(
    spark: SparkSession, terms: Sequence[str], fit: LeastSquaresFit | None
) -> DataFrame:
    """Return one row per term, with nulls for undefined values, or no rows if ``fit`` is None."""
    if fit is None:
        return create_local_dataframe(spark, _COEFFICIENTS_SCHEMA)
    covariance, rows = fit.covariance, []
    for j, term in enumerate(terms):
        estimate = fit.coefficients[j] if fit.fitted[j] else None
        se = (
            math.sqrt(covariance[j, j])
            if fit.fitted[j] and covariance is not None
            else None
        )
        rows.append(
            (term, estimate, se, estimate / se if se else None, fit.n, fit.rmse)
        )
    return create_local_dataframe(spark, _COEFFICIENTS_SCHEMA, rows)


def build_covariance_table(
    spark: SparkSession, terms: Sequence[str], covariance: np.ndarray | None
) -> DataFrame:
    """Return the covariance as one row per pair of terms, with ``std_error`` on the diagonal."""
    schema = "term_a string, term_b string, covariance double, std_error double"
    entries = [] if covariance is None else np.ndenumerate(covariance)
    rows = [
        (terms[i], terms[j], c, math.sqrt(c) if i == j else None)
        for (i, j), c in entries
    ]
    return create_local_dataframe(spark, schema, rows)


def fit_by_group(df: DataFrame, design: Design, by: Sequence[str]) -> DataFrame:
    """Fit OLS per group, returning ``term``, ``estimate`` (null if not unique) and ``n_used``.

    Groups are pre-aggregated to one row per cell, so solver cost does not depend on group size.
    """

    def fit_group(cells: pa.Table) -> pa.Table:
        moments = pool_cells(cells.to_pylist(), design)
        terms = design.terms
        return (
            cells.select(list(by))
            .take([0] * len(terms))
            .append_column("term", pa.array(terms))
            .append_column(
                "estimate", pa.array(estimates_or_nulls(moments), pa.float64())
            )
            .append_column("n_used", pa.array([moments.n] * len(terms)))
        )

    fit_schema = StructType.fromDDL("term string, estimate double, n_used bigint")
    schema = StructType(df.select(*by).schema.fields + fit_schema.fields)
    return (
        compute_cell_moments(df, design, by)
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )
