"""Reduce a table to the sufficient statistics of a linear model, in one pass.

The statistics are centred and merged by the pairwise update of Chan, Golub and LeVeque (1979).
Unlike raw sums they lose no precision to large means, and constant columns have exactly 0 variance.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, greatest, least

from stratafit.models.design import Design, Factor, Numeric, VectorDesign
from stratafit.models.quadratic import (
    RANK_TOLERANCE,
    NoUniqueSolutionError,
    QuadraticLoss,
    compute_inverse_root,
)
from stratafit.operators.blocks import reduce_blocks

# A matrix for this many predictors takes 200 MB. Wider tables are fitted by ``very_wide``.
MAX_WIDTH = 5000
MAX_LOCAL_CELLS = 10_000


@dataclass(frozen=True)
class ColumnMoments:
    """Count, means and centred sums of squares of the predictors, followed by the response."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def _products(centred: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", centred, centred)[None]

    @property
    def squares(self) -> np.ndarray:
        return self.scatter[0]

    @property
    def sd(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.squares / max(self.n, 1))

    @property
    def scale(self) -> np.ndarray:
        """The factor that standardises each centred predictor; 0 for a constant one."""
        sd = self.sd[:-1]
        return np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        if len(matrix) == 0:
            return cls(0, np.zeros(matrix.shape[1]), cls._products(matrix))
        centred = matrix - matrix[0]
        offset = centred.mean(axis=0)
        centred -= offset
        return cls(len(matrix), matrix[0] + offset, cls._products(centred))

    @classmethod
    def empty(cls, n_columns: int) -> Self:
        return cls.of(np.empty((0, n_columns)))

    def __add__(self, other: Self) -> Self:
        if self.n == 0 or other.n == 0:
            return self if other.n == 0 else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + self._products(delta[None]) * (self.n * other.n / n)
        )
        return type(self)(n, self.mean + delta * (other.n / n), scatter)

    def pack(self) -> np.ndarray:
        return np.vstack([np.full_like(self.mean, self.n), self.mean, self.scatter])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Self:
        return cls(int(packed[0, 0]), packed[1], packed[2:])

    def mean_only(self) -> np.ndarray:
        """Return the coefficients of the intercept-only model, which predicts the mean response."""
        return np.append(self.mean[-1], np.zeros(len(self.mean) - 1))

    def unstandardise(
        self, slopes: np.ndarray, level: float | None = None
    ) -> np.ndarray:
        """Convert standardised slopes to an intercept and slopes on the original scale.

        ``level`` is the prediction at the predictor means and defaults to the mean response.
        """
        original_slopes = slopes * self.scale
        level = self.mean[-1] if level is None else level
        return np.append(level - original_slopes @ self.mean[:-1], original_slopes)


class Moments(ColumnMoments):
    """Column moments whose ``scatter`` holds the full matrix of centred cross-products."""

    @staticmethod
    def _products(centred: np.ndarray) -> np.ndarray:
        return centred.T @ centred

    @property
    def squares(self) -> np.ndarray:
        return np.diag(self.scatter)

    def problem(self, scaling: ColumnMoments | None = None) -> QuadraticLoss:
        """Build the least-squares loss with an intercept, standardised by ``scaling`` if given."""
        shift = np.zeros_like(self.mean)
        scale = np.ones_like(self.mean)
        if scaling is not None:
            shift[:-1], scale[:-1] = scaling.mean[:-1], scaling.scale
        mean = np.append(1.0, (self.mean - shift) * scale)
        gram = np.outer(mean, mean)
        gram[1:, 1:] += self.scatter * np.outer(scale, scale) / max(self.n, 1)
        return QuadraticLoss(gram[:-1, :-1], gram[:-1, -1], gram[-1, -1])

    def standardised_problem(self) -> QuadraticLoss:
        """Build the least-squares loss of the centred response on the standardised predictors."""
        scale = np.append(self.scale, 1.0)
        gram = self.scatter * np.outer(scale, scale) / max(self.n, 1)
        return QuadraticLoss(gram[:-1, :-1], gram[:-1, -1], gram[-1, -1])

    def mean_squared_error(self, coefficients: np.ndarray) -> float:
        """Return the MSE on these rows for an intercept and slopes on the original scale."""
        weights = np.append(-coefficients[1:], 1.0)
        bias = weights @ self.mean - coefficients[0]
        return float(self.scatter_along(weights) / self.n + bias**2)

    def rmse(self, coefficients: np.ndarray) -> float:
        return math.sqrt(self.mean_squared_error(coefficients))

    def scatter_along(self, weights: np.ndarray) -> float:
        """Return the centred sum of squares of a linear combination of the columns."""
        return max(weights @ self.scatter @ weights, 0.0)

    def whitened(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected centred predictors' whitening matrix and the response in that basis.

        Raises ``NoUniqueSolutionError`` if those predictors are linearly dependent.
        """
        inv_root = compute_inverse_root(self.scatter[:-1, :-1][np.ix_(mask, mask)])
        return inv_root, inv_root.T @ self.scatter[:-1, -1][mask]


@dataclass(frozen=True)
class FactoredMoments(Moments):
    """Moments that also store the triangular factor R (``root``) of the scatter matrix R'R.

    When between-group variance far exceeds within-group variance, summing squares loses the latter
    to rounding. Merging the factors by QR needs only half the precision, and preserves it.
    """

    root: np.ndarray

    @classmethod
    def from_rows(cls, n: int, mean: np.ndarray, rows: np.ndarray) -> Self:
        """Build moments whose scatter matrix is the cross-product of ``rows``."""
        root = np.linalg.qr(
            np.vstack([rows, np.zeros((len(mean), len(mean)))]), mode="r"
        )
        return cls(n, mean, root.T @ root, root)

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        mean = ColumnMoments.of(matrix).mean
        return cls.from_rows(len(matrix), mean, matrix - mean)

    def __add__(self, other: Self) -> Self:
        if self.n == 0 or other.n == 0:
            return self if other.n == 0 else other
        n = self.n + other.n
        delta = other.mean - self.mean
        rows = np.vstack(
            [delta * math.sqrt(self.n * other.n / n), self.root, other.root]
        )
        return self.from_rows(n, self.mean + delta * (other.n / n), rows)

    def pack(self) -> np.ndarray:
        return np.vstack([np.full_like(self.mean, self.n), self.mean, self.root])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Self:
        return cls.from_rows(int(packed[0, 0]), packed[1], packed[2:])

    def scatter_along(self, weights: np.ndarray) -> float:
        return np.square(self.root @ weights).sum()

    def whitened(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Rounding error in a mean scales with its size, so the rank check uses uncentred norms.
        norms = np.sqrt(self.squares + self.n * self.mean**2)[:-1][mask].clip(
            min=1e-300
        )
        scaled = self.root[:, :-1][:, mask] / norms
        u, singular_values, vt = np.linalg.svd(scaled, full_matrices=False)
        if (singular_values <= RANK_TOLERANCE).any():
            raise NoUniqueSolutionError(
                "the design is rank deficient: a term is a combination of others"
            )
        return vt.T / singular_values / norms[:, None], u.T @ self.root[:, -1]


def pool_moments(parts: Sequence[Moments]) -> Moments:
    """Merge the moments of disjoint sets of rows."""
    return sum(parts[1:], parts[0])


def pool_prefixes_and_suffixes(
    parts: Sequence[Moments],
) -> list[tuple[Moments, Moments]]:
    """Return the pooled prefix and suffix moments for each part, excluding the part itself."""
    if not parts:
        return []
    empty = Moments.empty(len(parts[0].mean))
    prefixes = accumulate(parts[:-1], initial=empty)
    suffixes = list(accumulate(reversed(parts[1:]), initial=empty))
    return list(zip(prefixes, reversed(suffixes)))


def pool_leave_one_out(parts: Sequence[Moments]) -> list[Moments]:
    """For each part, pool all the other parts. Avoids subtraction so that zeros stay exact."""
    return [prefix + suffix for prefix, suffix in pool_prefixes_and_suffixes(parts)]


def compute_cell_moments(
    df: DataFrame, design: Design, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the sufficient statistics ``n``, ``mean`` and ``covariance`` per group and cell.

    A cell is a combination of factor levels. Indicators are constant within a cell, so only the
    numeric terms and the response are aggregated. Also supports streaming DataFrames.
    """
    values = [
        *(term.value() for term in design.numerics),
        col(design.response).cast("double"),
    ]
    # Clamp to [min, max] to remove rounding error from the mean of a constant column.
    means = [least(greatest(avg(v), F.min(v)), F.max(v)) for v in values]
    lower_triangle = [
        covar_pop(a, b) for i, a in enumerate(values) for b in values[: i + 1]
    ]
    cells = design.usable(df).groupBy(
        *by, *(factor.column for factor in design.factors)
    )
    return cells.agg(
        F.count("*").alias("n"),
        array(*means).alias("mean"),
        array(*lower_triangle).alias("covariance"),
    )


def pool_cells(cells: Iterable[dict], design: Design) -> FactoredMoments:
    """Pool ``compute_cell_moments`` rows into the moments of all terms except the intercept."""
    size = len(design.terms)
    varying = np.array(
        [*(design.terms.index(t.column) - 1 for t in design.numerics), size - 1]
    )
    total = FactoredMoments.empty(size)
    for cell in cells:
        mean = np.array(
            [*(x for p in design.predictors for x in _dummy_encode(p, cell)), 0.0]
        )
        mean[varying] = cell["mean"]
        rows = np.zeros((len(varying), size))
        rows[:, varying] = _cholesky(cell["covariance"], len(varying)).T * math.sqrt(
            cell["n"]
        )
        total += FactoredMoments.from_rows(cell["n"], mean, rows)
    return total


def _cholesky(lower_triangle: Sequence[float], size: int) -> np.ndarray:
    """Return a covariance matrix's Cholesky factor, with zeros for linearly dependent columns."""
    covariance, factor = np.zeros((2, size, size))
    covariance[np.tril_indices(size)] = lower_triangle
    for j in range(size):
        residual = covariance[j:, j] - factor[j:] @ factor[j]
        if residual[0] > RANK_TOLERANCE * covariance[j, j]:
            factor[j:, j] = residual / math.sqrt(residual[0])
    return factor


def _dummy_encode(predictor: Numeric | Factor, cell: dict) -> list[float]:
    if not isinstance(predictor, Factor):
        return [0.0]
    return [float(cell[predictor.column] == level) for level in predictor.levels[1:]]


def has_few_cells(design: Design) -> bool:
    """Return whether the design has few enough possible cells to collect in one process."""
    return math.prod(len(factor.levels) for factor in design.factors) <= MAX_LOCAL_CELLS


def merge_cells(cells: DataFrame, design: Design) -> Moments:
    """Pool ungrouped ``compute_cell_moments`` output, on executors if it can have many cells."""
    if has_few_cells(design):
        return pool_cells((row.asDict() for row in cells.collect()), design)
    empty = FactoredMoments.empty(len(design.terms))
    return _reduce_moments(
        cells, lambda batch: [pool_cells(batch.to_pylist(), design)], empty
    )[0]


def compute_design_moments(df: DataFrame, design: Design) -> Moments:
    """Compute the moments of the usable rows with a single JVM-side aggregation."""
    return merge_cells(compute_cell_moments(df, design), design)


def compute_column_moments(df: DataFrame, design: VectorDesign) -> ColumnMoments:
    """Compute per-column moments of the usable rows. Memory is linear in the predictor count."""
    usable_df = design.usable(df).select(design.features, design.response)
    empty = ColumnMoments.empty(design.width + 1)
    return _reduce_moments(
        usable_df, lambda batch: [ColumnMoments.of(design.matrix(batch))], empty
    )[0]


def compute_vector_moments(df: DataFrame, design: VectorDesign) -> Moments:
    """Compute the moments of the usable rows with one matrix product per block."""
    usable_df = design.usable(df).select(design.features, design.response)
    return _reduce_moments(
        usable_df,
        lambda batch: [Moments.of(design.matrix(batch))],
        _empty_moments(design),
    )[0]


def compute_subset_moments(
    df: DataFrame,
    design: VectorDesign,
    tag: Column,
    n_subsets: int,
    build_masks: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[Moments]:
    """Compute the moments of several subsets of the usable rows in a single pass.

    Subset k holds the rows whose ``tag`` is k. For overlapping subsets, ``build_masks`` maps a
    block's tags to one boolean mask per subset.
    """

    def summarise(batch: pa.RecordBatch) -> list[Moments]:
        matrix = design.matrix(batch)
        tags = batch["_tag"].to_numpy()
        masks = (
            build_masks(tags) if build_masks else tags == np.arange(n_subsets)[:, None]
        )
        return [Moments.of(matrix[mask]) for mask in masks]

    tagged_df = design.usable(df).select(
        design.features, design.response, tag.alias("_tag")
    )
    return _reduce_moments(tagged_df, summarise, _empty_moments(design), n_subsets)


def _empty_moments(design: VectorDesign) -> Moments:
    if design.width > MAX_WIDTH:
        raise ValueError(
            f"over {MAX_WIDTH} predictors: fit them with very_wide or stochastic"
        )
    return Moments.empty(design.width + 1)


def _reduce_moments(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], list],
    empty: ColumnMoments,
    count: int = 1,
) -> list:
    """Merge element-wise the ``count`` moments that ``summarise`` returns for each block."""
    unpack = type(empty).unpack

    def summarise_and_pack(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([moments.pack() for moments in summarise(batch)])

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.stack([(unpack(a) + unpack(b)).pack() for a, b in zip(left, right)])

    return list(
        map(
            unpack,
            reduce_blocks(df, summarise_and_pack, (count, *empty.pack().shape), merge),
        )
    )
