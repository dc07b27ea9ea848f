"""Poisson bootstrap for least-squares fits, drawing all resamples in a single scan.

When sampling n of n rows with replacement, the number of times a row is drawn tends to a Poisson
distribution with mean 1. Drawing these counts independently (Hanley and MacGibbon, 2006) avoids
shuffling or copying the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, percentile_approx, xxhash64

from stratafit.functions.draws import DEFAULT_SEED, generate_random_words, row_seed
from stratafit.local import collect_as_arrow
from stratafit.models.design import Design
from stratafit.models.least_squares import estimates_or_nulls, solve_or_none
from stratafit.models.moments import MAX_LOCAL_CELLS, compute_design_moments, pool_cells
from stratafit.models.quadratic import RANK_TOLERANCE
from stratafit.operators.blocks import reduce_blocks

# Rows are weighted in chunks of this size so that the weights fit in the CPU cache.
_CHUNK_ROWS = 512
_DRAWS_PER_WORD = 4


@dataclass(frozen=True)
class BootstrapResult:
    """Coefficients of the full-data fit and of each resample with a unique fit, keyed by its ID."""

    coefficients: np.ndarray
    resamples: dict[int, np.ndarray]

    @property
    def std_errors(self) -> list[float | None]:
        if len(self.resamples) < 2:
            return [None] * len(self.coefficients)
        return np.std(list(self.resamples.values()), axis=0, ddof=1).tolist()


def bootstrap(
    df: DataFrame,
    design: Design,
    key: str,
    n_resamples: int = 200,
    seed: int = DEFAULT_SEED,
) -> BootstrapResult | None:
    """Refit on resamples determined by ``seed`` and ``key``. Return None without a unique fit."""
    fit = solve_or_none(compute_design_moments(df, design))
    if fit is None:
        return None
    factor_cols = [factor.column for factor in design.factors]
    values = [
        *(term.value() for term in design.numerics),
        col(design.response).cast("double"),
    ]
    usable_df = design.usable(df).withColumn("_cell", xxhash64(lit(0), *factor_cols))
    # Centring on cell medians preserves precision whether or not a resample includes the outliers.
    medians = array(*(percentile_approx(value, 0.5, 100) for value in values)).alias(
        "centre"
    )
    cells = collect_as_arrow(
        usable_df.groupBy("_cell", *factor_cols).agg(medians), MAX_LOCAL_CELLS
    ).to_pylist()
    upper_idx = np.triu_indices(len(values) + 1)
    poisson_lookup = _build_poisson_lookup()
    shape = (len(cells), n_resamples, len(upper_idx[0]))

    def sum_weighted_products(batch: pa.RecordBatch) -> np.ndarray:
        cell_ids, seeds, *columns = (column.to_numpy() for column in batch.columns)
        matrix = np.column_stack([np.ones(len(batch)), *columns])
        sums = np.zeros(shape)
        for cell, cell_sums in zip(cells, sums):
            row_indices = np.flatnonzero(cell_ids == cell["_cell"])
            for start in range(0, len(row_indices), _CHUNK_ROWS):
                chunk = row_indices[start : start + _CHUNK_ROWS]
                words = generate_random_words(
                    seeds[chunk], math.ceil(n_resamples / _DRAWS_PER_WORD)
                )
                weights = poisson_lookup.take(
                    words.view(np.uint16)[:, :n_resamples]
                ).astype(float)
                centred = matrix[chunk] - [0.0, *cell["centre"]]
                cell_sums += weights.T @ (
                    centred[:, upper_idx[0]] * centred[:, upper_idx[1]]
                )
        return sums

    value_cols = (value.alias(f"value{i}") for i, value in enumerate(values))
    seeded_df = usable_df.select(
        "_cell", row_seed(key, seed, "bootstrap").alias("seed"), *value_cols
    )
    sums_by_cell = reduce_blocks(seeded_df, sum_weighted_products, shape)
    resamples = {}
    for resample_id, sums in enumerate(sums_by_cell.swapaxes(0, 1), 1):
        moment_rows = (
            _build_moments_row(cell, cell_sums)
            for cell, cell_sums in zip(cells, sums)
            if cell_sums[0]
        )
        if None not in (
            estimates := estimates_or_nulls(pool_cells(moment_rows, design))
        ):
            resamples[resample_id] = np.array(estimates)
    return BootstrapResult(fit.coefficients, resamples)


def _build_moments_row(cell: dict, product_sums: np.ndarray) -> dict:
    """Build a ``compute_cell_moments`` row from summed products of 1 and the centred values."""
    size, n = len(cell["centre"]), product_sums[0]
    means = np.zeros((size + 1, size + 1))
    means.T[np.triu_indices(size + 1)] = product_sums / n
    offsets, products = means[1:, 0], means[1:, 1:]
    covariance = products - np.outer(offsets, offsets)
    covariance[np.abs(covariance) <= RANK_TOLERANCE * np.abs(products)] = 0.0
    moments = {
        "mean": cell["centre"] + offsets,
        "covariance": covariance[np.tril_indices(size)],
    }
    return cell | moments | {"n": int(n)}


def _build_poisson_lookup() -> np.ndarray:
    """Build a lookup table that maps 16 uniform random bits to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
