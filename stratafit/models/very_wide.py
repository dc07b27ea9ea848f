"""Multi-pass coordinate and gradient descent for tables too wide for a full Gram matrix.

The iterates equal those of ``descent`` on the standardised predictors. The usable rows are cached
for the duration of a fit and are standardised on the fly.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratafit.models.descent import run_gradient_steps
from stratafit.models.design import VectorDesign
from stratafit.models.moments import ColumnMoments, compute_column_moments
from stratafit.models.quadratic import NO_PENALTY, Penalty, sweep
from stratafit.models.trace import Trace
from stratafit.operators.blocks import CachedBlocks, cached_blocks


def coordinate_descent_by_blocks(
    df: DataFrame,
    design: VectorDesign,
    max_sweeps: int,
    penalty: Penalty = NO_PENALTY,
    block_width: int = 2000,
    tolerance: float = 0.0,
) -> Trace:
    """Run coordinate descent over blocks of predictors, with one pass over the data per block.

    Each pass computes the block's Gram matrix and its cross-products with the residual, which is
    enough to update its coefficients sequentially.
    """
    return path_by_blocks(df, design, [penalty], max_sweeps, block_width, tolerance)[0]


def path_by_blocks(
    df: DataFrame,
    design: VectorDesign,
    penalties: Sequence[Penalty],
    max_sweeps: int = 100,
    block_width: int = 2000,
    tolerance: float = 1e-6,
    start: np.ndarray | None = None,
) -> list[Trace]:
    """Fit a warm-started regularisation path from ``start`` by blockwise coordinate descent."""
    slopes = np.zeros(design.width) if start is None else start
    traces = []
    with _cache_design_blocks(df, design) as (row_blocks, moments):
        for penalty in penalties:
            trace, strengths = Trace(slopes), np.broadcast_to(
                penalty.strength, design.width
            )
            while moments.n and len(trace) < max_sweeps and not trace.converged:
                slopes = slopes.copy()
                for offset in range(0, design.width, block_width):
                    block = slice(offset, min(offset + block_width, design.width))
                    products = _compute_block_products(
                        row_blocks, design, moments, slopes, block
                    )
                    block_penalty = Penalty(strengths[block], penalty.mixing)
                    slopes[block] = sweep(
                        products[:, :-1], products[:, -1], slopes[block], block_penalty
                    )
                trace.converged = trace.record(slopes).change < tolerance
            traces.append(trace)
    return traces


def gradient_descent_by_passes(
    df: DataFrame,
    design: VectorDesign,
    max_steps: int,
    step_size: float,
    backtrack: bool = False,
    tolerance: float = 0.0,
) -> Trace:
    """Run full-batch gradient descent with one pass per step, regardless of backtracking."""
    with _cache_design_blocks(df, design) as (row_blocks, moments):

        def compute_cross_products(
            slopes: np.ndarray, response_weight: float
        ) -> np.ndarray:
            weights = np.append(slopes * moments.scale, response_weight)

            def summarise(batch: pa.RecordBatch) -> np.ndarray:
                centred = design.matrix(batch) - moments.mean
                return (centred @ weights) @ centred

            sums = row_blocks.reduce(summarise, weights.shape)
            return sums[:-1] * moments.scale / max(moments.n, 1)

        def gram_matvec(direction: np.ndarray) -> np.ndarray:
            return np.append(direction[0], compute_cross_products(direction[1:], 0.0))

        neg_gradient = np.append(
            0.0, compute_cross_products(np.zeros(design.width), 1.0)
        )
        return run_gradient_steps(
            moments,
            neg_gradient,
            gram_matvec,
            max_steps,
            step_size,
            backtrack,
            tolerance,
        )


@contextmanager
def _cache_design_blocks(
    df: DataFrame, design: VectorDesign
) -> Iterator[tuple[CachedBlocks, ColumnMoments]]:
    usable_df = design.usable(df).select(design.features, design.response)
    moments = compute_column_moments(usable_df, design)
    with cached_blocks(usable_df, moments.n * design.width) as row_blocks:
        yield row_blocks, moments


def _compute_block_products(
    row_blocks: CachedBlocks,
    design: VectorDesign,
    moments: ColumnMoments,
    slopes: np.ndarray,
    block: slice,
) -> np.ndarray:
    """Compute mean cross-products of a standardised predictor block with itself and the residual."""
    mean, scale = moments.mean, moments.scale
    weights = np.append(-slopes * scale, 1.0)
    nonzero = np.flatnonzero(weights)

    def summarise(batch: pa.RecordBatch) -> np.ndarray:
        matrix = design.matrix(batch)
        residual = (matrix[:, nonzero] - mean[nonzero]) @ weights[nonzero]
        standardised = (matrix[:, block] - mean[block]) * scale[block]
        return standardised.T @ np.column_stack([standardised, residual])

    size = block.stop - block.start
    return row_blocks.reduce(summarise, (size, size + 1)) / moments.n
