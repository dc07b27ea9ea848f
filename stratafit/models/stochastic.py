"""Mini-batch and online stochastic gradient descent.

Each update is one pass over cached rows, with a cost proportional to the number of predictors
times the mini-batch size. Nothing is quadratic in the number of predictors.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from stratafit.functions.draws import DEFAULT_SEED, generate_random_words, row_seed
from stratafit.models.design import VectorDesign
from stratafit.models.indicators import Block, indicators
from stratafit.models.logistic import binomial_terms
from stratafit.models.moments import ColumnMoments, compute_column_moments
from stratafit.models.trace import Trace
from stratafit.operators.blocks import CachedBlocks, cached_blocks, reduce_blocks
from stratafit.operators.layout import cached

# Momentum is tuned for this minimum curvature; a single standardised predictor has curvature 1.
LOW_CURVATURE = 0.3
# Passes that estimate the maximum curvature before the first update; later passes refine it.
WARM_UP_PASSES = 2


@dataclass(frozen=True)
class MiniBatchSampler:
    """Assigns rows to mini-batches deterministically, based on the seed and the ``key`` column.

    Each epoch reassigns the rows to as many disjoint mini-batches of the given ``fraction`` as fit.
    Sampling without replacement lets the sampling errors within an epoch cancel.
    """

    key: str
    fraction: float
    updates: int
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0.0 < self.fraction <= 1.0 or self.updates < 1:
            raise ValueError(
                "fraction must be above 0 and at most 1, and updates at least 1"
            )

    def row_seed(self) -> Column:
        return row_seed(self.key, self.seed, "sgd").alias("seed")

    def members(self, row_seeds: np.ndarray, update: int) -> np.ndarray:
        epoch, batch_index = divmod(update, int(1 / self.fraction))
        draws = (
            generate_random_words(row_seeds, 1, skip=epoch)[:, 0] >> np.uint64(11)
        ) / 2.0**53
        return draws // self.fraction == batch_index


@dataclass(frozen=True)
class StochasticFit:
    """The averaged ``coefficients``, their RMSE on all ``n`` rows, and the update history."""

    n: int
    coefficients: np.ndarray
    rmse: float
    trace: Trace


def fit_sgd(
    df: DataFrame, design: VectorDesign, sampler: MiniBatchSampler
) -> StochasticFit | None:
    """Fit least squares by mini-batch SGD with momentum. Return None if no rows are usable.

    Steps are taken on standardised predictors. The step size is the inverse of a mini-batch's
    maximum curvature, estimated by power iteration during the fit, so it needs no tuning. The
    result averages the last third of the iterates.
    """
    usable_df = design.usable(df).select(
        design.features, design.response, sampler.row_seed()
    )
    moments = compute_column_moments(usable_df, design)
    if moments.n == 0:
        return None
    trace, slopes, velocity = Trace(moments.mean_only()), *np.zeros((2, design.width))
    eigenvector = np.random.default_rng(0).standard_normal(design.width)
    max_curvature = 1.0
    with cached_blocks(usable_df, moments.n * design.width) as blocks:
        for update in range(-WARM_UP_PASSES, sampler.updates):
            eigenvector = eigenvector / (np.linalg.norm(eigenvector) or 1.0)
            if update <= 0:
                momentum = 1 - 2 / (1 + math.sqrt(max_curvature / LOW_CURVATURE))
            lookahead = slopes + momentum * velocity
            stats = _compute_batch_stats(
                blocks, design, moments, lookahead, eigenvector, sampler, update
            )
            max_curvature = max(max_curvature, eigenvector @ stats.image)
            eigenvector = stats.image + eigenvector * max_curvature * (update >= 0)
            if update >= 0:
                # Small mini-batches have higher curvature than the full data; momentum amplifies it.
                step_size = 1 / (
                    max_curvature
                    + stats.row_length / max(stats.n, 1) / (1 - momentum**2)
                )
                velocity = momentum * velocity + step_size * stats.pull
                slopes = slopes + velocity
                trace.record(
                    moments.unstandardise(slopes), step_size=step_size, n_rows=stats.n
                )
        averaged = np.mean(
            [it.coefficients for it in trace.iterations[2 * len(trace) // 3 :]], 0
        )
        final_stats = _compute_batch_stats(
            blocks,
            design,
            moments,
            averaged[1:] * moments.sd[:-1],
            eigenvector,
            sampler,
            -1,
        )
    return StochasticFit(moments.n, averaged, math.sqrt(final_stats.error), trace)


def fit_indicator_sgd(
    df: DataFrame,
    factors: Mapping[str, Column],
    label: Column,
    ridge: float,
    sampler: MiniBatchSampler,
) -> tuple[pa.Table, Trace] | None:
    """Fit a logistic model on all factor levels by SGD and return its terms and trace.

    Approximately minimises the summed log loss plus ``ridge`` times half the summed squared
    effects. Each term's step is divided by its own curvature, so rare levels converge as fast as
    common ones, and the step size decays so that all mini-batches get about the same weight.
    Returns None unless both classes are present.
    """
    with indicators(df, factors, label, seed=sampler.row_seed()) as data:
        base_rate = data.mean_response
        frequencies = data.counts[1:] / max(data.n, 1)
        if base_rate in (0.0, 1.0):
            return None
        trace = Trace(
            np.append(math.log(base_rate / (1 - base_rate)), np.zeros(len(frequencies)))
        )
        curvatures = data.counts * base_rate * (1 - base_rate)
        for update in range(sampler.updates):
            current = trace.coefficients

            def summarise(block: Block, current=current, update=update) -> np.ndarray:
                batch = block.where(sampler.members(block["seed"], update))
                _, *row_stats = binomial_terms(
                    batch.linear(current), 1.0, batch["response"]
                )
                return np.array(
                    [np.append(batch.by_term(x), len(x)) for x in row_stats]
                )

            sums = data.sum(summarise, 2, len(current) + 1)
            neg_gradient, batch_curvatures = sums[:, :-1] / sampler.fraction
            curvatures = curvatures + (batch_curvatures - curvatures) * sampler.fraction
            step_size = 1.5 / (update + 2)
            # Update effects as if the indicators were centred, preserving the mean linear predictor.
            direction = (
                neg_gradient[1:] - frequencies * neg_gradient[0] - ridge * current[1:]
            )
            step = np.append(neg_gradient[0], direction) / (curvatures + ridge)
            step = (step_size * step).clip(-1.0, 1.0)
            step[0] -= frequencies @ step[1:]
            trace.record(current + step, step_size=step_size, n_rows=int(sums[0, -1]))
    return data.terms, trace


@dataclass(frozen=True)
class OnlineModel:
    """A linear model trained incrementally, without revisiting earlier batches.

    ``seen`` holds the running means and standard deviations that scale its steps. ``forecast_rmse``
    is the error on the latest batch before training on it, and ``batch_rmse`` the error afterwards.
    """

    coefficients: np.ndarray
    seen: ColumnMoments
    updates: int = 0
    forecast_rmse: float | None = None
    batch_rmse: float | None = None

    @classmethod
    def untrained(cls, design: VectorDesign) -> "OnlineModel":
        return cls(np.zeros(design.width + 1), ColumnMoments.empty(design.width + 1))

    def learn(
        self, df: DataFrame, design: VectorDesign, decay_steps: int = 16
    ) -> "OnlineModel":
        """Take one gradient step on a batch and return the updated model.

        The step size comes from an exact line search on the batch. It decays after about
        ``decay_steps`` updates so that the model converges.
        """
        with cached(
            design.usable(df).select(design.features, design.response)
        ) as usable_df:
            batch_moments = compute_column_moments(usable_df, design)
            if batch_moments.n == 0:
                return self
            moments = self.seen + batch_moments
            slopes = self.coefficients[1:]
            start = self.coefficients if self.updates else moments.mean_only()
            recentred = np.append(moments.mean[-1] - slopes @ moments.mean[:-1], slopes)

            def residuals(matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
                return matrix @ np.append(-coefficients[1:], 1.0) - coefficients[0]

            def compute_neg_gradient(block: pa.RecordBatch) -> np.ndarray:
                matrix = design.matrix(block)
                return residuals(matrix, recentred) @ (matrix - moments.mean)[:, :-1]

            direction = moments.unstandardise(
                reduce_blocks(usable_df, compute_neg_gradient, slopes.shape)
                * moments.scale,
                0.0,
            )

            def compute_cross_products(block: pa.RecordBatch) -> np.ndarray:
                matrix = design.matrix(block)
                change = matrix[:, :-1] @ direction[1:] + direction[0]
                columns = np.array(
                    [residuals(matrix, start), residuals(matrix, recentred), change]
                )
                return columns @ columns.T

            means = (
                reduce_blocks(usable_df, compute_cross_products, (3, 3))
                / batch_moments.n
            )
        (mse, descent_rate), curvature = means[1, 1:], means[2, 2]
        step_size = (
            descent_rate / curvature / math.sqrt(1 + self.updates / decay_steps)
            if curvature
            else 0.0
        )
        batch_rmse = math.sqrt(
            max(mse - 2 * step_size * descent_rate + step_size**2 * curvature, 0.0)
        )
        forecast_rmse = math.sqrt(means[0, 0]) if self.updates else None
        return OnlineModel(
            recentred + step_size * direction,
            moments,
            self.updates + 1,
            forecast_rmse,
            batch_rmse,
        )


@dataclass(frozen=True)
class _MiniBatchStats:
    """Means over the ``n`` rows of a mini-batch, where z is a row's standardised predictors.

    ``error`` averages the squared residual, ``row_length`` the squared norm z'z, ``pull`` z times
    the residual (the negative gradient), and ``image`` zz' times the power iteration vector.
    """

    n: int
    error: float
    row_length: float
    pull: np.ndarray
    image: np.ndarray


def _compute_batch_stats(
    blocks: CachedBlocks,
    design: VectorDesign,
    moments: ColumnMoments,
    slopes: np.ndarray,
    eigenvector: np.ndarray,
    sampler: MiniBatchSampler,
    update: int,
) -> _MiniBatchStats:
    """Aggregate an update's mini-batch in one pass, or all rows if ``update`` is negative."""

    def summarise(batch: pa.RecordBatch) -> np.ndarray:
        if update >= 0:
            batch = batch.filter(sampler.members(batch[2].to_numpy(), update))
        centred = design.matrix(batch) - moments.mean
        z = centred[:, :-1] * moments.scale
        residuals = centred[:, -1] - z @ slopes
        return np.r_[
            len(z),
            residuals @ residuals,
            np.vdot(z, z),
            residuals @ z,
            (z @ eigenvector) @ z,
        ]

    sums = blocks.reduce(summarise, (3 + 2 * design.width,))
    means = sums / max(sums[0], 1)
    return _MiniBatchStats(int(sums[0]), means[1], means[2], *means[3:].reshape(2, -1))
