"""Logistic and Poisson regression with a common slope and one intercept per level of a factor.

For this design, the existence of a unique finite maximum-likelihood estimate (MLE) can be checked
directly from the data. If it exists, Newton's method finds it. Sums are accumulated in log space
and centred within each level, so this works even when probabilities or rates are far too extreme
for double precision.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, when

from stratafit.models.design import Design
from stratafit.models.trace import LikelihoodFit, Trace
from stratafit.operators.blocks import CachedBlocks, cached_blocks
from stratafit.operators.layout import cached

log = logging.getLogger(__name__)

_MAX_HALVINGS = 60
# Finite sentinel for log(0), so that differences of logarithms are always defined.
_LOG_ZERO = -1e300


@dataclass(frozen=True)
class Family:
    """A GLM family relating ``events`` per ``exposure`` to the linear predictor.

    ``terms`` takes each cell's linear predictor, exposure and events. It returns the losses and
    the logs of three quantities: two whose difference is the residual, and the working weight.
    ``resists`` is true for cells whose loss grows without bound as the predictor increases.
    """

    name: str
    terms: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    resists: Callable[[], Column]


def _safe_log(counts: np.ndarray) -> np.ndarray:
    return np.log(counts, out=np.full(counts.shape, _LOG_ZERO), where=counts > 0)


def _binomial_terms(
    linear: np.ndarray, trials: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, ...]:
    log_p = -np.logaddexp(0, -linear)
    log_q = -np.logaddexp(0, linear)
    misses = trials - hits
    losses = -hits * log_p - misses * log_q
    return (
        losses,
        _safe_log(hits) + log_q,
        _safe_log(misses) + log_p,
        _safe_log(trials) + log_p + log_q,
    )


def _poisson_terms(
    linear: np.ndarray, exposure: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, ...]:
    log_mean = _safe_log(exposure) + linear
    return (
        np.exp(log_mean.clip(max=600)) - events * linear,
        _safe_log(events),
        log_mean,
        log_mean,
    )


LOGISTIC = Family("logistic", _binomial_terms, lambda: col("events") < col("exposure"))
POISSON = Family("Poisson", _poisson_terms, lambda: col("exposure") > 0)


def has_common_slope(design: Design) -> bool:
    return len(design.numerics) == len(design.factors) == 1


def fit_common_slope(
    cells_df: DataFrame,
    design: Design,
    exposure: str,
    family: Family,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> LikelihoodFit:
    """Fit the design by maximum likelihood, where the response is the event count per cell.

    If there is no unique finite MLE, return an unconverged fit with no iterations.
    """
    (numeric,), (factor,) = design.numerics, design.factors
    level_idx = array_position(lit(list(factor.levels)), col(factor.column)) - 1
    numeric_cols = {
        "x": numeric.value(),
        "exposure": col(exposure),
        "events": col(design.response),
    }
    usable_df = design.usable(cells_df).select(
        level_idx.alias("level"),
        *(value.cast("double").alias(name) for name, value in numeric_cols.items()),
    )
    term_matrix = _build_term_matrix(design)
    with cached(usable_df):
        level_stats = _summarise_levels(usable_df, family)
        n = int(level_stats["exposure"].sum())
        if len(level_stats["level"]) < len(factor.levels) or not _has_finite_mle(
            level_stats
        ):
            log.warning(
                "no %s fit on %d rows: no unique finite maximum", family.name, n
            )
            return LikelihoodFit(n, Trace(np.zeros(len(design.terms))))
        _, log_pos, log_neg, _ = family.terms(
            0.0, level_stats["exposure"], level_stats["events"]
        )
        with cached_blocks(usable_df, 4 * int(level_stats["n_cells"].sum())) as blocks:
            current = _Point.at(blocks, family, log_pos - log_neg, 0.0)
            trace = Trace(term_matrix @ np.append(current.levels, current.slope))
            while len(trace) < max_iterations and not trace.converged:
                current, trace.converged = current.improved(blocks, family, tolerance)
                trace.record(term_matrix @ np.append(current.levels, current.slope))
    if not trace.converged:
        log.warning(
            "no %s fit: not converged after %d iterations", family.name, len(trace)
        )
        return LikelihoodFit(n, trace)
    return LikelihoodFit(n, trace, current.covariance(term_matrix))


def _summarise_levels(df: DataFrame, family: Family) -> dict[str, np.ndarray]:
    """Return per-level totals and the x ranges of cells with events and of ``resists`` cells."""
    conditions = {"events": col("events") > 0, "resists": family.resists()}
    masked_x = {
        subset: when(condition, col("x")) for subset, condition in conditions.items()
    }
    stats_df = df.groupBy("level").agg(
        count("*").alias("n_cells"),
        *(F.sum(name).alias(name) for name in ("exposure", "events")),
        *(F.min(x).alias(f"{subset} from") for subset, x in masked_x.items()),
        *(F.max(x).alias(f"{subset} to") for subset, x in masked_x.items()),
    )
    stats_table = stats_df.toArrow().sort_by("level")
    return {name: stats_table[name].to_numpy() for name in stats_table.column_names}


def _has_finite_mle(level_stats: dict[str, np.ndarray]) -> bool:
    """Return False if an intercept diverges or x separates every level in the same direction."""
    if np.isnan(level_stats["events from"] + level_stats["resists from"]).any():
        return False
    positive_separation = level_stats["resists to"] <= level_stats["events from"]
    negative_separation = level_stats["events to"] <= level_stats["resists from"]
    return not (positive_separation.all() or negative_separation.all())


def _build_term_matrix(design: Design) -> np.ndarray:
    """Build the matrix mapping per-level intercepts and the slope to the design's coefficients."""
    (numeric,), (factor,) = design.numerics, design.factors
    baseline, *other_levels, slope = np.eye(len(factor.levels) + 1)
    rows = {numeric.column: slope} | {
        name: level - baseline for name, level in zip(factor.names, other_levels)
    }
    return np.array([rows.get(term, baseline) for term in design.terms])


@dataclass(frozen=True)
class _Point:
    """A Newton iterate: the coefficients and the per-level statistics evaluated at them.

    The statistics are the log sums of the three ``Family.terms`` quantities, the mean of x weighted
    by each of them, and the variance of x weighted by the last, the working weight.
    """

    levels: np.ndarray
    slope: float
    loss: float
    logs: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def at(
        cls, blocks: CachedBlocks, family: Family, intercepts: np.ndarray, slope: float
    ) -> "_Point":
        def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
            level_idx, x, exposure, events = (
                column.to_numpy() for column in batch.columns
            )
            losses, *log_terms = family.terms(
                intercepts[level_idx] + slope * x, exposure, events
            )
            cell_stats = np.array(
                [[log_term, x, 0 * x, losses] for log_term in log_terms]
            ).transpose(1, 0, 2)
            return np.stack(
                [
                    _pool_statistics(cell_stats[..., level_idx == k])
                    for k in range(len(intercepts))
                ],
                axis=-1,
            )

        def merge_stats(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return _pool_statistics(np.stack([left, right], axis=-1))

        log_sums, means, variances, losses = blocks.reduce(
            summarise_batch, (4, 3, len(intercepts)), merge_stats
        )
        return cls(intercepts, slope, losses[0].sum(), log_sums, means, variances[2])

    @property
    def information(self) -> float:
        """The Fisher information for the slope, with the per-level intercepts profiled out."""
        return np.exp(self.logs[2]) @ self.variances

    def improved(
        self, blocks: CachedBlocks, family: Family, tolerance: float
    ) -> tuple["_Point", bool]:
        """Take a Newton step with step halving. Return the new iterate and whether it converged."""
        (log_pos, log_neg, log_weights), centres = self.logs, self.means[2]
        score_terms = np.exp(self.logs[:2]) * (self.means[:2] - centres)
        slope_step = (score_terms[0] - score_terms[1]).sum() / self.information
        # Matches the Newton step near the optimum and jumps straight to it from the far tails.
        intercept_steps = (log_pos - log_neg) * np.exp(
            np.minimum(log_pos, log_neg) - log_weights
        ).clip(0.5, 1.0)
        roundoff = 1e-13 * (np.abs(self.levels) + np.abs(self.slope * centres))
        slope_converged = (
            abs(slope_step) <= tolerance * abs(self.slope)
            or slope_step**2 * self.information < 1e-26
        )
        converged = slope_converged and bool(
            (np.abs(intercept_steps) <= tolerance + roundoff).all()
        )
        for halvings in range(_MAX_HALVINGS):
            step_size = 0.5**halvings
            intercepts = self.levels + step_size * (
                intercept_steps - centres * slope_step
            )
            candidate = _Point.at(
                blocks, family, intercepts, self.slope + step_size * slope_step
            )
            if converged or candidate.loss <= self.loss + (
                1e-12 + roundoff.max()
            ) * abs(self.loss):
                break
        return candidate, converged

    def covariance(self, term_matrix: np.ndarray) -> np.ndarray:
        """Return the coefficient covariance. The slope and centred intercepts are independent."""
        slope_loadings = term_matrix @ np.append(-self.means[2], 1.0)
        intercept_loadings = term_matrix[:, :-1] * np.exp(
            -self.logs[2].clip(min=-700) / 2
        )
        return (
            intercept_loadings @ intercept_loadings.T
            + np.outer(slope_loadings, slope_loadings) / self.information
        )


def _pool_statistics(stats: np.ndarray) -> np.ndarray:
    """Pool log weight, mean, variance and loss (stacked on the first axis) over the last axis."""
    log_weights, means, variances, losses = stats
    max_log_weight = log_weights.max(axis=-1, initial=_LOG_ZERO)
    weights = np.exp(log_weights - max_log_weight[..., None])
    total = weights.sum(axis=-1).clip(min=1.0)
    mean = (weights * means).sum(axis=-1) / total
    variance = (weights * (variances + (means - mean[..., None]) ** 2)).sum(
        axis=-1
    ) / total
    return np.array(
        [max_log_weight + np.log(total), mean, variance, losses.sum(axis=-1)]
    )
