"""Element-wise order statistics of a vector column, without a global sort or shuffle of the values.

Each pass splits the candidate range of a target rank into buckets, and Spark counts the values
per bucket. The initial cut points come from a uniform sample of all rows, taken in a separate pass.
Later cut points divide the 64-bit patterns of the remaining range evenly, so seven more passes
resolve any double. One or two counting passes are usually enough.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from stratafit.operators.blocks import as_matrix, reduce_blocks

CUTS = 2048
GUIDE_ROWS = 2048

_MAGNITUDE = np.int64(2**63 - 1)


@dataclass(frozen=True)
class OrderStatistics:
    """``values[j, k]`` is the k-th requested statistic of element j, computed over ``n`` rows."""

    n: int
    values: np.ndarray


def element_medians(df: DataFrame, column: str, width: int) -> OrderStatistics:
    """Compute the exact median of each element. All vectors must be finite, of length ``width``."""
    middle = select_ranks(df, column, width, lambda n: [(n - 1) // 2, n // 2])
    if middle.n == 0:
        return middle
    low, high = middle.values.T
    return OrderStatistics(
        middle.n, np.where(low == high, low, low / 2 + high / 2)[:, None]
    )


def element_percentiles(
    df: DataFrame,
    column: str,
    width: int,
    percentiles: Sequence[float],
    rank_error: float = 0.0,
) -> OrderStatistics:
    """Compute the nearest-rank percentiles (0 to 100) of each element.

    ``rank_error`` is the maximum rank error as a fraction of the row count. The bound is
    guaranteed, and a search with a non-zero tolerance usually finishes in one pass.
    """

    def get_ranks(n: int) -> list[int]:
        return [
            max(int(np.ceil(n * percentile / 100)) - 1, 0) for percentile in percentiles
        ]

    return select_ranks(df, column, width, get_ranks, rank_error)


def select_ranks(
    df: DataFrame,
    column: str,
    width: int,
    get_ranks: Callable[[int], Sequence[int]],
    rank_error: float = 0.0,
    n_cuts: int = CUTS,
) -> OrderStatistics:
    """Select each element's values at the 0-based ascending ranks given by ``get_ranks(n)``."""
    vectors = df.select(column)
    sample = _sample_vectors(vectors, width)
    if len(sample) == 0:
        return OrderStatistics(0, np.empty((0, 0)))
    stride = -(-len(sample) // n_cuts)
    cuts = {j: np.unique(np.sort(sample[:, j])[::stride]) for j in range(width)}
    results: dict[int, list[float]] = {}
    while cuts:
        for j, (counts, mins, maxs) in _compute_bucket_stats(
            vectors, width, cuts
        ).items():
            n = int(counts.sum())
            ranges = [
                _find_rank_bounds(rank, counts, mins, maxs, int(rank_error * n))
                for rank in get_ranks(n)
            ]
            if all(low == high for low, high in ranges):
                results[j] = [low for low, _ in ranges]
                del cuts[j]
            else:
                cuts[j] = np.unique(
                    np.concatenate(
                        [_compute_cut_points(*bounds, n_cuts) for bounds in ranges]
                    )
                )
    return OrderStatistics(n, np.array([results[j] for j in range(width)]))


def _sample_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Sample the ``GUIDE_ROWS`` distinct vectors with the lowest hashes across all partitions."""
    n_rows = GUIDE_ROWS

    def take_bottom_k(*candidates: np.ndarray) -> np.ndarray:
        """Keep the lowest-hash rows, padded with zeros. Each is a negative hash and its vector."""
        rows = np.vstack(candidates)
        selected = rows[np.unique(rows[:, 0], return_index=True)[1][:n_rows]]
        return np.pad(selected, ((0, n_rows - len(selected)), (0, 0)))

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        return take_bottom_k(
            np.c_[batch.column(1).to_numpy(), as_matrix(batch.column(0), width)]
        )

    hashed_df = vectors.withColumn(
        "_hash", -1 - shiftrightunsigned(xxhash64(*vectors.columns), 12)
    )
    rows = reduce_blocks(hashed_df, sample_batch, (n_rows, 1 + width), take_bottom_k)
    return rows[rows[:, 0] < 0, 1:]


def _compute_bucket_stats(
    vectors: DataFrame, width: int, cuts: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute the count, minimum and maximum per bucket of each element in one pass.

    Each cut point is its own bucket, as is each interval before, between and after the cut points.
    """

    def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = as_matrix(batch.column(0), width)
        return np.hstack(
            [
                _summarise_buckets(np.sort(matrix[:, j]), points)
                for j, points in cuts.items()
            ]
        )

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.stack([a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])])

    end_offsets = np.cumsum([2 * len(points) + 1 for points in cuts.values()])
    bucket_stats = reduce_blocks(
        vectors, summarise_batch, (3, int(end_offsets[-1])), merge
    )
    return dict(zip(cuts, np.hsplit(bucket_stats, end_offsets[:-1])))


def _summarise_buckets(sorted_values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    boundaries = np.empty(2 * len(cuts) + 2, dtype=np.intp)
    boundaries[0], boundaries[-1] = 0, len(sorted_values)
    boundaries[1:-1:2] = sorted_values.searchsorted(cuts, "left")
    boundaries[2:-1:2] = sorted_values.searchsorted(cuts, "right")
    counts = np.diff(boundaries)
    mins = np.where(
        counts > 0, sorted_values.take(boundaries[:-1], mode="clip"), np.inf
    )
    maxs = np.where(
        counts > 0, sorted_values.take(boundaries[1:] - 1, mode="clip"), -np.inf
    )
    return np.stack([counts, mins, maxs])


def _find_rank_bounds(
    rank: int, counts: np.ndarray, mins: np.ndarray, maxs: np.ndarray, slack: int
) -> tuple[float, float]:
    """Return the value bounds of the bucket containing ``rank``.

    If the rank is within ``slack`` of either end, both bounds are the value at the nearer end.
    """
    cum_counts = np.cumsum(counts)
    bucket = cum_counts.searchsorted(rank, "right")
    low_distance = rank - (cum_counts[bucket] - counts[bucket])
    high_distance = cum_counts[bucket] - 1 - rank
    if min(low_distance, high_distance) > slack:
        return mins[bucket], maxs[bucket]
    nearest = mins[bucket] if low_distance <= high_distance else maxs[bucket]
    return nearest, nearest


def _compute_cut_points(low: float, high: float, n_cuts: int) -> np.ndarray:
    """Return cut points from ``low`` to ``high``, evenly spaced over the representable doubles."""
    first, last = sorted(
        _flip_negative_bits(np.array([low, high]).view(np.int64)).tolist()
    )
    bit_patterns = np.array(
        [*range(first, last, (last - first) // n_cuts + 1), last], np.int64
    )
    return _flip_negative_bits(bit_patterns).view(np.float64)


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integers, or back."""
    return bits ^ ((bits >> 63) & _MAGNITUDE)
