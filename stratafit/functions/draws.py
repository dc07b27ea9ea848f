"""Deterministic random draws that depend only on a seed and a row's key.

``F.rand`` and ``DataFrame.sample`` depend on row position within a partition, so their results
vary with partitioning and can change when a task is retried. Hashing the key avoids both problems.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 1

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def row_seed(key: str, seed: int, stream: str) -> Column:
    """Derive a 64-bit seed for each key. Streams with different names are independent."""
    return xxhash64(lit(f"{seed}:{stream}"), key)


def uniform(key: str, seed: int = DEFAULT_SEED, stream: str = "uniform") -> Column:
    """Draw from the uniform distribution on the open interval (0, 1)."""
    return (shiftrightunsigned(row_seed(key, seed, stream), 12) + 0.5) / float(2**52)


def normal(key: str, seed: int = DEFAULT_SEED, stream: str = "normal") -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(key, seed, f"{stream}:radius")))
    return radius * cos(2.0 * math.pi * uniform(key, seed, f"{stream}:angle"))


def generate_random_words(
    row_seeds: np.ndarray, count: int, skip: int = 0
) -> np.ndarray:
    """Generate ``count`` random 64-bit words per row seed, skipping each stream's first ``skip``.

    Intended for tasks that need hundreds of draws per row, too many to pass in as columns.
    """
    increments = np.arange(skip + 1, skip + count + 1, dtype=np.uint64) * _INCREMENT
    words = row_seeds.view(np.uint64)[:, None] + increments
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        words ^= words >> np.uint64(shift)
        words *= multiplier
    words ^= words >> np.uint64(31)
    return words
