"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision is identified by the preceding
bits in its byte and has a context tree over the preceding bytes. A node has the Krichevsky-Trofimov
probability Pe of the bits observed in its context, and the weighted probability
Pw = (Pe + the product of its children's Pw) / 2, a mixture over all prunings of its subtree. Both
depend only on counts, not on observation order, so the trees are fitted to the whole corpus by
bottom-up aggregation.

A bit's probability is computed along its context path: each node gives weight Pe / 2Pw to its own
estimate and the remaining weight to its child. Scoring does not update the counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    shiftleft,
    shiftright,
    struct,
    when,
)

from stratafit.llm.batches import iter_byte_ngrams
from stratafit.llm.tallies import MAX_FREQUENT_KEYS, count_keys, sum_over_keys
from stratafit.session import stored

# A byte and its context must fit in one positive 64-bit key.
MAX_DEPTH = 6


@dataclass(frozen=True)
class ContextTree:
    """Fitted model with the ``counts`` of each byte by full context and a node table per depth."""

    counts: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 3) -> "ContextTree":
        """Fit on every byte of every row, lowercasing A-Z and adding an end-of-text marker."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"the depth must be from 0 to {MAX_DEPTH} bytes")
        counts = stored(
            count_keys(docs, partial(_iter_context_ngrams, depth), "bigint")
        )
        ones = col("n") * col("bit")
        bits_by_node = _explode_bits(counts, depth).groupBy("node")
        nodes = bits_by_node.agg(
            F.sum(col("n") - ones).alias("zeros"), F.sum(ones).alias("ones")
        )
        log_estimate = _log_kt(col("zeros"), col("ones"))
        levels = [
            stored(nodes.withColumns({"log_weighted": log_estimate, "share": lit(1.0)}))
        ]
        for _ in range(depth):
            levels.append(stored(_aggregate_to_parents(levels[-1])))
        return cls(counts, tuple(reversed(levels)))

    @property
    def depth(self) -> int:
        return len(self.levels) - 1

    def score(self, docs: DataFrame, n_frequent: int = MAX_FREQUENT_KEYS) -> DataFrame:
        """Return the ``log10_probability`` and code length in ``bits_per_byte`` per ``doc_id``.

        The end-of-text marker counts as a byte and is the only byte of a null or empty text. Rows
        with the same id, including null, are summed as one document. A tree fitted on an empty
        corpus assigns eight bits to every byte.
        """
        extract_ngrams = partial(_iter_context_ngrams, self.depth)
        totals = sum_over_keys(
            docs, extract_ngrams, self.counts, self._with_code_lengths, n_frequent
        )
        return totals.select(
            "doc_id",
            (-math.log10(2) * col("bits")).alias("log10_probability"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )

    def _with_code_lengths(self, df: DataFrame) -> DataFrame:
        """Add the code length in ``bits`` of the last byte of each ``key``, given its context."""
        paths = _explode_bits(df.select("key").distinct(), self.depth).withColumn(
            "p", lit(0.5)
        )
        zeros, ones, weight, child_prob = map(col, ("zeros", "ones", "share", "p"))
        estimate = (when(col("bit") == 1, ones).otherwise(zeros) + 0.5) / (
            zeros + ones + 1
        )
        weighted_prob = coalesce(
            weight * estimate + (1 - weight) * child_prob, child_prob
        )
        for level in reversed(self.levels):
            paths = paths.join(level, "node", "left")
            paths = paths.select(
                "key", "bit", _parent_node().alias("node"), weighted_prob.alias("p")
            )
        code_lengths = paths.groupBy("key").agg(F.sum(-log2("p")).alias("bits"))
        return df.join(code_lengths, "key").withColumn("n_bytes", lit(1.0))


def _iter_context_ngrams(
    depth: int, block: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for ngrams, sizes in iter_byte_ngrams(pc.ascii_lower(block), depth + 1):
        yield pa.array(ngrams.view(np.int64)), sizes


def _explode_bits(ngrams: DataFrame, depth: int) -> DataFrame:
    """Explode each ``key`` into one row per ``bit`` of its last byte, with the bit's leaf ``node``.

    A node id packs a leading 1, the byte's preceding bits, then the context bytes, newest first.
    """
    prefixed_byte = shiftright("key", 8 * depth) + 256
    context = col("key").bitwiseAND((1 << 8 * depth) - 1)
    decisions = (
        struct(
            (
                shiftleft(shiftright(prefixed_byte, bit_index + 1), 8 * depth) + context
            ).alias("node"),
            shiftright(prefixed_byte, bit_index).bitwiseAND(1).alias("bit"),
        )
        for bit_index in range(8)
    )
    return ngrams.select("*", inline(array(*decisions)))


def _parent_node() -> Column:
    """Return the parent node id by dropping the oldest context byte."""
    return shiftright("node", 8)


def _aggregate_to_parents(children: DataFrame) -> DataFrame:
    parents = children.groupBy(_parent_node().alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    log_estimate = col("own")
    log_split = col("split")
    log_weighted = (
        greatest(log_estimate, log_split)
        + log1p(exp(-F.abs(log_estimate - log_split)))
        - math.log(2)
    )
    return parents.withColumn("own", _log_kt(col("zeros"), col("ones"))).select(
        "node",
        "zeros",
        "ones",
        log_weighted.alias("log_weighted"),
        (1 / (1 + exp(log_split - log_estimate))).alias("share"),
    )


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a bit sequence."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at x + 8, where its error is below 1e-11."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
