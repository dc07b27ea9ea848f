"""Implicit one-hot encoding of factors, for models with a very large number of predictors.

Neither the indicator columns nor their Gram matrix is materialised. Each row is encoded as one term
index per factor, and the indices are cached in blocks. A pass then costs one lookup and one
addition per row and factor, needs no shuffle, and is unaffected by data skew.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, lit, posexplode

from stratafit.local import collect_as_arrow
from stratafit.models.design import INTERCEPT
from stratafit.operators.blocks import CachedBlocks, cached_blocks

ESTIMATES_SCHEMA = "factor string, factor_value string, n_used bigint, estimate double"


@dataclass(frozen=True)
class Block:
    """A batch of rows: numeric columns and per-factor term indices, with ``size`` marking null."""

    numbers: pa.RecordBatch
    positions: list[np.ndarray]
    size: int

    def __getitem__(self, name: str) -> np.ndarray:
        return self.numbers[name].to_numpy()

    def where(self, mask: np.ndarray) -> "Block":
        return Block(
            self.numbers.filter(mask), [p[mask] for p in self.positions], self.size
        )

    def linear(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each row's linear predictor: the intercept plus the coefficients of its levels."""
        padded = np.append(coefficients, 0.0)
        return sum((padded[positions] for positions in self.positions), coefficients[0])

    def by_term(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` per term: the overall total followed by the total for each level."""
        sums = np.zeros(self.size + 1)
        for positions in self.positions:
            sums += np.bincount(positions, row_values, self.size + 1)
        return np.append(row_values.sum(), sums[1:-1])


@dataclass(frozen=True)
class Indicators:
    """An encoded dataset whose ``terms`` list the intercept, then each level, in coefficient order.

    Each term has ``factor``, ``factor_value``, ``n_used`` (row count) and ``total`` (response sum).
    """

    terms: pa.Table
    blocks: CachedBlocks
    n_factors: int

    @property
    def counts(self) -> np.ndarray:
        return self.terms["n_used"].to_numpy()

    @property
    def totals(self) -> np.ndarray:
        return self.terms["total"].to_numpy()

    @property
    def n(self) -> int:
        return int(self.counts[0])

    @property
    def mean_response(self) -> float:
        return float(self.totals[0] / max(self.n, 1))

    def sum(
        self, summarise_block: Callable[[Block], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Map each block to an array of ``shape`` and sum the results in a single pass."""
        n_factors = self.n_factors
        n_terms = len(self.terms)

        def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
            positions = [
                column.to_numpy().astype(np.intp)
                for column in batch.columns[:n_factors]
            ]
            return summarise_block(Block(batch, positions, n_terms))

        return self.blocks.reduce(summarise_batch, shape)


@contextmanager
def indicators(
    df: DataFrame,
    factors: Mapping[str, Column],
    response: Column,
    weight: Column | None = None,
    **numbers: Column,
) -> Iterator[Indicators]:
    """Encode rows with a non-null response and cache them for the duration of a ``with`` block.

    Levels are compared as strings, and null has no indicator. Blocks contain ``response`` and the
    extra columns in ``numbers``. For pre-aggregated input, ``weight`` is the row count and
    ``response`` is the sum over those rows. Only the distinct levels are collected to the driver;
    exceeding the ``collect_as_arrow`` limit raises an error rather than truncating them.
    """
    factor_cols = [f"factor {i}" for i in range(len(factors))]
    numbers["response"] = response.cast("double")
    if weight is not None:
        numbers["weight"] = weight
    usable_df = df.where(isnotnull(response)).select(
        *(
            column.cast("string").alias(name)
            for name, column in zip(factor_cols, factors.values())
        ),
        *(column.alias(name) for name, column in numbers.items()),
    )
    terms = _collect_terms(usable_df, factor_cols)
    factor_indices = terms["place"].to_numpy()
    offsets = np.searchsorted(
        factor_indices, np.arange(1, len(factor_cols) + 2)
    ).tolist()
    levels = terms["factor_value"].combine_chunks()
    n_terms = len(terms)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            codes = pc.index_in(batch[i], levels[start:end]).fill_null(n_terms - start)
            batch = batch.set_column(
                i, factor_cols[i], pa.array(codes.to_numpy() + start)
            )
        return batch

    named_terms = terms.set_column(
        0, "factor", pa.array([INTERCEPT, *factors]).take(factor_indices)
    )
    with cached_blocks(
        usable_df, terms["n_rows"][0].as_py() * len(usable_df.columns), encode_batch
    ) as blocks:
        yield Indicators(named_terms.drop_columns("n_rows"), blocks, len(factor_cols))


def build_estimates_table(terms: pa.Table, coefficients: np.ndarray) -> pa.Table:
    """Combine ``Indicators.terms`` and their coefficients into an ``ESTIMATES_SCHEMA`` table."""
    return terms.drop_columns("total").append_column("estimate", pa.array(coefficients))


def _collect_terms(df: DataFrame, factor_cols: list[str]) -> pa.Table:
    """Collect per-level totals, sorted by factor index (``place``). The intercept has index 0."""
    exploded = posexplode(array(lit(INTERCEPT), *factor_cols)).alias(
        "place", "factor_value"
    )
    weight = col("weight") if "weight" in df.columns else lit(1)
    levels_df = (
        df.select(exploded, weight.alias("weight"), "response")
        .where(isnotnull("factor_value"))
        .groupBy("place", "factor_value")
        .agg(
            F.sum("weight").alias("n_used"),
            F.sum("response").alias("total"),
            count("*").alias("n_rows"),
        )
    )
    terms = collect_as_arrow(levels_df)
    if len(terms) == 0:
        return pa.table([[0], [INTERCEPT], [0], [0.0], [0]], schema=terms.schema)
    return terms.sort_by([("place", "ascending"), ("factor_value", "ascending")])
