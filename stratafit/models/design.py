"""Linear model specifications that map columns to terms and a response."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    get,
    isnotnull,
    lit,
    size,
    when,
)

from stratafit.operators.blocks import as_matrix

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Numeric:
    """A numeric predictor with a single term: the column divided by ``unit``."""

    column: str
    unit: float = 1.0

    @property
    def names(self) -> list[str]:
        return [self.column]

    def value(self) -> Column:
        return col(self.column) / float(self.unit)

    def values(self) -> list[Column]:
        return [self.value()]

    def is_known(self) -> Column:
        return isnotnull(self.column)

    def effect(self, coefficients: Sequence[float]) -> Column:
        return self.value() * coefficients[0]


@dataclass(frozen=True)
class Factor:
    """A dummy-coded predictor with ``<prefix><level>`` terms. The first level is the baseline."""

    column: str
    levels: tuple
    prefix: str

    @property
    def names(self) -> list[str]:
        return [f"{self.prefix}{level}" for level in self.levels[1:]]

    def values(self) -> list[Column]:
        return [(col(self.column) == level).cast("double") for level in self.levels[1:]]

    def is_known(self) -> Column:
        return col(self.column).isin(*self.levels)

    def effect(self, coefficients: Sequence[float]) -> Column:
        effect = when(col(self.column) == self.levels[0], 0.0)
        for level, coefficient in zip(self.levels[1:], coefficients):
            effect = effect.when(col(self.column) == level, coefficient)
        return effect


@dataclass(frozen=True)
class _LinearDesign(ABC):
    response: str

    @abstractmethod
    def predict(self, coefficients: Sequence[float]) -> Column:
        """Return the linear predictor for coefficients in ``terms`` order. Nulls propagate."""

    def score(self, df: DataFrame, coefficients: Sequence[float]) -> DataFrame:
        """Add ``predicted`` and ``residual`` columns."""
        scored_df = df.withColumn("predicted", self.predict(coefficients))
        return scored_df.withColumn("residual", col(self.response) - col("predicted"))


@dataclass(frozen=True)
class Design(_LinearDesign):
    """A design with a response, an intercept and a few predictors stored as scalar columns."""

    predictors: tuple[Numeric | Factor, ...]

    @property
    def terms(self) -> list[str]:
        return [
            INTERCEPT,
            *(name for predictor in self.predictors for name in predictor.names),
        ]

    @property
    def factors(self) -> list[Factor]:
        return [
            predictor for predictor in self.predictors if isinstance(predictor, Factor)
        ]

    @property
    def numerics(self) -> list[Numeric]:
        return [
            predictor for predictor in self.predictors if isinstance(predictor, Numeric)
        ]

    def usable(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null response, a null predictor or an unknown factor level."""
        conditions = (predictor.is_known() for predictor in self.predictors)
        return df.where(reduce(operator.and_, conditions, isnotnull(self.response)))

    def columns(self) -> list[Column]:
        """Return the design matrix as one named double column per term."""
        values = [
            lit(1.0),
            *(v for predictor in self.predictors for v in predictor.values()),
        ]
        return [value.alias(term) for term, value in zip(self.terms, values)]

    def predict(self, coefficients: Sequence[float]) -> Column:
        coef_by_term = dict(zip(self.terms, map(float, coefficients), strict=True))
        effects = (
            p.effect([coef_by_term[name] for name in p.names]) for p in self.predictors
        )
        return sum(effects, lit(coef_by_term[INTERCEPT]))


@dataclass(frozen=True)
class VectorDesign(_LinearDesign):
    """A response, an intercept and ``width`` predictors (``x0``, ...) stored in an array column."""

    features: str
    width: int

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *(f"x{j}" for j in range(self.width))]

    def usable(self, df: DataFrame) -> DataFrame:
        """Keep rows with a finite response and exactly ``width`` non-null, finite predictors."""
        # NaN sorts above infinity, and array_contains returns null if it finds no match in an array
        # with nulls. These two built-ins therefore replace a much slower higher-order function.
        return df.where(
            (F.abs(self.response) < np.inf)
            & (size(self.features) == self.width)
            & (array_max(self.features) < np.inf)
            & ~array_contains(self.features, -np.inf)
        )

    def predict(self, coefficients: Sequence[float]) -> Column:
        """Return the linear predictor, skipping predictors with a zero coefficient."""
        slopes = zip(range(self.width), coefficients[1:], strict=True)
        exprs = [lit(float(coefficients[0]))]
        exprs += [get(self.features, j) * float(slope) for j, slope in slopes if slope]
        # Sum pairwise to keep the expression tree shallow enough for thousands of terms.
        while len(exprs) > 1:
            exprs = [
                reduce(operator.add, exprs[k : k + 2]) for k in range(0, len(exprs), 2)
            ]
        return when(size(self.features) == self.width, exprs[0])

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch of usable rows to a matrix of the predictors followed by the response."""
        predictors = as_matrix(batch[self.features], self.width)
        return np.column_stack(
            [predictors, batch[self.response].to_numpy().astype(float)]
        )
