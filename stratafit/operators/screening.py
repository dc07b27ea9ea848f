"""Rule-based row filtering with rejection counts, and random sampling."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from stratafit.functions.draws import DEFAULT_SEED, uniform

# Maps each rejection reason to the condition that a valid row must satisfy.
Rules = Mapping[str, Column]

KEPT = "kept"


def screen(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. A null condition counts as a failure."""
    return df.where(reduce(operator.and_, rules.values()))


def count_by_outcome(
    df: DataFrame, rules: Rules, output_col: str = "n_rows"
) -> DataFrame:
    """Count rows by ``outcome``: the first failed rule, or ``kept``. Includes zero counts."""
    outcome = lit(KEPT)
    for reason, condition in reversed(list(rules.items())):
        outcome = when(condition, outcome).otherwise(reason)
    outcomes = [*rules, KEPT]
    return (
        df.select(outcome.alias("outcome"))
        .agg(*(count_if(col("outcome") == label).alias(label) for label in outcomes))
        .unpivot([], outcomes, "outcome", output_col)
    )


def sample_rows(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, determined only by the seed and its key."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return df.where(uniform(key, seed, stream="sample") < fraction)
