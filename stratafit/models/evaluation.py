"""Evaluation metrics for predictions on held-out data, compared with a constant baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from stratafit.operators.quantiles import Histogram


def regression_quality(
    df: DataFrame, prediction: str, outcome: str, baseline: float
) -> DataFrame:
    """Return one row: ``n_test``, ``rmse`` and ``baseline_rmse`` for the constant ``baseline``."""

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((col(outcome) - predicted) ** 2))

    return df.where(isnotnull(outcome)).agg(
        count("*").alias("n_test"),
        rmse(col(prediction)).alias("rmse"),
        rmse(lit(baseline)).alias("baseline_rmse"),
    )


def classifier_quality(
    df: DataFrame, probability: str, label: str, baseline: float
) -> DataFrame:
    """Return one row: ``n_test``, ``log_loss``, ``baseline_log_loss`` and ``auc`` for 0/1 labels.

    The ROC AUC is exact and is computed from a distributed ranking of the distinct probabilities.
    It is null unless both classes are present.
    """
    is_positive = col(label) == 1

    def sum_log_loss(p: Column) -> Column:
        return F.sum(-log(when(is_positive, p).otherwise(1 - p)))

    histogram = Histogram(
        df.where(isnotnull(label)).withColumn("_all", lit(0)),
        ["_all"],
        probability,
        count_if(is_positive).alias("_ones"),
        sum_log_loss(col(probability)).alias("_loss"),
        sum_log_loss(lit(baseline)).alias("_baseline"),
    )
    sums = [F.sum(name).alias(name) for name in ("_ones", "_loss", "_baseline")]
    totals_df = histogram.agg(
        histogram.n_rows().alias("_n"),
        histogram.rank_sum("_ones").alias("_ranks"),
        *sums
    )
    n = F.sum("_n")
    n_pos = F.sum("_ones").cast("double")
    return totals_df.agg(
        coalesce(n, lit(0)).alias("n_test"),
        (F.sum("_loss") / n).alias("log_loss"),
        (F.sum("_baseline") / n).alias("baseline_log_loss"),
        try_divide(
            F.sum("_ranks") - n_pos * (n_pos + 1) / 2, n_pos * (n - n_pos)
        ).alias("auc"),
    )
