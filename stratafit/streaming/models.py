"""Models trained incrementally on a stream, without reprocessing earlier rows."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stratafit.local import collect_as_arrow, create_local_dataframe
from stratafit.models.design import Design, VectorDesign
from stratafit.models.least_squares import build_coefficient_table, solve_or_none
from stratafit.models.moments import (
    ColumnMoments,
    compute_cell_moments,
    has_few_cells,
    merge_cells,
)
from stratafit.models.stochastic import OnlineModel
from stratafit.sources.snapshots import SnapshotTable
from stratafit.streaming.jobs import STATE_PARTITIONS, StreamingJob, update_table

# ``mean`` and ``squares`` are the moments of each predictor, or of the response in the intercept row.
ONLINE_MODEL_SCHEMA = """
    position int, term string, estimate double, mean double, squares double,
    n_used bigint, n_updates bigint, forecast_rmse double, batch_rmse double
"""


def fit_incremental_least_squares(
    stream: DataFrame, design: Design, folder: str
) -> StreamingJob:
    """After each micro-batch, commit the exact fit on all rows so far if the solution is unique."""

    def refit(cell_moments: DataFrame, table: SnapshotTable, version: int) -> None:
        fit = solve_or_none(merge_cells(cell_moments, design))
        if fit is not None:
            table.commit(
                build_coefficient_table(table.spark, design.terms, fit).coalesce(1),
                version,
            )

    job = update_table(compute_cell_moments(stream, design), folder, "complete", refit)
    return (
        replace(job, settings={STATE_PARTITIONS: "1"}) if has_few_cells(design) else job
    )


def fit_online_gradient_descent(
    stream: DataFrame, design: VectorDesign, folder: str
) -> StreamingJob:
    """Update an ``OnlineModel`` on each micro-batch. The output table holds its entire state."""

    def train_on_batch(batch_df: DataFrame, table: SnapshotTable, version: int) -> None:
        model = (
            _load_model(table.read(), design)
            if table.exists()
            else OnlineModel.untrained(design)
        )
        updated_model = model.learn(batch_df, design)
        if updated_model is not model:
            table.commit(
                _model_to_df(table.spark, updated_model, design).coalesce(1), version
            )

    return update_table(stream, folder, "append", train_on_batch)


def _model_to_df(
    spark: SparkSession, model: OnlineModel, design: VectorDesign
) -> DataFrame:
    moments = model.seen
    term_stats = zip(
        design.terms,
        model.coefficients,
        np.roll(moments.mean, 1),
        np.roll(moments.squares, 1),
    )
    metrics = moments.n, model.updates, model.forecast_rmse, model.batch_rmse
    rows = [(position, *values, *metrics) for position, values in enumerate(term_stats)]
    return create_local_dataframe(spark, ONLINE_MODEL_SCHEMA, rows)


def _load_model(model_df: DataFrame, design: VectorDesign) -> OnlineModel:
    columns = (
        collect_as_arrow(model_df, len(design.terms)).sort_by("position").to_pydict()
    )
    mean = np.roll(columns["mean"], -1)
    squares = np.roll(columns["squares"], -1)
    moments = ColumnMoments(columns["n_used"][0], mean, squares[None])
    return OnlineModel(np.array(columns["estimate"]), moments, columns["n_updates"][0])
