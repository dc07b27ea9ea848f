"""Least-squares fits across integer periods, such as years, from ``compute_cell_moments`` output.

Each period needs the pooled moments of all earlier and all later periods. These are cumulative
sums of the per-period statistics, so no fit rescans the input rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, shiftright

from stratafit.local import ddl_to_arrow_schema, rows_to_arrow
from stratafit.models.design import Design
from stratafit.models.least_squares import estimates_or_nulls
from stratafit.models.moments import (
    FactoredMoments,
    Moments,
    pool_cells,
    pool_prefixes_and_suffixes,
)
from stratafit.operators.layout import cached
from stratafit.session import stored

# A task handles a bucket of 2**16 consecutive periods; a 32-bit column has at most 2**16 buckets.
_RUN_BITS = 16

# Maps (period, its moments, pooled earlier moments, pooled later moments) to output rows.
PeriodReporter = Callable[[int, Moments, Moments, Moments], Iterable[tuple]]


def fit_expanding_window(
    cells: DataFrame, design: Design, period_col: str
) -> DataFrame:
    """Fit on each period plus all earlier ones, returning ``term``, ``estimate`` and ``n_used``."""

    def fit_window(
        period: int, current: Moments, earlier: Moments, _: Moments
    ) -> Iterator[tuple]:
        cumulative = earlier + current
        for term, estimate in zip(design.terms, estimates_or_nulls(cumulative)):
            yield period, term, estimate, cumulative.n

    schema = f"{period_col} int, term string, estimate double, n_used bigint"
    return _map_periods(cells, design, period_col, fit_window, schema)


def cross_validate_by_period(
    cells: DataFrame, design: Design, period_col: str
) -> DataFrame:
    """Compute leave-one-period-out RMSE for the model and for a training-mean baseline."""

    def evaluate(
        period: int, test: Moments, earlier: Moments, later: Moments
    ) -> Iterator[tuple]:
        train = earlier + later
        estimates = estimates_or_nulls(train)
        test_rmse = None if None in estimates else test.rmse(np.array(estimates))
        yield period, train.n, test.n, test_rmse, (
            test.rmse(train.mean_only()) if train.n else None
        )

    schema = f"{period_col} int, n_train bigint, n_test bigint, test_rmse double, baseline_rmse double"
    return _map_periods(cells, design, period_col, evaluate, schema)


def _map_periods(
    cells: DataFrame,
    design: Design,
    period_col: str,
    report: PeriodReporter,
    schema: str,
) -> DataFrame:
    """Pool moments per bucket, then call ``report`` per period with its prefix and suffix sums."""
    size = len(design.terms)
    result_schema = ddl_to_arrow_schema(schema)

    def pool_bucket(bucket: pa.Table) -> pa.Table:
        packed = pool_cells(bucket.to_pylist(), design).pack()
        return pa.table({"_run": bucket["_run"][:1], "packed": [packed.ravel()]})

    def report_bucket(bucket: pa.Table) -> pa.Table:
        (prefix, suffix), groups, rows = (
            offsets[bucket["_run"][0].as_py()],
            defaultdict(list),
            [],
        )
        for cell in bucket.sort_by(period_col).to_pylist():
            groups[cell[period_col]].append(cell)
        parts = [pool_cells(group, design) for group in groups.values()]
        for period, current, (earlier, later) in zip(
            groups, parts, pool_prefixes_and_suffixes(parts)
        ):
            rows += report(period, current, prefix + earlier, later + suffix)
        return rows_to_arrow(rows, result_schema)

    bucketed_df = cells.where(isnotnull(period_col)).withColumn(
        "_run", shiftright(period_col, _RUN_BITS)
    )
    with cached(bucketed_df):
        buckets = bucketed_df.groupBy("_run")
        totals = dict(
            sorted(
                buckets.applyInArrow(
                    pool_bucket, "_run int, packed array<double>"
                ).collect()
            )
        )
        pooled = [
            FactoredMoments.unpack(np.reshape(flat, (-1, size)))
            for flat in totals.values()
        ]
        offsets = dict(zip(totals, pool_prefixes_and_suffixes(pooled)))
        return stored(buckets.applyInArrow(report_bucket, schema))
