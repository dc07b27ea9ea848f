"""Uncentred cross-products and gradients as DataFrames, for use in custom solvers.

The sums are additive over disjoint inputs, so they can be stored and combined with plain SQL.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from stratafit.models.design import Design, VectorDesign
from stratafit.operators.blocks import as_vectors

RESPONSE = "y"


def crossproduct(df: DataFrame, design: Design) -> DataFrame:
    """Compute X'X and X'y as a ``product_sum`` per ``row_term`` and ``col_term`` (or ``y``)."""
    names = [*design.terms, RESPONSE]
    matrix_df = design.usable(df).select(
        *design.columns(), col(design.response).cast("double")
    )
    # Symmetric entries use the same aggregate expression, so Spark computes it only once.
    entries = ", ".join(
        f"{i}, {j}, coalesce(sum(c{min(i, j)} * c{max(i, j)}), 0d)"
        for i in range(len(design.terms))
        for j in range(len(names))
    )
    return (
        matrix_df.toDF(*(f"c{i}" for i in range(len(names))))
        .selectExpr(
            f"stack({len(design.terms) * len(names)}, {entries}) AS (i, j, product_sum)"
        )
        .select(
            get(lit(names), "i").alias("row_term"),
            get(lit(names), "j").alias("col_term"),
            "product_sum",
        )
    )


def vector_crossproduct(df: DataFrame, design: VectorDesign) -> DataFrame:
    """Compute ``product_sum`` for each column pair ``i``, ``j``, with the response indexed last.

    Each task emits one partial matrix. These are summed in a shuffle, not collected to the driver.
    """
    size = design.width + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for matrix in map(design.matrix, batches):
            gram += matrix.T @ matrix
        yield pa.record_batch(
            {"i": np.arange(size, dtype=np.int32), "sums": as_vectors(gram)}
        )

    usable_df = design.usable(df).select(design.features, design.response)
    zeros_df = df.sparkSession.range(size, numPartitions=1).select(
        col("id").cast("int"), array_repeat(lit(0.0), size)
    )
    lower_triangle_df = (
        usable_df.mapInArrow(compute_partial_gram, "i int, sums array<double>")
        .union(zeros_df)
        .select("i", posexplode(F.slice("sums", 1, col("i") + 1)).alias("j", "part"))
        .groupBy("i", "j")
        .agg(F.sum("part").alias("product_sum"))
    )
    mirrored = array(struct("i", "j"), struct(col("j").alias("i"), col("i").alias("j")))
    return lower_triangle_df.select(inline(array_distinct(mirrored)), "product_sum")


def gradient(df: DataFrame, design: Design, coefficients: Sequence[float]) -> DataFrame:
    """Compute the ``gradient`` X'(Xb - y) per ``term``, with ``n_used``, ``rss`` and ``rmse``."""
    error = design.predict(coefficients) - col(design.response)
    rows = design.usable(df).select(*design.columns(), error.alias("_error"))
    term_gradients = [
        struct(
            lit(term).alias("term"),
            F.sum(rows[term] * rows["_error"]).alias("gradient"),
        )
        for term in design.terms
    ]
    totals_df = rows.agg(
        array(*term_gradients).alias("by_term"),
        count("*").alias("n_used"),
        F.sum(rows["_error"] * rows["_error"]).alias("rss"),
    )
    rmse = sqrt(try_divide("rss", "n_used")).alias("rmse")
    return totals_df.where(col("n_used") > 0).select(
        inline("by_term"), "n_used", "rss", rmse
    )
