"""Centre and scale the predictors of a wide table."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stratafit.models.design import VectorDesign
from stratafit.models.moments import ColumnMoments, compute_column_moments
from stratafit.operators.blocks import as_matrix, as_vectors


@dataclass(frozen=True)
class StandardisedData:
    """The transformed ``rows`` and the ``moments`` used to centre and scale them."""

    rows: DataFrame
    moments: ColumnMoments


def standardise(
    df: DataFrame, design: VectorDesign, moments: ColumnMoments | None = None
) -> StandardisedData:
    """Replace the predictors of the usable rows with ``centred`` and ``standardised`` arrays.

    Scaling uses the population standard deviation, and a constant predictor becomes 0. Pass the
    ``moments`` of a training set to apply the same scaling to new data.
    """
    moments = moments or compute_column_moments(df, design)
    mean, scale = moments.mean[:-1], moments.scale

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = as_matrix(batch[design.features], design.width) - mean
            yield (
                batch.drop_columns(design.features)
                .append_column("centred", as_vectors(centred))
                .append_column("standardised", as_vectors(centred * scale))
            )

    added_schema = StructType.fromDDL(
        "centred array<double>, standardised array<double>"
    )
    schema = StructType(df.drop(design.features).schema.fields + added_schema.fields)
    return StandardisedData(design.usable(df).mapInArrow(transform, schema), moments)
