"""Convert between Spark DataFrames and local Python data, with size checks when collecting."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOCAL_ROWS = 5_000_000


class TooManyRowsError(ValueError):
    """Raised when a DataFrame is too large to collect to the driver."""


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_arrow(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)) or [()] * len(schema), schema=schema)


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a small list of rows, such as a model's coefficients.

    Converting via Arrow gives a DataFrame of known size that can be read without a Python worker.
    """
    return spark.createDataFrame(rows_to_arrow(rows, ddl_to_arrow_schema(schema)))


def collect_as_arrow(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise rather than truncate if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"more than {max_rows} rows of {df.columns}")
    return table


@dataclass(frozen=True)
class Subset:
    """Selected rows, which stay on the cluster until the caller collects them."""

    rows: DataFrame

    @cached_property
    def size(self) -> int:
        return self.rows.count()

    def to_pandas(self, max_rows: int = MAX_LOCAL_ROWS) -> pd.DataFrame:
        """Collect the subset as a pandas DataFrame, raising if it exceeds ``max_rows`` rows."""
        if self.size > max_rows:
            raise TooManyRowsError(
                f"{self.size} rows exceed {max_rows}; iterate over them instead"
            )
        return self.rows.toArrow().to_pandas()

    def __iter__(self) -> Iterator[Row]:
        """Iterate over a subset of any size, holding one partition in memory at a time."""
        return self.rows.toLocalIterator()
