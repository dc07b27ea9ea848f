"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.airline import FLIGHT_LAYOUT
from stratafit.models.design import VectorDesign
from stratafit.streaming.inputs import read_parquet_stream

FLIGHT_COLUMNS = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_LAYOUT.schema
)

SCHEMAS = {
    "flights": f"flight_id bigint, {FLIGHT_COLUMNS}",
    "flight_lines": "line_id bigint, file_name string, line string",
    "flight_feed": "message_id bigint, sent_at timestamp, line string",
    "flight_files": "file_id bigint, file_text string",
    "observations": "obs_id bigint, features array<double>, response double",
    "airports": """
        airport_code string, airport_name string, city string, state_code string,
        latitude double, longitude double
    """,
    "carriers": "carrier_code string, carrier_name string",
}

# Regression design for the wide ``observations`` table.
WIDE_DESIGN = VectorDesign(response="response", features="features", width=100)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, from a single Parquet file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's Parquet files as a stream, with its declared schema."""
    return read_parquet_stream(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
