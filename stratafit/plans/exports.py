"""Export flights as text datasets or local data, or repartition them for downstream jobs."""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from stratafit.airline import FLIGHT_LAYOUT, ROUTE_COLUMNS
from stratafit.local import Subset, create_local_dataframe
from stratafit.operators.layout import Partitioned, cached
from stratafit.operators.ordering import sort_by_range, with_row_numbers
from stratafit.operators.records import format_records, filter_records
from stratafit.plans.tables import read_table
from stratafit.session import new_scratch_path, stored
from stratafit.sources.exports import read_by_key, write_by_key, write_lines
from stratafit.sources.outputs import job_signature, write_once
from stratafit.sources.text import read_lines

log = logging.getLogger(__name__)

AIRPORT = "SFO"
N_PARTITIONS = 192


def departures(lines: DataFrame, origin: str, exact: bool = True) -> DataFrame:
    """Filter records by origin, using a substring match if ``exact`` is false."""
    origin_col = FLIGHT_LAYOUT.text("origin")
    # Pre-filter with a cheap substring search on the whole line to avoid parsing most lines.
    candidates = filter_records(
        lines.where(col("line").contains(origin)), FLIGHT_LAYOUT
    )
    return candidates.where(
        origin_col == origin if exact else origin_col.contains(origin)
    )


def select_departures(lines: DataFrame, origin: str) -> Subset:
    """Return the flights that match ``origin`` exactly, as a ``Subset`` to count or collect."""
    return Subset(departures(lines, origin).drop("file_path", "file_name"))


def save_departures(
    lines: DataFrame, text: str, target: str, one_file: bool = False
) -> Subset:
    """Write the flight lines whose origin contains ``text`` and return the saved subset."""
    spark = lines.sparkSession
    departures_df = departures(lines, text, exact=False)
    write_once(
        spark,
        target,
        job_signature(lines, "departures", text=text, one_file=one_file),
        lambda path: write_lines(departures_df, path, n_files=1 if one_file else None),
    )
    saved = Subset(read_lines(spark, target, literal=True).select("line"))
    log.info("%s holds %d flights whose origin contains %r", target, saved.size, text)
    return saved


def save_by_origin(lines: DataFrame, target: str, one_file: bool = True) -> None:
    """Write records partitioned by origin. ``one_file=False`` allows multiple files for hubs."""
    records = filter_records(lines, FLIGHT_LAYOUT)
    origin_col = FLIGHT_LAYOUT.text("origin")
    write_once(
        lines.sparkSession,
        target,
        job_signature(lines, "by origin", one_file=one_file),
        lambda path: write_by_key(records, origin_col, path, one_file),
    )


def read_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines partitioned by origin, adding each partition's ``origin`` and ``n_files``."""
    return read_by_key(spark, folder, "origin", FLIGHT_LAYOUT.text("origin"))


def save_sorted_by_origin(
    lines: DataFrame, target: str, read_once: bool = False
) -> DataFrame:
    """Write records globally sorted by origin, with file names following the sort order.

    Ties are broken by ``line_id`` if present, otherwise by ``line``. Returns that column with each
    record's ``origin`` and ``sort_position``.

    The sort scans its input twice: to choose range boundaries, then to shuffle. If the input is
    expensive to read, set ``read_once`` to persist the records to executor disk between the scans.
    """
    sort_cols = ["origin", "line_id" if "line_id" in lines.columns else "line"]
    # The source partition ID acts as a salt, so many identical lines can be split across ranges.
    key_exprs = {"origin": FLIGHT_LAYOUT.text("origin"), "source": spark_partition_id()}
    keyed_df = (
        filter_records(lines, FLIGHT_LAYOUT)
        .withColumns(key_exprs)
        .select(sorted({*sort_cols, "source", "line"}))
    )
    signature = job_signature(lines, "sorted by origin")
    sorted_df = sort_by_range(keyed_df, [*sort_cols, "source"])

    def write_sorted(path: str) -> None:
        write_lines(sorted_df, path)
        # The sorted records are now cached, so unpersist the input to free space for the result.
        keyed_df.unpersist()

    if read_once:
        keyed_df.persist(StorageLevel.DISK_ONLY)
    try:
        with cached(sorted_df):
            write_once(lines.sparkSession, target, signature, write_sorted)
            return stored(
                with_row_numbers(
                    sorted_df.select(*reversed(sort_cols)), "sort_position"
                )
            )
    finally:
        keyed_df.unpersist()


def rebalance_and_persist(
    lines: DataFrame, n_partitions: int = N_PARTITIONS
) -> Partitioned:
    """Repartition lines evenly and persist them until ``release`` is called on the result.

    Repeated calls with the same input reuse the persisted rows.
    """
    return Partitioned(lines, n_partitions).keep()


def save_as_text(
    flights: DataFrame, target: str, compression: str | None = None
) -> None:
    """Write typed flights in the raw file format, without headers."""
    write_once(
        flights.sparkSession,
        target,
        job_signature(flights, "as text", compression=compression),
        lambda path: write_lines(
            format_records(flights, FLIGHT_LAYOUT), path, compression
        ),
    )


def export_sfo_subset(
    spark: SparkSession, data_dir: str, one_file: bool = False
) -> DataFrame:
    """Export the flights whose origin contains SFO as a text dataset and return its lines."""
    lines = read_table(spark, data_dir, "flight_lines")
    return save_departures(
        lines, AIRPORT, new_scratch_path(spark, "departures"), one_file
    ).rows


def export_sfo_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the SFO subset as a single file, ready to be copied off the cluster."""
    return export_sfo_subset(spark, data_dir, one_file=True)


def collect_sfo_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``select_departures`` for SFO."""
    return select_departures(read_table(spark, data_dir, "flight_lines"), AIRPORT).rows


def export_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one file per departure airport and read the output back."""
    target = new_scratch_path(spark, "by-origin")
    save_by_origin(read_table(spark, data_dir, "flight_lines"), target)
    return read_by_origin(spark, target)


def sort_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records sorted by departure airport and return their sort positions."""
    lines = read_table(spark, data_dir, "flight_lines")
    return save_sorted_by_origin(lines, new_scratch_path(spark, "sorted"))


def export_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed flights as CSV and return the written lines."""
    target = new_scratch_path(spark, "flights-text")
    save_as_text(read_table(spark, data_dir, "flights"), target)
    return read_lines(spark, target).select("line")


def rebalance_flight_lines(
    spark: SparkSession, data_dir: str, n_partitions: int = N_PARTITIONS
) -> DataFrame:
    """Rebalance the lines of the skewed yearly files and report each partition's row count.

    The lines stay cached; downstream jobs can reuse or release them via ``rebalance_and_persist``.
    """
    rebalanced = rebalance_and_persist(
        read_table(spark, data_dir, "flight_lines"), n_partitions
    )
    sizes = dict(rebalanced.sizes().collect())
    total = sum(sizes.values())
    rows = [(partition, size, total) for partition, size in sorted(sizes.items())]
    return create_local_dataframe(
        spark, "partition_id int, n_lines bigint, total_lines bigint", rows
    )


def partition_by_route(
    spark: SparkSession, data_dir: str, n_partitions: int = N_PARTITIONS
) -> DataFrame:
    """Repartition flights by route and report which partition holds each route."""
    flights = read_table(spark, data_dir, "flights")
    return Partitioned(flights, n_partitions, by=ROUTE_COLUMNS).key_locations(
        "n_flights"
    )
