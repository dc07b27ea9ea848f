"""Extracts from raw text files: the first records, one airport's departures and a full sort."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stratafit.airline import FLIGHT_LAYOUT
from stratafit.local import Subset, create_local_dataframe
from stratafit.operators.records import filter_records
from stratafit.plans.exports import AIRPORT, select_departures, save_sorted_by_origin
from stratafit.sources.bulk_copy import copy_tree
from stratafit.sources.listing import FileSet
from stratafit.sources.storage import StorageOptions
from stratafit.sources.text import balanced_file_partitions, lines_of


@dataclass(frozen=True)
class Archive:
    """A set of raw flight files, read verbatim."""

    files: FileSet

    @classmethod
    def staged(
        cls,
        spark: SparkSession,
        source: str,
        folder: str,
        storage_options: StorageOptions = None,
    ) -> "Archive":
        """Copy all files from ``source`` to a staging ``folder`` and return the staged archive."""
        copy_tree(spark, source, folder, storage_options)
        return cls(FileSet.at(spark, folder, storage_options))

    def first_records(self, n_records: int) -> list[str]:
        """Return the first records by file name and position, opening files only as needed."""
        records, pending_files, n_files = [], self.files.scan("text").files, 1
        while pending_files and len(records) < n_records:
            file_batch = replace(self.files, roots=pending_files[:n_files])
            lines = lines_of(file_batch, literal=True, numbered=True)
            sorted_df = filter_records(lines, FLIGHT_LAYOUT).orderBy("line_id")
            records += [row.line for row in sorted_df.take(n_records - len(records))]
            pending_files = pending_files[n_files:]
            n_files = 4 * n_files
        return records

    def departures(self, origin: str) -> Subset:
        """Return the records that match ``origin`` exactly, as a ``Subset`` to count or collect."""
        return select_departures(lines_of(self.files, literal=True), origin)

    def save_sorted(self, target: str) -> DataFrame:
        """Write all records sorted by origin, then line, and return them with ``sort_position``."""
        lines = lines_of(self.files, literal=True)
        with balanced_file_partitions(lines):
            return save_sorted_by_origin(lines, target, read_once=True)


def stage_and_extract(
    spark: SparkSession,
    source: str,
    working: str,
    n_first: int = 2,
    origin: str = AIRPORT,
) -> DataFrame:
    """Stage an archive in ``working``/raw and write a sorted copy to ``working``/sorted.

    Returns the lines of three extracts, each with a 1-based ``line_position``: the ``first``
    records, all ``sorted`` records, and one origin's ``subset``, a contiguous slice of ``sorted``.
    """
    archive = Archive.staged(spark, source, f"{working}/raw")
    first_rows = [
        ("first", *numbered_line)
        for numbered_line in enumerate(archive.first_records(n_first), 1)
    ]
    sorted_df = archive.save_sorted(f"{working}/sorted")
    position = col("sort_position")
    subset_df = sorted_df.where(col("origin") == origin)
    offset = subset_df.agg(F.min(position) - 1).first()[0] or 0
    return (
        create_local_dataframe(
            spark, "extract_name string, line_position bigint, line string", first_rows
        )
        .union(sorted_df.select(lit("sorted"), position, "line"))
        .union(subset_df.select(lit("subset"), position - offset, "line"))
    )
