"""Versioned summary tables that write each update as a full snapshot in a new Parquet directory.

Readers use the latest version, so a job that fails mid-update leaves the previous one intact.
Every update rewrites the whole table, which suits summaries and models but not their source data.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators.joins import anti_join
from stratafit.sources.outputs import publish
from stratafit.sources.storage import Location

_VERSION = re.compile(r"version-(\d+)")


class SnapshotTable:
    """A versioned table under ``root`` that supports a single writer and concurrent readers.

    A version can include named parts besides ``rows``, all committed atomically. Each writer
    retains the last ``keep`` versions it committed and never deletes those of other writers.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 10):
        self.spark = spark
        self.root = root
        self.keep = keep
        self._written: list[Location] = []

    def version(self) -> int:
        """Return the current zero-based version, or -1 before the first commit."""
        matches = map(_VERSION.fullmatch, Location(self.spark, self.root).names())
        return max((int(match[1]) for match in matches if match), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self, part: str = "rows", schema: str | None = None) -> DataFrame:
        """Read the named part of the current version."""
        version = self.version()
        if version < 0:
            raise FileNotFoundError(f"nothing has been stored in {self.root} yet")
        return self.spark.read.load(
            f"{self._folder(version)}/{part}", "parquet", schema
        )

    def commit(
        self, rows: DataFrame, version: int | None = None, **parts: DataFrame
    ) -> None:
        """Commit ``rows`` as a new snapshot. ``version`` defaults to the next version number."""

        def write_parts(path: str) -> None:
            for name, part_df in {"rows": rows, **parts}.items():
                part_df.write.parquet(f"{path}/{name}")

        target = self._folder(self.version() + 1 if version is None else version)
        publish(self.spark, target, write_parts)
        self._written.append(Location(self.spark, target))
        if len(self._written) > self.keep:
            self._written.pop(0).delete()

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows that match on ``keys``."""
        if self.exists():
            rows = rows.unionByName(anti_join(self.read(), rows, keys)).hint(
                "rebalance"
            )
        self.commit(rows, version)

    def _folder(self, version: int) -> str:
        return f"{self.root}/version-{version:010d}"
