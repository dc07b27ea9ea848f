"""An incremental index of line hashes, stored as sorted runs in the style of an LSM tree.

A run is a Parquet table bucketed and sorted by hash. Each batch is aggregated to one entry per
line, sort-merge anti-joined with every run to drop redundant entries, and written as a level 0 run.
When a level is full, its runs are compacted into one run at the next level, so an entry is
rewritten once per level. All runs use the same bucketing, so joins never shuffle a run.
"""

import re
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, zeroifnull

from stratafit.local import create_local_dataframe
from stratafit.sources.storage import Location

# Use two 64-bit halves, because a single 64-bit hash would collide on a large corpus.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_ENTRY_SCHEMA = "hash_high bigint, hash_low bigint, n_docs bigint, keeper bigint"
_RUN_NAME_PATTERN = re.compile(r"run_(\d+)_(\d+)_level_(\d+)_buckets_(\d+)_(\w+)")


@dataclass(frozen=True)
class Run:
    """Metadata for a sorted run covering batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    level: int
    buckets: int
    token: str

    @property
    def name(self) -> str:
        return "run_{first}_{last}_level_{level}_buckets_{buckets}_{token}".format_map(
            vars(self)
        )


class LineIndex(AbstractContextManager):
    """Track lines that occur in at least ``min_docs`` documents, with the largest doc id for each.

    The index is stored in ``path``. Reopening it with the same ``min_docs`` resumes after the last
    completed batch. A level is compacted once it has ``fanout`` runs. Runs stay registered in the
    session catalog until the ``with`` block exits. After compaction, input runs are deleted if this
    instance wrote them; otherwise they are left on disk and ignored.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int, fanout: int = 3):
        if fanout < 2:
            raise ValueError("a level must have room for at least two runs")
        self._spark = spark
        self._folder = Location(spark, path)
        self._min_docs, self._fanout = min_docs, fanout
        self._written: set[Run] = set()
        self.runs: list[Run] = []
        for run in sorted(
            self._finished_runs(), key=lambda run: (run.first, -run.last)
        ):
            if run.first == self.n_batches:
                self._register(run)
                self.runs.append(run)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = self.runs[0].buckets if self.runs else shuffle_partitions

    @property
    def n_batches(self) -> int:
        return self.runs[-1].last + 1 if self.runs else 0

    def add(self, lines: DataFrame) -> None:
        """Index a batch of lines (``doc_id``, ``LINE_HASH_COLUMNS``) from new documents only."""
        doc_lines = lines.select(*LINE_HASH_COLUMNS, "doc_id").distinct()
        entries = doc_lines.groupBy(*LINE_HASH_COLUMNS).agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        for run in self.runs:
            entries = self._not_settled(entries, run)
        self.runs.append(self._write(entries, self.n_batches, self.n_batches, level=0))
        while (
            sum(run.level == self.runs[-1].level for run in self.runs) >= self._fanout
        ):
            self._compact()

    def repeated(self) -> DataFrame:
        """Return ``LINE_HASH_COLUMNS`` and ``keeper`` for lines in at least ``min_docs`` docs."""
        merged = self._merged(self.runs)
        return merged.where(col("n_docs") >= self._min_docs).drop("n_docs")

    def __exit__(self, *_: object) -> None:
        for run in self.runs:
            self._unregister(run)

    def _not_settled(self, entries: DataFrame, run: Run) -> DataFrame:
        """Drop lines that already reach ``min_docs`` in ``run``, unless ``keeper`` increases."""
        repeated_lines = self._spark.table(run.name).where(
            col("n_docs") >= self._min_docs
        )
        same_hash = [
            col(f"new.{column}") == col(f"old.{column}") for column in LINE_HASH_COLUMNS
        ]
        keeper_unchanged = col("new.keeper") <= col("old.keeper")
        existing = repeated_lines.hint("merge").alias("old")
        return entries.alias("new").join(
            existing, [*same_hash, keeper_unchanged], "left_anti"
        )

    def _compact(self) -> None:
        level_runs = [run for run in self.runs if run.level == self.runs[-1].level]
        merged = self._write(
            self._merged(level_runs),
            level_runs[0].first,
            level_runs[-1].last,
            level_runs[0].level + 1,
        )
        self.runs[-len(level_runs) :] = [merged]
        for run in level_runs:
            self._unregister(run)
            if run in self._written:
                self._folder.child(run.name).delete()

    def _merged(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_local_dataframe(self._spark, _ENTRY_SCHEMA)
        return reduce(_merge, (self._spark.table(run.name) for run in runs))

    def _write(
        self, entries: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        run = Run(first_batch, last_batch, level, self._buckets, uuid.uuid4().hex)
        writer = entries.repartition(run.buckets, *LINE_HASH_COLUMNS).write.format(
            "parquet"
        )
        writer = writer.bucketBy(run.buckets, *LINE_HASH_COLUMNS).sortBy(
            *LINE_HASH_COLUMNS
        )
        writer.saveAsTable(run.name, path=self._folder.child(run.name).uri)
        self._written.add(run)
        return run

    def _finished_runs(self) -> list[Run]:
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        runs = (
            Run(*map(int, match.groups()[:-1]), match.groups()[-1]) for match in matches
        )
        return [
            run for run in runs if self._folder.child(f"{run.name}/_SUCCESS").exists()
        ]

    def _register(self, run: Run) -> None:
        bucket_key = ", ".join(LINE_HASH_COLUMNS)
        location = self._folder.child(run.name).uri
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY ({bucket_key}) "
            f"SORTED BY ({bucket_key}) INTO {run.buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )

    def _unregister(self, run: Run) -> None:
        """Drop the run from the catalog. The table is external, so its files are not deleted."""
        self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")


def _merge(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, summing ``n_docs`` and taking the larger ``keeper`` for each hash.

    Uses a sort-merge join because Spark 4.1 aggregates a union of bucketed scans incorrectly.
    """
    joined = older.alias("old").join(
        newer.hint("merge").alias("new"), LINE_HASH_COLUMNS, "full"
    )
    n_docs = zeroifnull("old.n_docs") + zeroifnull("new.n_docs")
    max_doc_id = greatest("old.keeper", "new.keeper")
    return joined.select(
        *LINE_HASH_COLUMNS, n_docs.alias("n_docs"), max_doc_id.alias("keeper")
    )
