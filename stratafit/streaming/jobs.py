"""Streaming sinks. Each job has its own directory containing its ``table`` and ``checkpoint``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratafit.local import create_local_dataframe
from stratafit.operators.layout import cached
from stratafit.session import session_defaults, session_settings
from stratafit.sources.exports import (
    PARTITION_COLUMN,
    move_parts,
    rebalance_by_key,
    write_by_key,
)
from stratafit.sources.outputs import publish
from stratafit.sources.snapshots import SnapshotTable
from stratafit.sources.storage import Location
from stratafit.sources.task_files import is_reachable

STATE_PARTITIONS = "spark.sql.shuffle.partitions"
# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_table_path(folder: str) -> str:
    """Return the output table path for the job in ``folder``."""
    return f"{folder}/table"


def read_latest_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an ``update_table`` job's latest snapshot with ``schema``; empty if there is none yet."""
    table = SnapshotTable(spark, get_table_path(folder))
    return (
        table.read(schema=schema)
        if table.exists()
        else create_local_dataframe(spark, schema)
    )


@dataclass(frozen=True)
class StreamingJob:
    """A stream and its sink, ready to run. Restarting the job resumes from its checkpoint.

    ``partitions`` is the number of state partitions and defaults to the session's shuffle
    partitions. It cannot change after the first run, so size it for future data volume.
    ``settings`` holds the SQL settings this job requires.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, every: str = "1 minute", partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(partitions, processingTime=every)

    def drain(self, partitions: int | None = None) -> None:
        """Process all available input, blocking until done."""
        self._start(partitions, availableNow=True).awaitTermination()

    def _start(self, partitions: int | None, **trigger: str | bool) -> StreamingQuery:
        settings = dict(self.settings)
        if partitions is not None:
            settings.setdefault(STATE_PARTITIONS, str(partitions))
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_defaults(self.spark, _STATE_ON_DISK), session_settings(
            self.spark, settings
        ):
            return writer.trigger(**trigger).start()


def append_files(
    stream: DataFrame, folder: str, file_format: str, by: str
) -> StreamingJob:
    """Append rows to a file sink partitioned by the column ``by``.

    Read the table with Spark from its root directory, so that the sink's commit log excludes
    files left by failed batches.
    """
    writer = stream.writeStream.format(file_format).option(
        "path", get_table_path(folder)
    )
    return StreamingJob(stream.sparkSession, writer.partitionBy(by), folder)


def append_by_key(lines: DataFrame, key: Column, folder: str) -> StreamingJob:
    """Append lines as text partitioned by key, so any tool can read a partition directly.

    Spark's file sink would leave files from failed batches in the partition directories. Instead,
    each batch is fully staged and then moved into place. A replay moves only the remaining files.
    """
    spark = lines.sparkSession
    table_path = get_table_path(folder)
    if not is_reachable(
        spark, folder, "its folders are complete only when read with Spark"
    ):
        return append_files(
            rebalance_by_key(lines, key), folder, "text", by=PARTITION_COLUMN
        )
    staged_batches: dict[int, Location] = {}

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging = Location(spark, f"{folder}/pending/batch-{batch_id}")
        if not staging.exists():
            publish(spark, staging.uri, lambda path: write_by_key(batch_df, key, path))
            staged_batches[batch_id] = staging
        move_parts(spark, staging.uri, table_path)
        # The empty staging directory marks a batch as written until the next one rules out a replay.
        if batch_id - 1 in staged_batches:
            staged_batches.pop(batch_id - 1).delete()

    Location(spark, table_path).create_folder()
    return StreamingJob(spark, lines.writeStream.foreachBatch(append_batch), folder)


def update_table(
    stream: DataFrame,
    folder: str,
    output_mode: str,
    update: Callable[[DataFrame, SnapshotTable, int], None],
) -> StreamingJob:
    """Call ``update(batch, table, version)`` per micro-batch. It may commit only that version.

    The version is the batch ID, which makes writes idempotent: a batch replayed after its commit
    is detected and leaves the table unchanged.
    """
    table = SnapshotTable(stream.sparkSession, get_table_path(folder))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() < batch_id:
            update(batch_df, table, batch_id)
        else:
            # The batch must still be consumed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamingJob(stream.sparkSession, writer, folder)


def upsert_table(
    aggregate_df: DataFrame, folder: str, keys: Sequence[str]
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregation after each micro-batch."""

    def upsert_batch(updates_df: DataFrame, table: SnapshotTable, version: int) -> None:
        with cached(updates_df):
            table.upsert(updates_df, keys, version)

    return update_table(aggregate_df, folder, "update", upsert_batch)
