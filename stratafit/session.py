"""Spark session helpers and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratafit.sources.storage import Location


def build_session(name: str = "stratafit") -> SparkSession:
    """Get or create a Spark session. Master and resource settings are left to ``spark-submit``."""
    return SparkSession.builder.appName(name).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but only apply keys that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, defaults)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stratafit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but materialise as Parquet so the optimizer knows the actual size.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return _written(df, new_scratch_path(df.sparkSession, "table"))


class ScratchSpace(AbstractContextManager):
    """Context manager that stores a job's intermediate tables and deletes them on exit.

    Tables are written to a unique subdirectory of the shared directory. Results needed after the
    ``with`` block must not depend on them, so materialise those with ``stored``.
    """

    def __init__(self, spark: SparkSession):
        self.folder = Location(spark, new_scratch_path(spark, "scratch"))
        self._tables: dict[DataFrame, Location] = {}

    def store(self, df: DataFrame) -> DataFrame:
        location = self.folder.child(uuid.uuid4().hex)
        table = _written(df, location.uri)
        self._tables[table] = location
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` early, once they have been superseded."""
        for table in tables:
            self._tables.pop(table).delete()

    def __exit__(self, *_: object) -> None:
        self.folder.delete()


def _written(df: DataFrame, path: str) -> DataFrame:
    # The Parquet output supersedes the upstream shuffle files, which would otherwise stay on disk.
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_defaults(df.sparkSession, cleanup_conf):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
