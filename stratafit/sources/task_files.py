"""Read and write whole files as bytes inside Spark tasks, for cases Spark's writers do not support.

Tasks access storage through ``pyarrow.fs``, which supports ``file://``, ``hdfs://``, ``s3://``,
``gs://`` and ``abfs://``. The session's Hadoop settings apply to mount tables, HDFS and S3. For
other storage, or if the settings contain no credentials, the executors' credentials are used.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stratafit.local import ddl_to_arrow_schema, rows_to_arrow, create_local_dataframe
from stratafit.sources.outputs import staging_folder
from stratafit.sources.storage import Location, StorageOptions, reject_credentials

log = logging.getLogger(__name__)

CHUNK_BYTES = 8 << 20

# Maps Hadoop's ``fs.s3a.*`` settings to ``pyarrow.fs`` argument names.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class Tree:
    """A directory tree whose files can be listed and read from tasks by relative path."""

    files: fs.FileSystem
    root: str

    @staticmethod
    def at(spark: SparkSession, address: str, options: StorageOptions = None) -> "Tree":
        reject_credentials(address)
        location = Location(spark, address, options)
        uri = location.physical_uri()
        scheme, host = urlsplit(uri)[:2]
        path = uri.partition(":")[2].removeprefix(f"//{host}")
        if scheme == "file":
            return Tree(fs.LocalFileSystem(), path)
        if scheme in ("s3", "s3a", "s3n"):
            arguments = build_s3_arguments(location.settings("fs.s3a."), host)
            return Tree(fs.S3FileSystem(**arguments), host + path)
        if scheme == "hdfs":
            settings = {
                f"dfs.{key}": value for key, value in location.settings("dfs.").items()
            }
            return Tree(
                fs.HadoopFileSystem(f"hdfs://{host}", 0, extra_conf=settings), path
            )
        return Tree(*fs.FileSystem.from_uri(quote(uri, safe="/:@")))

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def has_file(self, name: str) -> bool:
        return self.files.get_file_info(self.path(name)).is_file

    def children(self, folder: str) -> list[tuple[str, bool, int | None]]:
        """Return ``(path, is_file, size)`` for each direct child of a directory."""
        infos = self.files.get_file_info(fs.FileSelector(self.path(folder)))
        return [
            (posixpath.join(folder, info.base_name), info.is_file, info.size)
            for info in infos
        ]

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the ``name`` of each file and directory directly under the root."""
        return create_local_dataframe(
            spark, "name string", [child[:1] for child in self.children("")]
        )

    def files_in(self, entry: str) -> list[str]:
        """List the files under ``entry`` recursively, or just ``entry`` if it is a file."""
        if self.has_file(entry):
            return [entry]
        # On object stores, a directory no longer exists once its last file is removed.
        selector = fs.FileSelector(
            self.path(entry), allow_not_found=True, recursive=True
        )
        infos = self.files.get_file_info(selector)
        return sorted(
            posixpath.relpath(info.path, self.root) for info in infos if info.is_file
        )

    def read(self, name: str) -> Iterator[bytes]:
        """Yield a file's bytes in chunks, so the file does not need to fit in memory."""
        with self.files.open_input_stream(self.path(name), compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk


@dataclass(frozen=True)
class WritableTree(Tree):
    """A directory tree in which files become visible only once fully written.

    Each task attempt writes its own staging file outside the tree, so attempts can run
    concurrently or be killed without leaving partial files in the tree.
    """

    drafts: str

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        staging_path = self._new_draft()
        with self.files.open_output_stream(staging_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.adopt(name, staging_path)

    def adopt(self, name: str, source_path: str) -> None:
        """Move a completed file into the tree from another path on the same filesystem."""
        self.files.create_dir(posixpath.dirname(self.path(name)))
        self.files.move(source_path, self.path(name))

    def can_write_at_offsets(self) -> bool:
        return isinstance(self.files, fs.LocalFileSystem)

    def shared_draft(self, size: int) -> str:
        """Create a staging file for tasks to fill via ``write_at``; ``adopt`` it once all finish."""
        staging_path = self._new_draft()
        with open(staging_path, "xb") as stream:
            stream.truncate(size)
        return staging_path

    def write_at(self, staging_path: str, offset: int, chunks: Iterable[bytes]) -> None:
        """Write a byte range of a shared staging file.

        Concurrent task attempts are safe because they write identical bytes.
        """
        with open(staging_path, "r+b") as stream:
            stream.seek(offset)
            stream.writelines(chunks)

    def _new_draft(self) -> str:
        return posixpath.join(self.drafts, uuid.uuid4().hex)


def build_s3_arguments(settings: Mapping[str, str], bucket: str) -> dict[str, str]:
    """Convert ``fs.s3a.`` settings to PyArrow arguments. Per-bucket settings take precedence."""
    values = {
        name: settings.get(f"bucket.{bucket}.{key}") or settings.get(key)
        for key, name in _S3_SETTINGS.items()
    }
    return {name: value for name, value in values.items() if value}


def is_reachable(
    spark: SparkSession,
    address: str,
    fallback_message: str,
    options: StorageOptions = None,
) -> bool:
    """Return whether ``pyarrow.fs`` supports an address, logging ``fallback_message`` if not."""
    try:
        Tree.at(spark, address, options)
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "tasks cannot open %s directly (%s), so %s",
            address,
            error,
            fallback_message,
        )
        return False
    return True


@contextmanager
def writable_tree(
    spark: SparkSession, address: str, options: StorageOptions = None
) -> Iterator[WritableTree]:
    """Yield a tree at ``address`` that tasks can write to within the ``with`` block."""
    tree = Tree.at(spark, address, options)
    with staging_folder(spark, address, options) as staging:
        staging_root = Tree.at(spark, staging.uri, options).root
        for folder in tree.root, staging_root:
            tree.files.create_dir(folder)
        yield WritableTree(tree.files, tree.root, staging_root)


def flat_map_names(
    names_df: DataFrame, func: Callable[[str], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``name`` on the executors. It must return rows matching ``schema``."""
    result_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from rows_to_arrow(func(name), result_schema).to_batches()

    return names_df.mapInArrow(map_batches, schema)


def for_each_name(names_df: DataFrame, action: Callable) -> None:
    """Run ``action`` for each ``name`` on the executors. The action must be idempotent."""

    def run_action(name: str) -> list:
        action(name)
        return []

    flat_map_names(names_df, run_action, "name string").collect()
