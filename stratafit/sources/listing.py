"""List and scan all files in a dataset, including those that Spark treats as hidden.

Spark's file index skips names starting with ``_`` or ``.``, even when requested explicitly. This
module skips only known metadata files. Other hidden files are mounted under visible names with
Hadoop ViewFs, so they are read with the same readers, credentials and input splits.
"""

import hashlib
import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from stratafit.sources.storage import (
    Location,
    StorageOptions,
    has_wildcard,
    java_array_to_strings,
    reject_credentials,
)

# Markers, checksums and temporary files that Hadoop, Spark and this library write alongside data.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_JOB_[0-9a-f]{32}|\..+\.crc|.+\._COPYING_"
    r"|\.staging-[0-9a-f]{32}|\.spark-staging-[0-9a-f-]{36}"
)
_READER_OPTIONS = {
    "recursiveFileLookup": "true",
    # Globs are expanded before paths are passed to the reader.
    "__globPaths__": "false",
}
# The default local file system cannot build a checksum path for a file name containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileSet:
    """All files at or under ``roots``, a sequence of file or directory paths."""

    spark: SparkSession
    roots: Sequence[str]
    storage_options: StorageOptions = None

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, options: StorageOptions = None
    ) -> "FileSet":
        """Create a file set from a file, a directory or a glob pattern, which may match nothing."""
        reject_credentials(path)
        location = Location(spark, path, options)
        if not has_wildcard(path):
            return cls(spark, [location.uri], options)
        return cls(spark, location.matches(skipping=METADATA_FILE_PATTERN), options)

    def scan(self, file_format: str, **options: bool) -> "Scan":
        """Read the files as ``text`` or ``binaryFile``. A missing root is an error."""
        reader_options = {**_READER_OPTIONS, **(self.storage_options or {}), **options}

        def load(paths: list[str], **extra_options: str) -> DataFrame:
            return self.spark.read.options(**reader_options, **extra_options).load(
                paths, file_format
            )

        visible_df = load(list(self.roots))
        visible_paths = {
            _decode_uri(uri)
            for uri in java_array_to_strings(self.spark, visible_df._jdf.inputFiles())
        }
        visible_paths = {
            path
            for path in visible_paths
            if _is_read_by_spark(posixpath.basename(path))
        }
        if any(":" in posixpath.basename(path) for path in visible_paths):
            visible_df = load(list(self.roots), **_NO_CHECKSUM_OPTIONS)
        df = _with_file_metadata(visible_df, _decoded_file_path())
        hidden_paths = sorted(self._unlisted(self.roots, visible_paths))
        if hidden_paths:
            mount_table = hashlib.sha256("\0".join(hidden_paths).encode()).hexdigest()[
                :32
            ]
            mount_names = [
                f"{i}{_get_file_extension(path)}" for i, path in enumerate(hidden_paths)
            ]
            mounts = {
                f"fs.viewfs.mounttable.{mount_table}.link./{name}": quote(
                    path, safe="/:@"
                )
                for name, path in zip(mount_names, hidden_paths)
            }
            hidden_df = load(
                [f"viewfs://{mount_table}/{n}" for n in mount_names],
                **mounts,
                **_NO_CHECKSUM_OPTIONS,
            )
            file_index = substring_index("_metadata.file_name", ".", 1).cast("int")
            original_paths = split(lit("\0".join(hidden_paths)), "\0")
            df = df.union(
                _with_file_metadata(hidden_df, get(original_paths, file_index))
            )
        return Scan(df, sorted([*visible_paths, *hidden_paths]))

    def _unlisted(self, paths: Sequence[str], visible_paths: set[str]) -> Iterator[str]:
        for path in set(paths) - visible_paths:
            location = Location(self.spark, path, self.storage_options)
            if location.is_folder():
                names = (
                    name
                    for name in location.names()
                    if not METADATA_FILE_PATTERN.fullmatch(name)
                )
                yield from self._unlisted(
                    [posixpath.join(path, name) for name in names], visible_paths
                )
            else:
                yield path


@dataclass(frozen=True)
class Scan:
    """Scan result holding the ``files`` in ascending order and the ``rows`` read from them.

    ``rows`` has the reader's columns plus ``file_path``, ``file_name``, ``n_bytes`` and
    ``split_start``, the byte offset of the row's input split.
    """

    rows: DataFrame
    files: list[str]


def _with_file_metadata(df: DataFrame, path: Column) -> DataFrame:
    return df.withColumns(
        {
            "file_path": path,
            "file_name": substring_index(path, "/", -1),
            "n_bytes": col("_metadata.file_size"),
            "split_start": col("_metadata.file_block_start"),
        }
    )


def _decoded_file_path() -> Column:
    """Decode the percent-encoded file path that Spark reports."""
    encoded = col("_metadata.file_path")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _decode_uri(uri: str) -> str:
    return unquote(uri.replace(":///", ":/", 1))


def _is_read_by_spark(name: str) -> bool:
    """Check whether Spark reads a listed file; some ``_``-prefixed files are listed but skipped."""
    return not name.startswith("_") or "=" in name


def _get_file_extension(path: str) -> str:
    """Return the file extension, which determines the compression codec."""
    return "".join(re.findall(r"\.[A-Za-z0-9]+\Z", path))
