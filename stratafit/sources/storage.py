"""File system operations on any storage that Spark can access, using the session's credentials."""

import posixpath
import re
from collections.abc import Mapping
from copy import copy
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

StorageOptions = Mapping[str, str] | None

_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def has_wildcard(path: str) -> bool:
    return _WILDCARD.search(path) is not None


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return _WILDCARD.sub(lambda match: "\\" + match.group(), path)


def reject_credentials(uri: str) -> None:
    """Reject ``scheme://id:secret@host`` URIs, which would leak secrets into logs and query plans."""
    if urlsplit(uri).password is not None:
        raise ValueError(
            "pass storage credentials as configuration, not inside the address"
        )


def java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings in bulk, avoiding a JVM round trip per element."""
    joined = spark._jvm.scala.Predef.genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []


class Location:
    """A file or directory identified by a plain path or a URI such as ``hdfs://`` or ``s3a://``.

    ``options`` are applied on top of the session's Hadoop configuration.
    """

    def __init__(self, spark: SparkSession, path: str, options: StorageOptions = None):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in (options or {}).items():
            self._settings.set(key, value)
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(self._settings)
        self.uri: str = self._files.makeQualified(self._path).toString()

    def child(self, name: str) -> "Location":
        return self._at(posixpath.join(self.uri, name))

    def sibling(self, name: str) -> "Location":
        return self._at(f"{self.uri.rpartition('/')[0]}/{name}")

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the Hadoop settings whose keys start with ``prefix``, with the prefix stripped."""
        return dict(self._settings.getPropsWithPrefix(prefix))

    def physical_uri(self) -> str:
        """Return the underlying storage URI, resolving any ViewFs mount."""
        if not self.uri.startswith("viewfs:"):
            return self.uri
        if self.exists():
            return self._files.resolvePath(self._path).toString()
        return posixpath.join(self.sibling("").physical_uri(), self._path.getName())

    def matches(self, skipping: re.Pattern) -> list[str]:
        """Expand this path as a Hadoop glob, excluding names that match ``skipping``.

        Hadoop's built-in globbing fails in any directory where an entry's name contains a colon.
        """
        matched_paths = set()
        for pattern in self._hadoop.GlobExpander.expand(self.uri):
            parts = pattern.split("/")
            glob_start = next(
                (i for i, part in enumerate(parts) if has_wildcard(part)),
                len(parts) - 1,
            )
            candidates = ["/".join(parts[:glob_start]) + "/"]
            for part in parts[glob_start:]:
                parents = filter(Location.is_folder, map(self._at, candidates))
                entries = (
                    (parent.uri, name)
                    for parent in parents
                    for name in parent.names(part)
                )
                candidates = [
                    posixpath.join(*e) for e in entries if not skipping.fullmatch(e[1])
                ]
            matched_paths.update(candidates)
        return sorted(matched_paths)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self, glob_pattern: str | None = None) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        filters = [self._hadoop.GlobFilter(glob_pattern)] if glob_pattern else []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._path, *filters)
        )
        return [
            posixpath.basename(path)
            for path in java_array_to_strings(self.spark, paths)
        ]

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path, False).close()

    def rename_to(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")
        # If a concurrent writer created the target first, Hadoop has moved this directory inside it.
        if target.child(self._path.getName()).exists():
            raise FileExistsError(f"another job wrote {target.uri} first")

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def _at(self, uri: str) -> "Location":
        """Return a location for ``uri`` on the same file system."""
        location = copy(self)
        location._path = self._hadoop.Path(uri)
        location.uri = location._path.toString()
        return location
