"""Atomic output writes, so that an interrupted job can safely be rerun.

Output is written to a hidden staging directory next to the target and then renamed. Nothing is
ever overwritten: a target that holds anything other than the same job's result is an error.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import session_settings
from stratafit.sources.storage import Location, StorageOptions

log = logging.getLogger(__name__)

_FILE_STATUS = re.compile(
    r"path=(.*?); isDirectory=\w+; length=(\d+);.*?modification_time=(\d+)", re.S
)


@contextmanager
def staging_folder(
    spark: SparkSession, target: str, options: StorageOptions = None
) -> Iterator[Location]:
    """Yield a unique hidden staging location next to ``target`` and delete it on exit."""
    staging = Location(spark, target, options).sibling(f".staging-{uuid.uuid4().hex}")
    try:
        yield staging
    finally:
        staging.delete()


def publish(spark: SparkSession, target: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` on a staging directory, then rename that directory to ``target``."""
    destination = Location(spark, target)
    if destination.exists():
        raise FileExistsError(
            f"{target} exists and is not this job's result; choose a new folder"
        )
    with staging_folder(spark, target) as staging:
        write_fn(staging.uri)
        staging.rename_to(destination)


def job_signature(source: DataFrame, job: str, **settings: object) -> str:
    """Fingerprint a job from its name, its settings and its input's logical plan and files.

    Each file is identified by its path, size and modification time.
    """
    file_versions = sorted(_list_file_versions(source))
    inputs = (
        [file_versions, _get_normalised_plan(source)]
        if file_versions
        else source.semanticHash()
    )
    payload = json.dumps([job, settings, inputs], sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:32]


def write_once(
    spark: SparkSession, target: str, signature: str, write_fn: Callable[[str], None]
) -> None:
    """Publish an output unless a job with the same ``job_signature`` has already written it."""
    marker = f"_JOB_{signature}"
    if Location(spark, target).child(marker).exists():
        log.info("%s is finished already", target)
        return

    def write_with_marker(path: str) -> None:
        write_fn(path)
        Location(spark, path).child(marker).touch()

    publish(spark, target, write_with_marker)


def _list_file_versions(df: DataFrame) -> Iterator[tuple[str, str, str]]:
    """Yield each input file's path, size and modification time from Spark's cached file index."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation" and "location" in dir(leaf.relation()):
            yield from _FILE_STATUS.findall(
                leaf.relation().location().allFiles().mkString()
            )


def _get_normalised_plan(df: DataFrame) -> str:
    """Return the untruncated logical plan without expression IDs, which vary between runs."""
    with session_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000000"}
    ):
        return re.sub(r"#\d+", "", df._jdf.queryExecution().analyzed().toString())
