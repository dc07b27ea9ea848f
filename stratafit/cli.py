"""Batch job CLI. Invalid arguments print usage and exit with status 2; failed jobs exit with 1."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stratafit import plans
from stratafit.plans import exports, extracts, loading, regression, study
from stratafit.session import build_session
from stratafit.sources import text
from stratafit.sources.bulk_copy import copy_tree
from stratafit.sources.outputs import publish

Query = Callable[[SparkSession, str], DataFrame]

MAX_DISPLAY_ROWS = 100


def count(spark: SparkSession, source: str) -> DataFrame:
    """Count the files and lines of a text dataset."""
    return text.count_lines(spark, source)


def copy(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a folder tree between storage addresses."""
    return copy_tree(spark, source, target)


def compact(spark: SparkSession, source: str, target: str) -> None:
    """Merge small flight files into few bz2 files."""
    loading.compact_small_files(spark, source, target)


def ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load raw flight files into a typed table by year."""
    return loading.ingest_flight_files(spark, source, target).tally()


def departures(spark: SparkSession, source: str, origin: str, target: str) -> None:
    """Save the flights whose origin contains a text."""
    exports.save_departures(text.read_lines(spark, source), origin, target)


def split(spark: SparkSession, source: str, target: str) -> None:
    """Save one file of flights per departure airport."""
    exports.save_by_origin(text.read_lines(spark, source), target)


def extract(spark: SparkSession, source: str, working: str) -> DataFrame:
    """Copy raw flight files to working storage, show their first records and sort them all."""
    return extracts.stage_and_extract(spark, source, working).where(
        "extract_name = 'first'"
    )


def regress(spark: SparkSession, source: str) -> DataFrame:
    """Fit the delay regression on raw flight files."""
    return regression.regress_flight_files(spark, source)


def delay_study(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run the whole delay study on raw flight files."""
    return study.run_delay_study(spark, source, target)


def query(spark: SparkSession, name: str, data_dir: str, target: str) -> None:
    """Run a ready-made query and save its result as Parquet."""
    publish(
        spark,
        target,
        lambda folder: discover_queries()[name](spark, data_dir).write.parquet(folder),
    )


COMMANDS = (
    count,
    copy,
    compact,
    ingest,
    departures,
    split,
    extract,
    regress,
    delay_study,
    query,
)


def discover_queries() -> dict[str, Query]:
    """Find the public functions in ``plans`` whose required arguments are ``(spark, data_dir)``."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function) and not name.startswith("_")
        if _get_required_arguments(function) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stratafit", description="Batch jobs on flight data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in _get_required_arguments(job)[1:]:
            choices = sorted(discover_queries()) if argument == "name" else None
            help_text = "one of %(choices)s" if choices else None
            subparser.add_argument(
                argument, choices=choices, metavar=argument.upper(), help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stratafit").setLevel(logging.INFO)
    try:
        summary = arguments.pop("job")(build_session(), **arguments)
    except (PySparkException, OSError, ValueError) as error:
        print(f"stratafit: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        summary.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty]
