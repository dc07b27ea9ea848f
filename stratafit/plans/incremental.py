"""Incrementally update stored summaries from new batches, without rescanning the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, isnotnull, isnull, lit

from stratafit.airline import (
    DELAY_DESIGN,
    FLIGHT_LAYOUT,
    STRATUM_COLUMNS,
    filter_valid_flights,
)
from stratafit.local import create_local_dataframe
from stratafit.models.moments import compute_cell_moments
from stratafit.models.periods import fit_expanding_window
from stratafit.operators.layout import cached
from stratafit.operators.records import filter_records
from stratafit.operators.summaries import mean_by, merge_means
from stratafit.plans.summaries import DELAY_TOTALS
from stratafit.plans.tables import read_table
from stratafit.session import new_scratch_path
from stratafit.sources.snapshots import SnapshotTable

_FILES_SCHEMA = "file_name string"


class StratumSummary:
    """Mean arrival delay per stratum, stored together with the names of the files merged so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, folder)

    def create(self, flights: DataFrame) -> None:
        """Build the initial summary from ``flights`` if the table does not exist yet."""
        if not self.table.exists():
            empty_manifest = create_local_dataframe(self.table.spark, _FILES_SCHEMA)
            self.table.commit(
                mean_by(flights, STRATUM_COLUMNS, "arr_delay"), files=empty_manifest
            )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge in the raw lines of every ``file_name`` that has not been processed yet.

        New files are found by scanning only the file names, and only their lines are read.
        """
        merged_files = self.table.read("files", _FILES_SCHEMA)
        file_name = col("file_name")
        with cached(batch_df.select(file_name).subtract(merged_files)) as new_files:
            n_new, min_name, max_name = new_files.agg(
                count("*"), F.min(file_name), F.max(file_name)
            ).first()
            if n_new == 0:
                return
            # The range predicate is pushed down to the scan, which skips files outside the range.
            candidates = batch_df.where(
                file_name.between(min_name, max_name) | isnull(file_name)
            )
            is_new = file_name.eqNullSafe(col("_new"))
            new_lines = candidates.join(new_files.toDF("_new"), is_new, "left_semi")
            delays = filter_records(
                new_lines, FLIGHT_LAYOUT, typed=[*STRATUM_COLUMNS, "arr_delay"]
            )
            combined_df = self.table.read().unionByName(
                mean_by(delays, STRATUM_COLUMNS, "arr_delay")
            )
            self.table.commit(
                merge_means(combined_df, STRATUM_COLUMNS),
                files=merged_files.union(new_files),
            )

    def read(self) -> DataFrame:
        return self.table.read().withColumnsRenamed(DELAY_TOTALS)


class YearlyStatistics:
    """Sufficient statistics for the delay regression, stored by batch (``delivery``) and year."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, folder)

    def deliver(self, batch_name: str, flights: DataFrame) -> None:
        """Store statistics for a batch, such as one filing year, replacing any batch of that name.

        Flights are grouped by ``flight_year``, so late-arriving records update earlier years' fits.
        """
        valid_df = filter_valid_flights(flights.where(isnotnull("flight_year")))
        moments = compute_cell_moments(
            valid_df, DELAY_DESIGN, ["flight_year"]
        ).withColumn("delivery", lit(batch_name))
        if self.table.exists():
            moments = moments.unionByName(
                self.table.read().where(col("delivery") != batch_name)
            )
        self.table.commit(moments)

    def fits(self) -> DataFrame:
        """Fit the regression for each stored ``through_year``, using it and all earlier years."""
        fits = fit_expanding_window(self.table.read(), DELAY_DESIGN, "flight_year")
        return fits.withColumnRenamed("flight_year", "through_year")


def merge_stratum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of the typed flights, merge the raw files into it and return it."""
    summary = StratumSummary(spark, new_scratch_path(spark, "stratum-summary"))
    summary.create(read_table(spark, data_dir, "flights"))
    summary.merge(read_table(spark, data_dir, "flight_lines"))
    return summary.read()


def ols_yearly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the delay regression as each year is added. Rank-deficient fits have null estimates."""
    statistics = YearlyStatistics(spark, new_scratch_path(spark, "yearly-statistics"))
    flights = read_table(spark, data_dir, "flights")
    # IDs follow filing order, so the second batch includes late-arriving records for earlier years.
    is_earlier = col("flight_id") <= flights.agg(floor(avg("flight_id"))).first()[0]
    statistics.deliver("earlier filings", flights.where(is_earlier))
    statistics.deliver("later filings", flights.where(~is_earlier))
    return statistics.fits()
