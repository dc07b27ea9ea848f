"""Tests for incremental summaries with duplicate, out-of-order and interrupted batches."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from stratafit.plans import incremental_sql
from stratafit.plans.incremental import StratumSummary, YearlyStatistics
from stratafit.plans.tables import read_table
from stratafit.sources.snapshots import SnapshotTable
from tests import samples
from tests.compare import assert_matches_sql


def test_merge_counts_each_file_once_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    flights, lines = (
        read_table(spark, awkward_dir, name) for name in ("flights", "flight_lines")
    )
    for batch in (
        lines.where("file_name LIKE '2002%'"),
        lines,
        lines.where("line_id > 0"),
    ):
        summary = StratumSummary(spark, str(tmp_path))
        summary.create(flights)
        summary.merge(batch)
    assert summary.table.version() == 2
    assert_matches_sql(
        summary.read(), incremental_sql.MERGE_STRATUM_SUMMARY, awkward_dir
    )


def test_merge_requires_existing_summary(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        StratumSummary(spark, str(tmp_path)).merge(
            read_table(spark, awkward_dir, "flight_lines")
        )


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.range(3), notes=spark.range(1))
    failing_df = spark.range(1).select(
        raise_error("stopped on purpose").cast("int").alias("id")
    )
    with pytest.raises(PySparkException):
        table.commit(spark.range(9), notes=failing_df)
    spark.range(7).write.parquet(str(tmp_path / ".staging-of-a-killed-job/rows"))
    assert (table.version(), table.read().count(), table.read("notes").count()) == (
        0,
        3,
        1,
    )


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).commit(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), keep=2)
    for _ in range(3):
        table.commit(spark.range(1))
    assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [0, 2, 3]


def test_redelivered_batch_replaces_only_its_own_entries(spark, awkward_dir, tmp_path):
    flights = read_table(spark, awkward_dir, "flights")
    year = col("flight_year")
    incorrect_df = flights.where(year == 2003).withColumn("arr_delay", lit(500))
    statistics = YearlyStatistics(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        statistics.fits()
    statistics.deliver(
        "early", incorrect_df.union(incorrect_df.withColumn("flight_year", lit(1950)))
    )
    statistics.deliver("late", flights.where(year > 2003))
    statistics.deliver("early", flights.where(year <= 2003))
    assert_matches_sql(statistics.fits(), incremental_sql.OLS_YEARLY_REFIT, awkward_dir)


def test_late_arriving_record_is_counted_once_in_its_flight_year(spark, tmp_path):
    def make_batch(*years):
        flights = samples.to_flight_rows(
            samples.make_flight(flight_year=year) for year in years
        )
        return spark.createDataFrame(samples.to_arrow_table("flights", flights))

    statistics = YearlyStatistics(spark, str(tmp_path))
    statistics.deliver("2003", make_batch(2003, 2003, 2003))
    for _ in range(2):
        statistics.deliver("2004", make_batch(2004, 2003))
    assert dict(statistics.fits().select("through_year", "n_used").collect()) == {
        2003: 4,
        2004: 5,
    }
