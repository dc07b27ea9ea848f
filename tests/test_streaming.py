"""Test that incremental input, restarts and batch replays match an uninterrupted run."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from stratafit.plans import live, live_sql, tables_sql
from stratafit.plans.exports import read_by_origin
from stratafit.plans.tables import SCHEMAS, stream_table
from stratafit.session import session_settings
from stratafit.sources.snapshots import SnapshotTable
from stratafit.streaming import jobs
from stratafit.streaming.inputs import read_parquet_stream
from stratafit.streaming.jobs import get_table_path
from tests import brute, samples
from tests.compare import assert_matches_sql, run_sql


class FileStreamHarness:
    """Write files to a source directory and restart a streaming job to process them."""

    def __init__(self, spark, root, name, job):
        self.spark, self.name, self.job = spark, name, job
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.inbox.mkdir(parents=True)

    def arrive(self, arrow_table):
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table, self.inbox.parent / "upload")
        return (self.inbox.parent / "upload").rename(path)

    def build(self):
        stream = read_parquet_stream(
            self.spark, str(self.inbox), SCHEMAS[self.name], files_per_batch=1
        )
        return self.job(stream, str(self.folder))

    def run(self):
        self.build().drain(partitions=2)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash just after writing output."""
        commits_dir = self.folder / "checkpoint/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()

    def in_three_pieces(self, data_dir):
        rows = pq.read_table(f"{data_dir}/{self.name}.parquet")
        batch_size = len(rows) // 3
        self.arrive(rows.slice(2 * batch_size))
        self.arrive(rows.slice(0, batch_size))
        self.run()
        self.forget_last_commit()
        late_file = self.arrive(rows.slice(batch_size, batch_size))
        os.utime(late_file, (1e9, 1e9))
        self.run()
        return str(self.folder)

    def table(self):
        return SnapshotTable(self.spark, get_table_path(str(self.folder)))


@pytest.mark.parametrize(
    "name, job, sql",
    [
        ("flight_lines", live.track_route_counts, live_sql.STREAM_ROUTE_COUNTS),
        ("flight_feed", live.track_stratum_means, live_sql.STREAM_STRATUM_MEANS),
        ("flight_feed", live.track_model_error, live_sql.STREAM_DAILY_MODEL_ERROR),
        ("flights", live.track_delay_regression, live_sql.STREAM_OLS),
    ],
    ids=["routes", "strata", "days", "regression"],
)
def test_snapshot_tables_match_sql_after_restart(
    spark, awkward_dir, tmp_path, name, job, sql
):
    harness = FileStreamHarness(spark, tmp_path, name, job)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        harness.in_three_pieces(awkward_dir)
    assert harness.table().version() == 2
    columns = run_sql(sql, awkward_dir).column_names
    assert_matches_sql(harness.table().read().select(*columns), sql, awkward_dir)


def test_messages_are_loaded_or_rejected_exactly_once(spark, awkward_dir, tmp_path):
    job_dir = FileStreamHarness(
        spark, tmp_path, "flight_feed", live.load_feed
    ).in_three_pieces(awkward_dir)
    loaded_df = live.read_loaded_messages(spark, job_dir)
    assert_matches_sql(loaded_df, live_sql.STREAM_INGEST_FEED, awkward_dir)
    rejected_sql = f"""
        SELECT DISTINCT message_id, sent_at, status AS reason, line
        FROM {tables_sql.split_lines_sql("flight_feed")} WHERE status NOT IN ('valid', 'header')
    """
    assert_matches_sql(
        live.read_rejected_messages(spark, job_dir), rejected_sql, awkward_dir
    )


def test_lines_are_appended_to_origin_partition_exactly_once(
    spark, awkward_dir, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, "flight_lines", live.split_by_origin)
    output_df = read_by_origin(
        spark, get_table_path(harness.in_three_pieces(awkward_dir))
    )
    assert_matches_sql(
        output_df.drop("n_files"), live_sql.STREAM_EXPORT_BY_ORIGIN, awkward_dir
    )


def test_append_supports_filesystems_accessible_only_through_spark(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "is_reachable", lambda *_: False)
    with session_settings(
        spark, {"fs.viewfs.mounttable.live.link./data": tmp_path.as_uri()}
    ):
        job_dir = "viewfs://live/data/job"
        live.split_by_origin(
            stream_table(spark, tiny_dir, "flight_lines"), job_dir
        ).drain()
        output_df = read_by_origin(spark, get_table_path(job_dir)).drop("n_files")
        assert_matches_sql(output_df, live_sql.STREAM_EXPORT_BY_ORIGIN, tiny_dir)


def test_failure_during_file_move_does_not_duplicate_output(
    spark, tmp_path, monkeypatch
):
    def move_one_file_and_fail(_, source, target):
        part_file = next(Path(source.removeprefix("file:")).glob("key=ORD/part-*"))
        (Path(target) / "key=ORD").mkdir()
        part_file.rename(Path(target) / "key=ORD" / part_file.name)
        raise OSError("stopped on purpose")

    lines = [samples.line(origin=code) for code in ("ORD", "ORD", "SFO")]
    rows = samples.to_arrow_table("flight_lines", samples.to_line_rows(lines))
    harness = FileStreamHarness(spark, tmp_path, "flight_lines", live.split_by_origin)
    for _ in range(3):
        harness.arrive(rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(jobs, "move_parts", move_one_file_and_fail)
        harness.run()
    harness.run()
    files = harness.folder.rglob("part-*")
    assert sorted(x for path in files for x in path.read_text().splitlines()) == sorted(
        lines * 3
    )


def test_running_job_publishes_coefficients_once_design_is_full_rank(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "flights", live.track_delay_regression)
    flights = samples.to_arrow_table(
        "flights", samples.to_flight_rows(samples.make_random_flights(100))
    )
    query = harness.build().start(every="100 milliseconds", partitions=1)
    try:
        for batch, expected_version in (flights.slice(0, 5), -1), (flights.slice(5), 1):
            harness.arrive(batch)
            query.processAllAvailable()
            assert harness.table().version() == expected_version
    finally:
        query.stop()


def excess_error(model_df, data_dir):
    """Return the model's excess MSE over OLS as a fraction of the variance OLS explains."""
    x, y, _ = brute.load_wide_matrix(data_dir)
    design = np.c_[np.ones(len(y)), x]
    ols_mse, model_mse = (
        np.mean((y - design @ beta) ** 2)
        for beta in (
            np.linalg.lstsq(design, y)[0],
            brute.by_term(model_df, terms=brute.WIDE_TERMS),
        )
    )
    assert model_df.first().n_used == len(y)
    return (model_mse - ols_mse) / (y.var() - ols_mse)


def test_online_learning_approximates_least_squares(spark, data_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    spark.read.parquet(f"{data_dir}/observations.parquet").repartition(8).write.parquet(
        input_dir
    )
    model_df = live.update_model_from_files(spark, input_dir, str(tmp_path / "job"))
    assert model_df.first().n_updates == 8 and excess_error(model_df, data_dir) < 0.03


def test_online_learning_resumes_from_saved_coefficients(spark, data_dir, tmp_path):
    rows = pq.read_table(f"{data_dir}/observations.parquet")
    baseline, replayed = (
        FileStreamHarness(spark, tmp_path / name, "observations", live.learn_wide_model)
        for name in "ab"
    )
    for start in range(0, len(rows), 600):
        for harness in baseline, replayed:
            for offset in range(start, min(start + 600, len(rows)), 200):
                # Set the modification time to make the batch order deterministic.
                os.utime(
                    harness.arrive(rows.slice(offset, 200)),
                    (1e9 + offset, 1e9 + offset),
                )
            harness.run()
        replayed.forget_last_commit()
    baseline_df, replayed_df = (
        harness.table().read() for harness in (baseline, replayed)
    )
    assert_allclose(
        *(
            brute.by_term(df, terms=brute.WIDE_TERMS)
            for df in (baseline_df, replayed_df)
        )
    )
    assert excess_error(replayed_df, data_dir) < 0.03
    assert replayed_df.first().n_updates == len(range(0, len(rows), 200))
    assert (
        replayed_df.first().forecast_rmse
        < 0.5 * brute.load_wide_matrix(data_dir)[1].std()
    )
