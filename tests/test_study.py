"""Tests for the batch CLI commands, mainly the end-to-end delay study."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from stratafit import cli
from stratafit.plans import regression, study
from tests import brute, samples
from tests.samples import HEADER, line, write_files

FLIGHTS = samples.make_random_flights(200)


@pytest.fixture
def archive(tmp_path):
    lines = [line(**flight) for flight in FLIGHTS]
    files = {
        "a.csv.bz2": [HEADER, *lines[:20], "cut,short"],
        "b.csv.bz2": [*lines[20:], HEADER],
    }
    return write_files(tmp_path / "raw", files)


def test_study_writes_all_tables(spark, archive, tmp_path):
    output_dir = tmp_path / "study"
    assert cli.main(["delay-study", archive, str(output_dir)]) == 0
    tables = {path.name: spark.read.parquet(str(path)) for path in output_dir.iterdir()}
    pdf = pd.DataFrame(FLIGHTS)
    x, y = brute.build_arrival_delay_matrix(pdf)
    beta = np.linalg.lstsq(x, y)[0]
    assert tables["quarantine"].collect() == [("a.csv.bz2", "wrong_width", "cut,short")]
    assert_allclose(brute.by_term(tables["coefficients"]), beta)
    assert_allclose(
        np.sort(tables["scored_flights"].toPandas().residual), np.sort(y - x @ beta)
    )
    strata = pdf.groupby(["carrier", "flight_month", "origin", "dest"]).arr_delay
    actual = [row[4:] for row in sorted(tables["stratum_delays"].collect())]
    assert_allclose(actual, strata.agg(["count", "mean", "median"]))
    sq_errors = pd.Series((y - x @ beta) ** 2).groupby(
        brute.filter_valid_flights(pdf).carrier.to_numpy()
    )
    rmse_by_carrier = dict(
        tables["carrier_residuals"].select("carrier", "rmse").collect()
    )
    assert rmse_by_carrier == pytest.approx(np.sqrt(sq_errors.mean()).to_dict())


def test_regression_on_compressed_files_matches_least_squares(spark, archive):
    x, y = brute.build_arrival_delay_matrix(pd.DataFrame(FLIGHTS))
    result_df = regression.regress_flight_files(spark, archive)
    assert_allclose(brute.by_term(result_df), np.linalg.lstsq(x, y)[0])
    assert result_df.first().n_used == len(y)


def test_restarted_study_skips_completed_steps(spark, archive, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    output_dir = tmp_path / "stopped"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(study, "_score", raise_interrupt)
        study.run_delay_study(spark, archive, str(output_dir))
    mtimes = {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}
    assert (output_dir / "coefficients") in mtimes and (
        output_dir / "scored_flights"
    ) not in mtimes
    resumed = sorted(study.run_delay_study(spark, archive, str(output_dir)).collect())
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    baseline = sorted(
        study.run_delay_study(spark, archive, str(tmp_path / "unbroken")).collect()
    )
    assert_allclose([row[1:] for row in resumed], [row[1:] for row in baseline])


def test_rank_deficiency_is_logged_and_study_still_scores(spark, tmp_path, caplog):
    lines = [
        line(arr_delay=1),
        line(arr_delay=5),
        line(carrier=None, day_of_week=3, arr_delay=8),
    ]
    input_dir = write_files(tmp_path / "raw", {"a.csv.bz2": lines})
    assert regression.regress_flight_files(spark, input_dir).isEmpty()
    assert "rank deficient" in caplog.text
    report = sorted(
        study.run_delay_study(spark, input_dir, str(tmp_path / "out")).collect()
    )
    assert [row.carrier for row in report] == ["AA", "NA"]
    assert_allclose(
        [row[1:] for row in report], [(2, 3, 3, 2), (1, 8, 8, 0)], atol=1e-12
    )
    assert not spark.read.parquet(str(tmp_path / "out/coefficients")).first().is_unique


@pytest.mark.parametrize(
    "arguments",
    [[], ["delay-study", "in"], ["count", "a", "b"], ["query", "unknown", "a", "b"]],
)
def test_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2 and "usage: stratafit" in capsys.readouterr().err


def test_missing_input_fails_with_error_message(spark, tmp_path, capsys):
    assert (
        cli.main(["delay-study", str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    )
    assert "missing" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_commands_can_be_chained(spark, archive, tmp_path, capsys):
    copy, compact, subset, split, ingested = (str(tmp_path / name) for name in "abcde")
    for arguments in [
        ["copy", archive, copy],
        ["compact", copy, compact],
        ["departures", compact, "O", subset],
        ["split", subset, split],
        ["ingest", split, ingested],
        ["count", split],
        ["regress", split],
    ]:
        assert cli.main(arguments) == 0
    assert "intercept" in capsys.readouterr().out
    origin_counts = dict(
        spark.read.parquet(ingested).groupBy("origin").count().collect()
    )
    assert origin_counts == Counter(
        row["origin"] for row in FLIGHTS if "O" in row["origin"]
    )


def test_query_command_saves_result_and_rejects_existing_output(
    spark, tiny_dir, tmp_path
):
    assert cli.main(["query", "busiest_route", tiny_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
    assert cli.main(["query", "route_counts", tiny_dir, str(tmp_path / "out")]) == 1
