"""Tests for reading, copying and writing files, including reruns and interrupted jobs."""

import bz2
import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id, substring

from stratafit.airline import FLIGHT_LAYOUT
from stratafit.operators.records import parse
from stratafit.plans import exports, extracts, loading, summaries
from stratafit.plans.tables import read_table
from stratafit.session import session_settings
from stratafit.sources import text
from stratafit.sources.bulk_copy import balance_files_by_size, copy_tree
from stratafit.sources.exports import read_by_key, write_by_key, write_lines
from stratafit.sources.listing import FileSet
from stratafit.sources.outputs import write_once
from stratafit.sources.storage import Location
from stratafit.sources.task_files import (
    WritableTree,
    for_each_name,
    build_s3_arguments,
    writable_tree,
)
from tests import samples
from tests.samples import HEADER, line, write_files


def list_data_files(directory):
    return sorted(path for path in Path(directory).rglob("part-*") if path.is_file())


def lines_in(path):
    data = path.read_bytes()
    return (
        (bz2.decompress(data) if path.suffix == ".bz2" else data)
        .decode()
        .split("\n")[:-1]
    )


def read_file_contents(directory):
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def test_count_lines_accepts_file_directory_or_glob(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.csv.bz2": [HEADER, "", "x", "x"], "b.csv.bz2": ["y"], "c.txt": b"z"},
    )
    (tmp_path / "none").mkdir()
    expected = {
        "": (3, 6),
        "a.csv.bz2": (1, 4),
        "*.bz2": (2, 5),
        "*.gz": (0, 0),
        "none": (0, 0),
    }
    for name, counts in expected.items():
        assert (
            tuple(text.count_lines(spark, f"{tmp_path.as_uri()}/{name}").first())
            == counts
        )
    with pytest.raises(AnalysisException):
        text.count_lines(spark, f"{tmp_path}/missing")


def test_readers_skip_only_success_markers_and_temporary_files(spark, tmp_path):
    names = [
        "a.bz2",
        "_b.csv.bz2",
        ".c 5%é.bz2",
        "d:30.bz2",
        "_e/f:g",
        "_h=1/i",
        "_j=2",
        "_metadata",
    ]
    source = write_files(
        tmp_path,
        {name: [name] for name in names} | {"_SUCCESS": b"", "_temporary/x": b"x"},
    )
    assert tuple(text.count_lines(spark, source).first()) == (len(names), len(names))
    for path in source, f"{source}/*":
        actual = sorted(map(tuple, text.read_lines(spark, path).collect()))
        assert actual == sorted(
            (f"file:{source}/{n}", n.split("/")[-1], n) for n in names
        )
    assert (
        text.read_whole_files(spark, f"{source}/_b.csv.bz2").first().file_text
        == "_b.csv.bz2\n"
    )


def test_leading_bom_is_preserved_only_in_literal_mode(spark, tmp_path):
    files = {
        "a.bz2": ["\ufeffa", "\ufeffb"],
        "b": ["c"],
        "_c": ["\ufeff", "d"],
        "d": ["\ufeffe"],
    }
    source = write_files(tmp_path, files)
    literal_df = text.read_lines(spark, source, literal=True, numbered=True).orderBy(
        "line_id"
    )
    assert [row.line for row in literal_df.collect()] == [
        x for name in sorted(files) for x in files[name]
    ]
    assert (
        sum("\ufeff" in row.line for row in text.read_lines(spark, source).collect())
        == 1
    )


def test_extracts_are_read_from_staged_files(spark, tmp_path):
    a, b, c = (
        line(origin=origin, flight_num=n)
        for n, origin in enumerate(["SFO", "ORD", "SFO"])
    )
    files = {"2.bz2": [b, a, a], ".1.bz2": [HEADER, "short", c], "3.bz2": [HEADER]}
    actual = extracts.stage_and_extract(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/work"
    )
    expected = {"first": [c, b], "sorted": [b, a, a, c], "subset": [a, a, c]}
    assert sorted(actual.collect()) == [
        (k, *x) for k, v in expected.items() for x in enumerate(v, 1)
    ]
    assert (
        sum(map(lines_in, list_data_files(tmp_path / "work/sorted")), [])
        == expected["sorted"]
    )
    assert read_file_contents(tmp_path / "work/raw") == read_file_contents(
        tmp_path / "in"
    )
    archive = extracts.Archive(FileSet.at(spark, f"{tmp_path}/work/raw"))
    assert sorted(archive.departures("SFO").to_pandas().line) == expected["subset"]
    assert archive.first_records(9) == [c, b, a, a]


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return an accumulator that counts the lines read from archive files."""
    accumulator = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    def read_and_count_lines(files, **kwargs):
        lines = text.lines_of(files, **kwargs)
        return lines.mapInArrow(count_rows, lines.schema)

    monkeypatch.setattr(extracts, "lines_of", read_and_count_lines)
    return accumulator


def test_archive_sort_reads_each_line_once_and_releases_cache(
    spark, tmp_path, lines_read
):
    lines = [line(origin="ORD", flight_num=n) for n in range(100, 400)]
    source = write_files(tmp_path / "in", {"1.bz2": lines[::2], "2.bz2": lines[1::2]})
    archive = extracts.Archive(FileSet.at(spark, source))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for n_runs in 1, 2:
        actual = archive.save_sorted(f"{tmp_path}/sorted").orderBy("sort_position")
        assert [row.line for row in actual.collect()] == lines
        assert lines_read.value == n_runs * len(lines)
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_extracts_keep_duplicates_boms_and_blank_origins_and_skip_invalid_lines(
    spark, tmp_path
):
    sfo, blank, missing = (line(origin=origin) for origin in ("SFO", "", "NA"))
    with_bom = f"\ufeff{sfo}"
    # The malformed lines are synthetic test data.
    files = {
        "1.bz2": [],
        "2.bz2": [with_bom, "", f"{sfo},", HEADER, missing, blank],
        "_3.bz2": [sfo] * 50,
    }
    source = write_files(tmp_path / "in", files)
    subset = [*[sfo] * 50, with_bom]
    expected = {
        "first": [with_bom, missing],
        "sorted": [blank, missing, *subset],
        "subset": subset,
    }
    assert sorted(
        extracts.stage_and_extract(spark, source, f"{tmp_path}/work").collect()
    ) == [(k, *x) for k, v in expected.items() for x in enumerate(v, 1)]
    assert (
        sum(map(lines_in, list_data_files(tmp_path / "work/sorted")), [])
        == expected["sorted"]
    )


@pytest.mark.parametrize("read_once", [False, True])
def test_sort_skips_null_lines_and_keeps_null_and_duplicate_ids(
    spark, tmp_path, read_once
):
    rows = [
        (2, line(origin="ORD")),
        (1, None),
        (None, line(origin="SFO")),
        (2, line(origin="SFO")),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    actual = exports.save_sorted_by_origin(lines, f"{tmp_path}/sorted", read_once)
    expected = [(2, "ORD", 1), (None, "SFO", 2), (2, "SFO", 3)]
    assert actual.orderBy("sort_position").collect() == expected


def test_copy_uses_same_storage_settings_as_readers(spark, tmp_path):
    write_files(tmp_path / "source", {"a/b": b"x"})
    mount = {"fs.viewfs.mounttable.copies.link./data": tmp_path.as_uri()}
    copy_tree(
        spark, "viewfs://copies/data/source", "viewfs://copies/data/new/target", mount
    )
    assert read_file_contents(tmp_path / "new/target") == {"a/b": b"x"}
    # Dummy credentials for testing.
    settings = {
        "access.key": "general",
        "bucket.b.access.key": "own",
        "endpoint": "e",
        "secret.key": "",
    }
    assert build_s3_arguments(settings, "b") == {
        "access_key": "own",
        "endpoint_override": "e",
    }


def test_large_files_are_balanced_across_partitions(spark):
    files = spark.range(500).selectExpr(
        "string(id) AS name", "if(id < 4, 1000000000, 10) AS n_bytes"
    )
    sizes = (
        balance_files_by_size(files, 4)
        .groupBy(spark_partition_id())
        .sum("n_bytes")
        .collect()
    )
    assert [size for _, size in sizes] == pytest.approx([1e9] * 4, rel=1e-3)


def test_globs_match_full_paths_relative_to_root(spark, tmp_path):
    names = [
        "a/1gram/x.tsv",
        "b c/1gram/5%+.tsv",
        "a/1Gram/x.tsv",
        "a/1gram/d.tsv/x.tsv",
        "x.tsv",
    ]
    root = write_files(tmp_path / "ro[o]t", dict.fromkeys(names, ["", "w", "w"]))
    actual = text.count_matching_lines(spark, root, "*/1gram/*.tsv")
    assert dict(actual.collect()) == dict.fromkeys(names[:2], 3)
    assert text.count_matching_lines(spark, root, "*/3gram/*").isEmpty()


def test_read_lines_uses_storage_options_and_rejects_credentials_in_uri(
    spark, tmp_path
):
    write_files(tmp_path, {"a.txt": ["x"]})
    mount = {"fs.viewfs.mounttable.store.link./data": tmp_path.as_uri()}
    assert text.read_lines(spark, "viewfs://store/data", mount).first().line == "x"
    # Dummy credentials for testing.
    with pytest.raises(ValueError, match="credentials"):
        text.read_lines(spark, "s3a://someone:secret@bucket/data")


def test_read_whole_files_preserves_line_endings(spark, tmp_path):
    files = {
        "1.csv": "a\r\n\u00e9\r".encode(),
        "2 %.csv": b"\n\n",
        "3.csv": b"\n\n",
        "4.csv": b"",
    }
    actual = text.read_whole_files(spark, write_files(tmp_path, files)).collect()
    assert sorted(map(tuple, actual)) == [
        (k, v.decode(), len(v)) for k, v in files.items() if v
    ]


def test_read_whole_files_decompresses_input(spark, tmp_path):
    source = write_files(tmp_path, {"a.csv.bz2": ["x", "y"], "b.csv": ["z"]})
    actual = text.read_whole_files(spark, source).select("file_name", "file_text")
    assert dict(actual.collect()) == {"a.csv.bz2": "x\ny\n", "b.csv": "z\n"}


def test_copy_resumes_and_matches_source(spark, tmp_path):
    files = {
        "a/b/c.tsv": b"x\n\n",
        "a/_d 5%.gz": bytes(range(256)),
        "empty": b"",
        ".top": b"x\ny",
    }
    source = write_files(tmp_path / "source", files)
    target = tmp_path / "the copy"
    expected = [
        (".top", 2, 3),
        ("a/_d 5%.gz", 2, 256),
        ("a/b/c.tsv", 2, 3),
        ("empty", 0, 0),
    ]
    write_files(target, {"a/b/c.tsv": b"x\n\n"})
    stat_before = (target / "a/b/c.tsv").stat()
    report = copy_tree(spark, f"file://{source}", str(target))
    assert sorted(map(tuple, report.collect())) == expected
    assert read_file_contents(target) == read_file_contents(source) == files
    assert (target / "a/b/c.tsv").stat().st_ino == stat_before.st_ino


def test_copy_does_not_overwrite_conflicting_file(spark, tmp_path):
    source = write_files(tmp_path / "source", {"a": b"new"})
    target = write_files(tmp_path / "target", {"a": b"old"})
    with pytest.raises(PythonException, match="differs from its source"):
        copy_tree(spark, source, target)
    assert read_file_contents(target) == {"a": b"old"}


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("stopped on purpose")

    with writable_tree(spark, str(tmp_path / "tree")) as tree:
        with pytest.raises(OSError, match="on purpose"):
            tree.write("a/b.txt", yield_chunk_then_fail())
        assert read_file_contents(tmp_path / "tree") == {}
    assert read_file_contents(tmp_path) == {}


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    target, attempts = tmp_path / "out", []

    def write(directory):
        attempts.append(directory)
        spark.range(5).write.parquet(directory)
        if len(attempts) == 1:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        write_once(spark, str(target), "job", write)
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        write_once(spark, str(target), "job", write)
    assert len(attempts) == 2 and spark.read.parquet(str(target)).count() == 5


def test_output_of_different_job_is_not_reused_or_overwritten(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": [line()]})
    target = str(tmp_path / "out")
    assert (
        exports.save_departures(text.read_lines(spark, source), "SFO", target).size == 1
    )
    contents_before = read_file_contents(target)
    with pytest.raises(FileExistsError):
        exports.save_departures(text.read_lines(spark, source), "ORD", target)
    with pytest.raises(FileExistsError):
        exports.save_departures(
            text.read_lines(spark, source).where("line = ''"), "SFO", target
        )
    write_files(tmp_path / "in", {"a.csv": [line(origin="ORD")]})
    with pytest.raises(FileExistsError):
        exports.save_departures(text.read_lines(spark, source), "SFO", target)
    assert read_file_contents(target) == contents_before


def test_ingestion_accounts_for_every_line(spark, tmp_path):
    valid_lines = [
        line(),
        line(),
        line(flight_year=1990, tail_num='"\u00e9 '),
        line(flight_year=None),
    ]
    files = {
        "a +.csv.bz2": [HEADER, *valid_lines[:2], "", HEADER],
        "b.csv.bz2": [line(distance="+4"), *valid_lines[2:]],
    }
    source = write_files(tmp_path / "raw", files)
    target = tmp_path / "loaded"
    for _ in range(2):
        loaded = loading.ingest_flight_files(spark, source, str(target))
        status_counts = dict(loaded.tally().collect())
        assert status_counts == {
            "valid": 4,
            "header": 2,
            "wrong_width": 1,
            "bad_number": 1,
        }
    assert sorted(line(**row.asDict()) for row in loaded.flights().collect()) == sorted(
        valid_lines
    )
    assert sorted(map(tuple, loaded.quarantine().collect())) == [
        ("a +.csv.bz2", "wrong_width", ""),
        ("b.csv.bz2", "bad_number", line(distance="+4")),
    ]
    partitions = [path.parent.name for path in list_data_files(target / "status=valid")]
    assert partitions == [
        f"flight_year={year}" for year in (1990, 1992, "__HIVE_DEFAULT_PARTITION__")
    ]


def test_compaction_writes_evenly_sized_files_and_preserves_source(spark, tmp_path):
    files = {
        f"{n}.csv": f"{HEADER}\r\n{line(flight_num=n)}\r\n\nend".encode()
        for n in range(60)
    }
    source = write_files(tmp_path / "small", files)
    target = str(tmp_path / "compact")
    bytes_per_file = sum(map(len, files.values())) // 2 - 1
    for _ in range(2):
        assert (
            loading.compact_small_files(spark, source, target, bytes_per_file).count()
            == 180
        )
    output_files = list_data_files(target)
    assert [path.suffix for path in output_files] == [".bz2"] * 3
    assert [len(lines_in(path)) for path in output_files] == pytest.approx(
        [60] * 3, abs=8
    )
    assert read_file_contents(source) == files


def test_subset_can_be_saved_as_single_file(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "flight_lines").repartition(5)
    saved = exports.save_departures(lines, "QV", str(tmp_path / "out"), one_file=True)
    (output_file,) = list_data_files(tmp_path)
    assert len(lines_in(output_file)) == saved.size > 0


@pytest.mark.parametrize(
    "n_lines, n_files, compression", [(999, 1, None), (999, 2, "bzip2"), (0, 1, None)]
)
def test_each_file_part_is_written_by_separate_task(
    spark, tmp_path, monkeypatch, n_lines, n_files, compression
):
    n_tasks = []

    def count_tasks_and_run_twice(names, action):
        n_tasks.append(names.select(spark_partition_id()).distinct().count())
        for_each_name(names.union(names), action)

    monkeypatch.setattr(
        "stratafit.sources.exports.for_each_name", count_tasks_and_run_twice
    )
    lines = spark.range(n_lines).selectExpr("concat(repeat('é', id % 7), id) AS line")
    write_lines(lines, str(tmp_path / "out"), compression, n_files)
    files = list_data_files(tmp_path)
    assert n_tasks == [spark.sparkContext.defaultParallelism if n_lines else 1]
    assert len(files) == n_files and [path.name for path in tmp_path.iterdir()] == [
        "out"
    ]
    actual = sorted(text for path in files for text in lines_in(path))
    assert actual == sorted(
        f"{'é' * (number % 7)}{number}" for number in range(n_lines)
    )


def test_parts_are_copied_sequentially_when_offset_writes_are_unsupported(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(WritableTree, "can_write_at_offsets", lambda _: False)
    write_lines(
        spark.range(99).selectExpr("string(id) AS line"),
        str(tmp_path / "out"),
        n_files=1,
    )
    (path,) = list_data_files(tmp_path)
    assert sorted(map(int, lines_in(path))) == list(range(99))
    assert "a single task writes each file" in caplog.text


def test_save_by_origin_writes_one_file_of_unchanged_lines_per_origin(spark, tmp_path):
    records = [
        line(origin=code, flight_num=n)
        for code in samples.EDGE_CASE_CODES
        for n in range(3)
    ]
    lines = spark.createDataFrame(zip([HEADER, "short", *records]), "line string")
    for _ in range(2):
        exports.save_by_origin(lines, str(tmp_path / "out"))
    files = list_data_files(tmp_path)
    assert (
        len({path.parent for path in files})
        == len(files)
        == len(samples.EDGE_CASE_CODES)
    )
    assert sorted(sorted(lines_in(path)) for path in files) == sorted(
        records[k : k + 3] for k in range(0, len(records), 3)
    )


@pytest.mark.parametrize("one_file", [False, True])
def test_skewed_key_is_split_across_files_unless_one_file_is_set(
    spark, tmp_path, one_file
):
    line_expr = expr(
        "if(id % 3 = 0, 'HUB', string(100 + id % 40)) || ',' || sha2(string(id), 256)"
    )
    lines = spark.range(30_000).select(line_expr.alias("line"))
    key = substring("line", 1, 3)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "400k"}
    ):
        write_by_key(lines, key, str(tmp_path / "out"), one_file)
    actual = read_by_key(spark, str(tmp_path / "out"), "origin", key)
    assert Counter(actual.select("line").collect()) == Counter(lines.collect())
    n_hub_files = actual.where("origin = 'HUB'").first().n_files
    assert n_hub_files == len(list_data_files(tmp_path / "out/key=HUB"))
    assert (n_hub_files == 1) == one_file


def test_single_file_output_supports_storage_accessible_only_through_spark(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(Location, "physical_uri", lambda location: "unknown://storage/")
    records = [
        line(origin=code, flight_num=n) for code in ("SFO", "ORD") for n in range(20)
    ]
    lines = spark.createDataFrame(zip(records), "line string")
    with session_settings(
        spark, {"fs.viewfs.mounttable.out.link./data": tmp_path.as_uri()}
    ):
        exports.save_by_origin(lines, "viewfs://out/data/split")
        exports.save_departures(lines, "SFO", "viewfs://out/data/subset", one_file=True)
    assert [len(lines_in(path)) for path in list_data_files(tmp_path)] == [20, 20, 20]
    assert "a single task writes each file" in caplog.text


def test_sorted_output_order_matches_sort_positions(spark, filled_dir, tmp_path):
    lines = read_table(spark, filled_dir, "flight_lines")
    positions = exports.save_sorted_by_origin(lines, str(tmp_path / "out"))
    sorted_df = positions.join(lines, "line_id").orderBy("sort_position")
    expected = [row.line for row in sorted_df.collect()]
    assert len(list_data_files(tmp_path)) > 1
    assert [
        record for path in list_data_files(tmp_path) for record in lines_in(path)
    ] == expected


def test_typed_flights_round_trip_through_compressed_text(spark, tmp_path):
    flights = [
        *samples.make_random_flights(50),
        samples.make_flight(tail_num=' "\u00e9', arr_delay=-7),
    ]
    df = spark.createDataFrame(
        samples.to_arrow_table("flights", samples.to_flight_rows(flights))
    )
    exports.save_as_text(df, str(tmp_path / "out"), compression="bzip2")
    assert {path.suffix for path in list_data_files(tmp_path)} == {".bz2"}
    actual = parse(text.read_lines(spark, str(tmp_path / "out")), FLIGHT_LAYOUT).select(
        *FLIGHT_LAYOUT.names
    )
    assert Counter(actual.collect()) == Counter(df.drop("flight_id").collect())


def test_airport_report_is_written_as_single_valid_csv(spark, any_dir, tmp_path):
    tables = (read_table(spark, any_dir, name) for name in ("flights", "airports"))
    report = summaries.save_airport_report(*tables, str(tmp_path / "out"))
    (output_file,) = list_data_files(tmp_path)
    with output_file.open(encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    expected = report.select(
        [coalesce(report[c].cast("string"), lit("NA")) for c in header]
    )
    assert header == report.columns and sorted(rows) == sorted(
        map(list, expected.collect())
    )
