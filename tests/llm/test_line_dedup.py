"""Tests for line-level deduplication and the incremental line hash index."""

from collections import Counter

from pyspark.sql.functions import col, lit

from stratafit.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    hash_lines,
    add_deduplicated_variants,
)
from stratafit.llm.line_index import LineIndex
from tests.llm import samples

LINE = "É" + "x" * 39


def test_deduplicates_by_normalized_line_and_keeps_copy_in_max_doc_id(spark):
    rows = [
        (None, f"{LINE}\nown"),
        (1, f"\t{LINE.upper()} \r\nown\n{LINE}"),
        (2, LINE),
        (2, LINE),
        (2, f"same id\n{LINE}"),
        (3, f"{LINE}\n\n{LINE.lower()}\n {LINE}\n"),
        (4, f"{LINE}\n{LINE}"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = deduplicate_lines(samples.table(spark, rows), n_batches=3)
    assert Counter(
        map(tuple, deduplicated_df.withColumn("row", col("row.doc_id")).collect())
    ) == {
        (None, 2, 1, "own"): 1,
        (1, 3, 2, "own"): 1,
        (2, 1, 1, ""): 2,
        (2, 2, 1, "same id"): 1,
        (3, 5, 1, f"\n{LINE.lower()}\n {LINE}\n"): 1,
        (4, 2, 0, f"{LINE}\n{LINE}"): 1,
        (5, 1, 0, ""): 1,
        (6, 1, 0, ""): 1,
    }


def test_preserves_short_lines_rare_lines_and_other_columns(spark):
    rare_line, short_line = "y" * 40, "é" * 39
    texts = [
        f"{LINE}\n{short_line}" + f"\n{rare_line}\n{rare_line}" * (i < 4)
        for i in range(5)
    ]
    docs = samples.table(spark, enumerate([*texts, None])).withColumn(
        "n_chars", lit(-1)
    )
    docs = samples.with_conflicting_columns(docs)
    cleaned_df = drop_repeated_lines(docs, n_batches=1)
    expected_text = f"{short_line}\n{rare_line}\n{rare_line}"
    assert cleaned_df.dtypes == docs.dtypes
    assert [row[1:4] for row in sorted(cleaned_df.collect())] == [
        *[(expected_text, len(expected_text), "mine")] * 4,
        *[(texts[4], -1, "mine"), (None, -1, "mine")],
    ]


def test_adds_variant_when_deduplication_would_remove_inner_lines(spark):
    texts = [
        f"{LINE}\n{LINE}\nshort\n{LINE}\nend",
        f"{LINE}\n{LINE}",
        f"a\n{LINE}\nb",
        None,
    ]
    actual = add_deduplicated_variants(samples.table(spark, enumerate(texts))).collect()
    assert actual == [*enumerate(texts), (0, f"{LINE}\nshort\nend")]


def test_index_compacts_resumes_and_prunes_redundant_entries(spark, tmp_path):
    def make_batch(*doc_ids):
        return hash_lines(samples.table(spark, [(doc_id, LINE) for doc_id in doc_ids]))

    def summarize_runs(index):
        return [(run.level, spark.table(run.name).count()) for run in index.runs]

    with LineIndex(spark, str(tmp_path), min_docs=3, fanout=2) as index:
        index.add(make_batch(10, 11))
        assert index.repeated().isEmpty()
        index.add(make_batch(12))
        assert summarize_runs(index) == [(1, 1)] and len(list(tmp_path.iterdir())) == 1
    with LineIndex(spark, str(tmp_path), min_docs=3, fanout=2) as index:
        index.add(make_batch(1, 2))
        assert summarize_runs(index) == [(1, 1), (0, 0)]
        index.add(make_batch(20))
        assert (
            summarize_runs(index) == [(2, 1)] and index.repeated().first().keeper == 20
        )
    with LineIndex(spark, str(tmp_path), min_docs=3) as index:
        assert (index.n_batches, len(index.runs), len(list(tmp_path.iterdir()))) == (
            4,
            1,
            2,
        )
    assert not spark.catalog.listTables(pattern="run_*")
