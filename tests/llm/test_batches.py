"""Test that text batching and sampling do not depend on block boundaries or partitioning."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, create_map

from stratafit.llm import batches, corpus
from tests.llm import samples

TEXTS = [*samples.EDGE_CASE_TEXTS, samples.generate_text(100, "long"), "tail"]


@pytest.fixture
def blocks(monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 40)
    monkeypatch.setattr(batches, "BLOCK_ROWS", 3)
    return list(
        batches.iter_text_blocks(pa.array(["before", *TEXTS]).slice(1), max_rows=3)
    )


@pytest.mark.parametrize("width", [1, 4, 7])
def test_byte_ngrams_respect_text_boundaries_across_blocks_and_chunks(blocks, width):
    actual = []
    for block in blocks:
        chunks = [
            np.split(ngrams, np.cumsum(sizes)[:-1])
            for ngrams, sizes in batches.iter_byte_ngrams(block, width)
        ]
        actual += [np.concatenate(text_ngrams).tolist() for text_ngrams in zip(*chunks)]
    padded = (b"\xff" * (width - 1) + (text or "").encode() + b"\xff" for text in TEXTS)
    assert actual == [
        [
            int.from_bytes(data[i : i + width], "little")
            for i in range(len(data) - width + 1)
        ]
        for data in padded
    ]


def test_splits_words_only_on_ascii_whitespace(blocks):
    actual = [batches.split_lowercase_words(block) for block in blocks]
    expected = [
        re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
        for text in TEXTS
    ]
    assert [word for words, _ in actual for word in words.to_pylist()] == sum(
        expected, []
    )
    assert [size for _, sizes in actual for size in sizes] == list(map(len, expected))


def test_balanced_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 5 AS label"
    )
    first, second = (
        sorted(corpus.sample_training_data(df, df, 40, balanced=True).collect())
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert first == second and [row.place for row in first] == list(range(1, 41))
    assert sum(row.label for row in first) == 5


def test_excludes_documents_when_exclusion_list_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    docs = samples.with_conflicting_columns(
        samples.table(spark, [(1, "a"), (2, "b"), (None, "c")] * 2)
    )
    docs = docs.withColumn("notes", create_map("text", "doc_id"))
    filtered_df = corpus.exclude_documents(docs, docs.where(col("doc_id") == 2))
    assert filtered_df.columns == docs.columns and sorted(
        row.text for row in filtered_df.collect()
    ) == [*"aacc"]
