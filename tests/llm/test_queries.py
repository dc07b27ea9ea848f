"""Test the built-in queries and the corpus pipeline on typical, edge-case and empty tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from stratafit.llm import queries, queries_sql
from stratafit.llm.corpus import read_table
from stratafit.session import ScratchSpace
from tests import brute
from tests.compare import assert_matches_sql
from tests.llm import samples

SQL_BY_QUERY = {
    queries.repeated_line_removal: queries_sql.REPEATED_LINE_REMOVAL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}
EMPTY_SHA256 = hashlib.sha256().hexdigest()
# Maps each query that returns one row per document to (expected values for null text, holdout fold).
PER_DOCUMENT_QUERIES = {
    queries.bpe_round_trip: (
        {"n_tokens": 0, "ids_sha256": EMPTY_SHA256, "decoded_sha256": EMPTY_SHA256},
        None,
    ),
    queries.quality_scores: ({"predicted": 1}, (0, 5)),
    queries.personal_data_spans: (
        {"n_email": 0, "base_sha256": EMPTY_SHA256, "spans": ""},
        None,
    ),
    queries.document_languages: ({"lang_pred": "und", "score": 0}, (2, 4)),
    queries.document_token_counts: (
        {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
        None,
    ),
    queries.language_model_scores: ({"n_tokens": 1, "n_known": 1}, (2, 7)),
}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_complete_row_per_edge_case_document(spark, odd_corpus, query):
    expected_for_null_text, fold = PER_DOCUMENT_QUERIES[query]
    actual = query(spark, odd_corpus).toPandas().set_index("doc_id")
    assert sorted(actual.index) == sorted(brute.table(odd_corpus, "documents").doc_id)
    assert actual.notna().all(axis=None)
    assert (
        actual.loc[-1, list(expected_for_null_text)].to_dict() == expected_for_null_text
    )
    if fold:
        fold_ids = [
            zlib.crc32(str(doc_id).encode()) % fold[1] for doc_id in actual.index
        ]
        assert list(actual.held_out) == [fold_id == fold[0] for fold_id in fold_ids]


@pytest.mark.parametrize(
    "query",
    [
        *SQL_BY_QUERY,
        *PER_DOCUMENT_QUERIES,
        queries.benchmark_quotations,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_only_targeted_content(spark, odd_corpus, byte_vocabulary):
    docs = read_table(spark, odd_corpus, "documents")
    null_id_df = docs.where("doc_id = 2").withColumn("doc_id", docs.doc_id + None)
    docs = samples.with_conflicting_columns(
        docs.union(docs.where("doc_id = 1")).union(null_id_df)
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    snapshots = [dict(docs.select("doc_id", "text").collect())]
    with ScratchSpace(spark) as scratch:
        for _, stage in filters:
            filtered_df = scratch.store(stage(spark, docs, odd_corpus))
            assert filtered_df.dtypes == docs.dtypes
            docs = filtered_df
            snapshots.append(dict(docs.select("doc_id", "text").collect()))
        encoded_rows = encode(spark, docs, odd_corpus).collect()

    def get_changed_ids(stage_index):
        before, after = snapshots[stage_index : stage_index + 2]
        return {i for i in before if (i or 0) >= 0 and after.get(i) != before[i]}

    assert not get_changed_ids(0) and not {-1, -2, -3} & set(snapshots[1])
    assert (
        get_changed_ids(1) == set(range(0, 54, 6))
        and samples.FOOTER in snapshots[2][54]
    )
    assert get_changed_ids(2) == {samples.COPY, samples.NEAR_COPY}
    assert get_changed_ids(3) == {samples.LEAK}
    tokenizer = byte_vocabulary.tokenizer()
    assert len(encoded_rows) == len(snapshots[-1]) + 1
    assert all(
        row.n_tokens == len(tokenizer.encode(snapshots[-1][row.doc_id]))
        for row in encoded_rows
    )


def test_pipeline_encodes_clean_documents(spark, odd_corpus):
    ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, odd_corpus).collect()
        if row.doc_id >= 0
    }
    assert ids == {
        *samples.CLEAN_IDS,
        samples.ORIGINAL,
        samples.VERY_LONG,
        samples.UNLABELLED,
    }
