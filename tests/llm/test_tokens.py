"""Test chunked encoding, decoding and counting against the reference tokenizer on the full text."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stratafit.llm import bpe, token_counts
from stratafit.llm import vocabulary as vocabularies
from stratafit.llm.vocabulary import ID_TYPE, BlockEncoder, Vocabulary
from stratafit.local import create_local_dataframe
from tests.llm import samples

TEXT_FRAGMENTS = [
    *"aeht sA1.,!|<'\n\r\t\u00a0\u2003\u0301\u0327İé漢가\U0001f6eb",
    *["'s", "'ll", " the", "ing", "  ", ".\n", "<|endoftext|>", "<|startoftext|>"],
    *["a" * 70, " " * 70],
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)
LONG_TEXT_STRATEGY = st.lists(
    st.tuples(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 30)), max_size=12
).map(lambda runs: "".join(text * n_repeats for text, n_repeats in runs))
LONG_TEXT = samples.generate_text(900, "long")
ROWS = [
    *enumerate(samples.EDGE_CASE_TEXTS),
    *[
        (50, LONG_TEXT),
        (50, LONG_TEXT),
        (50, LONG_TEXT[::-1]),
        (None, LONG_TEXT),
        (None, None),
    ],
    *[
        (51, "b" + "a" * 3000),
        (52, " " * 3000),
        (53, "".join(TEXT_FRAGMENTS) * 12),
        (54, "漢字" * 900),
    ],
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_word_encodings_match_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_WORDS", 50)
    encoder = BlockEncoder(vocabulary)
    tokenizer = vocabulary.tokenizer()

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=20))
    @settings(max_examples=300)
    def check(texts):
        packed_ids = encoder.encode(pa.array(texts, pa.large_string())).to_pylist()
        actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in packed_ids]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    check()


def test_merged_chunk_encodings_match_full_text_encoding(byte_vocabulary):
    merger = bpe.EncodingMerger(byte_vocabulary)
    tokenizer = byte_vocabulary.tokenizer()

    @given(LONG_TEXT_STRATEGY, st.integers(7, 700))
    def check(text, leaf_chars):
        leaf_encodings = [
            np.array(reference_token_ids(tokenizer, leaf), ID_TYPE)
            for leaf in bpe.split_into_leaves(text, leaf_chars)
        ]
        assert merger.concatenate(leaf_encodings).tolist() == reference_token_ids(
            tokenizer, text
        )

    check()


def test_merging_at_any_shared_stable_boundary_matches_full_text_count(vocabulary):
    tokenizer = vocabulary.tokenizer()
    margin = vocabulary.context
    overlap = 100

    @given(LONG_TEXT_STRATEGY, st.floats(0, 1))
    def check(text, split_fraction):
        start = int(split_fraction * max(0, len(text) - overlap))
        left = text[: start + overlap]
        right = text[start:]
        search_range = range(start + margin, start + overlap - margin)
        _, (left_boundaries,) = token_counts.find_stable_boundaries(
            tokenizer, left, [search_range]
        )
        n_right_tokens, (right_boundaries,) = token_counts.find_stable_boundaries(
            tokenizer, right, [range(margin, overlap - margin)]
        )
        totals = {
            n_prefix_tokens + n_right_tokens - right_boundaries[offset - start, token]
            for (offset, token), n_prefix_tokens in left_boundaries.items()
            if (offset - start, token) in right_boundaries
        }
        assert totals <= {len(reference_token_ids(tokenizer, text))}

    check()


def test_encoding_matches_reference_and_round_trips(spark, byte_vocabulary):
    docs = samples.with_conflicting_columns(samples.table(spark, ROWS))
    encoded_df = bpe.encode(docs, byte_vocabulary, leaf_chars=500)
    actual = encoded_df.withColumn(
        "text", bpe.decode(col("ids"), byte_vocabulary)
    ).collect()
    tokenizer = byte_vocabulary.tokenizer()
    ids_by_text = {
        text: np.array(reference_token_ids(tokenizer, text), ID_TYPE)
        for _, text in ROWS
    }
    expected = [
        (i, len(ids_by_text[text]), ids_by_text[text].tobytes(), text or "")
        for i, text in ROWS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, byte_vocabulary):
    id_sequences = [[], [50256, 60000, 64], list(range(256)), list(range(0, 50257, 7))]
    rows = [(np.array(ids, ID_TYPE).tobytes(),) for ids in id_sequences] + [(None,)]
    decoded_df = create_local_dataframe(spark, "ids binary", rows).select(
        bpe.decode(col("ids"), byte_vocabulary)
    )
    expected = byte_vocabulary.tokenizer().decode_batch(
        id_sequences, skip_special_tokens=False
    )
    assert [text for (text,) in decoded_df.collect()] == [*expected, ""]


def test_token_counts_are_exact_when_chunk_overlap_must_grow(spark, vocabulary):
    docs = samples.with_conflicting_columns(samples.table(spark, ROWS))
    counts_df = token_counts.count_tokens(
        docs, vocabulary, chunk_chars=700, overlap_chars=128
    )
    tokenizer = vocabulary.tokenizer()
    expected = [
        (i, len((t or "").encode()), len(reference_token_ids(tokenizer, t)))
        for i, t in ROWS
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_rejects_tokenizer_that_does_not_support_chunking(byte_vocabulary, tmp_path):
    spec = json.loads(byte_vocabulary.definition)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="in parts"):
        Vocabulary.load("other.json", str(tmp_path))
