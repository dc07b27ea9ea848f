"""Tests for regex and CRF-based PII detection. All names, addresses and numbers are fictitious."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from stratafit.llm import pii
from stratafit.llm.corpus import read_table
from stratafit.llm.pii_examples import generate_synthetic_examples
from stratafit.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from stratafit.llm.pii_tokens import Tokens
from stratafit.llm.skip_chain import CHAIN, NO_FEATURE, SKIP, Graph, SkipChainCRF
from tests import brute
from tests.llm import samples

TEXT_FRAGMENTS = [
    *"a1.@+-_ ()é",
    "x@y.z",
    "1.2.3",
    "255.",
    "256",
    "0007.",
    "4111 1111 ",
    "1111" * 2,
    "+1 23",
]


def reference_pii_spans(text):
    def get_reversed_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]

    def is_card(candidate):
        values = [
            d * 2 % 9 or d if i % 2 else d
            for i, d in enumerate(get_reversed_digits(candidate))
        ]
        return 16 <= len(values) <= 19 and sum(values) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(get_reversed_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, tiny_dir):
    return pii.PersonalDataTagger.fit(
        generate_synthetic_examples(read_table(spark, tiny_dir, "documents"))
    )


def extract_mentions(tagger, text):
    (spans,) = tagger.tag(pa.array([text], pa.large_string()), min_probability=0.5)
    return [(kind, text[start:end]) for kind, start, end in spans]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1000)
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_pii_spans(text)


def test_patterns_avoid_excessive_backtracking_on_long_inputs():
    assert not list(
        find_pattern_spans("a" * 500_000 + " @ " + "9" * 500_000 + ".1.1.1")
    )


@pytest.mark.parametrize(
    "n_edges, tolerance", [(3, 1e-3), (4, 0.02)], ids=["chain", "cycle"]
)
def test_message_passing_matches_brute_force_marginals(n_edges, tolerance):
    rng = np.random.default_rng(0)
    crf = SkipChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    edges = np.array([[0, 1], [1, 2], [2, 3], [0, 3]])
    edge_kinds = np.array([CHAIN] * 3 + [SKIP])
    graph = Graph(np.arange(4)[:, None], edges[:n_edges], edge_kinds[:n_edges])
    exact = np.zeros((4, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        edge_score = crf.edge_weights[graph.kinds, *labels[graph.ends].T].sum()
        exact[range(4), labels] += np.exp(
            crf.node_weights[range(4), labels].sum() + edge_score
        )
    assert_allclose(crf.marginals(graph)[0], exact / exact[0].sum(), atol=tolerance)


def test_pairwise_marginals_are_optional():
    rng = np.random.default_rng(1)
    crf = SkipChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    graph = Graph(
        np.arange(4)[:, None], np.array([[0, 2], [1, 3]]), np.array([SKIP, CHAIN])
    )
    source_weights, target_weights = crf.node_weights[graph.ends.T]
    exact = np.exp(
        source_weights[:, :, None]
        + crf.edge_weights[graph.kinds]
        + target_weights[:, None, :]
    )
    node_marginals, pair_marginals = crf.marginals(graph)
    assert_allclose(pair_marginals, exact / exact.sum(axis=(1, 2), keepdims=True))
    node_only_marginals, skipped_pairs = crf.marginals(graph, with_pairs=False)
    assert skipped_pairs is None and np.array_equal(node_only_marginals, node_marginals)


@pytest.mark.parametrize("n_nodes", [0, 2])
def test_marginals_equal_evidence_without_edges_or_features(n_nodes):
    crf = SkipChainCRF(np.ones((1, 3)), np.ones((2, 3, 3)))
    graph = Graph(
        np.full((n_nodes, 1), NO_FEATURE), np.zeros((0, 2), int), np.zeros(0, int)
    )
    probabilities = np.tile([0.5, 0.3, 0.2], (n_nodes, 1))
    node_marginals, pair_marginals = crf.marginals(graph, np.log(probabilities))
    assert_allclose(node_marginals, probabilities)
    assert pair_marginals.shape == (0, 3, 3)


def test_repeated_tokens_are_parsed_once(monkeypatch):
    trim_counts, original_ltrim = [], pc.utf8_ltrim

    def ltrim_spy(tokens, characters):
        trim_counts.append(len(tokens))
        return original_ltrim(tokens, characters)

    monkeypatch.setattr(pc, "utf8_ltrim", ltrim_spy)
    for n_repeats in 1, 500:
        tokens = Tokens(
            pa.array(["Dr. Okafor met (okafor) " * n_repeats], pa.large_string())
        )
        assert len(tokens.texts) == 4 * n_repeats
    baseline_count, repeated_count = trim_counts
    assert repeated_count == baseline_count


def test_context_features_and_edges_do_not_cross_documents():
    texts = ["Ann\vLee, is", "", "bo is\f«cy» -- ann's", " \t", "İz 7a"]
    tokens = Tokens(
        pa.array(texts, pa.large_string()), pa.array(["is"], pa.large_string())
    )
    words = [
        texts[t][start:end]
        for t, start, end in zip(tokens.texts, tokens.starts, tokens.ends)
    ]
    assert words == ["Ann", "Lee", "cy", "İz", "7a"]
    expected = {
        "word before": ["", "ann", None, "", "iz"],
        "two tokens before": [None, None, "bo is", None, None],
        "shape after": ["Aa,", "a", None, "0a", ""],
    }
    for feature_name, values in expected.items():
        vocabulary = sorted(set(values) - {None})
        graph = tokens.graph({feature_name: pa.array(vocabulary, pa.large_string())})
        assert [
            None if k == NO_FEATURE else vocabulary[k] for (k,) in graph.features
        ] == values
        assert (
            graph.ends.tolist() == [[0, 1], [3, 4]]
            and graph.kinds.tolist() == [CHAIN] * 2
        )


def test_null_empty_and_duplicate_rows_are_tagged_independently(spark, tagger):
    rows = [
        (1, "Dr. Okafor"),
        (1, "Dr. Okafor"),
        (2, None),
        (3, ""),
        (None, "Dr."),
        (1, "Okafor"),
    ]
    tagged_df = (
        samples.table(spark, rows)
        .coalesce(1)
        .select("doc_id", tagger.spans(col("text")))
    )
    name_row = (1, [("name", 4, 10)])
    assert tagged_df.collect() == [
        name_row,
        name_row,
        (2, []),
        (3, []),
        (None, []),
        (1, []),
    ]


def test_name_label_propagates_to_distant_mentions_without_cues(tagger):
    text = f"nobody met Okafor there, and Lagos was far. {samples.generate_text(500, 1)} was Okafor's hat"
    assert extract_mentions(tagger, text) == []
    mentions = extract_mentions(tagger, f"{text} when Dr. Okafor came")
    assert mentions == [("name", "Okafor"), ("name", "Okafor's"), ("name", "Okafor")]


@pytest.mark.parametrize("n_repeats", [1, 200])
def test_name_label_propagates_to_lowercase_mentions(tagger, n_repeats):
    text = "then okafor left and " * n_repeats
    lowercase_mentions = [("name", "okafor")] * n_repeats
    assert extract_mentions(tagger, f"{text} so Okafor came") == []
    assert extract_mentions(tagger, f"Dr. Okafor came, {text}") == [
        ("name", "Okafor"),
        *lowercase_mentions,
    ]
    assert extract_mentions(tagger, f"{text} Dr. Okafor came") == [
        *lowercase_mentions,
        ("name", "Okafor"),
    ]


def test_detects_lowercase_name_after_strong_cue(tagger):
    assert extract_mentions(tagger, "my name is anna") == [("name", "anna")]
    mentions = extract_mentions(tagger, "ask dr. okafor about it, as Okafor knows")
    assert mentions == [("name", "okafor"), ("name", "Okafor")]
    assert (
        extract_mentions(
            tagger, "it is late, dear friend, the author signed the card so call me"
        )
        == []
    )


def test_full_name_is_tagged_as_single_span(tagger):
    mentions = extract_mentions(tagger, "my name is Anna Brandt, and later Brandt left")
    assert mentions == [("name", "Anna Brandt"), ("name", "Brandt")]


def test_pattern_match_propagates_to_similar_tokens(tagger):
    mentions = extract_mentions(
        tagger, "try +1 (437) 555-0689 now, or else 555.0689 but not 555-1111"
    )
    assert mentions == [("phone", "+1 (437) 555-0689"), ("number", "555.0689")]


def test_crf_has_few_false_positives_on_ordinary_documents(tagger, data_dir):
    texts = pa.array(brute.table(data_dir, "documents").text, pa.large_string())
    spans_per_doc = tagger.tag(texts, min_probability=0.5)
    assert (
        sum(span.kind not in PATTERN_KINDS for spans in spans_per_doc for span in spans)
        <= 1
    )


def test_redacts_spans_using_code_point_offsets(spark, tagger):
    pii_text = "\U0001f6eb é 1.2.3.4@b.org, 4111 1111 1111 1111 for Mrs. Zoë"
    texts = [pii_text, pii_text, "word " * 500_000 + "a@b.c", *samples.EDGE_CASE_TEXTS]
    docs = samples.with_conflicting_columns(
        samples.table(spark, enumerate(texts))
    ).coalesce(2)
    redacted_rows = docs.select(
        pii.redact(col("text"), tagger.spans(col("text")))
    ).collect()
    assert [text for (text,) in redacted_rows] == [
        *["\U0001f6eb é [email], [card] for Mrs. [name]"] * 2,
        "word " * 500_000 + "[email]",
        *samples.EDGE_CASE_TEXTS,
    ]
    assert [extract_mentions(tagger, text) for text in ("", " ", "plain words")] == [
        []
    ] * 3
