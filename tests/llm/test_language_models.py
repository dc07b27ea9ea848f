"""Test both language models against reference implementations, with most keys looked up by join."""

import math
from collections import Counter, defaultdict

import pytest

from stratafit.llm.context_tree import ContextTree
from stratafit.llm.unigram import UnigramModel
from tests.llm import samples

TRAINING_TEXTS = [samples.generate_text(12, seed) for seed in range(4)] + [
    None,
    "",
    "Ka É",
    "Ka É",
]
SCORING_ROWS = [
    *enumerate([*TRAINING_TEXTS, samples.generate_text(5, "new"), "é?"]),
    (None, "ka"),
    (None, "ki"),
]


class SequentialContextTree:
    """Reference implementation of context-tree weighting that updates one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.estimates = defaultdict(lambda: 1.0)

    def decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n in range(8):
                yield [
                    (bits[:n], data[pos - d : pos]) for d in range(self.depth + 1)
                ], int(bits[n])

    def odds(self, node, bit):
        return (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)

    def learn(self, text):
        for path, bit in self.decisions(text):
            for parent, child in zip(path, path[1:]):
                self.children[parent].add(child)
            for node in path:
                self.estimates[node] *= self.odds(node, bit)
                self.counts[node][bit] += 1

    def weighted(self, node, path=(), bit=None):
        """Return the node's weighted probability as if ``bit`` were observed along ``path``."""
        estimate, children = self.estimates[node], self.children[node]
        if node in path:
            estimate, children = estimate * self.odds(node, bit), children | set(
                path[path.index(node) + 1 :][:1]
            )
        split_probability = math.prod(
            self.weighted(child, path, bit) for child in children
        )
        return (
            estimate
            if len(node[1]) == self.depth
            else (estimate + split_probability) / 2
        )

    def log10_probability(self, text):
        steps = self.decisions(text)
        return sum(
            math.log10(self.weighted(p[0], p, bit) / self.weighted(p[0]))
            for p, bit in steps
        )


def tables(spark):
    datasets = (enumerate(TRAINING_TEXTS), SCORING_ROWS)
    return [
        samples.with_conflicting_columns(samples.table(spark, rows))
        for rows in datasets
    ]


def sum_scores_by_id(score_fn):
    return {
        i: sum(score_fn(text) for j, text in SCORING_ROWS if j == i)
        for i, _ in SCORING_ROWS
    }


@pytest.mark.parametrize("depth", [0, 3])
def test_context_tree_matches_sequential_reference(spark, depth):
    reference = SequentialContextTree(depth)
    for text in TRAINING_TEXTS:
        reference.learn(text)
    training_df, scoring_df = tables(spark)
    actual = (
        ContextTree.fit(training_df, depth).score(scoring_df, n_frequent=10).collect()
    )
    expected = sum_scores_by_id(reference.log10_probability)
    n_bytes = sum_scores_by_id(lambda text: len((text or "").encode()) + 1)
    assert {row.doc_id: row.log10_probability for row in actual} == pytest.approx(
        expected, rel=1e-9
    )
    for doc_id, _, bits_per_byte in actual:
        assert bits_per_byte == pytest.approx(
            -expected[doc_id] / math.log10(2) / n_bytes[doc_id]
        )


def test_unigram_scores_use_add_one_smoothing(spark):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    training_df, scoring_df = tables(spark)
    actual = UnigramModel.fit(training_df).score(scoring_df, n_frequent=5).collect()
    for column, metric_fn in {
        "n_tokens": lambda token: 1,
        "n_known": lambda token: token in counts,
        "log10_probability": lambda token: math.log10((counts[token] + 1) / total),
    }.items():
        expected = sum_scores_by_id(
            lambda text, metric_fn=metric_fn: sum(map(metric_fn, tokenize(text)))
        )
        assert {row.doc_id: row[column] for row in actual} == pytest.approx(expected)


def test_untrained_models_are_uniform(spark):
    empty_df = samples.table(spark, [])
    docs = samples.table(spark, [(1, "a b")])
    assert ContextTree.fit(empty_df, depth=1).score(
        docs
    ).first().bits_per_byte == pytest.approx(8)
    assert UnigramModel.fit(empty_df).score(docs).collect() == [(1, 3, 0, 0.0)]
