"""Test the Jaccard join and similarity groups against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from stratafit.llm import jaccard
from stratafit.llm.components import connected_components
from stratafit.llm.jaccard import SimilarityRule
from stratafit.local import create_local_dataframe
from stratafit.session import ScratchSpace
from tests.llm import samples


def build_shingle_sets(rows, n_words=5):
    shingle_sets = defaultdict(set)
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets[doc_id] |= {
            tuple(words[start : start + n_words]) for start in starts
        }
    return {
        doc_id: shingles
        for doc_id, shingles in shingle_sets.items()
        if doc_id is not None
    }


def reference_similar_pairs(sets, percent=75):
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def rows():
    """Rows with near-threshold clusters, a chain, shared boilerplate, and boundary and edge cases."""
    chain_words = samples.words(400, "run")
    footer = samples.generate_text(25, "footer")
    boundary_words = samples.words(44, "limit")
    texts = [
        *(
            samples.apply_random_edits(samples.generate_text(90, n % 4), n % 5, n)
            for n in range(80)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 300, 9)),
        *(f"{samples.generate_text(n, n + 99)} {footer}" for n in range(25)),
        *(" ".join(boundary_words[:size]) for size in (44, 34, 26)),
        *[*samples.EDGE_CASE_TEXTS, "A b  c D", "a a a a a a a", "a a a a a"] * 2,
    ]
    shuffled_rows = list(enumerate(random.Random(0).sample(texts, len(texts)), -50))
    return [
        *shuffled_rows,
        *shuffled_rows[:3],
        (900, texts[0]),
        (900, texts[4]),
        (None, texts[0]),
    ]


def test_similarity_groups_match_connected_components(spark, rows):
    sets = build_shingle_sets(rows)
    expected = reference_connected_components(sets, reference_similar_pairs(sets))
    docs = samples.with_conflicting_columns(samples.table(spark, rows))
    actual = jaccard.find_similarity_groups(docs, SimilarityRule(tile_rows=3)).collect()
    assert sorted(actual) == sorted((i, len(sets[i]), expected[i]) for i in sets)


@pytest.mark.parametrize(
    "rule", [SimilarityRule(tile_rows=4), SimilarityRule(n_words=2, percent=45)]
)
def test_join_finds_all_similar_pairs_of_distinct_sets(spark, rows, rule):
    sets = build_shingle_sets(rows, rule.n_words)
    representatives = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    result = jaccard.jaccard_join(samples.table(spark, rows), rule)
    assert {
        row.doc_id: row.representative for row in result.members.collect()
    } == representatives
    expected = reference_similar_pairs(
        {i: sets[i] for i in representatives.values()}, rule.percent
    )
    assert sorted((row[:2], row.overlap) for row in result.links.collect()) == sorted(
        expected.items()
    )


def test_deduplicates_large_cluster_without_generating_all_pairs(spark, monkeypatch):
    base_text = samples.generate_text(120, "original")
    pair_counts = []
    original_completed = jaccard._completed

    def completed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_completed(pairs, *args)

    monkeypatch.setattr(jaccard, "_completed", completed_spy)
    cluster_rows = [
        (n, samples.apply_random_edits(base_text, 3 * (n % 4 > 0), n))
        for n in range(1, 1500)
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, [*cluster_rows, (None, base_text), (0, None)])
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy(col("doc_id")).collect()] == [
        None,
        0,
        1,
    ]
    assert sum(pair_counts) < len(cluster_rows)


def test_connected_components_of_long_path_leave_one_scratch_table(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60)]
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, "a bigint, b bigint", edges), scratch
        )
        assert dict(components_df.collect()) == dict.fromkeys(range(1, 40), 0) | {
            51: 50
        }
        assert len(scratch.folder.names()) == 1
