"""Test that branch-and-bound top-k search matches brute force while scoring fewer vectors."""

import numpy as np
import pytest

from stratafit.llm.ball_tree import NO_SCORE, BallTree
from stratafit.llm.top_k import VectorIndex
from stratafit.local import create_local_dataframe


def reference_top_k(vectors, query_id, k):
    def score(vector):
        return sum(a * b for a, b in zip(vectors[query_id], vector))

    ranked = sorted(
        (-score(vector), i) for i, vector in vectors.items() if i != query_id
    )
    return [
        (query_id, rank, i, -neg_score)
        for rank, (neg_score, i) in enumerate(ranked[:k], 1)
    ]


def search_top_k(vectors, lower_bounds, k=5):
    tree = BallTree.build(np.arange(len(vectors)), vectors, leaf_rows=8)
    return tree.search(
        np.arange(len(lower_bounds)), vectors[: len(lower_bounds)], lower_bounds, k
    )


@pytest.mark.parametrize("largest", [1, 1000, 2**30])
def test_ball_tree_is_exact_with_ties_and_beyond_double_precision(largest):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, size=(500, 3))
    result = search_top_k(vectors, np.full(20, NO_SCORE))
    for query_id in range(20):
        expected = reference_top_k(dict(enumerate(vectors.tolist())), query_id, 5)
        assert [*zip(result.ids[query_id], result.scores[query_id])] == [
            row[2:] for row in expected
        ]


def test_search_prunes_most_vectors_and_initial_bounds_prune_more():
    vectors = np.random.default_rng(0).integers(-1000, 1000, size=(4000, 3))
    baseline = search_top_k(vectors, np.full(20, NO_SCORE))
    with_bounds = search_top_k(vectors, baseline.floors)
    assert with_bounds.n_scored < baseline.n_scored < 0.25 * 20 * 4000
    assert (with_bounds.ids == baseline.ids).all()


def test_raises_when_scores_could_overflow():
    with pytest.raises(OverflowError):
        search_top_k(np.full((3, 2), 2**32), np.full(1, NO_SCORE))


def test_multi_shard_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.integers(-4, 5, size=(200, 4)).tolist() + [[4] * 4] * 100, -7)
    )
    vectors |= {400: [], 420: [9], 440: [1, 1, 1, 1, 50]}
    rows = [*vectors.items(), (420, [9]), (420, [-9]), (None, [9] * 4), (460, None)]
    vectors_df = create_local_dataframe(
        spark, "vec_id bigint, vector array<bigint>", rows
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS shard", "1 AS score", "1 AS block", "1 AS query_id"
    )
    index = VectorIndex.build(vectors_df, shard_rows=16, leaf_rows=4)
    top_k_df = index.search(
        vectors_df.where("coalesce(vec_id, 0) % 20 = 0"), k=7, block_rows=8
    )
    query_ids = sorted(i for i in vectors if i % 20 == 0)
    assert sorted(top_k_df.collect()) == [
        row for i in query_ids for row in reference_top_k(vectors, i, 7)
    ]


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    vectors_df = create_local_dataframe(
        spark, "vec_id bigint, vector array<bigint>", [(1, [2]), (2, [-3])]
    )
    assert sorted(VectorIndex.build(vectors_df).search(vectors_df, 10).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
