"""Tests for SimHash fingerprints and benchmark contamination detection."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence

from stratafit.llm import simhash
from stratafit.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from stratafit.local import create_local_dataframe
from stratafit.session import session_settings
from tests.llm import samples


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, samples.SCHEMAS["benchmark"], rows)


def signed(bits):
    return sum(1 << bit for bit in bits) - (1 << 64) * (63 in bits)


def shingles(words):
    return set(zip(*(words[i:] for i in range(ContaminationRule().n_words))))


def reference_contamination_matches(docs, items):
    """Score every window and return the best similarity of each pair that meets the threshold."""
    shingles_by_item = {item_id: shingles(words) for item_id, words in items.items()}
    shingle_counts = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )
    similarities = {}
    for doc_id, words in docs.items():
        doc_shingles = shingles(words)
        for item_id in (
            item_id
            for item_id, item_shingles in shingles_by_item.items()
            if item_shingles & doc_shingles
        ):
            windows = (
                words[start : start + len(items[item_id])]
                for start in range(len(words))
            )
            max_overlap = max(
                sum(
                    1 / shingle_counts[s]
                    for s in shingles_by_item[item_id] & shingles(w)
                )
                for w in windows
            )
            similarities[doc_id, item_id] = max_overlap / sum(
                1 / shingle_counts[s] for s in shingles_by_item[item_id]
            )
    return {
        pair: score
        for pair, score in similarities.items()
        if score >= ContaminationRule().min_similarity
    }


def assert_matches_brute_force(spark, excerpts, items):
    docs = {
        i: [
            *samples.words(30 + i % 7, i),
            *excerpt,
            *samples.words(i % 2 * 30, f"after {i}"),
        ]
        for i, excerpt in enumerate(excerpts)
    }
    docs |= {-1 - i: excerpt for i, excerpt in enumerate(excerpts)}
    doc_rows, item_rows = (
        [(i, " ".join(words)) for i, words in source.items()]
        for source in (docs, items)
    )
    actual = find_contamination(
        samples.table(spark, doc_rows), make_benchmark_df(spark, item_rows)
    ).collect()
    expected = reference_contamination_matches(docs, items)
    assert len(expected) >= len(docs) / 2
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(0)
    windows = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(61)]
    windows += [[value] * simhash.MAX_WINDOW for value in (-1, 0, -(2**63), 2**63 - 1)]
    df = create_local_dataframe(spark, "hashes array<bigint>", zip(windows))
    assert [
        value for (value,) in df.select(simhash.fingerprint(col("hashes"))).collect()
    ] == [
        signed(
            [
                bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in window) > len(window)
            ]
        )
        for window in windows
    ]


def test_largest_fingerprint_codegen_stays_within_jit_limit(spark, capsys):
    hashes_df = spark.range(9).select(
        explode(array(sequence("id", lit(50)))).alias("hashes")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hashes_df.select(simhash.fingerprint(col("hashes")).alias("bits")).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 5000
    )


@pytest.mark.parametrize(
    "radius, max_keys",
    [(0, 10**6), (3, 10**6), (6, 10**6), *((11, 10**n) for n in (0, 3, 5, 6))],
)
def test_index_finds_all_fingerprints_within_hamming_radius(
    spark, monkeypatch, radius, max_keys
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", max_keys)
    rng = random.Random(radius)
    flip_masks = [signed(rng.sample(range(64), radius)) for _ in range(200)]
    flip_masks.append(signed([16 * (bit % 4) + bit for bit in range(radius)]))
    df = create_local_dataframe(spark, "id int, change bigint", enumerate(flip_masks))
    targets_df = df.selectExpr("20 AS size", "xxhash64(id) AS wanted")
    windows_df = df.selectExpr(
        "id", "20 AS size", "xxhash64(id) ^ change AS fingerprint"
    )
    pairs_df = simhash.find_near_pairs(windows_df, targets_df, radius).where(
        col("distance") == radius
    )
    assert {row.id for row in pairs_df.collect()} == set(range(len(flip_masks)))


@pytest.mark.parametrize("max_keys", [0, 10**4, 10**5, 10**6])
def test_near_pairs_are_unique_across_join_keys_and_items(spark, monkeypatch, max_keys):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", max_keys)
    rng = random.Random(0)
    flipped_bits = [
        rng.sample(range(64), n_bits) for n_bits in range(16) for _ in range(20)
    ]
    df = create_local_dataframe(
        spark, "id int, change bigint", enumerate(map(signed, flipped_bits))
    )
    targets_df = df.selectExpr(
        "20 AS size", "xxhash64(id) AS wanted", "explode(array(1, 2)) AS item"
    )
    windows_df = df.selectExpr(
        "id", "20 AS size", "xxhash64(id) ^ change AS fingerprint"
    )
    pairs_df = simhash.find_near_pairs(
        windows_df, targets_df, radius=11, spare_bits=2
    ).select("id", "distance")
    assert sorted(pairs_df.collect()) == [
        (i, len(bits))
        for i, bits in enumerate(flipped_bits)
        if len(bits) <= 13
        and any(sum(bit // 16 == b for bit in bits) <= 2 for b in range(4))
    ]


def test_fingerprint_search_codegen_stays_within_jit_limit(spark, capsys):
    hashes_df = spark.range(9).select(
        explode(array(sequence("id", lit(50)))).alias("hashes")
    )
    fingerprint_col = simhash.fingerprint(col("hashes")).alias("fingerprint")
    windows_df = hashes_df.select(F.size("hashes").alias("size"), fingerprint_col)
    targets_df = spark.range(9).selectExpr("50 AS size", "id AS wanted")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        simhash.find_near_pairs(
            windows_df, targets_df, ContaminationRule().radius
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7000
    )


def test_detects_verbatim_quotations_at_any_length_and_offset(spark):
    items = {
        size: samples.generate_text(size, f"item {size}")
        for size in [*range(5, 70), 400]
    }
    quotations = {
        1000 * size + offset: (size, offset) for size in items for offset in range(6)
    }
    rows = [
        (
            i,
            f"{samples.generate_text(offset, i)} “{items[size].upper()}”,{samples.generate_text(i % 2, -i)}",
        )
        for i, (size, offset) in quotations.items()
    ]
    rows += [
        (-size, " ".join(text.split()[: size * 2 // 3])) for size, text in items.items()
    ]
    rows += [
        *enumerate([*samples.EDGE_CASE_TEXTS, samples.generate_text(20_000, "clean")]),
        rows[0],
    ]
    edge_case_items = [(None, None), (1, ""), (2, "a b c d"), (5, items[5])]
    docs = samples.with_conflicting_columns(samples.table(spark, rows))
    matches_df = find_contamination(
        docs, make_benchmark_df(spark, [*items.items(), *edge_case_items])
    )
    assert sorted(matches_df.collect()) == [
        (i, size, 1.0, offset, 0) for i, (size, offset) in quotations.items()
    ]


def test_detects_suffixes_of_long_items(spark):
    items = {size: samples.words(size, f"item {size}") for size in range(80, 121)}
    suffixes = [words[size // 5 :] for size, words in items.items() for _ in range(3)]
    assert_matches_brute_force(spark, suffixes, items)


def test_detects_minimum_length_excerpts_at_any_item_offset(spark):
    items = {
        size: samples.words(size, f"item {size}") for size in [*range(5, 130, 3), 250]
    }
    excerpts = [
        words[start : start + length]
        for size, words in items.items()
        for length in range(size * 3 // 4 + 1, size * 3 // 4 + 3)
        for start in range(size - length + 1)
    ]
    template = samples.words(60, "template")
    questions = {1000 + i: template + samples.words(16, f"q{i}") for i in range(32)}
    excerpts += [words[-21:] for words in questions.values()]
    assert_matches_brute_force(spark, excerpts, items | questions)


def test_similarity_downweights_shared_templates_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_KEYS", 0)
    template = samples.words(20, "template")
    questions = [template + samples.words(4, seed) for seed in range(4)]
    rows = [
        (1, ["other", *questions[0][1:]]),
        (2, template + samples.words(4, "unrelated")),
    ]
    docs = samples.table(spark, [(i, " ".join(words)) for i, words in rows])
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, questions)))
    (match,) = find_contamination(
        docs, benchmark_df, ContaminationRule(radius=19)
    ).collect()
    assert match[:4] == (1, 0, (15 / 4 + 4) / (16 / 4 + 4), 0)


def test_drops_most_lightly_edited_quotations_and_keeps_clean_rows(spark):
    item = samples.words(30, "item")
    edited_texts = [
        " ".join([*item[:pos], f"other{pos}", *item[pos + 1 :]]) for pos in range(30)
    ]
    rows = [
        *enumerate(edited_texts),
        (None, " ".join(item)),
        (-1, samples.generate_text(99, 1)),
        (-2, None),
    ]
    docs = samples.with_conflicting_columns(samples.table(spark, rows))
    cleaned_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, " ".join(item))])
    )
    ids = [row.doc_id for row in cleaned_df.collect()]
    assert (
        cleaned_df.columns == docs.columns and {-1, -2} <= set(ids) and None not in ids
    )
    assert len(ids) <= 2 + 3
