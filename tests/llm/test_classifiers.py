"""Test the language and quality classifiers against reference formulas and on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from stratafit.llm import language, quality, queries
from stratafit.local import create_local_dataframe
from tests import brute
from tests.llm import samples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (n, samples.generate_text(30, n, lang), lang)
    for n, lang in enumerate([*samples.SYLLABLES] * 8)
]


def presence_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        data = b"\xff" * 3 + text.lower().encode() + b"\xff"
        return {
            data[end - n : end] for end in range(4, len(data) + 1) for n in range(1, 5)
        }

    left_ngrams, right_ngrams = (
        list(map(extract_ngrams, texts)) for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (90, None, "xx"),
        (91, "123", "xx"),
        (None, "abc", "xx"),
        (92, "abc", None),
        TRAINING_ROWS[0],
    ]
    docs = samples.with_conflicting_columns(
        create_local_dataframe(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_cases)
    )
    return language.fit_language_identifier(docs, ridge=0.1)


def test_matches_kernel_ridge_regression_when_all_rows_are_landmarks(spark, identifier):
    _, texts, langs = zip(*TRAINING_ROWS)
    test_texts = [
        f"{samples.generate_text(n, 'new', 'bb')} {samples.generate_text(20 - n, 'new', 'cc')}"
        for n in (0, 6, 17)
    ]
    targets = np.array(langs)[:, None] == identifier.languages
    dual_coefs = np.linalg.solve(
        presence_kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    outputs = (presence_kernel(test_texts, texts) @ dual_coefs).clip(min=0)
    predictions = sorted(
        identifier.predict(samples.table(spark, enumerate(test_texts))).collect()
    )
    assert [row.lang_pred for row in predictions] == ["cc", "cc", "bb"]
    assert_allclose(
        [row.score for row in predictions], outputs.max(1) / outputs.sum(1), atol=0.02
    )


def test_rejects_texts_with_no_letters_or_ambiguous_language(spark, identifier):
    mixed_text = " ".join(
        samples.generate_text(30, "mixed", lang) for lang in samples.SYLLABLES
    )
    texts = [
        None,
        "",
        "12 ?!",
        mixed_text,
        samples.generate_text(500_000, "long"),
        "ЖИДАНО",
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, [*enumerate(texts), (5, texts[5])])
    )
    predictions = sorted(identifier.predict(docs).collect())
    assert predictions[:3] == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert [row.lang_pred for row in predictions[4:]] == ["aa", "cc", "cc"]
    filtered_df = identifier.keep_identified(docs, min_score=0.6)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        4,
        5,
        5,
    ]


def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_local_dataframe(
        spark, LABELLED_SCHEMA, [(1, "abc", None), (2, "123", None)]
    )
    identifier = language.fit_language_identifier(docs)
    assert sorted(identifier.predict(docs).collect()) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert identifier.keep_identified(docs).collect() == [(1, "abc", None)]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).toPandas()
    held_out = predictions.merge(brute.table(data_dir, "documents")).query("held_out")
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.98
    assert (
        predictions.score.between(0, 1).all()
        and 0.2 < predictions.held_out.mean() < 0.3
    )


def test_knn_weights_by_similarity_and_includes_ties(monkeypatch):
    monkeypatch.setattr(quality, "SHARPNESS", 1)
    similarities = np.array(
        [[0.9, 0.3, 0.1, 0.2], [0.5, 0.25, 0.25, 0.1], [-0.5, 0.0, 0.0, -0.1]]
    )
    assert_allclose(
        quality.predict_knn(similarities, np.array([1.0, 0, 1, 1]), 2),
        [0.75, 0.75, 0.75],
    )
    assert_allclose(
        quality.predict_knn(similarities[:1], np.array([1.0, 0, 0, 0]), 9), [0.6]
    )


def test_quality_scores_match_exact_knn(spark):
    def make_text(doc_id):
        words = samples.words(40, doc_id)
        return [" ".join(words), "$$ ".join(words), " ".join(sorted(words[:4] * 10))][
            doc_id % 3
        ]

    rows = [
        *((n, make_text(n)) for n in range(90)),
        (90, None),
        (91, ""),
        (92, make_text(0) * 9000),
    ]
    docs = samples.with_conflicting_columns(samples.table(spark, rows))
    labels = [
        *((n, int(n % 3 == 0)) for n in range(60)),
        (0, 1),
        (None, 1),
        (61, None),
        (62, 7),
    ]
    labels_df = create_local_dataframe(spark, "doc_id bigint, label int", labels)
    classifier = quality.fit_quality(docs, labels_df)
    scores = np.array(
        [row.score for row in sorted(classifier.score(docs, 5).collect())]
    )
    vectors = classifier.space.vectors(
        pa.array([make_text(n) for n in range(90)], pa.large_string())
    )
    similarities = vectors @ classifier.vectors.T
    weights = similarities**quality.SHARPNESS * (
        similarities >= np.sort(similarities)[:, [-5]]
    )
    assert len(classifier.labels) == 60
    assert_allclose(scores[:90], weights @ classifier.labels / weights.sum(axis=1))
    assert_allclose(scores[60:92], [1, 0, 0] * 10 + [1 / 3] * 2, atol=0.25)
    assert 0 <= scores[92] <= 1


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = samples.table(spark, [(1, "a"), (1, "a"), (None, None)])
    classifier = quality.fit_quality(
        docs, create_local_dataframe(spark, "doc_id bigint, label int")
    )
    assert [row.score for row in classifier.score(docs).collect()] == [0.5] * 3


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    predictions = queries.quality_scores(spark, data_dir).toPandas()
    held_out = predictions.merge(brute.table(data_dir, "labels")).query("held_out")
    positive_scores, negative_scores = (
        held_out.score[held_out.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.95
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert (predictions.predicted == (predictions.score >= 0.3)).all()
