"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the byte n-grams of length up to four that two texts
share, normalised so that a text's kernel value with itself is 1. The Nystroem method represents
each text by its kernel values against a few landmark texts. These features are used to fit a
one-vs-rest ridge regression for each language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stratafit.llm.batches import (
    iter_byte_ngrams,
    map_blocks,
    get_parent_indices,
    release_memory,
    hash_ngrams,
    iter_text_blocks,
)
from stratafit.llm.corpus import (
    repartition_if_small,
    select_texts,
    sample_training_data,
)
from stratafit.operators.blocks import reduce_blocks
from stratafit.session import ScratchSpace

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
# N-grams are hashed to 2^16 columns, which bounds the model size regardless of the input.
FEATURE_HASH_BITS = 16
MATRIX_ROWS = 32

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``weights`` is the landmark presence matrix times each language's dual coefficients.
    Precomputing it reduces inference to one matrix product per block of texts. ``columns`` lists
    the features present in at least one landmark; the others contribute to no kernel value.
    """

    languages: tuple[str, ...]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred`` and ``score`` in [0, 1].

        The score is that language's share of the positive outputs. Ties are broken alphabetically.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Null and duplicate ids are passed through.
        """
        predictions = select_texts(docs).select(
            "doc_id", self._prediction().alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep rows whose text contains a letter and has a language score of ``min_score`` or more.

        A model with no languages cannot score texts, so it keeps all that contain a letter.
        """
        docs_with_letters = docs.where(has_letter(col("text")))
        if not self.languages:
            return docs_with_letters
        return repartition_if_small(docs_with_letters).where(
            self._prediction()["score"] >= min_score
        )

    def _prediction(self) -> Column:
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = map_blocks(
            self._predict_block, col("text"), _PREDICTION_SCHEMA, MATRIX_ROWS
        )
        return when(has_letter(col("text")), prediction).otherwise(undetermined)

    def _predict_block(self, block: pa.Array) -> pa.Array:
        outputs = (
            normalise_rows(build_presence_matrix(block), self.columns) @ self.weights
        )
        positive_outputs = outputs.clip(min=0).astype(float)
        scores = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            min=1e-30
        )
        predicted_labels = pa.array(self.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_identifier(
    docs: DataFrame, max_rows: int = 4000, n_landmarks: int = 256, ridge: float = 0.01
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang`` of up to ``max_rows`` documents, balanced by language.

    The first ``n_landmarks`` sampled documents are the landmarks. Rows with a null ``doc_id`` or
    ``lang``, or with no letters, are ignored. Duplicate rows count once.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    with ScratchSpace(docs.sparkSession) as scratch:
        raw_sample = sample_training_data(docs, labels, max_rows, balanced=True)
        sample = scratch.store(raw_sample.where(has_letter(col("text"))))
        languages = sorted({row.label for row in sample.select("label").collect()})
        if not languages:
            return LanguageIdentifier((), np.zeros(0, int), np.zeros((0, 0)))
        columns, bitmaps = _encode_landmarks(sample.orderBy("place").limit(n_landmarks))
        m = len(bitmaps)

        def decode_landmarks() -> np.ndarray:
            return normalise_rows(
                np.unpackbits(bitmaps, axis=1).view(bool), np.arange(len(columns))
            )

        def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            release_memory()
            blocks = iter_text_blocks(batch["text"], MATRIX_ROWS)
            landmarks = decode_landmarks()
            kernel = np.vstack(
                [
                    normalise_rows(build_presence_matrix(b), columns) @ landmarks.T
                    for b in blocks
                ]
            )
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            return kernel.T @ np.hstack([kernel, np.eye(len(languages))[label_indices]])

        sums = reduce_blocks(sample, build_normal_equations, (m, m + len(languages)))
    landmarks = decode_landmarks()
    # The Nystroem features are the kernel values whitened by the landmark kernel matrix.
    eigenvalues, eigenvectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
        eigenvalues[eigenvalues > 1e-3]
    )
    gram = whitening.T @ sums[:, :m] @ whitening + ridge * np.eye(whitening.shape[1])
    dual_coef = whitening @ np.linalg.solve(gram, whitening.T @ sums[:, m:])
    return LanguageIdentifier(
        tuple(languages), columns, landmarks.T @ dual_coef.astype(np.float32)
    )


def has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def build_presence_matrix(block: pa.Array) -> np.ndarray:
    """Build a boolean matrix with one row per lowercased text, marking its hashed n-grams."""
    presence = np.zeros(len(block) << FEATURE_HASH_BITS, bool)
    for ngrams, sizes in iter_byte_ngrams(pc.utf8_lower(block), MAX_NGRAM_SIZE):
        row_starts = get_parent_indices(sizes) << FEATURE_HASH_BITS
        for _ in range(MAX_NGRAM_SIZE):
            presence[row_starts + hash_ngrams(ngrams, FEATURE_HASH_BITS)] = True
            ngrams >>= np.uint64(8)
    return presence.reshape(len(block), -1)


def normalise_rows(presence: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """L2-normalise presence rows, then select ``columns``. Their inner products give the kernel."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence.take(columns, axis=1) / norms[:, None]


def _encode_landmarks(landmarks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns used by the landmarks and each landmark's bitmap over them."""

    def encode_bitmaps(block: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in np.packbits(build_presence_matrix(block), axis=1)]
        )

    bitmap = map_blocks(encode_bitmaps, col("text"), "binary", MATRIX_ROWS)
    rows = sorted(landmarks.select("place", bitmap).collect())
    presence = np.array(
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for _, bits in rows], bool
    )
    columns = np.flatnonzero(presence.any(axis=0))
    return columns, np.packbits(presence[:, columns], axis=1)
