"""Score document quality with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Each text has three types of terms: byte trigrams for content, character-class 5-grams for layout,
and distances between repeated words for repetition. The space is spanned by the leading singular
vectors of the labelled documents' TF-IDF matrix. The labelled vectors are broadcast, and every
document is compared with all of them in blocks, so the neighbour search is exact.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stratafit.llm.batches import (
    iter_byte_ngrams,
    split_lowercase_words,
    map_blocks,
    get_parent_indices,
    hash_ngrams,
    iter_text_blocks,
    to_byte_buffers,
)
from stratafit.llm.corpus import select_texts, sample_training_data
from stratafit.operators.blocks import as_matrix, as_vectors, reduce_blocks
from stratafit.session import ScratchSpace

# Each n-gram type is hashed to 2^11 columns. Repeat distances are bucketed by powers of two.
TERM_BITS = 11
N_DISTANCES = 12
N_TERMS = (2 << TERM_BITS) + N_DISTANCES
# Weight for repeat-distance counts: one word corresponds to roughly this many n-gram terms.
TERMS_PER_WORD = 12
MATRIX_ROWS = 128
SUBSPACE_PASSES = 2
# Neighbours are weighted by cosine to this power, so a few close ones outweigh many distant ones.
SHARPNESS = 16
# Unit vectors quantised to this step have exact float32 dot products in any summation order.
GRID = 2.0**-11

# Character classes, numbered from 1. Other ASCII bytes map to 0 and non-ASCII bytes to 1.
_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CLASSES, 1) if chr(byte) in chars), byte >> 7
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LatentSpace:
    """Per-term inverse document frequencies and the basis vectors of the latent space."""

    idf: np.ndarray
    directions: np.ndarray

    def vectors(self, block: pa.Array) -> np.ndarray:
        """Embed each text as a quantised unit vector, or as the zero vector if it is empty."""
        return (
            np.round(_l2_normalise(_tf_idf(block, self.idf) @ self.directions) / GRID)
            * GRID
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier with one row of ``vectors`` per training document and binary ``labels``."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, docs: DataFrame, n_neighbours: int = 25) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row; higher means label 1 is more likely.

        Null and empty texts have no neighbours, so they get the positive rate of the training set,
        or 0.5 if the training set is empty. Null and duplicate ids are passed through.
        """
        space = self.space
        training_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vectors, self.labels)
        )

        def score_block(block: pa.Array) -> pa.Array:
            vectors, labels = training_broadcast.value
            similarities = space.vectors(block).astype(np.float32) @ vectors.T
            return pa.array(predict_knn(similarities, labels, n_neighbours))

        score = map_blocks(score_block, col("text"), "double", MATRIX_ROWS)
        return select_texts(docs).select("doc_id", score.alias("score"))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8192, n_dimensions: int = 48
) -> QualityClassifier:
    """Fit a classifier on at most ``max_rows`` documents with a 0 or 1 ``label`` in ``labels``.

    The training matrix, and therefore the broadcast, is at most ``max_rows`` by ``n_dimensions``.
    Other labels, null ids and ids without a document are ignored, and duplicate rows count once.
    """
    valid_labels = labels.where(col("label").isin(0, 1))
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(sample_training_data(docs, valid_labels, max_rows))
        space = _fit_latent_space(sample, n_dimensions)
        vector = _vector_column(space, col("text")).alias("vector")
        table = sample.select("place", "label", vector).toArrow().sort_by("place")
    vectors = as_matrix(table["vector"].combine_chunks(), n_dimensions).astype(
        np.float32
    )
    return QualityClassifier(space, vectors, table["label"].to_numpy().astype(float))


def predict_knn(
    similarities: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean label of each row's nearest neighbours.

    Only neighbours with positive cosine similarity count. All ties with the k-th neighbour are
    included, so column order does not affect the result.
    """
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = max(0, len(labels) - n_neighbours)
    thresholds = np.partition(similarities, kth, axis=1)[:, [kth]].clip(min=GRID**2)
    rows, columns = np.divmod(np.flatnonzero(similarities >= thresholds), len(labels))
    weights = similarities[rows, columns].astype(float) ** SHARPNESS
    total_weight = np.bincount(rows, weights, len(similarities))
    positive_weight = np.bincount(rows, weights * labels[columns], len(similarities))
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    )


def count_terms(block: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with one row per text."""
    ngram_counts = []
    for ngram_size, byte_map in ((3, None), (5, _CLASS_OF_BYTE)):
        flat_indices = (
            (get_parent_indices(sizes) << TERM_BITS) + hash_ngrams(ngrams, TERM_BITS)
            for ngrams, sizes in iter_byte_ngrams(block, ngram_size, byte_map)
        )
        counts = sum(
            np.bincount(chunk, minlength=len(block) << TERM_BITS)
            for chunk in flat_indices
        )
        ngram_counts.append(counts.reshape(len(block), -1))
    has_text = np.diff(to_byte_buffers(block)[1]) > 0
    return (
        np.hstack([*ngram_counts, TERMS_PER_WORD * _count_repeat_distances(block)])
        * has_text[:, None]
    )


def _count_repeat_distances(block: pa.Array) -> np.ndarray:
    """Return a per-text histogram of word repeat distances: first occurrence, 1, 2-3, 4-7, etc."""
    words, sizes = split_lowercase_words(block)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    codes, positions = np.divmod(
        np.sort((codes << 32) + np.arange(len(codes))), 1 << 32
    )
    text_indices = get_parent_indices(sizes)[positions]
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    _, exponents = np.frexp(np.diff(positions, prepend=0) * is_repeat)
    flat_indices = text_indices * N_DISTANCES + exponents.clip(max=N_DISTANCES - 1)
    return np.bincount(flat_indices, minlength=len(block) * N_DISTANCES).reshape(
        len(block), -1
    )


def _fit_latent_space(sample: DataFrame, n_dimensions: int) -> LatentSpace:
    """Compute a truncated SVD by subspace iteration, with one pass over the sample per step."""
    texts = sample.select("text")

    def sum_over_blocks(
        block_fn: Callable[[pa.Array], np.ndarray], *shape: int
    ) -> np.ndarray:
        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(map(block_fn, iter_text_blocks(batch["text"], MATRIX_ROWS)))

        return reduce_blocks(texts, sum_batch, shape)

    def count_document_frequencies(block: pa.Array) -> np.ndarray:
        return np.append(np.count_nonzero(count_terms(block), axis=0), len(block))

    def apply_gram_matrix(block: pa.Array) -> np.ndarray:
        rows = _tf_idf(block, idf)
        return rows.T @ (rows @ basis)

    counts = sum_over_blocks(count_document_frequencies, N_TERMS + 1)
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    basis = np.random.default_rng(0).standard_normal((N_TERMS, 2 * n_dimensions))
    for _ in range(SUBSPACE_PASSES):
        basis, singular_values, _ = np.linalg.svd(
            sum_over_blocks(apply_gram_matrix, *basis.shape), full_matrices=False
        )
        basis = basis * (singular_values > 1e-9 * singular_values[0])
    return LatentSpace(idf, np.ascontiguousarray(basis[:, :n_dimensions]))


def _vector_column(space: LatentSpace, text: Column) -> Column:
    return map_blocks(
        lambda b: as_vectors(space.vectors(b)), text, "array<double>", MATRIX_ROWS
    )


def _tf_idf(block: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors.

    Square-root scaling dampens frequent terms in the same way regardless of text length.
    """
    return _l2_normalise(np.sqrt(count_terms(block)) * idf)


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows)).clip(min=1e-12)[:, None]
