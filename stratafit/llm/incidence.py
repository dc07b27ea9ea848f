"""Build the sparse incidence matrix of documents by word n-grams, keeping only shared columns.

Most n-grams occur in a single document. They count towards its set size but not towards any
overlap, so they are dropped before the matrix product. To find them, the matrix is shuffled into
column blocks, and the remaining entries are shuffled back into row blocks. Entries are packed into
arrays, one record per block. Each block of texts sends at most two entries per column to the column
blocks, since any others are known to be shared. This avoids skew even when an n-gram occurs in
every document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from stratafit.llm.batches import (
    GOLDEN,
    iter_document_blocks,
    split_lowercase_words,
    get_parent_indices,
    release_memory,
    hash_ngrams,
)
from stratafit.llm.corpus import select_texts
from stratafit.operators.layout import choose_partition_count

# Stored bytes of text per matrix block, equivalent to about a million entries.
BYTES_PER_BLOCK = 4 << 20
# Above this many blocks, a task processes several blocks sequentially.
MAX_TASKS = 200_000

# Record kinds: possible singleton entries, entries known to be shared, and set sizes.
_UNDECIDED, _SHARED, _SIZES = range(3)
_RECORD_SCHEMA = "block bigint, kind bigint, docs array<bigint>, values array<bigint>"
_ROW_SCHEMA = "doc_id bigint, size bigint, columns array<bigint>"


def build_incidence_matrix(
    docs: DataFrame, n_words: int, min_shared_fraction: float
) -> DataFrame:
    """Return each ``doc_id`` with its set ``size`` and its shared ``columns`` in ascending order.

    A document that shares less than ``min_shared_fraction`` of its set gets no columns. Rows with
    the same id form one document with the union of their sets. Rows with a null id are dropped.
    """
    n_blocks = choose_partition_count(docs, BYTES_PER_BLOCK)
    # Sort for determinism, so that a retried task routes each entry to the same block.
    texts = (
        select_texts(docs)
        .dropna(subset="doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    entries = texts.mapInArrow(
        partial(_iter_entries, n_words, n_blocks), _RECORD_SCHEMA
    )

    def drop_singleton_entries(records: pa.Table) -> pa.Table:
        doc_ids, columns = _unpack(records, _UNDECIDED)
        order = np.argsort(columns)
        is_repeat = _equals_lagged(columns[order])
        shared_indices = order[is_repeat | np.roll(is_repeat, -1)]
        shared = pa.table(
            _pack(_SHARED, doc_ids[shared_indices], columns[shared_indices], n_blocks)
        )
        passthrough = records.filter(pc.field("kind") != _UNDECIDED).select(
            shared.column_names
        )
        return pa.concat_tables([passthrough.cast(shared.schema), shared])

    def assemble_rows(records: pa.Table) -> pa.Table:
        return _assemble_rows(records, min_shared_fraction)

    def group_by_block(records: DataFrame) -> GroupedData:
        """Group by block, assigning tasks round-robin because hashing so few keys causes skew."""
        n_tasks = min(n_blocks, MAX_TASKS)
        assigned = records.withColumn("task", (col("block") % n_tasks).cast("int"))
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "block")

    shared_entries = group_by_block(entries).applyInArrow(
        drop_singleton_entries, _RECORD_SCHEMA
    )
    return group_by_block(shared_entries).applyInArrow(assemble_rows, _ROW_SCHEMA)


def hash_shingles(block: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every shingle of ``n_words`` words.

    A shorter text forms a single shingle.
    """
    words, word_counts = split_lowercase_words(block)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist())
    text_indices = get_parent_indices(word_counts)
    # Zero padding separates the texts and completes the single shingle of a short text.
    offsets = np.arange(len(words)) + text_indices * n_words
    padded = np.zeros(len(words) + (len(block) + 1) * n_words, np.uint64)
    padded[offsets] = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ padded[shift : shift - n_words]
        ) * GOLDEN
    position = (
        np.arange(len(words)) - (np.cumsum(word_counts) - word_counts)[text_indices]
    )
    is_shingle_start = position <= (word_counts - n_words).clip(min=0)[text_indices]
    return text_indices[is_shingle_start], hashes[offsets[is_shingle_start]].view(
        np.int64
    )


def _iter_entries(
    n_words: int, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, block in iter_document_blocks(batches):
        doc_ids, (text_indices, columns) = ids.to_numpy(), hash_shingles(block, n_words)
        order = np.argsort(columns, kind="stable")
        order = order[
            ~(_equals_lagged(columns[order]) & _equals_lagged(text_indices[order]))
        ]
        yield _pack(
            _SIZES,
            doc_ids,
            np.bincount(text_indices[order], minlength=len(block)),
            n_blocks,
        )
        third_or_later = _equals_lagged(columns[order], distance=2)
        for kind, mask in ((_UNDECIDED, ~third_or_later), (_SHARED, third_or_later)):
            text_order = np.sort(order[mask])
            yield _pack(
                kind, doc_ids[text_indices[text_order]], columns[text_order], n_blocks
            )


def _assemble_rows(records: pa.Table, min_shared_fraction: float) -> pa.Table:
    size_doc_ids, sizes = _unpack(records, _SIZES)
    doc_ids, size_row_indices = np.unique(size_doc_ids, return_inverse=True)
    entry_doc_ids, columns = _unpack(records, _SHARED)
    order = np.lexsort((columns, entry_doc_ids))
    rows = np.searchsorted(doc_ids, entry_doc_ids[order])
    columns = columns[order]
    # Duplicate entries only come from input rows with the same id, and are counted in both sizes.
    is_duplicate = _equals_lagged(rows) & _equals_lagged(columns)
    sizes = np.bincount(size_row_indices, sizes).astype(int)
    sizes -= np.bincount(rows[is_duplicate], minlength=len(doc_ids))
    n_shared = np.bincount(rows[~is_duplicate], minlength=len(doc_ids))
    meets_threshold = n_shared >= np.floor(min_shared_fraction * sizes)
    offsets = np.concatenate([[0], np.cumsum(n_shared * meets_threshold)])
    column_lists = pa.ListArray.from_arrays(
        offsets, columns[~is_duplicate & meets_threshold[rows]]
    )
    return pa.table({"doc_id": doc_ids, "size": sizes, "columns": column_lists})


def _pack(
    kind: int, doc_ids: np.ndarray, values: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    """Pack one record per block, partitioning undecided entries by column and all others by row."""
    keys = values if kind == _UNDECIDED else doc_ids
    blocks = (hash_ngrams(keys.view(np.uint64), 40) % n_blocks).astype(
        np.min_scalar_type(n_blocks)
    )
    order = np.argsort(blocks, kind="stable")
    starts = np.flatnonzero(~_equals_lagged(blocks[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "block": blocks[order[starts]].astype(np.int64),
            "kind": np.full(len(starts), kind),
            "docs": pa.ListArray.from_arrays(offsets, doc_ids[order]),
            "values": pa.ListArray.from_arrays(offsets, values[order]),
        }
    )


def _unpack(records: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    release_memory()
    filtered = records.filter(pc.field("kind") == kind)
    return tuple(
        filtered[name].combine_chunks().flatten().to_numpy()
        for name in ("docs", "values")
    )


def _equals_lagged(values: np.ndarray, distance: int = 1) -> np.ndarray:
    """Return a mask of the values that equal the value ``distance`` positions earlier."""
    is_repeat = np.zeros(len(values), bool)
    is_repeat[distance:] = values[distance:] == values[:-distance]
    return is_repeat
