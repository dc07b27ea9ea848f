"""Array views over the texts in an Arrow batch, split into blocks to limit per-task memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 10_000
# Sentinel marking the start and end of a text. This byte never occurs in UTF-8.
EDGE = 0xFF
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers, and their allocators would otherwise retain the peak memory
    allocated by earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_blocks(texts: pa.Array, max_rows: int = BLOCK_ROWS) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``BLOCK_BYTES`` bytes and ``max_rows`` rows.

    An oversized text gets its own block. Nulls are replaced with empty strings.
    """
    release_memory()
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        n_rows = (
            np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right") - 1 - start
        )
        block = texts.slice(start, min(max(n_rows, 1), max_rows))
        yield block
        start += len(block)


def iter_document_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield aligned ``doc_id`` and ``text`` blocks from a task's record batches."""
    for batch in batches:
        start = 0
        for block in iter_text_blocks(batch["text"]):
            yield batch["doc_id"].slice(start, len(block)), block
            start += len(block)


def map_blocks(
    function: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    max_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``function`` to each text block in an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(block) for block in iter_text_blocks(texts, max_rows)]
        )

    return apply_to_blocks(text.cast("string"))


def to_byte_buffers(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a block's concatenated bytes and the value offsets into it."""
    _, offset_buffer, data = block.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(block) + 1, 8 * block.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from ``data`` and value offsets; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent text index of each flattened item, given the item count per text."""
    return np.repeat(np.arange(len(sizes)), sizes)


def iter_byte_ngrams(
    block: pa.Array, width: int, byte_classes: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``width``-byte n-grams ending at each byte, and the n-gram count per text.

    Each n-gram is packed into an integer with its last byte most significant, so a right shift
    shortens it. Every text is left-padded with ``EDGE`` bytes and terminated by one. If given,
    ``byte_classes`` maps bytes to classes first. Very long texts are yielded in multiple chunks.
    """
    data, offsets = to_byte_buffers(block)
    terminated = np.insert(
        data if byte_classes is None else byte_classes[data], offsets[1:], EDGE
    )
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(7, EDGE, np.uint8), terminated])
    windows = np.ndarray(len(terminated), "<u8", padded, strides=(1,))
    chunk_size = BLOCK_BYTES + BLOCK_ROWS
    for start in range(0, len(windows), chunk_size):
        ngrams = windows[start : start + chunk_size] >> np.uint64(64 - 8 * width)
        for prefix_len in range(1, width):
            indices = (
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1 - start
            )
            ngrams[indices[(indices >= 0) & (indices < len(ngrams))]] |= (
                1 << 8 * (width - prefix_len)
            ) - 1
        yield ngrams, np.diff(np.clip(offsets, start, start + len(ngrams)))


def hash_ngrams(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Hash n-grams to column indices in a matrix with ``2 ** bits`` columns."""
    hashed = ngrams * GOLDEN
    hashed >>= np.uint64(64 - bits)
    return hashed.view(np.int64)


def split_lowercase_words(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and their count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(block))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_nonempty)])
    return words.filter(is_nonempty), np.diff(
        cumulative_counts[word_lists.offsets.to_numpy()]
    )
