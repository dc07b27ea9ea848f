"""Exact token counts, with large texts encoded as overlapping chunks whose counts are merged.

The chunks of a text are encoded in parallel, with offsets. Adjacent chunks are merged at a boundary
in their overlap that is stable in both: a word starts there with the same token, far enough from
both chunk edges to be unaffected by the split. The left chunk is correct up to that boundary, and
since the tokenizer has no lookbehind, the right chunk is correct from there on. If an overlap has
no such boundary, the text is retried with wider overlaps, in the worst case as a single chunk.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    explode,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    sha2,
    try_element_at,
    when,
)
from tokenizers import Tokenizer

from stratafit.llm.batches import iter_document_blocks
from stratafit.llm.corpus import join_lookup, select_texts
from stratafit.llm.vocabulary import ID_TYPE, BlockEncoder, Vocabulary
from stratafit.local import ddl_to_arrow_schema
from stratafit.session import stored

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 16

_TEXT_KEY = ("doc_id", "digest")
_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"
_CHUNK_KEY_SCHEMA = "doc_id bigint, digest string, n_bytes bigint, start bigint"
_BOUNDARIES_TYPE = "map<struct<offset: bigint, token: bigint>, bigint>"
_CHUNK_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, text string"
_ENCODED_CHUNK_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, n_tokens bigint, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    No special tokens are added, and each one that appears in a text counts as one token. Null and
    empty texts have zero bytes and tokens. Rows with a null or duplicate ``doc_id`` are preserved.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    texts = select_texts(docs)
    is_large = octet_length("text") > chunk_chars
    counts = texts.where(~is_large).mapInArrow(
        partial(_count_unchunked_tokens, vocabulary), _COUNTS_SCHEMA
    )
    pending = large_texts = texts.where(is_large)
    while True:
        stride = max(chunk_chars, overlap_chars)
        merged = stored(
            _merge_chunk_counts(
                _encode_chunks(pending, vocabulary, stride, overlap_chars)
            )
        )
        copy_index = explode(sequence(lit(1), "copies"))
        aligned = merged.where("aligned").withColumn("copy", copy_index)
        counts = counts.union(aligned.select(*counts.columns))
        unaligned = merged.where(~col("aligned")).select(*_TEXT_KEY, "aligned")
        if unaligned.isEmpty():
            return counts
        flagged = join_lookup(
            large_texts.withColumn("digest", sha2("text", 256)), unaligned, _TEXT_KEY
        )
        pending = flagged.where(~col("aligned")).select("doc_id", "text")
        overlap_chars *= OVERLAP_GROWTH_FACTOR


def find_stable_boundaries(
    tokenizer: Tokenizer, text: str, spans: list[range]
) -> tuple[int, list[dict[tuple[int, int], int]]]:
    """Return a text's token count and the stable boundaries within each character span.

    Each boundary maps its (offset, next token id) to the number of preceding tokens. A stable
    boundary lies between two words, and normalisation moves no characters across it.
    """
    encoding = tokenizer.encode(text, add_special_tokens=False)
    ids, (starts, ends) = encoding.ids, np.array(encoding.offsets, int).reshape(-1, 2).T
    word_starts = (
        np.flatnonzero((np.diff(encoding.word_ids) > 0) & (ends[:-1] <= starts[1:])) + 1
    )

    def find_in_span(span: range) -> dict[tuple[int, int], int]:
        candidates = word_starts[
            (starts[word_starts] >= span.start) & (starts[word_starts] < span.stop)
        ]
        return {
            (offset, ids[position]): position
            for position, offset in zip(
                candidates.tolist(), starts[candidates].tolist()
            )
            if not unicodedata.category(text[offset]).startswith("M")
        }

    return len(ids), [find_in_span(span) for span in spans]


def _count_unchunked_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BlockEncoder(vocabulary)
    for doc_ids, block in iter_document_blocks(batches):
        n_tokens = (
            pc.binary_length(encoder.encode(block)).to_numpy() // ID_TYPE.itemsize
        )
        columns = [doc_ids, pc.binary_length(block), n_tokens.astype(np.int64)]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])


def _encode_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the boundaries in its ``head`` and ``tail`` overlaps."""
    chunk_schema = ddl_to_arrow_schema(_CHUNK_SCHEMA)
    encoded_schema = ddl_to_arrow_schema(_ENCODED_CHUNK_SCHEMA)
    margin = vocabulary.context
    overlap_spans = [
        range(start + margin, start + overlap - margin) for start in (0, stride)
    ]

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data, text = value.as_buffer(), value.as_py()
                starts = range(0, max(1, len(text) - overlap), stride)
                key = (doc_id, hashlib.sha256(data).hexdigest(), len(data))
                chunks = [text[start : start + stride + overlap] for start in starts]
                columns = [*([part] * len(starts) for part in key), starts, chunks]
                yield pa.record_batch(columns, schema=chunk_schema)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = vocabulary.tokenizer()
        for batch in batches:
            for row in batch.to_pylist():
                row["n_tokens"], span_boundaries = find_stable_boundaries(
                    tokenizer, row.pop("text"), overlap_spans
                )
                row["head"], row["tail"] = (
                    [
                        ((row["start"] + offset, token), n)
                        for (offset, token), n in boundaries.items()
                    ]
                    for boundaries in span_boundaries
                )
                yield pa.RecordBatch.from_pylist([row], encoded_schema)

    chunks = texts.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).repartition(
        *_TEXT_KEY, "start"
    )
    return chunks.mapInArrow(encode_chunks, _ENCODED_CHUNK_SCHEMA)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each text's token count, which is valid only if all its overlaps are ``aligned``."""
    chunk_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    deduplicated = chunks.groupBy(*_TEXT_KEY, "n_bytes", "start").agg(
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("n_tokens", "head", "tail")),
    )
    with_next_head = deduplicated.withColumn(
        "next_head", lead("head").over(chunk_window)
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Tokens before the shared boundary, minus those that the next chunk counts before it.
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    contribution = when(isnull("next_head"), col("n_tokens")).otherwise(net_tokens)
    return (
        with_next_head.withColumn("share", contribution)
        .groupBy(*_TEXT_KEY, "n_bytes", "copies")
        .agg(
            F.sum("share").alias("n_tokens"), every(isnotnull("share")).alias("aligned")
        )
    )
