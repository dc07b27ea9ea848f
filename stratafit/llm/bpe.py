"""Byte-level BPE encoding and decoding, using divide and conquer to encode long texts.

A long text is recursively split at its midpoint, ignoring word boundaries, into short leaves that
are encoded in parallel across the cluster. The encodings are merged bottom-up: tokens around each
split point are re-encoded in a window that doubles until its ends match both halves.

The result is identical to encoding the unsplit text. Within a word, a token sequence is a valid
BPE encoding if every adjacent pair is, and each pair here comes from an encoding with sufficient
surrounding context. Short texts form a single leaf and are never shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, sha2

from stratafit.llm.batches import from_byte_buffers, iter_text_blocks, to_byte_buffers
from stratafit.llm.corpus import select_texts
from stratafit.llm.vocabulary import ID_TYPE, BlockEncoder, Vocabulary
from stratafit.local import ddl_to_arrow_schema

LEAF_CHARS = 32_768
DECODE_BATCH_ROWS = 256

_LEAF_SCHEMA = "doc_id bigint, digest binary, leaf int, text string"
_ENCODED_LEAF_SCHEMA = "doc_id bigint, digest binary, leaf int, ids binary"
_ENCODED_SCHEMA = "doc_id bigint, ids binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).

    No special tokens are added, but any that appear in the text map to their own ids. Null and empty
    texts produce no tokens. Rows with a null or duplicate ``doc_id`` are encoded normally. If
    ``decoded`` is true, the ids are also decoded inline, avoiding a second Python worker per task.
    """
    _require_lossless(vocabulary)
    texts = select_texts(docs)
    is_long = octet_length("text") > leaf_chars
    encode_leaves = partial(_encode_leaves, vocabulary)
    decoder = _make_decoder(vocabulary) if decoded else None

    def apply_final_step(df: DataFrame, step: Callable) -> DataFrame:
        def add_decoded_text(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column("decoded", decoder(batch["ids"]))
                for batch in step(batches)
            )

        if decoded:
            return df.mapInArrow(add_decoded_text, f"{_ENCODED_SCHEMA}, decoded string")
        return df.mapInArrow(step, _ENCODED_SCHEMA)

    leaves = (
        texts.where(is_long)
        .mapInArrow(
            partial(_split_documents, leaf_chars, ddl_to_arrow_schema(_LEAF_SCHEMA)),
            _LEAF_SCHEMA,
        )
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(encode_leaves, _ENCODED_LEAF_SCHEMA)
        .repartition("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest", "leaf")
    )
    long_docs = apply_final_step(
        leaves, partial(_merge_leaves, vocabulary, ddl_to_arrow_schema(_ENCODED_SCHEMA))
    )
    encoded = apply_final_step(texts.where(~is_long), encode_leaves).union(long_docs)
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), *encoded.columns[1:])


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to text, including special tokens.

    As in the tokenizer library, unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD.
    Null ids decode to an empty string.
    """
    _require_lossless(vocabulary)
    return arrow_udf(_make_decoder(vocabulary), "string")(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and add SHA-256 digests of the ids and the decoded text."""
    digests = {f"{name}_sha256": sha2(name, 256) for name in ("ids", "decoded")}
    return encode(docs, vocabulary, decoded=True).withColumns(digests).drop("decoded")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect text into ordered leaves of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


class EncodingMerger:
    """Merges the encodings of adjacent text chunks into the encoding of the full text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        self._spellings = _spellings(vocabulary)
        # Each token is at least one byte, so this many tokens exceed the tokenizer's context.
        self._margin = vocabulary.context + 1

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        margin = self._margin
        half_window = 2 * self._margin
        while True:
            start = self._character_start(left, max(0, len(left) - half_window), -1)
            end = self._character_start(right, min(len(right), half_window), 1)
            old_ids = [*left[start:].tolist(), *right[:end].tolist()]
            text = b"".join(self._spellings[token_id] for token_id in old_ids).decode()
            new_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            left_matches = start == 0 or new_ids[:margin] == old_ids[:margin]
            right_matches = end == len(right) or new_ids[-margin:] == old_ids[-margin:]
            if left_matches and right_matches:
                return np.concatenate(
                    [left[:start], np.array(new_ids, ID_TYPE), right[end:]]
                )
            half_window *= 2

    def _character_start(self, ids: np.ndarray, position: int, step: int) -> int:
        """Move a token position by ``step`` until it falls on a UTF-8 character boundary."""
        while position < len(ids) and self._spellings[ids[position]][0] & 0xC0 == 0x80:
            position += step
        return position


def _require_lossless(vocabulary: Vocabulary) -> None:
    if not vocabulary.lossless:
        raise ValueError(
            "only a byte-level vocabulary can be decoded and joined exactly"
        )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*_spellings(vocabulary), b""], pa.large_binary())

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, row_offsets = to_byte_buffers(
            packed_ids.fill_null(b"").cast(pa.large_binary())
        )
        decoded_bytes, token_offsets = to_byte_buffers(
            token_bytes.take(data.view(ID_TYPE).clip(max=len(token_bytes) - 1))
        )
        raw_texts = from_byte_buffers(
            decoded_bytes,
            token_offsets[row_offsets // ID_TYPE.itemsize],
            pa.large_binary(),
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        starts = range(0, len(packed_ids), DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                decode_batch(packed_ids.slice(start, DECODE_BATCH_ROWS))
                for start in starts
            ]
        )

    return decode_ids


def _spellings(vocabulary: Vocabulary) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    Vocabulary files represent spaces and non-printable bytes as characters starting at U+0100.
    """
    tokenizer = vocabulary.tokenizer()
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(escaped_bytes, start=256))
    token_to_id = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        i: token.translate(unicode_to_byte).encode("latin-1")
        for token, i in token_to_id.items()
    }
    id_to_bytes |= {
        i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]


def _split_documents(
    leaf_chars: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into leaves, adding a digest to distinguish texts that share an id."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            digest = hashlib.sha256(text.as_buffer()).digest()
            n = len(leaves)
            yield pa.record_batch(
                [[doc_id] * n, [digest] * n, range(n), leaves], schema=schema
            )


def _encode_leaves(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BlockEncoder(vocabulary)
    for batch in batches:
        keys = batch.drop_columns("text")
        for block in iter_text_blocks(batch["text"]):
            yield keys.slice(0, len(block)).append_column("ids", encoder.encode(block))
            keys = keys.slice(len(block))


def _merge_leaves(
    vocabulary: Vocabulary, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merger = EncodingMerger(vocabulary)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (doc_id, _), group in groupby(rows, lambda row: (row["doc_id"], row["digest"])):
        leaves, n_copies = {}, 0
        for row in group:
            leaves[row["leaf"]] = np.frombuffer(row["ids"], ID_TYPE)
            n_copies += row["leaf"] == 0
        ids = merger.concatenate(list(leaves.values())).tobytes()
        for _ in range(n_copies):
            yield pa.record_batch([[doc_id], [ids]], schema=schema)
