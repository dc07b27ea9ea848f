"""Load tokenizer files for the ``tokenizers`` library and encode batches of texts efficiently."""

import json
import os
import string
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stratafit.llm.batches import from_byte_buffers, release_memory, to_byte_buffers

ID_TYPE = np.dtype("<u4")
# Limits on each task's token id cache: the number of words and their total size.
MEMO_WORDS = 400_000
MEMO_BYTES = 16 << 20
WORDS_PER_CALL = 256

# The split pattern of tokenizers that drop whitespace and use end-of-word markers instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# ASCII letters and digits, and the UTF-8 lead bytes that never start a whitespace character.
_OPENS_WORD = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_CLOSERS = b".,;:!?\n"
_CLOSES_WORD = np.isin(np.arange(256), list(_CLOSERS))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer definition, serialised with the job so executors do not need the file.

    Two families are supported: byte-level tokenizers, which are ``lossless``, and those that
    lowercase and drop whitespace. Both split a text into words using a pattern without lookbehind,
    and merge only within a word. Whether a word starts at a given offset therefore depends on at
    most ``context`` bytes on either side, which allows long texts to be encoded in chunks.
    """

    definition: str
    lossless: bool
    context: int

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        spec = json.loads(definition)
        lossless = _is_byte_level(spec)
        is_deterministic_bpe = spec["model"]["type"] == "BPE" and not spec["model"].get(
            "dropout"
        )
        if not (
            is_deterministic_bpe
            and (lossless or _is_word_level(spec))
            and _has_plain_special_tokens(spec)
        ):
            raise ValueError(
                f"{name} is not a kind of tokenizer that can encode a text in parts"
            )
        max_special_bytes = max(
            (len(token["content"].encode()) for token in spec["added_tokens"]),
            default=0,
        )
        # In addition to a special token, the patterns need four characters of up to four bytes.
        return cls(definition, lossless, max_special_bytes + 16)

    def tokenizer(self) -> Tokenizer:
        release_memory()
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class BlockEncoder:
    """Encodes blocks of texts to the same ids as the tokenizer, caching each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = vocabulary.tokenizer()
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, block: pa.Array) -> pa.Array:
        """Encode each text as little-endian 32-bit token ids, without adding special tokens."""
        data, text_offsets = to_byte_buffers(block)
        word_offsets = _find_word_starts(data, text_offsets)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = to_byte_buffers(self._ids(distinct_words).take(words.indices))
        return from_byte_buffers(
            ids,
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
            pa.large_binary(),
        ).cast(pa.binary())

    def _ids(self, words: list[str]) -> pa.Array:
        if len(self._memo) > MEMO_WORDS or self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        packed_ids = list(map(self._memo.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            batch_words = [words[index] for index in batch_indices]
            self._memo_bytes += sum(map(len, batch_words))
            encodings = self._tokenizer.encode_batch_fast(
                batch_words, add_special_tokens=False
            )
            for index, word, encoding in zip(batch_indices, batch_words, encodings):
                ids = encoding.ids
                packed_ids[index] = self._memo[word] = struct.pack(
                    f"<{len(ids)}I", *ids
                )
        return pa.array(packed_ids, pa.large_binary())


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the split points that are safe for both tokenizer families.

    Split points lie before a space followed by a word, between an ASCII letter and the punctuation
    or newline after it, and between a single newline and a word.
    """
    is_start = np.zeros(len(data) + 1, bool)
    can_start_word = _OPENS_WORD[data]
    is_start[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    is_start[1:-1] |= _IS_LETTER[data[:-1]] & _CLOSES_WORD[data[1:]]
    is_start[2:-1] |= (
        _IS_VISIBLE[data[:-2]] & (data[1:-1] == ord("\n")) & can_start_word[2:]
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _is_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    subword_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return uses_regex and not (
        pre_tokenizer["add_prefix_space"] or spec["normalizer"] or subword_affix
    )


def _is_word_level(spec: dict) -> bool:
    split_step, *remaining_steps = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers"
    ) or [{}]
    normalizer = spec["normalizer"] or {"normalizers": []}
    return (
        split_step.get("pattern") == {"Regex": _WORD_PATTERN}
        and (split_step["behavior"], split_step["invert"]) == ("Removed", True)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
    )


def _has_plain_special_tokens(spec: dict) -> bool:
    """Check that no special token strips whitespace or could be split like ordinary words."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(b" " + _CLOSERS)
        or _OPENS_WORD[token["content"].encode()[0]]
        for token in spec["added_tokens"]
    )
