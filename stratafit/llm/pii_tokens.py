"""Tokenise a block of texts and build the graph for a skip-chain CRF.

A plain word (lowercase, no digits) is a node only if it follows a cue or case-insensitively matches
another node in the same text. Other plain words have no evidence of being PII, so they appear only
in their neighbours' features. Plain words have no chain edges, because there is no capitalisation
to show where a name would end.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.llm.batches import from_byte_buffers, get_parent_indices, to_byte_buffers
from stratafit.llm.skip_chain import CHAIN, NO_FEATURE, SKIP, Graph

# Minimum chi-squared statistic against the labels for a value to be selected as a feature.
MIN_ASSOCIATION = 30.0
# Cues for plain words keep their punctuation, to distinguish "author: ann" from "author wrote".
PLAIN_CUE_FEATURES = ("token before", "two tokens before")
# Feature templates that can act as PII cues.
CUE_FEATURES = ("word before", "two words before", *PLAIN_CUE_FEATURES)

_PUNCTUATION = string.punctuation + string.whitespace + "«»‘’“”„…–—¿¡"
# Word shape rules, applied in order: "Smith," becomes "Aa," and "555-0134" becomes "000-0000".
_SHAPE_RULES = (
    (r"\p{Ll}+", "a"),
    (r"\p{Lu}+", "A"),
    (r"[^\x00-\x7f]+", "x"),
    (r"[0-9]", "0"),
    (r"[ \t\r\v\f]+", ""),
)
_ASCII_CASES = bytes.maketrans(string.ascii_letters.encode(), b"a" * 26 + b"A" * 26)


class Tokens:
    """A block's CRF nodes, with their text indices (``texts``) and offsets (``starts``, ``ends``).

    Tokens are whitespace-delimited. A token's word excludes leading and trailing punctuation, and
    offsets refer to the word, in code points. A plain word becomes a node when it follows one of
    the ``cues`` tokens. If ``cues`` is None, every word is a node.
    """

    def __init__(self, block: pa.Array, cues: pa.Array | None = None):
        # Run string operations once per distinct token, then look up results by dictionary code.
        dictionary, codes, text_offsets = _dictionary_encode_tokens(block)
        words, word_lengths, ltrimmed_lengths = _extract_words(dictionary)
        text_indices = get_parent_indices(np.diff(text_offsets))
        keys = _build_word_keys(words, codes) + (text_indices << 32)
        normalised = _normalise_tokens(dictionary)
        is_plain = _is_plain(dictionary).take(codes)
        is_node = (word_lengths > 0).take(codes)
        if cues is not None:
            is_cue = _to_numpy_mask(pc.is_in(normalised, cues)).take(codes)
            is_candidate = ~is_plain
            is_candidate[1:] |= is_cue[:-1] & (text_indices[1:] == text_indices[:-1])
            is_node &= _to_numpy_mask(pc.is_in(keys, pa.array(keys[is_candidate])))

        positions = np.flatnonzero(is_node)
        self.texts = text_indices[positions]
        self._is_plain = is_plain[positions]
        self._skips = _pair_matching_keys(keys[positions])
        char_offsets = np.concatenate(
            [[0], np.cumsum(_utf8_lengths(dictionary).take(codes))]
        )
        token_ends = (
            char_offsets[positions + 1] - char_offsets[text_offsets[self.texts]]
        )
        self.starts = token_ends - ltrimmed_lengths.take(codes[positions])
        self.ends = self.starts + word_lengths.take(codes[positions])
        window = positions + np.arange(-2, 2)[:, None]
        is_padding = (window < text_offsets[self.texts]) | (
            window >= text_offsets[self.texts + 1]
        )
        window_codes = np.where(
            is_padding, len(dictionary) - 1, codes.take(window, mode="clip")
        )
        self._describe(dictionary, words, normalised, window_codes)

    def vocabularies(self, labels: np.ndarray) -> dict[str, pa.Array]:
        """Select each feature template's vocabulary with a chi-squared test against ``labels``.

        Spurious associations are excluded because skip edges would accumulate them across repeated
        occurrences of a word.
        """
        selected = {}
        for template, (values, codes) in self._traits.items():
            values, codes = _deduplicate_dictionary(values, codes)
            one_hot_labels = labels[self._holders[template], None] == np.unique(labels)
            observed = np.array(
                [np.bincount(codes, column, len(values)) for column in one_hot_labels.T]
            ).T
            expected = (
                observed.sum(axis=1, keepdims=True)
                * observed.sum(axis=0)
                / max(observed.sum(), 1)
            )
            chi_squared = ((observed - expected) ** 2 / (expected + 1)).sum(axis=1)
            selected[template] = values.filter(chi_squared >= MIN_ASSOCIATION)
        return selected

    def graph(self, vocabularies: Mapping[str, pa.Array]) -> Graph:
        """Build the CRF graph with node features, chain edges and skip edges.

        Each template has one feature per vocabulary value, plus an out-of-vocabulary feature.
        Nodes that a template does not apply to get ``NO_FEATURE``.
        """
        features = np.full((len(vocabularies), len(self.texts)), NO_FEATURE)
        offset = 0
        for row, (template, vocabulary) in zip(features, vocabularies.items()):
            values, codes = self._traits[template]
            value_ids = (
                pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
            )
            row[self._holders[template]] = offset + value_ids.take(codes)
            offset += len(vocabulary) + 1
        chained = np.flatnonzero(self._is_chained())
        edges = {CHAIN: np.column_stack([chained - 1, chained]), SKIP: self._skips}
        edge_types = np.repeat(list(edges), [len(pairs) for pairs in edges.values()])
        return Graph(features.T, np.vstack(list(edges.values())), edge_types)

    def follows_previous(self) -> np.ndarray:
        """Return a mask of nodes separated from the previous node by one whitespace character."""
        return (np.diff(self.texts, prepend=-1) == 0) & (
            self.starts == np.roll(self.ends, 1) + 1
        )

    def _is_chained(self) -> np.ndarray:
        return self.follows_previous() & ~self._is_plain & ~np.roll(self._is_plain, 1)

    def _describe(
        self,
        dictionary: pa.Array,
        words: pa.Array,
        normalised: pa.Array,
        window_codes: np.ndarray,
    ) -> None:
        """Extract each feature template's dictionary-encoded values for the nodes it applies to.

        ``words`` and ``normalised`` are the lowercased ``dictionary`` tokens, without and with
        punctuation. ``window_codes`` has one row per context position, from -2 to +1 around a node.
        """
        plain_nodes = np.flatnonzero(self._is_plain)
        other_nodes = np.flatnonzero(~self._is_plain)
        token_codes = window_codes[:2].take(plain_nodes, axis=1)
        word_codes = window_codes.take(other_nodes, axis=1)
        shapes, shape_codes = _encode_shapes(
            *_drop_unused_values(dictionary, word_codes[1:])
        )
        role_codes = self._is_chained().astype(int)
        role_codes[self._skips[:, 1]] = 2
        plain_features = {
            "token before": (normalised, token_codes[1]),
            "two tokens before": _build_bigrams(normalised, *token_codes[:2]),
        }
        other_features = {
            "word before": (words, word_codes[1]),
            "two words before": _build_bigrams(words, *word_codes[:2]),
            "word": (words, word_codes[2]),
            "shape before": (shapes, shape_codes[0]),
            "shape": (shapes, shape_codes[1]),
            "shape after": (shapes, shape_codes[2]),
        }
        role_features = {
            "role": (pa.array(["opens", "continues", "repeats"]), role_codes)
        }
        self._traits = plain_features | other_features | role_features
        self._holders = {
            **dict.fromkeys(plain_features, plain_nodes),
            **dict.fromkeys(other_features, other_nodes),
            "role": np.arange(len(role_codes)),
        }


def get_cue_tokens(vocabularies: Mapping[str, pa.Array]) -> pa.Array:
    """Return the distinct final tokens of the cue phrases selected for plain words."""
    phrases = (
        phrase
        for template in PLAIN_CUE_FEATURES
        for phrase in vocabularies[template].to_pylist()
    )
    return pa.array(
        sorted({phrase.rpartition(" ")[2] for phrase in phrases}), pa.large_string()
    )


def _dictionary_encode_tokens(
    block: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's code, and the text offsets into those codes.

    Tokens include trailing whitespace. The last dictionary entry is an empty padding token for
    positions before or after a text.
    """
    data, offsets = to_byte_buffers(block)
    is_space = (data == ord(" ")) | _is_between(data, "\t", "\r")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[:-1] & ~is_space[1:]
    is_boundary[offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    encoded = from_byte_buffers(data, token_offsets).dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([""], pa.large_string())]
    )
    return (
        dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, offsets),
    )


def _is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each token's lowercased word, the word length, and the left-trimmed token length."""
    ltrimmed = pc.utf8_ltrim(tokens, _PUNCTUATION)
    words = pc.utf8_rtrim(ltrimmed, _PUNCTUATION)
    return pc.utf8_lower(words), _utf8_lengths(words), _utf8_lengths(ltrimmed)


def _is_plain(tokens: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that are lowercase and contain no digits."""
    data, offsets = to_byte_buffers(tokens)
    digit_positions = np.flatnonzero(_is_between(data, "0", "9"))
    is_plain = _to_numpy_mask(pc.utf8_is_lower(tokens))
    is_plain[np.searchsorted(offsets, digit_positions, "right") - 1] = False
    return is_plain


def _normalise_tokens(tokens: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim_whitespace(tokens))


def _build_word_keys(words: pa.Array, codes: np.ndarray) -> np.ndarray:
    """Map lowercased words to integer keys, ignoring punctuation and a possessive 's."""
    has_punctuation = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(has_punctuation), r"['’]s$|[[:punct:]]", ""
    )
    return _deduplicate_dictionary(
        pc.replace_with_mask(words, has_punctuation, stripped), codes
    )[1]


def _pair_matching_keys(keys: np.ndarray) -> np.ndarray:
    """Return index pairs linking the first occurrence of each key to every later occurrence."""
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    repeat_indices = np.flatnonzero(first_indices[group_ids] != np.arange(len(keys)))
    return np.column_stack([first_indices[group_ids[repeat_indices]], repeat_indices])


def _build_bigrams(
    words: pa.Array, first_codes: np.ndarray, second_codes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    separator = pa.scalar(" ", words.type)
    bigrams = pc.binary_join_element_wise(
        words.take(first_codes), words.take(second_codes), separator
    )
    return bigrams, np.arange(len(bigrams))


def _encode_shapes(tokens: pa.Array, codes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct token shapes and ``codes`` remapped to index them."""
    data, offsets = to_byte_buffers(tokens)
    # Map ASCII letters to "a" or "A" first, so the regex rules run on far fewer distinct strings.
    case_bytes = np.frombuffer(_ASCII_CASES, np.uint8).take(data)
    shapes, codes = _deduplicate_dictionary(
        from_byte_buffers(case_bytes, offsets), codes
    )
    for rule in _SHAPE_RULES:
        shapes, codes = _deduplicate_dictionary(
            pc.replace_substring_regex(shapes, *rule), codes
        )
    return shapes, codes


def _drop_unused_values(
    values: pa.Array, codes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop dictionary values that ``codes`` does not reference, and remap the codes."""
    is_used = np.zeros(len(values), bool)
    is_used[codes] = True
    return values.filter(is_used), (np.cumsum(is_used) - 1).take(codes)


def _deduplicate_dictionary(
    values: pa.Array, codes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and ``codes`` remapped to index them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().take(codes)


def _utf8_lengths(values: pa.Array) -> np.ndarray:
    return pc.utf8_length(values).to_numpy()


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
