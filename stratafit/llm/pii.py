"""Detect PII with regex patterns, supplemented by a skip-chain conditional random field (CRF).

The CRF labels each token as a name, a personal number or neither. Skip edges link the mentions of a
word within a document, so a name introduced as "Dr. Okafor", or part of a phone number matched by a
regex, is also recognised where it appears without that context.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stratafit.llm.batches import map_blocks
from stratafit.llm.pii_examples import Example
from stratafit.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from stratafit.llm.pii_tokens import CUE_FEATURES, Tokens, get_cue_tokens
from stratafit.llm.skip_chain import SkipChainCRF, fit_crf

LABELS = ("other", "name", "number")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
# Log odds in favour of the "number" label for tokens matched by a numeric pattern.
PATTERN_EVIDENCE = 30.0

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class PersonalDataTagger:
    """A PII tagger consisting of a CRF and its word and shape feature vocabularies."""

    vocabularies: Mapping[str, pa.Array]
    field: SkipChainCRF

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "PersonalDataTagger":
        """Train on a bounded list of texts annotated with name and number spans."""
        texts = pa.array([example.text for example in examples], pa.large_string())
        all_tokens = Tokens(texts)
        tokens = Tokens(
            texts,
            get_cue_tokens(
                all_tokens.vocabularies(_build_labels(all_tokens, examples))
            ),
        )
        labels = _build_labels(tokens, examples)
        vocabularies = tokens.vocabularies(labels)
        sizes = [len(vocabulary) + 1 for vocabulary in vocabularies.values()]
        is_cue = np.repeat(
            [template in CUE_FEATURES for template in vocabularies], sizes
        )
        one_hot_labels = np.eye(len(LABELS))[labels]
        return cls(
            vocabularies, fit_crf(tokens.graph(vocabularies), one_hot_labels, is_cue)
        )

    def spans(self, text: Column, min_probability: float = 0.5) -> Column:
        """Return an array of (``kind``, ``start``, ``end``) spans ordered by ``KINDS``, then start.

        Offsets are in code points. Pattern matches are always included, and the CRF only adds
        tokens outside them. Null or empty texts have no spans. Each text is tagged independently
        and in full.
        """

        def tag_block(block: pa.Array) -> pa.Array:
            return pa.array(self.tag(block, min_probability), pa.list_(_SPAN_TYPE))

        return map_blocks(tag_block, text, _SPANS_SCHEMA)

    def tag(self, block: pa.Array, min_probability: float) -> list[list[Span]]:
        """Return the PII spans for each text in a block."""
        spans = [list(find_pattern_spans(text)) for text in block.to_pylist()]
        tokens = Tokens(block, get_cue_tokens(self.vocabularies))
        evidence = np.zeros((len(tokens.texts), len(LABELS)))
        is_number = _overlaps_spans(tokens, spans, ("ip", "card", "phone"))
        evidence[is_number, LABELS.index("number")] = PATTERN_EVIDENCE
        graph = tokens.graph(self.vocabularies)
        marginals, _ = self.field.marginals(graph, evidence, with_pairs=False)
        is_unmatched = ~_overlaps_spans(tokens, spans, PATTERN_KINDS)
        for label_id, kind in enumerate(LABELS[1:], start=1):
            is_tagged = is_unmatched & (marginals[:, label_id] >= min_probability)
            continues_span = (
                is_tagged & np.roll(is_tagged, 1) & tokens.follows_previous()
            )
            is_start = is_tagged & ~continues_span
            is_end = is_tagged & ~np.roll(continues_span, -1)
            predicted = zip(
                tokens.texts[is_start], tokens.starts[is_start], tokens.ends[is_end]
            )
            for text_index, start, end in predicted:
                spans[text_index].append(Span(kind, int(start), int(end)))
        return spans


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``[kind]`` placeholder, merging overlapping spans."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans_by_text.to_pylist())
        return pa.array(
            [_mask_spans(*pair) if all(pair) else pair[0] for pair in pairs],
            pa.string(),
        )

    return redact_batch(text, spans)


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _build_labels(tokens: Tokens, examples: Sequence[Example]) -> np.ndarray:
    labels = np.zeros(len(tokens.texts), int)
    for label_id, kind in enumerate(LABELS):
        labels[
            _overlaps_spans(tokens, [example.spans for example in examples], [kind])
        ] = label_id
    return labels


def _overlaps_spans(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Return a mask of the nodes that overlap a span of any of ``kinds`` in the same text."""
    starts, ends = (
        (tokens.texts << 32) + offsets for offsets in (tokens.starts, tokens.ends)
    )
    overlaps = np.zeros(len(starts), bool)
    for text_index, text_spans in enumerate(spans):
        for span in text_spans:
            if span.kind in kinds:
                first_node = ends.searchsorted((text_index << 32) + span.start, "right")
                overlaps[
                    first_node : starts.searchsorted((text_index << 32) + span.end)
                ] = True
    return overlaps
