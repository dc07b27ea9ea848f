"""Find documents that quote items of an evaluation set, using only built-in Spark functions.

1. Compute SimHash fingerprints over sliding windows of each document, with window sizes close to
   the item lengths. Windows have a stride of a few words. To compensate, each item is fingerprinted
   at every offset within one stride, so one of its windows aligns with any quotation. These window
   groups repeat to the end of the item.
2. Search a multi-index of the item fingerprints for all matches within a Hamming radius. Also find
   exact matches for a second set of windows, spaced so that every excerpt contains a full group.
3. Verify each candidate against the document span with the same length as the item. Similarity is
   the weighted fraction of the item's shingles found in that span. A shingle shared by k items,
   such as one from a question template, has weight 1/k.

Verbatim quotations are always found, as are contiguous excerpts that meet the similarity threshold.
An edited quotation is found if a fingerprint stays within the radius, which is likely but not
guaranteed.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stratafit.llm import simhash
from stratafit.llm.corpus import join_lookup, select_texts, exclude_documents
from stratafit.local import create_local_dataframe
from stratafit.session import ScratchSpace, stored

# Window sizes in words. Each item uses the largest that fits; long items use consecutive windows.
WINDOW_SIZES = (1, 2, 4, 6, 9, 12, 16, 20, 25, 32, 40, 48, simhash.MAX_WINDOW)
MAX_STRIDE = 5
# The index also returns most fingerprints just beyond the radius. Those within this many extra bits
# are verified too.
SPARE_BITS = 2
SHORT_WORD_BYTES = 3

# ASCII punctuation and whitespace, plus the Unicode block of other spaces, dashes and quotes.
_SEPARATORS = (
    f"[{re.escape(string.punctuation + string.whitespace)}\u00a0\\u2000-\\u206f]+"
)
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, similarity double, first_word int, distance int"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching a document to an evaluation item.

    Only words are compared; case, punctuation and spacing are ignored.
    An item with fewer than ``n_words`` words has no shingles and never matches.
    """

    n_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11

    def __post_init__(self) -> None:
        if self.n_words < 2 or self.radius < 0:
            raise ValueError(
                "a shingle needs two words or more, and the radius cannot be negative"
            )


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document quotes the item.

    ``items`` has ``item_id`` and ``text``. Each row describes the best match, with ties broken by
    earliest position: its ``similarity``, its 0-based ``first_word``, and the Hamming ``distance``
    at which it was found. Null and empty texts never match. Rows that share an id, including a null
    id, are reported together.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        tokenized = items.select(
            col("item_id").cast("bigint"), words(col("text")).alias("words")
        )
        tokenized = tokenized.where(F.size("words") >= rule.n_words)
        keyed_items = scratch.store(
            tokenized.withColumn("item", xxhash64("words")).distinct()
        )
        distinct_items = keyed_items.select("item", "words").distinct()
        texts = select_texts(docs)
        item_shingles = scratch.store(_build_weighted_shingles(distinct_items, rule))
        layouts = scratch.store(
            _build_window_layouts(distinct_items.join(item_shingles, "item"), rule)
        )
        sizes = sorted(size for (size,) in layouts.select("size").distinct().collect())
        if not sizes:
            return create_local_dataframe(spark, _MATCH_SCHEMA)
        item_windows = scratch.store(_build_item_windows(layouts, sizes))
        candidate_starts = _find_candidate_starts(
            _build_document_windows(texts, sizes), item_windows, rule.radius
        )
        candidates = scratch.store(_group_candidates_by_document(candidate_starts))
        spans = _extract_candidate_spans(texts, candidates, rule.n_words)
        verified = _verify_candidates(spans, item_shingles, rule.min_similarity)
        matches = verified.join(keyed_items.select("item", "item_id"), "item")
        return stored(
            matches.select("doc_id", "item_id", "similarity", "first_word", "distance")
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that quote any evaluation item."""
    return exclude_documents(docs, find_contamination(docs, items, rule))


def words(text: Column) -> Column:
    return array_remove(split(lower(text), _SEPARATORS), "")


def _stride(size: Column) -> Column:
    return least(shiftright(size + 1, 1), lit(MAX_STRIDE))


def _window_size(length: Column) -> Column:
    """Return the largest window size that fits in ``length`` words at every offset in a stride."""
    sizes = lit(list(WINDOW_SIZES))
    return array_max(F.filter(sizes, lambda size: size + _stride(size) <= length))


def _min_excerpt_length(rule: ContaminationRule) -> Column:
    """Return a lower bound on a matching excerpt's word count, assuming maximum shingle weights."""
    max_weight = array_max(col("classes.weight"))
    # The epsilon prevents floating-point error from rounding up to an extra shingle.
    n_shingles = ceil(
        rule.min_similarity
        * _sum_shingle_weights(lambda shingles: shingles)
        / max_weight
        - 1e-6
    )
    length = greatest(n_shingles, lit(1)) + rule.n_words - 1
    return least(length, F.size("words")).cast("int")


def _build_window_layouts(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return two rows per item, each with a window ``size`` and the ``step`` between window groups.

    The largest windows are the most tolerant of edits. The ``verbatim`` windows are sized and
    spaced so that the shortest excerpt contains a full group, wherever it starts in the item.
    """

    def build_layout(verbatim: bool, size: Column, step: Column) -> Column:
        return struct(
            lit(verbatim).alias("verbatim"), size.alias("size"), step.alias("step")
        )

    excerpt_length = col("excerpt")
    fuzzy_size = _window_size(F.size("words"))
    verbatim_size = _window_size(excerpt_length)
    slack = excerpt_length - verbatim_size - _stride(verbatim_size)
    layouts = array(
        build_layout(False, fuzzy_size, fuzzy_size),
        build_layout(True, verbatim_size, slack + 1),
    )
    with_excerpt_length = items.withColumn("excerpt", _min_excerpt_length(rule))
    return with_excerpt_length.select("item", "words", inline(layouts))


def _word_feature_hashes() -> Column:
    """Hash each element of ``words`` except the last.

    Short words are so common that they would make all fingerprints similar, so each is hashed
    together with the next word.
    """
    tokens = col("words")

    def hash_word(index: Column) -> Column:
        word = tokens[index]
        return xxhash64(
            word, when(octet_length(word) <= SHORT_WORD_BYTES, tokens[index + 1])
        )

    last_index = F.size(tokens) - 2
    return when(
        last_index >= 0, transform(sequence(lit(0), last_index), hash_word)
    ).alias("features")


def _fingerprint_windows(rows: DataFrame, starts: Column, max_size: int) -> DataFrame:
    """Replace ``features`` with one row per start, holding that window's ``fingerprint``."""
    other_columns = [name for name in rows.columns if name != "features"]
    exploded = rows.withColumn("start", explode(starts))
    windows = exploded.withColumn(
        "features", F.slice("features", col("start") + 1, "size")
    )
    fingerprint = simhash.fingerprint(col("features"), max_size)
    return windows.select(*other_columns, "start", fingerprint.alias("fingerprint"))


def _build_item_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    size = col("size")
    length = F.size("words").alias("length")
    item_features = items.select(
        "item", length, _word_feature_hashes(), "verbatim", "size", "step"
    )
    last_start = F.size("features") - size

    def is_in_group(start: Column) -> Column:
        return least(start % col("step"), last_start - start) < _stride(size)

    starts = F.filter(sequence(lit(0), last_start), is_in_group)
    windows = _fingerprint_windows(item_features, starts, max(sizes)).drop("step")
    return windows.withColumnsRenamed({"start": "offset", "fingerprint": "wanted"})


def _build_document_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    doc_features = texts.withColumn("words", words(col("text"))).select(
        "doc_id", _word_feature_hashes()
    )
    last_start = F.size("features") - col("size")
    starts = when(last_start >= 0, sequence(lit(0), last_start, _stride(col("size"))))
    return _fingerprint_windows(
        doc_features.withColumn("size", explode(lit(sizes))), starts, max(sizes)
    )


def _find_candidate_starts(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Infer the item's start position in the document from each pair of similar windows."""
    fuzzy_windows = item_windows.where(~col("verbatim"))
    verbatim_windows = item_windows.where("verbatim")
    pairs = simhash.find_near_pairs(
        doc_windows, fuzzy_windows, radius, SPARE_BITS, verbatim_windows
    )
    hits = pairs.join(item_windows, ["size", "wanted"])
    first_word = (col("start") - col("offset")).alias("first_word")
    return hits.select("doc_id", "item", "length", first_word, "distance")


def _group_candidates_by_document(candidates: DataFrame) -> DataFrame:
    span_columns = ("item", "length", "first_word")
    deduplicated = candidates.groupBy("doc_id", *span_columns).agg(
        F.min("distance").alias("distance")
    )
    candidate_list = collect_list(struct(*span_columns, "distance"))
    return deduplicated.groupBy("doc_id").agg(candidate_list.alias("candidates"))


def _hash_shingles(
    tokens: Column, span_start: Column, length: Column, n_words: int
) -> Column:
    """Hash the shingles in a span of words, clipped to the bounds of the text."""
    first_start = greatest(span_start, lit(0))
    last_start = least(span_start + length, F.size(tokens)) - n_words

    def hash_shingle(start: Column) -> Column:
        return xxhash64(*(tokens[start + i] for i in range(n_words)))

    return when(
        first_start <= last_start,
        transform(sequence(first_start, last_start), hash_shingle),
    )


def _build_weighted_shingles(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Group each item's distinct shingles into ``classes`` of equal weight."""
    shingles = _hash_shingles(col("words"), lit(0), F.size("words"), rule.n_words)
    item_shingles = items.select(
        "item", explode(array_distinct(shingles)).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    return (
        item_shingles.join(weights, "shingle")
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("classes"))
    )


def _sum_shingle_weights(selector: Callable[[Column], Column]) -> Column:
    """Sum the weights of the shingles ``selector`` returns for each of an item's ``classes``."""

    def add_class_weight(total: Column, weight_class: Column) -> Column:
        return total + weight_class["weight"] * array_size(
            selector(weight_class["shingles"])
        )

    return aggregate("classes", lit(0.0), add_class_weight)


def _extract_candidate_spans(
    texts: DataFrame, candidates: DataFrame, n_words: int
) -> DataFrame:
    """Return one row per candidate, with the shingles of its document span in ``seen``."""

    def with_shingles(candidate: Column) -> Column:
        span_shingles = _hash_shingles(
            col("words"), candidate["first_word"], candidate["length"], n_words
        )
        return candidate.withField("seen", span_shingles)

    candidate_docs = join_lookup(texts, candidates, ["doc_id"]).where(
        isnotnull("candidates")
    )
    tokenized = candidate_docs.withColumn("words", words(col("text")))
    return tokenized.select("doc_id", inline(transform("candidates", with_shingles)))


def _verify_candidates(
    spans: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best span for each document and item, if it reaches ``min_similarity``."""
    matched_weight = _sum_shingle_weights(
        lambda shingles: array_intersect(shingles, "seen")
    )
    similarity = matched_weight / _sum_shingle_weights(lambda shingles: shingles)
    scored = join_lookup(spans, items, ["item"]).withColumn("similarity", similarity)
    sort_key = struct(
        "similarity", (-col("first_word")).alias("early"), "first_word", "distance"
    )
    best_matches = scored.groupBy("doc_id", "item").agg(F.max(sort_key).alias("best"))
    return best_matches.select("doc_id", "item", "best.*").where(
        col("similarity") >= min_similarity
    )
