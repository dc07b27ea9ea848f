"""Remove boilerplate (long lines shared by many documents) using only built-in Spark functions.

The first scan hashes the lines, which are added to a ``LineIndex`` in batches. Only hashes and line
numbers are shuffled. A second scan then removes the duplicate lines from their documents.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from stratafit.llm.corpus import join_lookup, repartition_if_small, select_texts
from stratafit.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from stratafit.session import ScratchSpace, stored

MIN_CHARS = 40
MIN_DOCS = 5
N_BATCHES = 4

# Line numbers are specific to one text, so the text hash distinguishes rows that share an id.
_TEXT_KEY = ["doc_id", "text_hash"]


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Return each input ``row`` as a struct, with ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Lines are split on LF. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs in at least ``min_docs``
    documents, its lines are dropped from all of them except the one with the largest ``doc_id``.

    A null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one
    document, and null sorts as the smallest id. ``n_batches`` does not affect the result.
    """
    spark = docs.sparkSession
    with (
        ScratchSpace(spark) as scratch,
        LineIndex(spark, scratch.folder.child("index").uri, min_docs) as index,
    ):
        lines = scratch.store(hash_lines(docs, min_chars))
        for batch in _split_into_descending_batches(lines, n_batches):
            index.add(batch)
        lines_to_drop = stored(
            find_lines_to_drop(lines, scratch.store(index.repeated()))
        )
    return apply_line_drops(docs, lines_to_drop)


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Apply ``deduplicate_lines``, keeping the input columns and updating ``n_chars`` if present.

    Rows with no dropped lines are unchanged. If every line is dropped, the text becomes empty.
    """

    def update_if_changed(name: str, new_value: Column) -> Column:
        old_value = col("row")[name]
        return when(
            col("n_dropped") > 0, new_value.cast(docs.schema[name].dataType)
        ).otherwise(old_value)

    row = col("row").withField("text", update_if_changed("text", col("kept")))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", update_if_changed("n_chars", length("kept")))
    return deduplicate_lines(docs, **options).select(row.alias("row")).select("row.*")


def add_deduplicated_variants(
    passages: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add the variant of each passage that line deduplication leaves if many documents quote it.

    Those documents lose the passage's long inner lines. Its first and last lines merge with the
    surrounding text and are kept. A later search for the passages must also match these variants,
    unless they are shorter than ``min_chars``.
    """
    variant_text = regexp_replace("text", rf"(?<=\n)[^\n]{{{min_chars},}}\n", "")
    affected = passages.where(
        (variant_text != col("text")) & (length(variant_text) >= min_chars)
    )
    return passages.union(affected.withColumn("text", variant_text))


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the position and ``LINE_HASH_COLUMNS`` of lines whose key is long enough to drop."""
    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    lines = texts.select(
        *_TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(string.whitespace))
    with_length = lines.withColumn("line", trimmed_line).withColumn(
        "n_chars", length("line")
    )
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    key = when(col("n_chars") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed_lines = with_length.where(col("n_chars") >= min_chars).withColumn("key", key)
    hash_columns = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    )
    return keyed_lines.select(*_TEXT_KEY, "line_no", *hash_columns)


def find_lines_to_drop(lines: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    """Return each text's ``dropped`` line numbers: repeated lines that another document keeps."""
    flagged = join_lookup(
        lines, repeated_lines.withColumn("repeated", lit(True)), LINE_HASH_COLUMNS
    )
    duplicates = flagged.where(
        col("repeated") & ~col("doc_id").eqNullSafe(col("keeper"))
    )
    return duplicates.groupBy(*_TEXT_KEY).agg(collect_set("line_no").alias("dropped"))


def apply_line_drops(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the lines listed by ``find_lines_to_drop``.

    The output schema is the same as that of ``deduplicate_lines``.
    """
    text = coalesce(col("text"), lit(""))
    rows = repartition_if_small(docs).select(
        "doc_id", xxhash64(text).alias("text_hash"), struct("*").alias("row")
    )
    original_text = coalesce("row.text", lit(""))
    with_lines = join_lookup(rows, lines_to_drop, _TEXT_KEY).withColumn(
        "lines", split(original_text, "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return with_lines.select(
        "row",
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        when(isnull("dropped"), original_text)
        .otherwise(deduplicated_text)
        .alias("kept"),
    )


def _split_into_descending_batches(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split lines into ``doc_id`` ranges of roughly equal size, largest ids first.

    In this order, the document that keeps a line is in the first batch containing that line.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        lines.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], lines
    for lower_bound in sorted(set(boundaries or ()), reverse=True):
        batches.append(remaining.where(col("doc_id") >= lower_bound))
        remaining = lines.where((col("doc_id") < lower_bound) | isnull("doc_id"))
    return [*batches, remaining]
