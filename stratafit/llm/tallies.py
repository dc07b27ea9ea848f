"""Count keys extracted from texts, such as words or byte n-grams, and sum their values by document.

The full key table grows with the corpus, so it is never broadcast. Only a bounded number of the
most frequent keys is broadcast; these cover nearly all occurrences and include every hot key. Rare
keys are looked up with a join.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, isnull, log2, octet_length

from stratafit.llm.batches import iter_document_blocks, get_parent_indices
from stratafit.llm.corpus import select_texts
from stratafit.session import ScratchSpace, stored

# Yields the keys in a block of texts and the key count per text, in one or more batches.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]

MAX_FREQUENT_KEYS = 1 << 18
MAX_FREQUENT_KEY_BYTES = 32


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` with its count ``n``, pre-aggregating each block before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_document_blocks(batches):
            for keys, _ in extract_keys(block):
                yield pa.record_batch(pc.value_counts(keys).flatten(), ["key", "n"])

    partial_counts = select_texts(docs).mapInArrow(
        count_partition, f"key {key_type}, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def sum_over_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    counts: DataFrame,
    add_values: Callable[[DataFrame], DataFrame],
    n_frequent: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """For each ``doc_id``, sum the values that ``add_values`` assigns to its keys.

    ``add_values`` adds numeric columns to a DataFrame with a ``key`` column. ``counts``, from
    ``count_keys``, is only used to choose the ``n_frequent`` keys to broadcast.
    """
    frequent_values = add_values(
        _select_frequent_keys(counts, n_frequent).select("key")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in frequent_values.columns if name != "key"
    ]
    with ScratchSpace(docs.sparkSession) as scratch:
        partial_sums = scratch.store(
            _compute_partial_sums(docs, extract_keys, frequent_values)
        )
        rare_values = add_values(
            partial_sums.where(isnotnull("key")).select("doc_id", "key")
        )
        combined = partial_sums.where(isnull("key")).unionByName(rare_values)
        return stored(combined.groupBy("doc_id").agg(*sum_exprs))


def _select_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short keys, keeping whole log-count buckets."""
    short_keys = counts.where(
        octet_length(col("key").cast("string")) <= MAX_FREQUENT_KEY_BYTES
    )
    count_bucket = floor(8 * log2("n"))
    n_keys = 0
    for cutoff, n in sorted(
        short_keys.groupBy(count_bucket).count().collect(), reverse=True
    ):
        n_keys += n
        if n_keys > limit:
            return short_keys.where(count_bucket > cutoff)
    return short_keys


def _compute_partial_sums(
    docs: DataFrame, extract_keys: KeyExtractor, frequent_values: DataFrame
) -> DataFrame:
    """Emit each text's frequent-key sums with a null ``key``, and its rare keys with null sums."""
    value_cols = [name for name in frequent_values.columns if name != "key"]
    key_type = frequent_values.schema["key"].dataType.simpleString()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_values.toArrow().combine_chunks()
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys = broadcast_lookup.value["key"].combine_chunks()
        values = [
            np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        ]
        for doc_ids, block in iter_document_blocks(batches):
            sums = np.zeros((len(value_cols), len(block)))
            for keys, sizes in extract_keys(block):
                doc_indices = get_parent_indices(sizes)
                key_indices = (
                    pc.index_in(keys, frequent_keys)
                    .fill_null(len(frequent_keys))
                    .to_numpy()
                )
                sums += [
                    np.bincount(doc_indices, column[key_indices], len(block))
                    for column in values
                ]
                rare_indices = np.flatnonzero(key_indices == len(frequent_keys))
                columns = [
                    doc_ids.take(doc_indices[rare_indices]),
                    keys.take(rare_indices).cast(frequent_keys.type),
                ]
                columns += [pa.nulls(len(rare_indices), pa.float64())] * len(value_cols)
                yield pa.record_batch(columns, ["doc_id", "key", *value_cols])
            columns = [doc_ids, pa.nulls(len(block), frequent_keys.type), *sums]
            yield pa.record_batch(columns, ["doc_id", "key", *value_cols])

    schema = ", ".join(
        ["doc_id bigint", f"key {key_type}", *(f"{name} double" for name in value_cols)]
    )
    return select_texts(docs).mapInArrow(sum_partition, schema)
