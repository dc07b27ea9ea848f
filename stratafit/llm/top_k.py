"""Exact top-k inner-product search over shards that each hold a ball tree.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors spread evenly.
Each query searches the shards in rounds of increasing size. After each round, its current k-th best
score becomes the pruning threshold for the next, so shards return only candidates that can still
enter the top k. A task holds one tree and one block of queries; nothing is broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from stratafit.llm.ball_tree import NO_SCORE, BallTree
from stratafit.local import ddl_to_arrow_schema, create_local_dataframe
from stratafit.session import ScratchSpace, stored

SEARCH_ROUND_GROWTH_FACTOR = 16

_TREE_SCHEMA = """
    shard bigint, ids array<bigint>, vectors array<bigint>, centres array<double>,
    radii array<double>
"""
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the input is null or not all finite."""
    values = embedding.cast("array<double>")
    all_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class VectorIndex:
    """A materialised index with one ball tree per shard, reusable across searches.

    Input DataFrames have ``vec_id`` and an integer array ``vector``. Rows with a null in either are
    dropped, and duplicate ids are resolved by keeping the greatest vector. Shorter vectors are
    zero-padded. An error is raised if scores could overflow 64 bits.
    """

    trees: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 64
    ) -> "VectorIndex":
        n_shards = max(1, math.ceil(vectors.count() / shard_rows))
        valid_vectors = vectors.select("vec_id", "vector").dropna()
        shard = pmod(xxhash64("vec_id"), n_shards)
        partitioned = valid_vectors.withColumn("shard", shard).repartition("shard")
        deduplicated = partitioned.groupBy("shard", "vec_id").agg(
            F.max("vector").alias("vector")
        )
        trees = deduplicated.groupBy("shard").applyInArrow(
            _make_tree_builder(leaf_rows), _TREE_SCHEMA
        )
        return cls(stored(trees), n_shards)

    def search(self, queries: DataFrame, k: int, block_rows: int = 8192) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1 and ties go to the smaller id. The vector with the query's own id is
        excluded. A query gets fewer than ``k`` rows if there are not enough vectors.
        """
        spark = queries.sparkSession
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window)
        threshold = col("score").alias("floor")
        with ScratchSpace(spark) as scratch:
            valid_queries = queries.select(
                col("vec_id").alias("query_id"), "vector"
            ).dropna()
            unique_queries = scratch.store(
                valid_queries.groupBy("query_id").agg(F.max("vector").alias("vector"))
            )
            n_blocks = max(1, math.ceil(unique_queries.count() / block_rows))
            top_k, n_searched = (
                create_local_dataframe(spark, f"{_HIT_SCHEMA}, rank int"),
                0,
            )
            while n_searched < self.n_shards:
                shard_offsets = range(
                    n_searched,
                    min(self.n_shards, max(1, n_searched * SEARCH_ROUND_GROWTH_FACTOR)),
                )
                thresholds = top_k.where(col("rank") == k).select("query_id", threshold)
                hits = self._visit(
                    unique_queries.join(thresholds, "query_id", "left"),
                    shard_offsets,
                    n_blocks,
                    k,
                )
                ranked = top_k.drop("rank").union(hits).withColumn("rank", rank)
                materialise = (
                    stored if shard_offsets.stop == self.n_shards else scratch.store
                )
                top_k, n_searched = (
                    materialise(ranked.where(col("rank") <= k)),
                    shard_offsets.stop,
                )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visit(
        self, queries: DataFrame, shard_offsets: range, n_blocks: int, k: int
    ) -> DataFrame:
        """Search one round of shards, offset from each block's start shard to balance the load."""
        offset_array = sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1))

        def assign_shards(df: DataFrame) -> DataFrame:
            start_shard = pmod(xxhash64("block"), self.n_shards)
            exploded = df.withColumn("shard", explode(offset_array))
            return exploded.withColumn(
                "shard", (start_shard + col("shard")) % self.n_shards
            )

        query_blocks = queries.withColumn("block", pmod(xxhash64("query_id"), n_blocks))
        trees = assign_shards(queries.sparkSession.range(n_blocks).toDF("block")).join(
            self.trees, "shard"
        )
        cogrouped = (
            assign_shards(query_blocks)
            .groupBy("shard", "block")
            .cogroup(trees.groupBy("shard", "block"))
        )
        return cogrouped.applyInArrow(_make_tree_searcher(k), _HIT_SCHEMA)


def _make_tree_builder(leaf_rows: int) -> Callable[[pa.Table], pa.Table]:
    def build(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy().astype(np.int64)
        tree = BallTree.build(ids, _pad_vectors(shard["vector"]), leaf_rows)
        tree_columns = {name: [array.ravel()] for name, array in vars(tree).items()}
        return pa.table({"shard": shard["shard"][:1], **tree_columns})

    return build


def _make_tree_searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, trees: pa.Table) -> pa.Table:
        if not (queries.num_rows and trees.num_rows):
            return schema.empty_table()
        ids, vectors, centres, radii = (
            trees[name][0].values.to_numpy()
            for name in ("ids", "vectors", "centres", "radii")
        )
        n_dims = len(vectors) // len(ids)
        tree = BallTree(
            ids,
            vectors.reshape(len(ids), n_dims),
            centres.reshape(len(radii), n_dims),
            radii,
        )
        query_ids = queries["query_id"].to_numpy()
        thresholds = queries["floor"].fill_null(NO_SCORE).to_numpy()
        top_k = tree.search(
            query_ids,
            _pad_vectors(queries["vector"], n_dims)[:, :n_dims],
            thresholds,
            k,
        )
        rows, slots = np.nonzero(top_k.scores > NO_SCORE)
        columns = [query_ids[rows], top_k.ids[rows, slots], top_k.scores[rows, slots]]
        return pa.table(columns, schema=schema)

    schema = ddl_to_arrow_schema(_HIT_SCHEMA)
    return search


def _pad_vectors(vectors: pa.ChunkedArray, min_dims: int = 0) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    value_mask = np.arange(max(min_dims, lengths.max())) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = list_array.flatten().to_numpy()
    return matrix
