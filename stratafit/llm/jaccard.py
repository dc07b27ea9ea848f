"""Exact Jaccard similarity join of word n-gram sets, computed as a blocked sparse matrix product.

If A is the incidence matrix of documents by n-grams, the overlaps are the entries of ``A @ A.T``.
At threshold t, sets of sizes x and y are linked if they share at least ``t * (x + y) / (1 + t)``
columns. The product orders columns from rare to common, splits each into tiles of bounded size, and
accumulates a count per pair. A positional filter prunes a pair unless both rows have enough columns
remaining to reach that bound, so common n-grams such as boilerplate produce no candidates. Each
candidate pair's count is then completed by intersecting the suffixes of its two rows.

Identical sets share one matrix row. N-grams are compared by 64-bit hashes, so a count is wrong only
if two n-grams in the same pair of documents collide.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stratafit.llm.components import connected_components
from stratafit.llm.corpus import exclude_documents
from stratafit.llm.incidence import build_incidence_matrix
from stratafit.session import ScratchSpace, stored


@dataclass(frozen=True)
class SimilarityRule:
    """Link documents whose ``n_words``-gram sets have a Jaccard index of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``n_words``
    words forms a single n-gram. A null or blank text has an empty set and is never linked. Rows
    with the same ``doc_id`` form one document with the union of their sets, and rows with a null id
    are ignored. Each tile of the product has about ``tile_rows`` rows on each side.
    """

    n_words: int = 5
    percent: int = 75
    tile_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.n_words, self.tile_rows) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive"
            )

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


@dataclass(frozen=True)
class JaccardJoin:
    """All similarity links in a corpus, with identical sets deduplicated.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and its ``representative``, the smallest
    id with the same non-empty set. ``links`` has ``doc_a`` < ``doc_b``, ``overlap`` and ``jaccard``
    for all linked representatives.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> JaccardJoin:
    """Find all links between distinct sets.

    If only the groups are needed, ``find_similarity_groups`` is cheaper.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        members, matrix = _deduplicate_shingle_sets(docs, rule, scratch)
        entries = _get_prefix_entries(matrix, rule).withColumn("group", col("doc_id"))
        links = _completed(
            _compute_tiled_overlaps(entries, rule, scratch), matrix, rule
        )
        return JaccardJoin(stored(members), stored(links))


def find_similarity_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    A pair that is already connected cannot change the result. Each row is therefore first compared
    with one pivot, which connects a cluster of near-duplicates in linear time. The full product
    then skips the blocks within a cluster.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        members, matrix = _deduplicate_shingle_sets(docs, rule, scratch)
        pivot_pairs = _find_pivot_pairs(
            _get_prefix_entries(matrix, rule), rule, scratch
        )
        pivot_clusters = connected_components(
            _completed(pivot_pairs, matrix, rule), scratch
        )

        grouped = _map_ids_to_components(
            matrix.withColumn("group", col("doc_id")), "group", pivot_clusters
        )
        pairs = _compute_tiled_overlaps(
            _get_prefix_entries(grouped, rule), rule, scratch
        )
        cluster_links = _completed(pairs, matrix, rule)
        for endpoint in ("doc_a", "doc_b"):
            cluster_links = _map_ids_to_components(
                cluster_links, endpoint, pivot_clusters
            )
        merged_clusters = connected_components(
            cluster_links.select("doc_a", "doc_b"), scratch
        )

        result = members.withColumnRenamed("representative", "component_id")
        for components in (pivot_clusters, merged_clusters):
            result = _map_ids_to_components(result, "component_id", components)
        return stored(result.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each group, plus rows with a null id."""
    groups = find_similarity_groups(docs, rule)
    return exclude_documents(docs, groups.where(col("doc_id") != col("component_id")))


def _deduplicate_shingle_sets(
    docs: DataFrame, rule: SimilarityRule, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the members and the matrix rows of linkable representatives, rarest column first."""
    size = col("size")
    # Only a row whose columns are all shared can have a duplicate. Other rows get a unique digest.
    unique_id = when((F.size("columns") < size) | (size == 0), col("doc_id"))
    digest = struct(
        *(xxhash64(lit(seed), size, unique_id, "columns") for seed in range(2))
    )
    incidence = build_incidence_matrix(docs, rule.n_words, rule.percent / 100)
    rows = scratch.store(incidence.withColumn("digest", digest))
    digest_groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicate_groups = scratch.store(digest_groups.where(col("n") > 1).drop("n"))
    labelled = rows.join(duplicate_groups, "digest", "left")
    labelled = labelled.withColumn("representative", coalesce("first", "doc_id"))
    members = labelled.select("doc_id", size.alias("n_shingles"), "representative")

    representatives = labelled.where(col("doc_id") == col("representative"))
    entries = representatives.select(
        "doc_id", "size", explode("columns").alias("column")
    )
    column_counts = entries.groupBy("column").agg(count("*").alias("n_rows"))
    shared_columns = scratch.store(column_counts.where(col("n_rows") > 1))
    ordered = (
        entries.join(shared_columns, "column")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("n_rows", "column")))["column"].alias(
                "columns"
            ),
            (F.sum(floor(16 * log2("n_rows"))) / size).alias("typicality"),
        )
    )
    can_reach_threshold = 100 * F.size("columns").cast("bigint") >= rule.percent * size
    matrix = scratch.store(ordered.where(can_reach_threshold))
    scratch.discard(shared_columns)
    return members, matrix


def _get_prefix_entries(matrix: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Apply prefix filtering: return the entries that can be a linked pair's first common column.

    ``left`` is the number of columns remaining in the row, including the entry itself.
    """
    min_overlap = ceil(col("size") * rule.percent / 100).cast("int")
    with_width = matrix.withColumn("width", F.size("columns"))
    prefix = F.slice("columns", 1, col("width") - min_overlap + 1)
    entries = with_width.select("*", posexplode(prefix).alias("place", "column"))
    n_remaining = (col("width") - col("place")).cast("bigint")
    return entries.withColumn("left", n_remaining).drop("columns", "width", "place")


def _passes_positional_filter(rule: SimilarityRule) -> Column:
    """Check whether entries ``a`` and ``b`` have enough columns left to reach the threshold."""
    return rule.reached(least("a.left", "b.left"), col("a.size"), col("b.size"))


def _find_pivot_pairs(
    entries: DataFrame, rule: SimilarityRule, scratch: ScratchSpace
) -> DataFrame:
    """Pair each row with its most typical candidate, the original in a near-duplicate cluster."""
    entry = struct(
        "typicality", bitwise_not("doc_id").alias("age"), "doc_id", "size", "left"
    )
    pivots = scratch.store(entries.groupBy("column").agg(F.max(entry).alias("b")))
    joined = entries.select("column", entry.alias("a")).join(pivots, "column")
    candidates = joined.where(
        (col("a.doc_id") != col("b.doc_id")) & _passes_positional_filter(rule)
    )
    pairs = candidates.groupBy(col("a.doc_id").alias("doc_a"))
    initial_counts = {"counted": lit(0), "rest_a": lit(None), "rest_b": lit(None)}
    return pairs.agg(F.max("b")["doc_id"].alias("doc_b")).withColumns(initial_counts)


def _compute_tiled_overlaps(
    entries: DataFrame, rule: SimilarityRule, scratch: ScratchSpace
) -> DataFrame:
    """Compute partial overlaps (``counted``) and suffix lengths (``rest_*``) of cross-group pairs.

    A column's largest group appears on only one side of the product, so it is never self-joined.
    Since the bound only tightens along a row, the terms of a pair are its first common columns.
    """
    group_counts = entries.groupBy("column", "group").agg(count("*").alias("n"))
    column_stats = group_counts.groupBy("column").agg(
        max_by("group", "n").alias("largest"),
        ceil((F.sum("n") - F.max("n")) / rule.tile_rows).alias("tiles_a"),
        ceil(F.sum("n") / rule.tile_rows).alias("tiles_b"),
    )
    multi_group_columns = scratch.store(column_stats.where(col("tiles_a") > 0))
    active_entries = scratch.store(entries.join(multi_group_columns, "column"))
    in_largest = (col("group") == col("largest")).alias("in_largest")

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            "column",
            pmod(xxhash64("doc_id"), col(f"tiles_{side}")).alias(f"tile_{side}"),
            explode(sequence(lit(0), col(f"tiles_{other_side}") - 1)).alias(
                f"tile_{other_side}"
            ),
            struct("doc_id", "size", "left", "group", in_largest).alias(side),
        )

    tiles = assign_tiles(active_entries.where(~in_largest), "a", "b").join(
        assign_tiles(active_entries, "b", "a").hint("merge"),
        ["column", "tile_a", "tile_b"],
    )
    is_canonical_pair = col("b.in_largest") | (col("a.group") < col("b.group"))
    terms = tiles.where(is_canonical_pair & _passes_positional_filter(rule))
    terms = terms.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return terms.groupBy(
        col("a.doc_id").alias("doc_a"), col("b.doc_id").alias("doc_b")
    ).agg(
        count("*").alias("counted"),
        (F.min("a.left") - 1).alias("rest_a"),
        (F.min("b.left") - 1).alias("rest_b"),
    )


def _completed(pairs: DataFrame, matrix: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Add each pair's suffix overlap to its count and return the pairs that reach the threshold.

    A null suffix length selects the entire row.
    """
    for side in "ab":
        rows = matrix.select("doc_id", "size", "columns").toDF(
            f"doc_{side}", f"size_{side}", "all"
        )
        suffix_length = coalesce(col(f"rest_{side}").cast("int"), F.size("all"))
        suffix = F.slice("all", F.size("all") - suffix_length + 1, suffix_length)
        pairs = (
            pairs.join(rows, f"doc_{side}")
            .withColumn(f"rest_{side}", suffix)
            .drop("all")
        )
    overlap = col("overlap")
    size_a = col("size_a")
    size_b = col("size_b")
    total_overlap = col("counted").cast("bigint") + F.size(
        array_intersect("rest_a", "rest_b")
    )
    links = pairs.withColumn("overlap", total_overlap).where(
        rule.reached(overlap, size_a, size_b)
    )
    jaccard = overlap / (size_a + size_b - overlap)
    return links.select("doc_a", "doc_b", "overlap", jaccard.alias("jaccard"))


def _map_ids_to_components(
    rows: DataFrame, name: str, components: DataFrame
) -> DataFrame:
    """Replace the ids in column ``name`` with their component ids. Unmatched ids are unchanged."""
    joined = rows.join(components.withColumnRenamed("node", name), name, "left")
    return joined.withColumn(name, coalesce("component", name)).drop("component")
