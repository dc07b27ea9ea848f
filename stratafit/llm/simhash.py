"""SimHash fingerprints of sliding windows and multi-index lookup, using Spark built-in functions.

Bit i of a window's fingerprint is set if most of its features have bit i set in their 64-bit hash.
The 64 bit counters are packed into a few integers and updated in parallel. The sums are unrolled
because Spark generates code for plain expressions but interprets higher-order functions.

The index follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012).
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

# With more terms, the generated code would exceed the JVM's size limit for JIT compilation.
MAX_WINDOW = 60
N_BLOCKS = 4
BLOCK_BITS = 16
# An index of this many keys takes about 90 MB as a broadcast.
MAX_BROADCAST_KEYS = 1 << 20

_SIGN = -(1 << 63)
_EACH_NIBBLE = 0x1111111111111111
_EACH_BYTE = 0x0101010101010101


def fingerprint(hashes: Column, max_length: int = MAX_WINDOW) -> Column:
    """Return the SimHash of an array of at most ``max_length`` hashes, or 0 for a null array."""
    zero = expr("0L")
    window = [coalesce(get(hashes, i), zero) for i in range(max_length)]
    size = coalesce(array_size(hashes), zero)
    # Bias the counters so that exactly the counts above half the size reach 64, which sets bit 6.
    counts = [(63 - shiftright(size, 1)) * _EACH_BYTE] * 8
    for start in range(0, max_length, 15):
        for shift in range(4):
            nibbles = _nibble_counts(window[start : start + 15], shift)
            counts[shift] += nibbles.bitwiseAND(15 * _EACH_BYTE)
            counts[shift + 4] += shiftright(nibbles, 4).bitwiseAND(15 * _EACH_BYTE)
    majority_bits = (shiftright(count, 6).bitwiseAND(_EACH_BYTE) for count in counts)
    return reduce(lambda a, b: a.bitwiseOR(b), map(shiftleft, majority_bits, range(8)))


def find_near_pairs(
    windows: DataFrame,
    targets: DataFrame,
    radius: int,
    spare_bits: int = 0,
    exact_targets: DataFrame | None = None,
) -> DataFrame:
    """Join each window's ``fingerprint`` to nearby ``wanted`` fingerprints of the same ``size``.

    The result adds ``wanted`` and ``distance`` and has no duplicate pairs. It includes every pair
    within Hamming distance ``radius``, plus any index candidates up to ``spare_bits`` beyond it.
    Fingerprints in ``exact_targets`` get one key each, so only exact matches are guaranteed.

    A pair within the radius differs in at most ``radius // N_BLOCKS`` bits of some block, so
    flipping that many bits makes their blocks equal. The index precomputes as many flips as fit in
    a broadcast, and the probe side applies the rest. If none fit, a sort-merge join is used.
    """
    block_radius = radius // N_BLOCKS
    n_blocks = N_BLOCKS * targets.count()
    key_budget = MAX_BROADCAST_KEYS - (
        0 if exact_targets is None else exact_targets.count()
    )
    feasible_flips = [
        n
        for n in range(block_radius + 1)
        if n_blocks * len(_generate_flip_masks(n)) <= key_budget
    ]
    index_flips = max(feasible_flips, default=block_radius)
    distinct_targets = targets.select("size", "wanted").distinct()
    index = _explode_join_keys(distinct_targets, "wanted", index_flips).select(
        "key", "wanted"
    )
    if exact_targets is not None:
        exact_only = exact_targets.select("size", "wanted").subtract(distinct_targets)
        key = _block_key(col("wanted"), col("size"), 0)
        index = index.union(exact_only.select(key, "wanted"))
    probes = _explode_join_keys(windows, "fingerprint", block_radius - index_flips)
    candidates = probes.join(
        index.hint("broadcast" if feasible_flips else "merge"), "key"
    )
    with_distance = candidates.withColumn("distance", bit_count(_differing_bits()))
    matches = with_distance.where(col("distance") <= radius + spare_bits)
    return matches.where(
        col("key") == _canonical_join_key(block_radius, block_radius - index_flips)
    ).drop("key")


def _differing_bits() -> Column:
    return col("fingerprint").bitwiseXOR(col("wanted"))


def _canonical_join_key(block_radius: int, probe_flips: int) -> Column:
    """Return one canonical join key per pair, to deduplicate pairs that match on several keys.

    The key comes from the first block within ``block_radius``. The probe side flips the lowest
    differing bits of that block, and the index side flips the rest.
    """

    def key_for_block(block: int) -> Column:
        index_mask = diff_bits = _block_bits(_differing_bits(), block)
        for _ in range(probe_flips):
            index_mask = index_mask.bitwiseAND(index_mask - 1)
        key = _block_key(col("wanted"), col("size"), block).bitwiseXOR(index_mask)
        return when(bit_count(diff_bits) <= block_radius, key)

    return coalesce(*map(key_for_block, range(N_BLOCKS)))


def _explode_join_keys(rows: DataFrame, name: str, n_flips: int) -> DataFrame:
    """Explode the fingerprint column ``name`` into one join ``key`` per block and flip mask."""
    block_keys = (
        _block_key(col(name), col("size"), block) for block in range(N_BLOCKS)
    )
    keyed = rows.withColumn("key", explode(array(*block_keys)))
    if n_flips == 0:
        return keyed
    with_masks = keyed.withColumn("flip", explode(lit(_generate_flip_masks(n_flips))))
    return with_masks.withColumn("key", col("key").bitwiseXOR(col("flip"))).drop("flip")


def _generate_flip_masks(max_flips: int) -> list[int]:
    """Return every block-sized mask with at most ``max_flips`` bits set."""
    bits = [1 << bit for bit in range(BLOCK_BITS)]
    return [
        sum(subset) for n in range(max_flips + 1) for subset in combinations(bits, n)
    ]


def _nibble_counts(hashes: list[Column], shift: int) -> Column:
    """Sum every fourth bit across up to 15 hashes, toggling the sign bit to avoid overflow."""
    first, *rest = (
        shiftright(value, shift).bitwiseAND(_EACH_NIBBLE) for value in hashes
    )
    return sum(rest, first.bitwiseXOR(_SIGN)).bitwiseXOR(_SIGN)


def _block_bits(fingerprint: Column, block: int) -> Column:
    return shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1
    )


def _block_key(fingerprint: Column, size: Column, block: int) -> Column:
    bits = _block_bits(fingerprint, block)
    return shiftleft(size.cast("bigint") * N_BLOCKS + block, BLOCK_BITS).bitwiseOR(bits)
