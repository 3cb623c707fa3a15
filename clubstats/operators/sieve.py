"""Bitmap and Bloom filters that split off rows with no matching join key, without shuffling them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# The Bloom filter takes at most 8 MB: a key sets one bit in each 64-bit word of its block.
# With ten million scattered keys, the false positive rate is about 4%.
MAX_BLOCKS = 2**18
WORDS_PER_BLOCK = 4

# Integers that differ only in this many low-order bits share a block, so a scan in key order hits the CPU cache.
NEIGHBOUR_BITS = 4

# An exact bitmap has one row per non-empty range of 512 keys, and at most 64 MB of bits.
MAX_RANGES = 2**20
RANGE_BITS = 9
WORDS_PER_RANGE = 2**RANGE_BITS // 64

PersistFn = Callable[[DataFrame], DataFrame]


def _bitmap_position(key: str) -> tuple[Column, Column, Column]:
    """Return the range, word and bit indices of a key in the bitmap."""
    value = F.col(key).cast("long")
    word = F.shiftright(value, 6).bitwiseAND(WORDS_PER_RANGE - 1)
    return F.shiftright(value, RANGE_BITS), word, value.bitwiseAND(63).cast("int")


def build_key_bitmap(keys_df: DataFrame, key: str, keep: PersistFn) -> DataFrame | None:
    """Return a bitmap of the keys in ``keys_df``, persisted by ``keep``; None if they are non-integer or too sparse."""
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        return None
    key_range, word, bit = _bitmap_position(key)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = (
        F.bit_or(F.when(word == n, mask).otherwise(0)).alias(f"_word_{n}")
        for n in range(WORDS_PER_RANGE)
    )
    bitmap = keep(keys_df.groupBy(key_range.alias("_range")).agg(*words))
    return bitmap if bitmap.count() <= MAX_RANGES else None


def split_by_bitmap(
    df: DataFrame, bitmap: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in a ``build_key_bitmap`` result and the rest. Null keys never match."""
    key_range, word, bit = _bitmap_position(key)
    bits = F.coalesce(
        *(F.when(word == n, F.col(f"_word_{n}")) for n in range(WORDS_PER_RANGE))
    )
    is_match = F.bit_get(bits, bit).eqNullSafe(1)
    probed = df.join(F.broadcast(bitmap), key_range == F.col("_range"), "left")
    return probed.where(is_match).drop(*bitmap.columns), probed.where(~is_match).drop(
        *bitmap.columns
    )


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str, keep: PersistFn | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` with a Bloom filter into rows whose ``key`` may be in ``keys_df`` and rows whose key is not.

    Each row is in exactly one output, and each output scans ``df``, which must be deterministic.
    The more keys ``keys_df`` has, the more false positives the first output contains.
    ``keep`` persists the Bloom filter, for outputs that are read by several actions.
    """
    [key_field] = df.select(key).union(keys_df.select(key)).schema
    value = F.col(key).cast(key_field.dataType)
    key_hash = F.xxhash64(value)
    block_hash = (
        F.xxhash64(F.shiftright(value, NEIGHBOUR_BITS))
        if isinstance(key_field.dataType, IntegralType)
        else key_hash
    )
    bits = {
        f"_word_{n}": F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(WORDS_PER_BLOCK)
    }
    block = F.shiftright(block_hash, 6 * WORDS_PER_BLOCK).bitwiseAND(MAX_BLOCKS - 1)
    bloom_filter = keys_df.groupBy(block.alias("_block")).agg(
        *(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
                word
            )
            for word, bit in bits.items()
        )
    )
    might_match = F.least(
        *(F.bit_get(word, bit) for word, bit in bits.items())
    ).eqNullSafe(1)
    probed = df.join(
        F.broadcast(keep(bloom_filter) if keep else bloom_filter),
        block == F.col("_block"),
        "left",
    )
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)
