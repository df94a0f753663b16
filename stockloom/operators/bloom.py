"""A DataFrame-backed split block Bloom filter, built in parallel and probed by broadcast join.

Each row holds one block of eight 64-bit words. A key's hash selects a block and one bit in each of
its words, so building the filter is a `bit_or` aggregation and probing it is a single lookup.
At 12 bits per key, the false positive rate is about 1%.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import limits
from stockloom.functions.sql import all_of
from stockloom.operators.relational import aggregate, project

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_BITS_PER_KEY = 12
# Below this many bits per key, most absent keys are false positives.
_MIN_BITS_PER_KEY = 3.5


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter where `blocks` is the total block count and `table` stores the nonzero ones."""

    table: DataFrame
    blocks: int

    def probe(self, df: DataFrame, key_hash: str, how: str = "left_semi") -> DataFrame:
        """Return rows whose `key_hash` may be in the filter, or all other rows with "left_anti"."""
        bit_masks = _bit_mask_exprs(key_hash)
        all_bits_set = all_of(
            f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
        )
        condition = F.expr(
            f"{_block_index_expr(key_hash, self.blocks)} = _bloom_block AND {all_bits_set}"
        )
        return df.join(F.broadcast(self.table), condition, how)


def build_bloom_filter(
    keys_df: DataFrame, key_hash: str, num_keys: int
) -> BloomFilter | None:
    """Build a Bloom filter on the `key_hash` of `keys_df`, sized for `num_keys` distinct keys.

    The size is capped at the configured limit. Returns None if most absent keys would be false
    positives at that size.
    """
    max_blocks = (
        limits.MAX_BLOOM_FILTER_BYTES.of(keys_df.sparkSession) * 8 // _BLOCK_BITS
    )
    num_blocks = min(
        math.ceil(max(num_keys, 1) * _BITS_PER_KEY / _BLOCK_BITS), max_blocks
    )
    if num_blocks * _BLOCK_BITS <= num_keys * _MIN_BITS_PER_KEY:
        return None
    bit_masks = _bit_mask_exprs(key_hash)
    masks_df = project(
        keys_df, _bloom_block=_block_index_expr(key_hash, num_blocks), **bit_masks
    )
    agg_exprs = {word: f"bit_or({word})" for word in bit_masks}
    return BloomFilter(aggregate(masks_df, ["_bloom_block"], **agg_exprs), num_blocks)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key_hash: str, max_keys: int
) -> DataFrame:
    """Return the rows of `df` whose `key_hash` appears in `keys_df`, plus some false positives.

    `max_keys` is an upper bound on the row count of `keys_df`. If it is too large for
    `build_bloom_filter`, `df` is returned unfiltered.
    """
    bloom = build_bloom_filter(keys_df, key_hash, max_keys)
    return bloom.probe(df, key_hash) if bloom else df


def _block_index_expr(key_hash: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key_hash}), {num_blocks})"


def _bit_mask_exprs(key_hash: str) -> dict[str, str]:
    return {
        f"_bloom_{word_index}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * word_index}) & 63))"
        for word_index in range(_WORDS_PER_BLOCK)
    }
