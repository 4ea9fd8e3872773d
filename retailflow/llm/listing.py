"""Join text rows to a lookup table while keeping unmatched rows out of the shuffle.

A small lookup table is broadcast. A larger one needs a shuffle join, so a split block Bloom filter
(Putze, Sanders and Singler, 2007) first removes most of the rows that cannot match. The filter is
a small table with one row per block: each key hashes to a block and sets one bit in every lane.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.joins import is_broadcastable
from retailflow.runtime import durable

# Caps the filter at 40 MB of values. The false positive rate is about 3% for up to 33 million keys.
# Beyond that the rate increases, which affects performance but not correctness.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 32
_LANES = range(4)
_LANE_BITS = 6


class LookupTable:
    """A narrow, materialised table to join with text rows on `keys`.

    Join keys must have the same types and order on both sides. Null keys match each other.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str) -> None:
        self._filter = (
            None if is_broadcastable(lookup_df) else _BloomFilter(lookup_df, keys)
        )
        self.rows = lookup_df.hint("merge" if self._filter else "broadcast")

    def candidates(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return the rows to join with `rows`: every match, plus possible false positives."""
        return self._filter.probe(texts, keys, "left_semi") if self._filter else texts

    def others(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return the rows excluded from `candidates`, which are guaranteed to have no match."""
        return (
            self._filter.probe(texts, keys, "left_anti")
            if self._filter
            else texts.limit(0)
        )


class _BloomFilter:
    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._blocks = min(MAX_BLOCKS, lookup_df.count() // KEYS_PER_BLOCK + 1)
        key_hash = F.xxhash64(*keys)
        lanes = [
            F.bit_or(_lane_bit_mask(key_hash, lane)).alias(f"lane_{lane}")
            for lane in _LANES
        ]
        self._table = durable(
            lookup_df.groupBy(self._block(key_hash).alias("block")).agg(*lanes)
        )

    def probe(self, texts: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join each row to its key's block, matching only if all of the key's bits are set."""
        key_hash = F.xxhash64(*(texts[key] for key in keys))
        condition = self._block(key_hash) == self._table["block"]
        for lane in _LANES:
            condition &= (
                self._table[f"lane_{lane}"].bitwiseAND(_lane_bit_mask(key_hash, lane))
                != 0
            )
        return texts.join(F.broadcast(self._table), condition, how)

    def _block(self, key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, _LANE_BITS * len(_LANES)) % self._blocks


def _lane_bit_mask(key_hash: Column, lane: int) -> Column:
    bit_index = F.shiftrightunsigned(key_hash, _LANE_BITS * lane).bitwiseAND(
        (1 << _LANE_BITS) - 1
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
