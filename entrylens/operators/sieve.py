"""Bloom filter pre-filtering to avoid shuffling wide rows when few of them can match in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.runtime import materialise

WORDS = 2**19

# The low bits of a key's hash select a word. The six hash bits at each of these offsets select a bit in that word.
_BIT_SHIFTS = (40, 48, 56)


class BloomFilter:
    """A null-safe Bloom filter over the join keys of a lookup table.

    The filter has at most `WORDS` 64-bit words, so it can be broadcast regardless of the key count. More keys only add
    false positives, which the caller removes with an exact join. Every row is in either `candidates` or `others`.
    """

    def __init__(self, lookup: DataFrame, keys: Sequence[str]) -> None:
        key_hash = F.xxhash64(*keys)
        low_bit = F.lit(1).cast("bigint")
        word_index = F.pmod(key_hash, F.lit(WORDS))
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (
                F.call_function("shiftleft", low_bit, position)
                for position in bit_positions
            ),
        )
        words = lookup.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        self._words = F.broadcast(materialise(words, "sieve"))
        self._is_set = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.col("_bits")) == bitmask
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the lookup, plus any false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the lookup."""
        return df.join(self._words, self._is_set, "left_anti")
