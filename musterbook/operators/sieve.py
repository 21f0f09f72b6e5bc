"""Bloom filter prefiltering, which reduces shuffle volume when few rows match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from musterbook.operators.joins import lookup
from musterbook.sources.scratch import materialize

# A Bloom filter has at most 2**20 64-bit words, regardless of key count. Each key sets up to three bits of one word.
WORD_BITS = 20
_BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, small enough to broadcast. Null is treated as a regular key value.

    There are no false negatives, but the false positive rate grows with the number of keys. Matches must therefore
    be verified by an exact step, so that a saturated filter affects only performance, never the result.
    """

    def __init__(self, keys: DataFrame):
        word_index, mask = _bloom_word_and_mask(keys.columns)
        self._types = [dtype for _, dtype in keys.dtypes]
        self._words = materialize(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )

    def split(
        self, rows: DataFrame, key: Sequence[Column | str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches. Each output reads ``rows`` separately."""
        if (types := [dtype for _, dtype in rows.select(*key).dtypes]) != self._types:
            raise TypeError(
                f"cannot look for keys of {self._types} among keys of {types}"
            )
        word_index, mask = _bloom_word_and_mask(key)
        probed_df = rows.join(
            broadcast(self._words), word_index == col("_word"), "left"
        )
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
            ~might_match
        ).drop("_word", "_bits")

    def catch(self, rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(rows, key)[0]


def _bloom_word_and_mask(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (call_function("shiftleft", one, position) for position in positions)
    return shiftrightunsigned(key_hash, 64 - WORD_BITS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join in which few rows match, shuffling only the possible matches.

    Both inputs are read twice.
    """
    candidates_df, unmatched_df = BloomFilter(lookup_df.select(*on)).split(rows, on)
    return lookup(candidates_df, lookup_df, on, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )
