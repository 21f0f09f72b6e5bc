"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.frames import let

_NUM_ROUNDS = 10


class FeistelCipher:
    """An alternating Feistel network whose two halves are the digits at even and odd positions.

    Each round adds a keyed SHA-256 hash of one half to the other, digit by digit and modulo each digit's radix. Every
    round is invertible, so the cipher permutes exactly the numbers with those radices and needs no cycle walking.

    Args:
        key: the secret key that determines the permutation.
        inverse: whether to apply the inverse permutation.
    """

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._sign = -1 if inverse else 1

    def __call__(self, digits: Column, radices: Column, tweak: Column | str) -> Column:
        """Permute an array of digits. Different tweaks or radices give independent permutations."""
        rounds = lit(list(range(_NUM_ROUNDS))[:: self._sign])

        def permute(bases: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, position: position % 2 != round_index % 2
                )
                hash_inputs = (
                    lit(self._key),
                    round_index,
                    bases.cast("string"),
                    fixed_half.cast("string"),
                    lit(tweak),
                )

                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, position: Column) -> Column:
                        offset = pmod(xxhash64(digest, position), bases[position]).cast(
                            "int"
                        )
                        shifted = pmod(digit + self._sign * offset, bases[position])
                        return when(position % 2 == round_index % 2, shifted).otherwise(
                            digit
                        )

                    return transform(state, shift_digit)

                return let(sha2(concat_ws("|", *hash_inputs), 256), shift_digits)

            return aggregate(rounds, digits.cast("array<int>"), apply_round)

        return let(radices.cast("array<int>"), permute)
