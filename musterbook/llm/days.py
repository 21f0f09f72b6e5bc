"""A keyed permutation of the dates from 1900 to 2099, implemented as a column expression.

Ambiguous dates (day of month <= 12) and unambiguous dates are permuted separately. That distinction alone determines
whether a slash-separated date is parsed day-first or month-first, so a pseudonym is always parsed in the same field
order as the original date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    date_add,
    datediff,
    day,
    floor,
    lit,
    month,
    sequence,
    transform,
    when,
    year,
)

from musterbook.llm.feistel import FeistelCipher
from musterbook.llm.frames import let

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_MONTHS, _LATE_DAYS = 2400, 44_249
# Ambiguous (early) dates fill their cipher domain exactly. Unambiguous (late) dates leave one value unused.
_EARLY_RADICES = [160, 180]
_LATE_RADICES = [177, 250]


def permute_day(date_col: Column, cipher: FeistelCipher) -> Column:
    """Return the pseudonym of a date between ``FIRST_DAY`` and ``LAST_DAY``, inclusive."""
    is_ambiguous = day(date_col) <= 12
    month_index = _month_number(date_col)
    unambiguous_rank = datediff(date_col, lit(FIRST_DAY)) - 12 * (month_index + 1)
    rank = when(is_ambiguous, 12 * month_index + day(date_col) - 1).otherwise(
        unambiguous_rank
    )
    radices = when(is_ambiguous, lit(_EARLY_RADICES)).otherwise(lit(_LATE_RADICES))

    def cycle_walk(current_rank: Column, is_first: Column) -> Column:
        """Encrypt the rank on the first pass, and again only if it mapped to the one unused value."""
        digits = cipher(
            array(floor(current_rank / radices[1]), current_rank % radices[1]),
            radices,
            "date",
        )
        next_rank = let(
            digits, lambda encrypted: encrypted[0] * radices[1] + encrypted[1]
        )
        return when(is_first | (current_rank == _LATE_DAYS), next_rank).otherwise(
            current_rank
        )

    def rank_to_date(permuted_rank: Column) -> Column:
        return when(is_ambiguous, _ambiguous_date_from_rank(permuted_rank)).otherwise(
            _unambiguous_date_from_rank(permuted_rank)
        )

    return aggregate(lit([True, False]), rank, cycle_walk, rank_to_date)


def _month_number(date_col: Column) -> Column:
    return 12 * (year(date_col) - FIRST_DAY.year) + month(date_col) - 1


def _ambiguous_date_from_rank(rank: Column) -> Column:
    return date_add(add_months(lit(FIRST_DAY), (rank / 12).cast("int")), rank % 12)


def _unambiguous_date_from_rank(rank: Column) -> Column:
    """Return the unambiguous date with the given rank.

    Month lengths vary so little that a linear estimate of the month is off by at most one.
    """

    def get_candidate_date(month_index: Column) -> Column:
        candidate = date_add(lit(FIRST_DAY), rank + 12 * (month_index + 1))
        return when(
            (_month_number(candidate) == month_index) & (day(candidate) > 12), candidate
        )

    estimated_month = (rank * _MONTHS / _LATE_DAYS).cast("int")
    return array_max(
        transform(
            sequence(estimated_month - 1, estimated_month + 1), get_candidate_date
        )
    )
