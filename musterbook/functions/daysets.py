"""Day-of-year bitmaps for exact distinct day counts over groups within a single calendar year.

``count_distinct`` shuffles every distinct (group, day) pair and then shuffles again, and using it twice in one
aggregation multiplies the input rows. A year has at most 366 days, so its bitmap fits in six 64-bit words.
Like sums, bitmaps support map-side partial aggregation and can be rolled up further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    dayofyear,
    get,
    lit,
    shiftright,
    when,
)

_BITMAP_WORDS = 6


def day_bitmap_agg(date_col: Column | str) -> Column:
    """Aggregate non-null dates into a bitmap (an array of 64-bit words). A group's dates must be in the same year."""
    day_of_year = dayofyear(date_col)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), day_of_year % 64)
    word_index = shiftright(day_of_year, 6)
    return array(
        *(
            bit_or(when(word_index == index, bit_mask).otherwise(0))
            for index in range(_BITMAP_WORDS)
        )
    )


def day_bitmap_union_agg(bitmap: Column) -> Column:
    """Aggregate day bitmaps from the same year into their union."""
    return array(*(bit_or(bitmap[index]) for index in range(_BITMAP_WORDS)))


def bitmap_contains_day(bitmap: Column | str, date_col: Column | str) -> Column:
    """Check whether a day bitmap contains a date from the same year. A null bitmap returns false."""
    day_of_year = dayofyear(date_col)
    return bit_get(
        get(bitmap, shiftright(day_of_year, 6)), day_of_year % 64
    ).eqNullSafe(1)


def bitmap_day_count(bitmap: Column) -> Column:
    """Count the days set in a day bitmap."""
    return sum(bit_count(bitmap[index]) for index in range(_BITMAP_WORDS))


def count_distinct_days(date_col: Column | str) -> Column:
    """Count the distinct non-null dates per group. A group's dates must be in the same year."""
    return bitmap_day_count(day_bitmap_agg(date_col))
