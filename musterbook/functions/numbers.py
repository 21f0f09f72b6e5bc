"""Expressions for exact decimal arithmetic and for extracting numbers from keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    left,
    length,
    lit,
    lpad,
    nullifzero,
    overlay,
    regexp_replace,
    right,
    rpad,
    rtrim,
    signum,
    translate,
    when,
)

from musterbook.functions.literals import map_lookup
from musterbook.functions.text import extract_digits


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts and round half up to ``scale`` decimal places. A zero denominator returns null.

    Integer arithmetic rounds only once, whereas double or decimal division would round twice.
    """
    adjusted_numerator = numerator.cast("bigint") * (2 * 10**scale) + denominator
    unscaled_value = call_function(
        "div", adjusted_numerator, nullifzero(denominator.cast("bigint") * 2)
    )
    return unscaled_value * lit(Decimal(1).scaleb(-scale))


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as a ``decimal(5,2)``, rounded half up, or null on overflow (1000 or more)."""
    return rounded_ratio(part.cast("bigint") * 100, total, 2).try_cast("decimal(5,2)")


def rounded_mean(column: Column, scale: int) -> Column:
    """Aggregate decimals of the given ``scale`` into their exact mean, rounded half away from zero."""
    multiplier = 10**scale
    total = F.sum((column * multiplier).cast("bigint"))
    return signum(total).cast("int") * rounded_ratio(
        F.abs(total), count(column) * multiplier, scale
    )


def extract_key_number(key: Column | str, dropped: int) -> Column:
    """Extract a key's digits as one number, divide it by ``10 ** dropped`` and round half up.

    The result is a string of arbitrary length. A key without digits returns "0", and a null key returns null.
    """
    padded = concat(lit("0" * (dropped + 1)), extract_digits(key))
    integer_part = left(padded, length(padded) - dropped)
    # Add 1 with carry: increment the last digit that is not a 9 and replace the trailing 9s with zeros.
    prefix = rtrim(integer_part, lit("9"))
    incremented = overlay(
        prefix,
        translate(right(prefix, lit(1)), "012345678", "123456789"),
        length(prefix),
    )
    rounded = when(
        right(padded, lit(dropped)) >= "5", rpad(incremented, length(integer_part), "0")
    ).otherwise(integer_part)
    return regexp_replace(rounded, "^0+(?=.)", "")


def numeric_sort_key(number: Column) -> Column:
    """Return a length-prefixed string that sorts non-negative integers or digit strings in numeric order."""
    digits = number.cast("string")
    return concat(lpad(length(digits).cast("string"), 10, "0"), digits)


def label_by_last_digit(
    key: Column | str, labels: Mapping[int, str], default: str
) -> Column:
    """Assign a deterministic label based on a key's last digit. A key without digits is treated as ending in 0."""
    last_digit = right(concat(lit("0"), extract_digits(key)), lit(1))
    return coalesce(map_lookup(last_digit, labels), lit(default))


def bucketize(
    value: Column, upper_bounds: Column, labels: Sequence[str], default: str
) -> Column:
    """Return the label of the first element of the ``upper_bounds`` array that is >= ``value``, or else ``default``."""
    matches = (
        when(value <= upper_bounds[index], label) for index, label in enumerate(labels)
    )
    return coalesce(*matches, lit(default))
