"""Date expressions that are independent of the session time zone and date parser settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    when,
    year,
)

from musterbook.functions.labels import indicator

# Unlike $, \z does not match before a trailing carriage return. Year 0000 is not a valid calendar year.
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"

_SUNDAY, _SATURDAY = 1, 7


def parse_date(column: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format. Other formats and invalid dates return null."""
    date_str = col(column)
    iso_date_str = concat_ws(
        "-", date_str.substr(7, 4), date_str.substr(4, 2), date_str.substr(1, 2)
    )
    return (
        when(date_str.rlike(_YEAR_FIRST_PATTERN), date_str)
        .when(date_str.rlike(_DAY_FIRST_PATTERN), iso_date_str)
        .try_cast("date")
    )


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key, an integer in ``yyyyMMdd`` format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def age_at_event(
    birth_date: Column | str, event_date: Column | str, as_of: date
) -> Column:
    """Return the event year minus the birth year, ignoring birthdays. A null event date defaults to ``as_of``."""
    return coalesce(year(event_date), lit(as_of.year)) - year(birth_date)


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so differences count calendar months regardless of the day."""
    return year(date_col) * 12 + month(date_col) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for a :func:`month_number` value."""
    return last_day(make_date(floor(month_index / 12), month_index % 12 + 1, lit(1)))


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(date_col, dayofweek(date_col) - _SUNDAY)


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension columns. Weeks start on Sunday; days before the year's first Sunday are in week 0."""
    return {
        "date_id": date_key(date_col),
        "day_of_week": dayofweek(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "week_of_year": floor((dayofyear(date_col) + 7 - dayofweek(date_col)) / 7).cast(
            "int"
        ),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "quarter": quarter(date_col),
        "year": year(date_col),
        "is_weekend": indicator(dayofweek(date_col).isin(_SATURDAY, _SUNDAY)),
    }
