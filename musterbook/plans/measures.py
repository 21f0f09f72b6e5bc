"""Shared predicates and aggregate expressions for the silver attendance table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide


def is_present() -> Column:
    return col("attendance_status") == "Present"


def is_late() -> Column:
    return col("late") == "Yes"


def is_excused() -> Column:
    return col("excused") == "Yes"


def attendance_count_measures() -> dict[str, Column]:
    """Return aggregate expressions that count all attendance records and those marked Present."""
    return {"records": count("*"), "present_count": count_if(is_present())}


def sum_measures(*columns: str) -> dict[str, Column]:
    """Return sum expressions that roll up counts from a finer grain, keeping the column names."""
    return {column: F.sum(column) for column in columns}


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that match ``condition``."""
    return count_if(condition) / count("*")


def present_rate() -> Column:
    """Return ``present_count`` divided by ``records``, or null if there are no records."""
    return try_divide("present_count", "records")
