"""Window functions for skewed groups that are too large for a single task.

A standard window processes each group in one task. :class:`RangePartitionedWindow` range-partitions the rows
into evenly sized partitions, so a large group is spread across many tasks. Each function is computed within
each partition and then adjusted using a summary with one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from musterbook.sources.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedFunction:
    """A window function evaluated over range partitions in three steps.

    Attributes:
        summary: Takes the sort key and returns a partial aggregate for one partition.
        carry: Takes that aggregate and a window over the group's partitions, and returns the value to carry
            into each partition from the others.
        result: Takes the carried value and a window over the partition's rows, and returns each row's value.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, WindowSpec], Column]


def _offset_function(
    value: Column, boundary_agg: Callable, offset_func: Callable
) -> RangePartitionedFunction:
    # Wrap the value in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = struct(value.alias("value"))
    return RangePartitionedFunction(
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, group_window: offset_func(summary).over(group_window),
        result=lambda carry, local_window: coalesce(
            offset_func(wrapped).over(local_window), carry
        )["value"],
    )


def lag_value(value: Column) -> RangePartitionedFunction:
    """Compute the previous row's value, or null for the first row of a group."""
    return _offset_function(value, max_by, lag)


def lead_value(value: Column) -> RangePartitionedFunction:
    """Compute the next row's value, or null for the last row of a group."""
    return _offset_function(value, min_by, lead)


def running_total(value: Column) -> RangePartitionedFunction:
    """Compute the cumulative sum up to and including the current row. ``value`` must not be null."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    return RangePartitionedFunction(
        summary=lambda _: F.sum(value),
        carry=lambda summary, group_window: F.sum(summary).over(
            group_window.rowsBetween(*frame)
        )
        - summary,
        result=lambda carry, local_window: carry
        + F.sum(value).over(local_window.rowsBetween(*frame)),
    )


def group_total(value: Column) -> RangePartitionedFunction:
    """Compute the sum of ``value`` over the entire group."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RangePartitionedFunction(
        summary=lambda _: F.sum(value),
        carry=lambda summary, group_window: F.sum(summary).over(
            group_window.rowsBetween(*frame)
        ),
        result=lambda carry, _: carry,
    )


@dataclass(frozen=True)
class RangePartitionedWindow:
    """A window grouped by ``keys`` and sorted by ``order`` (ascending, nulls first). The order must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the partition ID as ``_range``.

        Spark samples the range boundaries, so the result is materialized to keep the IDs stable.
        """
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned_df.withColumn("_range", spark_partition_id()))

    def apply(self, df: DataFrame, **functions: RangePartitionedFunction) -> DataFrame:
        """Add one column per function. ``df`` must be the output of :meth:`split`, optionally filtered."""
        keyed_df = df.withColumn("_piece", struct(*self.keys, "_range"))
        sort_key = struct(*self.order)
        group_window = Window.partitionBy(
            *(col("_piece")[key] for key in self.keys)
        ).orderBy("_piece._range")
        local_window = Window.partitionBy("_piece").orderBy(*self.order)

        summary_df = keyed_df.groupBy("_piece").agg(
            *(func.summary(sort_key).alias(name) for name, func in functions.items())
        )
        carry_df = summary_df.withColumns(
            {
                name: func.carry(col(name), group_window)
                for name, func in functions.items()
            }
        )
        result_columns = {
            name: func.result(col(name), local_window)
            for name, func in functions.items()
        }
        return (
            keyed_df.join(carry_df, "_piece").withColumns(result_columns).drop("_piece")
        )
