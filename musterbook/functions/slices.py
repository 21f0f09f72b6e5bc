"""Partitioning schemes for stored tables, used to prune partitions on read and rewrite them individually on merge."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from musterbook.functions.literals import map_lookup


@dataclass(frozen=True)
class PartitionSpec:
    """Derives a table's partition ids from one of its columns. Null is a valid partition id.

    Attributes:
        number: maps a column value to its partition id.
        label: maps a partition id to a human-readable name.
        is_ordered: whether ``number`` is non-decreasing, so that a value range maps to a partition range.
        writers: the minimum number of write tasks per partition.
    """

    column: str
    number: Callable[[Column], Column]
    label: Callable[[Column], Column] = lambda partition_id: partition_id.cast("string")
    is_ordered: bool = True
    writers: int = 1

    def of_row(self) -> Column:
        return self.number(col(self.column)).cast("int")

    def writer_of_row(self) -> Column:
        """Return the row's writer index, hashing all but the last three characters of the partition column.

        This co-locates similar values, which improves compression.
        """
        if self.writers == 1:
            return lit(0)
        text = col(self.column).cast("string")
        return pmod(xxhash64(left(text, length(text) - 3)), lit(self.writers))

    def may_hold(
        self, partition_id: Column, lower_bound: object, upper_bound: object
    ) -> Column:
        """Check whether a partition may contain values from ``lower_bound`` to ``upper_bound``, inclusive."""
        lower_id = self.number(lit(lower_bound))
        upper_id = self.number(lit(upper_bound))
        if lower_bound == upper_bound:
            return partition_id.eqNullSafe(lower_id)
        return (
            partition_id.between(lower_id, upper_id) if self.is_ordered else lit(True)
        )


def partition_by_month(column: str) -> PartitionSpec:
    """Partition by the month of a date column, with ``yyyyMM`` partition ids."""

    def format_label(year_month: Column) -> Column:
        return when(
            year_month.isNotNull(),
            format_string("%04d-%02d", floor(year_month / 100), year_month % 100),
        )

    return PartitionSpec(
        column, lambda date_col: year(date_col) * 100 + month(date_col), format_label
    )


def partition_by_year(column: str) -> PartitionSpec:
    return PartitionSpec(column, year)


def partition_by_value(column: str) -> PartitionSpec:
    """Partition by the value of an integer column."""
    return PartitionSpec(column, lambda value: value)


def partition_by_label(column: str, labels: Sequence[str]) -> PartitionSpec:
    """Partition by label. Values not in ``labels`` go to the null partition."""
    id_to_label = dict(enumerate(labels, start=1))
    label_to_id = {label: partition_id for partition_id, label in id_to_label.items()}
    return PartitionSpec(
        column,
        lambda value: map_lookup(value, label_to_id, "int"),
        lambda n: map_lookup(n, id_to_label),
        is_ordered=False,
    )


def partition_by_key_range(column: str) -> PartitionSpec:
    """Range-partition by a string key's numeric suffix, with a million ids per range and at most 10,000 partitions.

    A batch of recent ids touches only a few partitions. Keys with fewer than seven trailing digits go to partition 0.
    """

    def get_partition_id(key: Column) -> Column:
        return zeroifnull(
            regexp_extract(key, r"([0-9]{1,4})[0-9]{6}\z", 1).try_cast("int")
        )

    return PartitionSpec(column, get_partition_id, is_ordered=False, writers=8)
