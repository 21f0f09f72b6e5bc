"""Constraint validation queries. Parquet does not enforce constraints, so loads run these before publishing."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import labelled_union


class IntegrityError(Exception):
    """Raised when a table violates a constraint required for publishing."""


def count_key_violations(
    key_dfs: Mapping[str, DataFrame], nullable: Collection[str] = ()
) -> DataFrame:
    """Return the ``count`` of duplicated or partly null key values in each named DataFrame of key columns.

    Keys without violations are omitted. Nulls are allowed in the keys named in ``nullable``.
    """

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        null_checks = () if name in nullable else map(isnull, df.columns)
        counts_df = summarize(df, df.columns, _rows=count("*"))
        return counts_df.filter(
            reduce(operator.or_, null_checks, col("_rows") > 1)
        ).select()

    return (
        labelled_union(
            {name: find_violations(name, df) for name, df in key_dfs.items()}, "key"
        )
        .groupBy("key")
        .count()
    )


def find_gapless_keys(key_dfs: Mapping[str, DataFrame]) -> set[str]:
    """Return the names of the single-column DataFrames that contain each integer from 1 to their row count once.

    Compares a 64-bit XOR checksum of the key hashes with that of the expected range, which avoids shuffling the rows.
    """

    def compute_checksums(dfs: Mapping[str, DataFrame]) -> set[tuple[str, int, int]]:
        numbers_df = labelled_union(
            {name: df.toDF("number") for name, df in dfs.items()}, "name"
        )
        checksum = bit_xor(xxhash64(col("number").cast("bigint")))
        return set(
            map(
                tuple,
                summarize(
                    numbers_df, ["name"], rows=count("*"), bits=checksum
                ).collect(),
            )
        )

    actual = compute_checksums(key_dfs) if key_dfs else set()
    expected_dfs = {
        name: key_dfs[name].sparkSession.range(
            1, row_count + 1, 1, row_count // 2**26 + 1
        )
        for name, row_count, _ in actual
    }
    return (
        {name for name, _, _ in actual & compute_checksums(expected_dfs)}
        if actual
        else set()
    )


def referential_integrity_counts(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row with the child's counts of rows, null foreign keys, orphaned rows and distinct orphaned keys.

    The child is aggregated by key first, so that only its distinct keys are joined.
    """
    key_counts_df = summarize(child_df, [foreign_key], _rows=count("*"))
    parent_keys_df = parent_df.select(
        col(parent_key).alias(foreign_key), lit(True).alias("_known")
    )
    is_orphan = isnotnull(foreign_key) & isnull("_known")
    return summarize(
        lookup(key_counts_df, parent_keys_df, foreign_key),
        [],
        row_count=zeroifnull(F.sum("_rows")),
        null_rows=sum_if(isnull(foreign_key), "_rows"),
        dangling_rows=sum_if(is_orphan, "_rows"),
        dangling_keys=count_if(is_orphan),
    )


@dataclass(frozen=True)
class ConstraintCheck:
    """A column-level check. ``condition`` is true for the rows that violate it."""

    column: str
    problem: str
    condition: Column
    max_length: int | None = None


def not_null_checks(columns: Sequence[str], problem: str) -> list[ConstraintCheck]:
    return [ConstraintCheck(column, problem, isnull(column)) for column in columns]


def max_length_checks(
    columns: Sequence[str], max_lengths: Mapping[str, int]
) -> list[ConstraintCheck]:
    """Build a check for each column that has a declared maximum length, measured in code points."""
    limits = {
        column: max_lengths[column] for column in columns if column in max_lengths
    }
    return [
        ConstraintCheck(column, "too_long", length(column) > limit, limit)
        for column, limit in limits.items()
    ]


def filter_invalid_rows(df: DataFrame, checks: Sequence[ConstraintCheck]) -> DataFrame:
    """Return the rows that fail any of the checks."""
    return df.filter(reduce(operator.or_, (check.condition for check in checks)))


def describe_violations(
    checks: Sequence[ConstraintCheck],
    describe: Callable[[ConstraintCheck], Column | str],
) -> Column:
    """Return an array with a description of each check that the row fails."""
    return array_compact(
        array(*(when(check.condition, describe(check)) for check in checks))
    )
