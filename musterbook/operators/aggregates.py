"""Grouped aggregations and star schema queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from musterbook.operators.joins import lookup
from musterbook.operators.shaping import labelled_union, create_literal_df


def summarize(
    rows: DataFrame, group_cols: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Return one row per group, with a column for each named aggregate. Empty ``group_cols`` yields exactly one row."""
    return rows.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def status_counts(column: str, statuses: Mapping[str, str]) -> dict[str, Column]:
    """Build a row count aggregate for each status. ``statuses`` maps output column names to status values."""
    return {name: count_if(col(column) == status) for name, status in statuses.items()}


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that meet the condition, returning 0 if there are none."""
    return zeroifnull(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def star_query(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    group_cols: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Join a fact table to its dimensions and aggregate. ``dimensions`` maps each join key to its dimension table.

    Fact rows with no match in a dimension are dropped.
    """
    for join_key, dimension_df in dimensions.items():
        fact_df = lookup(fact_df, dimension_df, join_key, "inner")
    return summarize(fact_df, group_cols, **measures)


def row_count_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``record_count`` of each table. Empty tables are reported with a count of 0."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_literal_df(
        spark, "table_name string, weight int", [(name, 0) for name in tables]
    )
    weights_df = labelled_union(
        {name: df.select(lit(1).alias("weight")) for name, df in tables.items()},
        "table_name",
    )
    return summarize(
        weights_df.union(zero_counts_df), ["table_name"], record_count=F.sum("weight")
    )
