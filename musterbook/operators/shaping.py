"""Projections, literal tables and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from musterbook.schemas import Table


def clean_columns(df: DataFrame, table: Table, **overrides: Column) -> DataFrame:
    """Apply ``overrides`` and trim the table's other string columns, leaving the rest unchanged."""
    trimmed_cols = {
        name: trim(name) for name, dtype in table.types.items() if dtype == "string"
    }
    return df.withColumns(trimmed_cols | overrides)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column. An empty string is a valid key."""
    return reduce(DataFrame.filter, map(isnotnull, keys), df)


def conform_to_schema(df: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Project onto the table's schema: order and cast the columns, fill defaults and add load timestamps.

    Existing load timestamp columns are kept. In ``table.bounded`` columns, values that do not fit the type become null.
    """
    defaults = {**table.defaults, **dict.fromkeys(table.stamps, loaded_at)}
    existing_cols = set(df.columns)

    def conform_column(name: str, dtype: str) -> Column:
        value = (
            lit(defaults[name])
            if name in defaults and name not in existing_cols
            else col(name)
        )
        return (
            value.try_cast(dtype) if name in table.bounded else value.cast(dtype)
        ).alias(name)

    types = table.types | dict.fromkeys(table.stamps, "timestamp")
    return df.select(*(conform_column(name, dtype) for name, dtype in types.items()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator column that explodes each row into one row per variant, so the input is read only once."""
    structs = (
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def melt(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` to long format, returning the ``keep`` columns, ``column_name`` and ``value``."""
    wide_df = df.select(*keep, *(value.alias(name) for name, value in values.items()))
    return wide_df.unpivot(list(keep), list(values), "column_name", "value")


def append_copies(df: DataFrame, condition: Column, **overrides: Column) -> DataFrame:
    """Append a copy of each row that meets the condition, with ``overrides`` applied to the copy."""
    copy_flags = when(condition, array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    updated_cols = {
        name: when(col("_copy"), value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return (
        df.withColumn("_copy", explode(copy_flags))
        .withColumns(updated_cols)
        .drop("_copy")
    )


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[object]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Spark knows its size and needs no Python worker to read it."""
    values = array(*(struct(*map(lit, row)) for row in rows)).cast(
        f"array<struct<{ddl}>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(values)).limit(len(rows))


def date_spine(
    spark: SparkSession, start: date, end: date, output_col: str
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    offsets_df = spark.range(0, (end - start).days + 1, 1, 1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias(output_col)
    )
