"""Deduplication and duplicate detection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from musterbook.operators.joins import lookup
from musterbook.operators.sieve import BloomFilter

Columns = Sequence[Column | str]


def _is_first(keys: Columns, order: Columns) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1


def dedup_by_order(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Keep the first row for each key, sorted by ``order``.

    Spark also applies the row number filter before the shuffle, so each input partition shuffles at most
    one row per key, however many duplicates it contains.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Columns
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible duplicates and rows whose key is definitely unique. Only the keys are shuffled."""
    keys_df = rows.select(*keys).toDF(*(f"_key_{i}" for i in range(len(keys))))
    return BloomFilter(
        find_duplicate_keys(keys_df, keys_df.columns).drop("row_count")
    ).split(rows, keys)


def dedup_sparse(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate like :func:`dedup_by_order`, optimized for a large table with few duplicate keys.

    The input is read three times, but most rows are neither sorted nor shuffled. A single-partition input is
    shuffled in full, since that shuffle parallelizes the downstream steps.
    """
    if rows.rdd.getNumPartitions() <= 1:
        return dedup_by_order(rows, keys, order)
    candidates_df, unique_df = split_duplicate_candidates(rows, keys)
    return unique_df.unionByName(dedup_by_order(candidates_df, keys, order))


def flag_first(
    rows: DataFrame, keys: Columns, order: Columns, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for exactly one row per key, the first by ``order``.

    All rows are kept, so a hot key cannot be reduced before the shuffle. Keys are salted with the input
    partition ID instead: rows are ranked within each salt, then only the first rows are ranked across salts.
    """
    salted_df = rows.withColumn("_salt", spark_partition_id())
    salted_df = salted_df.withColumn("_finalist", _is_first([*keys, "_salt"], order))
    second_pass_salt = when(~col("_finalist"), col("_salt"))
    flagged_df = salted_df.withColumn(
        output_col, col("_finalist") & _is_first([*keys, second_pass_salt], order)
    )
    return flagged_df.drop("_salt", "_finalist")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are treated as equal."""
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that share a non-null key with another row."""
    return lookup(rows, find_duplicate_keys(rows, keys), keys, "left_semi")
