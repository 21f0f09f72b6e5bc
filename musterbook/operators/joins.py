"""Skew-tolerant equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from musterbook.session import can_broadcast


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` that has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. Deduplicating the table by the join key just before,
    or aggregating by it afterwards, silently disables that optimization. Also joining on the key's hash gives the
    join its own partitioning, so that skewed partitions can always be split. Spark still broadcasts a table that
    it measures to be small.

    Args:
        on: the join keys. All other column names must differ between the two sides.
        where: an additional join condition on the other columns.
        null_safe: whether a null key matches a null key.
        hashed: whether to use a shuffled hash join, which avoids sorting ``rows``. A hot key then takes no memory even
            if it is not split. Each task's hash table cannot spill to disk, so ``table`` must be narrow.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{key}" for key in keys]
    _require_same_types(rows, table, keys)
    # A new column distinguishes this join's partitioning from that of the previous lookup. The hash itself would add
    # eight incompressible bytes to every shuffled row; this marker is nearly constant.
    partition_marker = xxhash64(*keys) == 0
    left_df = rows.withColumn("_our_hash", partition_marker)
    right_df = table.withColumn("_their_hash", partition_marker).withColumnsRenamed(
        dict(zip(keys, right_keys))
    )

    key_pairs = [(col(left), col(right)) for left, right in zip(keys, right_keys)]
    conditions = [
        xxhash64(*keys) == xxhash64(*right_keys),
        col("_our_hash") == col("_their_hash"),
    ]
    conditions += [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    if where is not None:
        conditions.append(where)
    # The hint would override a broadcast join, which also needs no sort and avoids the shuffle.
    if hashed and not (
        can_broadcast(right_df) or (how == "inner" and can_broadcast(left_df))
    ):
        right_df = right_df.hint("shuffle_hash")
    return left_df.join(right_df, conditions, how).drop(
        "_our_hash", "_their_hash", *right_keys
    )


hash_lookup = partial(lookup, hashed=True)


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    """Reject join keys of different types, whose equal values would hash differently and silently fail to match."""
    for key in keys:
        left_type = rows.schema[key].dataType
        right_type = table.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"cannot join {key} as {left_type.simpleString()} to {key} as {right_type.simpleString()}"
            )


def enrich(rows: DataFrame, on: str | list[str], *lookup_dfs: DataFrame) -> DataFrame:
    """Left join each of ``lookup_dfs``. Every side must have one row per key. All the joins share one partitioning."""
    return reduce(lambda acc, df: acc.join(df, on, "left"), lookup_dfs, rows)


def attach_aggregates(
    rows: DataFrame, child_df: DataFrame, on: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate ``child_df`` by the join key, then left join it to ``rows``. Rows without children get nulls."""
    aggregated_df = child_df.groupBy(on).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(rows, aggregated_df, on)
