"""Joins for corpus tables with arbitrary schemas and heavy skew, where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from musterbook.llm.frames import columns_except
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import union_all
from musterbook.sources.scratch import materialize


def enrich_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    output_cols: Mapping[str, Column],
    *,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``output_cols``, computed after a null-safe left join to ``lookup_df``.

    The columns of ``df`` are packed into a struct during the join to avoid name collisions. Existing columns with
    the same names as the output columns are replaced.

    Args:
        join_keys: maps each key column of ``lookup_df`` to the corresponding expression over ``df``.
        carry: additional expressions over ``df``, keyed by the aliases that ``output_cols`` use to reference them.
    """
    aliased_cols = (
        expr.alias(name) for name, expr in {**join_keys, **(carry or {})}.items()
    )
    packed_df = df.select(
        struct(*columns_except(df, output_cols)).alias("_row"), *aliased_cols
    )
    joined_df = lookup(packed_df, lookup_df, list(join_keys), null_safe=True)
    return joined_df.select(
        "_row.*", *(expr.alias(name) for name, expr in output_cols.items())
    )


def as_of_join(
    probes: DataFrame, versions: DataFrame, keys: Sequence[str], *, strict: bool
) -> DataFrame:
    """Add the latest ``version`` of each probe row's key as of its ``time``, or null if there is none.

    Both sides are unioned and evenly range-partitioned, so a hot key is spread over as many tasks as it needs and
    the work stays linear in its number of versions. A window forward-fills the latest version within each partition,
    and only one row per partition is carried over to later ones. Each side is read twice, once to sample the range
    boundaries.

    Args:
        probes: distinct rows with the keys, a ``time`` and any other columns. A null key or time never matches.
        versions: distinct rows with the keys, a ``time`` and a ``version`` struct, all non-null. Ties on ``time``
            resolve to the greatest ``version``.
        strict: if true, a version must be strictly earlier than the probe; otherwise equal times also match.
    """
    probe_order, version_order = (0, 1) if strict else (1, 0)
    sides = [
        probes.withColumn("_turn", lit(probe_order)),
        versions.withColumn("_turn", lit(version_order)),
    ]
    sort_cols = ["time", "_turn", "version"]
    # The hash acts as a salt, so probes with the same key and time can also be split across partitions.
    partitioned = union_all(sides).repartitionByRange(
        *keys, *sort_cols, xxhash64(*probes.columns)
    )
    staged = materialize(partitioned.withColumn("_range", spark_partition_id()))

    # Only a partition's last key can continue into later partitions, so this side has at most one row per partition.
    last = F.max(struct(*keys, "time", "version")).alias("last")
    boundaries = (
        staged.filter(col("_turn") == version_order)
        .groupBy("_range")
        .agg(last)
        .select("_range", "last.*")
    )
    carryover = boundaries.select(
        *keys,
        col("version").alias("_inherited"),
        col("_range").alias("_after"),
        lead("_range", default=2**31 - 1)
        .over(Window.partitionBy(*keys).orderBy("_range"))
        .alias("_until"),
    )

    fill_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = staged.withColumn(
        "version", F.last("version", ignorenulls=True).over(fill_window)
    )
    in_carry_range = (col("_range") > col("_after")) & (col("_range") <= col("_until"))
    joined = lookup(
        filled.filter(col("_turn") == probe_order),
        broadcast(carryover),
        keys,
        where=in_carry_range,
    )
    return joined.select(
        *probes.columns, coalesce("version", "_inherited").alias("version")
    )
