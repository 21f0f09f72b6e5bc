"""Operators for per-entity event timelines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from musterbook.operators.aggregates import summarize
from musterbook.operators.dedup import dedup_by_order
from musterbook.operators.joins import hash_lookup, lookup


def filter_after_start(
    events_df: DataFrame,
    parents_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    parent_cols: Sequence[str] = (),
    join_fn: Callable[..., DataFrame] = hash_lookup,
) -> DataFrame:
    """Return the events on or after their parent's start date, adding ``parent_cols`` from the parent.

    Orphans, and events with a null date on either side, are dropped. ``join_fn`` joins the events to their parents.
    """
    # Without coalesce, Spark infers a null check from the comparison and computes a derived date twice.
    has_started = coalesce(col(date_col) >= col(start_col), lit(False))
    start_dates_df = parents_df.select(
        *(
            column
            for column in parents_df.columns
            if column in (key, start_col, *parent_cols)
        )
    )
    return join_fn(events_df, start_dates_df, key, "inner", where=has_started).select(
        *events_df.columns, *parent_cols
    )


def clamp_to_start(
    events_df: DataFrame, parents_df: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Clamp event dates to be no earlier than their parent's start date, and add ``days_moved``.

    Orphans are dropped, and null event dates stay null.
    """
    clamped_date = when(col(date_col) < col(start_col), col(start_col)).otherwise(
        col(date_col)
    )
    joined_df = lookup(events_df, parents_df.select(key, start_col), key, "inner")
    return joined_df.withColumns(
        {date_col: clamped_date, "days_moved": datediff(clamped_date, date_col)}
    ).drop(start_col)


def filter_new_minimums(
    events_df: DataFrame, key: str, order: Sequence[str], level_col: str
) -> DataFrame:
    """Return each entity's first event and every later event that sets a new minimum level.

    Only the first event at each level can qualify, so the window processes at most one row per level.
    """
    first_events_df = dedup_by_order(events_df, [key, level_col], order)
    running_min = F.min(level_col).over(Window.partitionBy(key).orderBy(*order))
    return (
        first_events_df.withColumn("_best", running_min)
        .filter(col(level_col) == col("_best"))
        .drop("_best")
    )


def add_prior_min_level(
    events_df: DataFrame,
    key: str,
    order: Sequence[str],
    level_col: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum level among the entity's earlier events, or null for its first event.

    That level comes from an event that set a new minimum, and there is at most one of those per level. Each
    event is compared with this short list, so no task has to sort all events of an entity.
    """
    minimum_entry = struct(
        struct(*order).alias("position"), col(level_col).alias("level")
    )
    new_minimums_df = filter_new_minimums(events_df, key, order, level_col)
    min_history_df = summarize(
        new_minimums_df, [key], _milestones=collect_list(minimum_entry)
    )
    joined_df = lookup(events_df, min_history_df, key, null_safe=True)
    prior_minimums = F.filter(
        "_milestones", lambda entry: entry["position"] < struct(*order)
    )
    return joined_df.withColumn(output_col, array_min(prior_minimums["level"])).drop(
        "_milestones"
    )


def latest_value(value: Column | str, *order: Column | str) -> Column:
    """Return an aggregate that takes ``value`` from the last row by ``order``. Null sort keys count as the earliest."""
    return max_by(value, struct(*order))


def join_periods(
    events_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Point-in-time join each event to the entity's period that contains its date. Unmatched events get nulls.

    Periods must not overlap. ``start_col`` is inclusive and ``end_col`` exclusive; a null leaves that side unbounded.
    """
    has_started = isnull(start_col) | (col(start_col) <= col(date_col))
    is_before_end = isnull(end_col) | (col(date_col) < col(end_col))
    return lookup(events_df, periods_df, key, where=has_started & is_before_end)


def fill_gaps(
    series_df: DataFrame, key: str, date_col: str, step_days: int, counts: Sequence[str]
) -> DataFrame:
    """Add a row with zero ``counts`` for every missing time step between a key's first and last date.

    ``series_df`` has one row per key and date, so the date range bounds the size of each window partition.
    """
    next_date = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    gaps_df = series_df.withColumn(
        "_reach", zeroifnull(datediff(next_date, date_col) - step_days)
    )
    filled_df = gaps_df.withColumn(
        "_offset", explode(sequence(lit(0), "_reach", lit(step_days)))
    )
    zero_filled_cols = {
        name: when(col("_offset") == 0, col(name)).otherwise(0) for name in counts
    }
    return filled_df.withColumns(
        {date_col: date_add(date_col, "_offset"), **zero_filled_cols}
    ).drop("_reach", "_offset")
