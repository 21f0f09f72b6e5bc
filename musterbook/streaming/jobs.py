"""Streaming jobs. Each processes a streaming DataFrame into stored tables and returns their state.

Arrival order, batch boundaries and restarts do not change the result. ``source`` supplies the postings, which
are assumed to be static. For ``every`` see :func:`musterbook.streaming.runner.run_incremental_stream`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    trim,
    zeroifnull,
)

from musterbook import schemas as s
from musterbook.functions.dates import parse_date
from musterbook.functions.slices import (
    partition_by_key_range,
    partition_by_month,
    partition_by_year,
)
from musterbook.incremental.attendance import merge_attendance, signed_entries
from musterbook.incremental.ledger import (
    ATTENDANCE_LEDGER,
    RANK_LEDGER,
    Ledger,
    Turnover,
)
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import labelled_union, union_all
from musterbook.plans import bronze, gold, silver
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import is_excused, is_late, is_present
from musterbook.schemas import Table
from musterbook.sources.layers import LoadTransaction, Warehouse
from musterbook.sources.scratch import materialize
from musterbook.streaming.runner import upsert_aggregates, run_incremental_stream

DAILY_ATTENDANCE = Table(
    "daily_turnout",
    "unit string, parade_date date, records bigint, present_count bigint, late_count bigint, excused_count bigint",
    key=("unit", "parade_date"),
    slicing=partition_by_year("parade_date"),
)
CURRENT_RANKS = Table(
    "current_ranks",
    "dli_number string, current_rank string, latest_rank_date date, ranks_held int",
    key=("dli_number",),
    slicing=partition_by_key_range("dli_number"),
    order_by=("dli_number",),
)
# A copy of the deduplicated rank records, partitioned by cadet so that a batch can look up its cadets' rank history.
CADET_RANK_RECORDS = replace(
    RANK_LEDGER.table,
    name="cadet_rank_records",
    slicing=partition_by_key_range("dli_number"),
    order_by=("dli_number",),
)
REPORTING_LAG = Table(
    "reporting_lag",
    "received_date date, entries bigint, undated_entries bigint, overdue_entries bigint, max_lag_days int",
    key=("received_date",),
)
SEEN_UPDATES = Table(
    "seen_updates",
    f"{s.ATTENDANCE_UPDATES.ddl}, received_date date",
    key=tuple(s.ATTENDANCE_UPDATES.columns),
    slicing=partition_by_month("received_date"),
    order_by=("received_date",),
)

# An attendance entry is overdue if it arrives more than this many days after the parade.
GRACE_DAYS = 7


def stream_bronze_landing(
    lines: DataFrame, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Ingest CSV lines into bronze, quarantine malformed ones, and return load statistics per feed."""
    layer = Warehouse(lines.sparkSession, target).bronze
    run_incremental_stream(
        lines,
        layer,
        "landing",
        lambda load, batch: bronze.land_lines(batch, load.append),
        every,
    )

    snapshot = layer.snapshot()
    loaded_by_feed = {
        feed.name: snapshot.read(table).select(
            "file_name", bronze.null_cells(feed).alias("nulls")
        )
        for feed, table in bronze.LANDED.items()
    }
    return summarize(
        union_all(
            [
                labelled_union(loaded_by_feed, "feed"),
                snapshot.read(bronze.REJECTED_LINES),
            ]
        ),
        ["feed"],
        loaded_rows=count_if(isnull("reason")),
        rejected_rows=count("reason"),
        files=count_distinct("file_name"),
        null_cells=zeroifnull(F.sum("nulls")),
    )


def stream_silver_attendance(
    entries: DataFrame, source: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Upsert raw attendance entries into silver, no matter how late a superseding row for an ID arrives."""
    resolver = TableResolver(entries.sparkSession, source)
    layer = Warehouse(entries.sparkSession, target).silver
    resolver.reuse(s.POSTINGS)
    run_incremental_stream(
        entries, layer, "attendance", partial(merge_attendance, tables=resolver), every
    )
    return layer.read(s.ATTENDANCE)


def _make_ledger_batch_handler(
    ledger: Ledger, apply_changes: Callable[..., None], postings: DataFrame
) -> Callable[[LoadTransaction, DataFrame], None]:
    """Return a handler that merges each batch into the ledger and passes the changes to ``apply_changes``."""
    return lambda load, batch: ledger.turn_over(
        load, batch, partial(apply_changes, load, postings)
    )


def _update_daily_attendance(
    load: LoadTransaction, postings: DataFrame, turnover: Turnover
) -> None:
    increments_df = summarize(
        signed_entries(turnover, postings, "unit"),
        DAILY_ATTENDANCE.key,
        records=F.sum("sign"),
        present_count=sum_if(is_present(), "sign"),
        late_count=sum_if(is_late(), "sign"),
        excused_count=sum_if(is_excused(), "sign"),
    )
    upsert_aggregates(load, DAILY_ATTENDANCE, increments_df, size="records")


def stream_daily_turnout(
    entries: DataFrame, source: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain attendance counts per unit and parade date. Superseded entries are retracted from the counts."""
    spark = entries.sparkSession
    mart = Warehouse(spark, target).mart("daily_turnout")
    postings = TableResolver(spark, source).reuse(s.POSTINGS)
    run_incremental_stream(
        entries,
        mart,
        "turnout",
        _make_ledger_batch_handler(
            ATTENDANCE_LEDGER, _update_daily_attendance, postings
        ),
        every,
    )
    return mart.read(DAILY_ATTENDANCE)


def _update_ranks(
    load: LoadTransaction, postings: DataFrame, turnover: Turnover
) -> None:
    cadet_key = trim("dli_number")
    added_df, superseded_df = (
        df.withColumn("dli_number", cadet_key)
        for df in (turnover.winners, turnover.displaced)
    )
    load.merge(CADET_RANK_RECORDS, added_df, removed=superseded_df)
    affected_cadets_df = (
        added_df.unionByName(superseded_df).select("dli_number").dropna().distinct()
    )
    records = lookup(
        load.read_near(CADET_RANK_RECORDS, affected_cadets_df),
        affected_cadets_df,
        "dli_number",
        "left_semi",
    )
    ranks_df = gold.get_current_ranks(
        silver.filter_promotions(silver.rank_records(records, postings))
    )
    ranks_df = materialize(affected_cadets_df.join(ranks_df, "dli_number", "left"))
    load.merge(
        CURRENT_RANKS,
        ranks_df.filter(isnotnull("ranks_held")),
        removed=ranks_df.filter(isnull("ranks_held")),
    )


def stream_current_rank(
    records: DataFrame, source: str, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain each cadet's current rank from raw rank records.

    A backdated record can invalidate later promotions, so the rank history is recomputed for every cadet with an
    added or superseded record.
    """
    spark = records.sparkSession
    mart = Warehouse(spark, target).mart("current_ranks")
    postings = TableResolver(spark, source).reuse(s.POSTINGS)
    run_incremental_stream(
        records,
        mart,
        "ranks",
        _make_ledger_batch_handler(RANK_LEDGER, _update_ranks, postings),
        every,
    )
    return mart.read(CURRENT_RANKS)


def _update_lag(load: LoadTransaction, batch: DataFrame) -> None:
    batch = batch.withColumn("received_date", col("received_at").cast("date"))
    # Duplicates have the same received_at, so files outside the batch's date range can be skipped.
    date_range = batch.agg(F.min("received_date"), F.max("received_date")).first()
    seen_df = load.read(SEEN_UPDATES, between=tuple(date_range))
    new_df = load.append(
        SEEN_UPDATES,
        lookup(
            batch.distinct(), seen_df, SEEN_UPDATES.key, "left_anti", null_safe=True
        ),
    )
    lag_days = datediff("received_date", parse_date("parade_date"))
    increments_df = summarize(
        new_df.withColumn("lag", lag_days),
        REPORTING_LAG.key,
        entries=count("*"),
        undated_entries=count_if(isnull("lag")),
        overdue_entries=count_if(col("lag") > GRACE_DAYS),
        max_lag_days=F.max("lag"),
    )
    upsert_aggregates(
        load, REPORTING_LAG, increments_df, size="entries", peaks=("max_lag_days",)
    )


def stream_reporting_lag(
    updates: DataFrame, target: str | None = None, every: str | None = None
) -> DataFrame:
    """Track the count and lag of late-arriving attendance entries per received date. Duplicates count once."""
    mart = Warehouse(updates.sparkSession, target).mart("reporting_lag")
    run_incremental_stream(updates, mart, "lag", _update_lag, every)
    return mart.read(REPORTING_LAG)
