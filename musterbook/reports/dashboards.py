"""Dashboard summary metrics and drill-down records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    year,
)

from musterbook import schemas as s
from musterbook.functions.numbers import rounded_mean
from musterbook.functions.slices import partition_by_key_range
from musterbook.operators.aggregates import star_query, summarize
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import union_all
from musterbook.operators.sieve import sparse_lookup
from musterbook.operators.windows import RangePartitionedWindow, running_total
from musterbook.plans.lineage import TableResolver
from musterbook.plans.loads import load_gold_tables
from musterbook.plans.measures import sum_measures
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse
from musterbook.sources.scratch import materialize

SERVICE_RECORDS = Table(
    "service_records",
    "dli_number string, event_no bigint, event_type string, source_id string, event_year int, event_date date, "
    "label string, detail string",
    key=("dli_number", "event_no"),
    slicing=partition_by_key_range("dli_number"),
    order_by=("dli_number", "event_no"),
)

# Sort order for events on the same date.
EVENT_TYPES = ("rank", "parade", "camp", "certificate", "retry")


def summary_dashboard(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each unit's headcount, annual attendance and year-over-year attendance change.

    Reads only the two stored summaries and the cadet dimension, all from the same published snapshot. If neither
    ``source`` nor ``target`` contains them, they are first loaded into ``target``.
    """
    required_tables = (s.DIM_CADET, *s.SUMMARIES)
    warehouse = Warehouse(spark, target)
    snapshots = (
        layer.snapshot() for layer in (warehouse.gold, Warehouse(spark, source).gold)
    )
    gold = next(
        (snapshot for snapshot in snapshots if all(map(snapshot.has, required_tables))),
        None,
    )
    gold = gold or load_gold_tables(spark, source, warehouse.folder, required_tables)

    # A cadet has at most one row per year, which bounds the window partition size.
    prior_year_window = (
        Window.partitionBy("cadet_id").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = col("attendance_percentage") - F.max("attendance_percentage").over(
        prior_year_window
    )
    unit_keys = ["directorate", "unit"]
    annual_metrics = star_query(
        gold.read(s.ANNUAL_METRICS).withColumn("change", yoy_change),
        {"cadet_id": gold.read(s.DIM_CADET).select("cadet_id", *unit_keys)},
        [*unit_keys, "year"],
        cadets=count("*"),
        **sum_measures("camps_attended", "ranks_held"),
        avg_attendance_percentage=rounded_mean(col("attendance_percentage"), 2).cast(
            "decimal(5,2)"
        ),
        compared_cadets=count("change"),
        improved_cadets=count_if(col("change") > 0),
        declined_cadets=count_if(col("change") < 0),
        avg_change=rounded_mean(col("change"), 2).cast("decimal(5,2)"),
    )
    headcounts = summarize(
        gold.read(s.UNIT_SUMMARY),
        unit_keys,
        **sum_measures("total_cadets", "active_cadets"),
    )
    return lookup(annual_metrics, headcounts, unit_keys, null_safe=True)


def cadet_service_record(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each registered cadet's promotions, parades, camps and certificate attempts as a numbered event history.

    Events are ordered by year, then by date with nulls last. The table is range-partitioned by cadet and sorted, so
    ``read(SERVICE_RECORDS, between=(key, key))`` scans little data. The number of events per cadet is unbounded, so
    the window is range-partitioned too.
    """
    tables = TableResolver(spark, source)
    if not tables.is_stored(s.FCT_ATTENDANCE):
        tables.reuse(s.ATTENDANCE)

    def select_events(
        fact: Table, event_type: Column | str, **columns: Column | str
    ) -> DataFrame:
        aliased = (
            (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in columns.items()
        )
        df = tables[fact] if fact is s.FCT_ATTENDANCE else tables.reuse(fact)
        return df.select(
            "dli_number", "source_id", lit(event_type).alias("event_type"), *aliased
        )

    def build_date_columns(date_column: str) -> dict[str, Column | str]:
        return {"event_year": year(date_column), "event_date": date_column}

    attempt_type = when(col("is_retry") == 1, "retry").otherwise("certificate")
    events = union_all(
        [
            select_events(
                s.FCT_RANKS,
                "rank",
                **build_date_columns("assigned_date"),
                label="rank_name",
            ),
            select_events(
                s.FCT_ATTENDANCE,
                "parade",
                **build_date_columns("parade_date"),
                label="attendance_status",
            ),
            select_events(
                s.FCT_CAMPS,
                "camp",
                event_year="camp_year",
                label="camp_type",
                detail="camp_location",
            ),
            select_events(
                s.FCT_CERTIFICATES,
                attempt_type,
                event_year="passing_year",
                label="certificate_type",
                detail="grade",
            ),
        ]
    )
    sort_keys = {
        "undated": isnull("event_date"),
        "turn": array_position(lit(list(EVENT_TYPES)), col("event_type")),
    }
    window = RangePartitionedWindow(
        ["dli_number"], ["event_year", "undated", "event_date", "turn", "source_id"]
    )
    cadet_keys = events.select("dli_number").distinct()
    unregistered = materialize(
        cadet_keys.join(tables.registered_keys(), "dli_number", "left_anti")
    )
    partitioned = window.split(
        sparse_lookup(events, unregistered, ["dli_number"], "left_anti").withColumns(
            sort_keys
        )
    )
    with Warehouse(spark, target).mart("service_records").load() as load:
        return load.replace(
            SERVICE_RECORDS, window.apply(partitioned, event_no=running_total(lit(1)))
        )
