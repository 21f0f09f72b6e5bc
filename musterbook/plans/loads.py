"""Jobs that load a single table and return its stored rows.

``target`` is the warehouse directory; if omitted, the job writes to a scratch warehouse. Each load overwrites
the table and adds the load timestamp to the new rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from musterbook import rules
from musterbook import schemas as s
from musterbook.operators.aggregates import summarize
from musterbook.operators.joins import lookup
from musterbook.plans import certificates, gates, gold
from musterbook.plans.lineage import TableResolver
from musterbook.plans.refresh import write_gold_table
from musterbook.schemas import Table
from musterbook.session import run_concurrently
from musterbook.sources.layers import Snapshot, Warehouse
from musterbook.sources.scratch import materialize

_CADET_DEPENDENT_TABLES = [
    fk.table for fk in s.STAR_FOREIGN_KEYS if fk.parent is s.DIM_CADET
]


def _load_silver(
    spark: SparkSession, source: str, target: str | None, table: Table
) -> DataFrame:
    with Warehouse(spark, target).silver.load() as load:
        return load.replace(table, TableResolver(spark, source).derive(table))


def load_gold_tables(
    spark: SparkSession,
    source: str,
    target: str | None,
    tables: Sequence[Table],
    as_of: date = rules.AS_OF,
) -> Snapshot:
    """Load the given gold tables in a single transaction.

    Loading the cadet dimension regenerates its surrogate keys, so all stored tables that depend on it are reloaded
    too. Other loads use the stored dimension's keys or, if it does not exist yet, the keys it will be assigned.
    """
    with Warehouse(spark, target).gold.load() as load:
        resolver = TableResolver(spark, source, as_of, gold=load)
        if s.DIM_CADET in tables:
            tables = [
                *tables,
                *(
                    t
                    for t in (*s.FACTS, *s.SUMMARIES)
                    if load.has(t) and t not in tables
                ),
            ]
        if s.DIM_CADET in tables or not load.has(s.DIM_CADET):
            cadet_ids_df = gold.generate_cadet_ids(resolver[s.REGISTRATION])
        else:
            cadet_ids_df = load.read(s.DIM_CADET).select("cadet_id", "dli_number")
        if len(tables) > 1:
            materialize_tasks = [
                partial(materialize, cadet_ids_df),
                partial(resolver.reuse, s.ANNUAL_ATTENDANCE),
            ]
            cadet_ids_df, _ = run_concurrently(spark, materialize_tasks)
        elif s.UNIT_SUMMARY in tables and (
            source_resolver := TableResolver(spark, source)
        ).is_stored(s.ANNUAL_METRICS):
            # The stored annual metrics already contain every attendance percentage the unit summary needs.
            resolver.provide(s.ANNUAL_ATTENDANCE, source_resolver[s.ANNUAL_METRICS])

        run_concurrently(
            spark,
            (
                partial(write_gold_table, load, resolver, table, cadet_ids_df)
                for table in tables
            ),
        )
        if s.DIM_CADET in tables and (
            dependent_tables := [
                table for table in tables if table in _CADET_DEPENDENT_TABLES
            ]
        ):
            gates.validate_cadet_ids(load, dependent_tables)
        if tables_to_check := [
            table for table in tables if table.required or table.bounded
        ]:
            gates.record_findings(load, tables_to_check)
    return load


def _load_gold(
    spark: SparkSession,
    source: str,
    target: str | None,
    table: Table,
    as_of: date = rules.AS_OF,
) -> DataFrame:
    return load_gold_tables(spark, source, target, [table], as_of).read(table)


def silver_registration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate registrations by cadet and clean the text, gender, birth date, phone and college columns."""
    return _load_silver(spark, source, target, s.REGISTRATION)


def silver_unit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve each cadet's conflicting postings by status and clean the squadron, status and joining date."""
    return _load_silver(spark, source, target, s.POSTINGS)


def silver_attendance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate attendance by ID, normalize status values and drop records dated before the cadet joined."""
    return _load_silver(spark, source, target, s.ATTENDANCE)


def silver_camps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate camp participation records, normalize camp types and correct misspelled locations."""
    return _load_silver(spark, source, target, s.CAMPS)


def silver_ranks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build promotion histories with normalized rank names and no dates before joining, demotions or duplicates."""
    return _load_silver(spark, source, target, s.RANKS)


def silver_certificates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Grade certificate attempts on each year's attendance curve, and add a passing retry for each failure."""
    return _load_silver(spark, source, target, s.CERTIFICATES)


def certificate_year_repair(spark: SparkSession, source: str) -> DataFrame:
    """Return each certificate attempt's year before and after it is corrected to follow the course order."""
    resolver = TableResolver(spark, source)
    return certificates.repair_years(
        resolver[s.RAW_CERTIFICATES], resolver[s.POSTINGS]
    ).drop("source_grade")


def dim_cadet(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = rules.AS_OF,
) -> DataFrame:
    """Load the cadet dimension: registration, posting, current rank, certificates and activity counts.

    Surrogate keys are regenerated, and stored fact and aggregate tables are reloaded in the same transaction.
    Cadets with a missing name are kept and reported in the layer's ``findings`` table.
    """
    return _load_gold(spark, source, target, s.DIM_CADET, as_of)


def fct_attendance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the attendance fact table, with cadet and date keys and late and excused flags."""
    return _load_gold(spark, source, target, s.FCT_ATTENDANCE)


def fct_camp_participation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the camp participation fact table, with cadet and camp type keys."""
    return _load_gold(spark, source, target, s.FCT_CAMPS)


def fct_rank_assignment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the rank assignment fact table, with cadet, rank and date keys and a current rank flag."""
    return _load_gold(spark, source, target, s.FCT_RANKS)


def fct_certificate_achievement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the certificate fact table, including failed attempts, with cadet and certificate keys."""
    return _load_gold(spark, source, target, s.FCT_CERTIFICATES)


def agg_cadet_annual_metrics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load attendance percentage and parade, camp and promotion counts by cadet and year.

    A percentage of 1000 or more is stored as null and reported in the layer's ``findings`` table.
    """
    return _load_gold(spark, source, target, s.ANNUAL_METRICS)


def agg_unit_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load headcount, latest attendance and promotion counts by unit, directorate and squadron."""
    return _load_gold(spark, source, target, s.UNIT_SUMMARY)


def clustered_fact_write(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the attendance fact table clustered for date and cadet filters, and return a monthly summary.

    The table is partitioned by month, and each file is sorted by cadet and date to enable data skipping with
    Parquet statistics. This is the same fact table that all other jobs read.
    """
    facts_df = fct_attendance(spark, source, target)
    facts_df = facts_df.withColumns(
        {"year": year("parade_date"), "month": month("parade_date")}
    )
    group_keys = ["year", "month"]
    date_bounds = {
        "first_date": F.min("parade_date"),
        "last_date": F.max("parade_date"),
    }
    key_bounds = {"min_key": F.min("dli_number"), "max_key": F.max("dli_number")}
    # The distinct count shuffles one row per cadet and month, so keep the other measures out of that shuffle.
    record_stats_df = summarize(
        facts_df, group_keys, row_count=count("*"), **date_bounds
    )
    cadet_stats_df = summarize(
        facts_df.select(*group_keys, "dli_number").distinct(),
        group_keys,
        cadets=count("*"),
        **key_bounds,
    )
    return lookup(
        record_stats_df, cadet_stats_df, group_keys, "inner", null_safe=True
    ).select(*group_keys, "row_count", "cadets", *date_bounds, *key_bounds)
