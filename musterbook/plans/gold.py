"""Gold layer transformations: the dimension, fact and aggregate tables of the star schema.

Tables are built on the natural key ``dli_number``. Surrogate keys require a shuffle, so
:func:`assign_surrogate_keys` adds them last, and only to tables that are written to storage.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    year,
    zeroifnull,
)

from musterbook import rules
from musterbook.functions.dates import age_at_event, calendar_attributes, date_key
from musterbook.functions.daysets import count_distinct_days
from musterbook.functions.labels import indicator, is_any_of
from musterbook.functions.literals import map_lookup
from musterbook.functions.numbers import rounded_mean, rounded_percentage
from musterbook.operators.aggregates import status_counts, summarize
from musterbook.operators.joins import enrich, lookup
from musterbook.operators.keys import add_surrogate_keys
from musterbook.operators.shaping import date_spine, drop_null_keys, create_literal_df
from musterbook.operators.timeline import latest_value
from musterbook.schemas import (
    DIM_CADET,
    DIM_CAMP,
    DIM_CERTIFICATE,
    DIM_DATE,
    DIM_RANK,
    Table,
)


def build_date_dimension(
    spark: SparkSession,
    start: date = rules.CALENDAR_START,
    end: date = rules.CALENDAR_END,
) -> DataFrame:
    dates_df = date_spine(spark, start, end, "calendar_date")
    return dates_df.withColumns(calendar_attributes("calendar_date")).select(
        *DIM_DATE.columns
    )


def build_rank_dimension(spark: SparkSession) -> DataFrame:
    ranks = enumerate(rules.RANK_TITLES.items(), start=1)
    return create_literal_df(
        spark,
        DIM_RANK.ddl,
        [(level, name, level, title) for level, (name, title) in ranks],
    )


def build_certificate_dimension(spark: SparkSession) -> DataFrame:
    certificates = enumerate(rules.CERTIFICATE_CATALOG.items(), start=1)
    rows = [(level, name, level, *details) for level, (name, details) in certificates]
    return create_literal_df(spark, DIM_CERTIFICATE.ddl, rows)


def build_camp_dimension(spark: SparkSession) -> DataFrame:
    camps = enumerate(rules.CAMP_CATALOG.items(), start=1)
    rows = [
        (key, name, title, int(name == rules.MANDATORY_CAMP), days)
        for key, (name, (title, days)) in camps
    ]
    return create_literal_df(spark, DIM_CAMP.ddl, rows)


def build_cadet_profiles(
    registration_df: DataFrame, postings_df: DataFrame, as_of: date
) -> DataFrame:
    """Return every registered cadet with their posting (if any), age at enrollment and active flag."""
    return enrich(registration_df, "dli_number", postings_df).withColumns(
        {
            "age_at_enrollment": age_at_event("date_of_birth", "joining_date", as_of),
            "is_active": 1
            - indicator(is_any_of("enrollment_status", rules.CLOSED_STATUSES)),
        }
    )


def get_current_ranks(ranks_df: DataFrame) -> DataFrame:
    """Return the latest rank, its assignment date and the number of ranks held for each cadet with a rank record."""
    return summarize(
        ranks_df,
        ["dli_number"],
        current_rank=coalesce(
            latest_value("rank_name", "assigned_date"), lit(rules.ENTRY_RANK)
        ),
        latest_rank_date=F.max("assigned_date"),
        ranks_held=count("*").cast("int"),
    )


def build_cadet_dimension(
    profiles_df: DataFrame,
    ranks_df: DataFrame,
    certificates_df: DataFrame,
    camps_df: DataFrame,
    annual_attendance_df: DataFrame,
) -> DataFrame:
    """Enrich cadet profiles with current rank, certificate status and activity counts.

    Any attempt marks a certificate as completed, including a failed one.
    """
    certificate_types = {"b_certificate_status": "B", "c_certificate_status": "C"}
    joined_df = enrich(
        profiles_df,
        "dli_number",
        get_current_ranks(ranks_df),
        summarize(
            certificates_df,
            ["dli_number"],
            **status_counts("certificate_type", certificate_types),
        ),
        summarize(camps_df, ["dli_number"], total_camp_count=count("*")),
        summarize(
            annual_attendance_df,
            ["dli_number"],
            total_attendance_records=F.sum("records"),
        ),
    )
    status_columns = {
        name: when(col(name) > 0, "Completed").otherwise("Not Completed")
        for name in certificate_types
    }
    defaults = {
        "current_rank": rules.ENTRY_RANK,
        "total_camp_count": 0,
        "total_attendance_records": 0,
    }
    return joined_df.withColumns(status_columns).fillna(defaults)


def _build_facts(
    silver_df: DataFrame, source_id_column: str, **measures: Column
) -> DataFrame:
    return (
        drop_null_keys(silver_df, ["dli_number"])
        .withColumnRenamed(source_id_column, "source_id")
        .withColumns(measures)
    )


def _lookup_key(label_column: str, catalog: Iterable[str]) -> Column:
    """Map a label to its key in the dimension built from ``catalog``, without a join. Unknown labels map to null."""
    return map_lookup(
        col(label_column),
        {name: key for key, name in enumerate(catalog, start=1)},
        "int",
    )


def build_attendance_facts(attendance_df: DataFrame) -> DataFrame:
    return _build_facts(
        attendance_df,
        "attendance_id",
        parade_date_id=date_key("parade_date"),
        is_late=indicator(col("late") == "Yes"),
        is_excused=indicator(col("excused") == "Yes"),
    ).drop("late", "excused")


def build_camp_facts(camps_df: DataFrame) -> DataFrame:
    return _build_facts(
        camps_df, "camp_id", camp_type_id=_lookup_key("camp_type", rules.CAMP_CATALOG)
    )


def build_rank_facts(ranks_df: DataFrame) -> DataFrame:
    # Silver has at most one row per cadet and rank level, which bounds the size of each window partition.
    latest_date = F.max("assigned_date").over(Window.partitionBy("dli_number"))
    return _build_facts(
        ranks_df,
        "rank_id",
        rank_id=_lookup_key("rank_name", rules.RANK_TITLES),
        assigned_date_id=date_key("assigned_date"),
        is_current_rank=indicator(col("assigned_date") == latest_date),
    )


def build_certificate_facts(certificates_df: DataFrame) -> DataFrame:
    return _build_facts(
        certificates_df,
        "certificate_id",
        certificate_id=_lookup_key("certificate_type", rules.CERTIFICATE_CATALOG),
        is_passed=indicator(~is_any_of("grade", rules.FAILING_GRADES)),
    )


def aggregate_annual_attendance(attendance_df: DataFrame) -> DataFrame:
    """Aggregate attendance records by cadet and year.

    The percentage divides Present rows by distinct days, so it can exceed 100 when a day has multiple rows.
    """
    statuses = {
        "present_count": "Present",
        "absent_count": "Absent",
        "leave_count": "Leave",
    }
    counts_df = summarize(
        attendance_df,
        ["dli_number", year("parade_date").alias("year")],
        records=count("*"),
        total_parades=count_distinct_days("parade_date"),
        **status_counts("attendance_status", statuses),
    )
    percentage = rounded_percentage(col("present_count"), col("total_parades"))
    return counts_df.withColumn("attendance_percentage", percentage)


def build_annual_metrics(
    annual_attendance_df: DataFrame,
    registration_df: DataFrame,
    camps_df: DataFrame,
    ranks_df: DataFrame,
) -> DataFrame:
    """Filter annual attendance to registered cadets and add camp and promotion counts for the same year."""
    return enrich(
        annual_attendance_df.join(registration_df, "dli_number", "left_semi"),
        ["dli_number", "year"],
        summarize(
            camps_df,
            ["dli_number", col("camp_year").alias("year")],
            camps_attended=count("*"),
        ),
        summarize(
            ranks_df,
            ["dli_number", year("assigned_date").alias("year")],
            ranks_held=count("*"),
        ),
    ).fillna(0, ["camps_attended", "ranks_held"])


def build_unit_summary(
    profiles_df: DataFrame, annual_attendance_df: DataFrame, ranks_df: DataFrame
) -> DataFrame:
    """Aggregate headcount, mean latest attendance percentage and promotions by unit, directorate and squadron.

    A missing attendance percentage counts as 0. Promotions are summed by unit and squadron, so the same total
    is repeated for each directorate that the squadron is listed under.
    """
    cadets_df = enrich(
        profiles_df,
        "dli_number",
        summarize(
            annual_attendance_df,
            ["dli_number"],
            latest=latest_value("attendance_percentage", "year"),
        ),
        summarize(ranks_df, ["dli_number"], ranks=count("*")),
    )
    summary_df = summarize(
        cadets_df,
        ["unit", "directorate", "squadron"],
        total_cadets=count("*"),
        active_cadets=count_if(col("is_active") == 1),
        completed_cadets=count_if(col("is_active") == 0),
        avg_attendance_percentage=rounded_mean(zeroifnull("latest"), 2),
        ranks=F.sum("ranks"),
    )
    squadron_totals_df = summarize(
        summary_df, ["unit", "squadron"], total_ranks_assigned=F.sum("ranks")
    )
    return (
        lookup(summary_df, squadron_totals_df, ["unit", "squadron"])
        .fillna(0, ["total_ranks_assigned"])
        .drop("ranks")
    )


def generate_cadet_ids(registration_df: DataFrame) -> DataFrame:
    """Generate a ``cadet_id`` surrogate key for each registered ``dli_number``."""
    return add_surrogate_keys(
        registration_df.select("dli_number"), "cadet_id", DIM_CADET.natural_key
    )


def join_cadet_ids(df: DataFrame, cadet_ids_df: DataFrame) -> DataFrame:
    """Add ``cadet_id`` (if the column is missing) and ``is_registered``. Rows for unregistered cadets are kept."""
    joined_df = (
        df if "cadet_id" in df.columns else lookup(df, cadet_ids_df, "dli_number")
    )
    return joined_df.withColumn("is_registered", indicator(isnotnull("cadet_id")))


def assign_surrogate_keys(
    df: DataFrame, table: Table, cadet_ids_df: DataFrame
) -> DataFrame:
    """Add any surrogate keys in the gold table's schema that are missing from ``df``."""
    (key,) = table.key
    if key != "cadet_id" and key not in df.columns:
        df = add_surrogate_keys(df, key, table.natural_key)
    return join_cadet_ids(df, cadet_ids_df) if "cadet_id" in table.columns else df
