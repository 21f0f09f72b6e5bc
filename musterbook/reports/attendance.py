"""Parade attendance reports.

Attendance records are aggregated by day, week or year before any window function is applied, so window partition
sizes are bounded by the date range, regardless of how many records a cadet or unit has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    year,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.dates import month_number, week_start
from musterbook.functions.daysets import (
    day_bitmap_agg,
    count_distinct_days,
    bitmap_contains_day,
)
from musterbook.incremental.postings import build_posting_history
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.joins import enrich, lookup
from musterbook.operators.ranking import top_n_with_ties
from musterbook.operators.shaping import drop_null_keys
from musterbook.operators.timeline import fill_gaps, join_periods, latest_value
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import (
    is_excused,
    is_late,
    is_present,
    attendance_count_measures,
)
from musterbook.sources.scratch import materialize

WEEKS_PER_YEAR = 52
MONTHS_PER_QUARTER = 3


def weekly_turnout_trend(
    spark: SparkSession, source: str, rolling_weeks: int = 8
) -> DataFrame:
    """Return weekly attendance per unit, including empty weeks, with a rolling rate and its prior-year value."""
    attendance = TableResolver(spark, source).posted_attendance("unit")
    attendance = attendance.filter(
        col("parade_date").between(rules.CALENDAR_START, rules.CALENDAR_END)
    )
    weekly = summarize(
        attendance,
        ["unit", week_start("parade_date").alias("week_start")],
        **attendance_count_measures(),
    )
    weekly = fill_gaps(
        weekly, "unit", "week_start", step_days=7, counts=["records", "present_count"]
    )

    unit_window = Window.partitionBy("unit").orderBy("week_start")
    rolling_window = unit_window.rowsBetween(1 - rolling_weeks, Window.currentRow)
    rate = try_divide(
        F.sum("present_count").over(rolling_window),
        F.sum("records").over(rolling_window),
    )
    prior_year_rate = lag("rolling_rate", WEEKS_PER_YEAR).over(unit_window)
    return weekly.withColumn("rolling_rate", rate).withColumn(
        "rolling_rate_year_ago", prior_year_rate
    )


def absence_streaks(spark: SparkSession, source: str, min_length: int = 3) -> DataFrame:
    """Find each cadet's streaks of consecutive absences. A streak is open if it includes their latest parade."""
    daily = summarize(
        TableResolver(spark, source)[s.ATTENDANCE],
        ["dli_number", "parade_date"],
        attended=bool_or(is_present()),
        excused=bool_or(is_excused()),
    )
    cadet_window = Window.partitionBy("dli_number").orderBy("parade_date")
    # Gaps and islands: absences in the same streak share the same running count of attended days.
    with_streak_ids = daily.withColumns(
        {
            "run": count_if("attended").over(cadet_window),
            "is_last": lead("parade_date").over(cadet_window).isNull(),
        }
    )
    streaks = summarize(
        with_streak_ids.filter(~col("attended")),
        ["dli_number", "run"],
        streak_start=F.min("parade_date"),
        streak_end=F.max("parade_date"),
        missed_parades=count("*").cast("int"),
        excused_parades=count_if("excused").cast("int"),
        is_open=bool_or("is_last"),
    )
    return streaks.filter(col("missed_parades") >= min_length).drop("run")


def parade_roll_gaps(
    spark: SparkSession, source: str, min_cadets: int = 5
) -> DataFrame:
    """Find parades where a serving cadet has no valid attendance record. Attendance percentages ignore these gaps.

    A date counts as a unit's parade if at least ``min_cadets`` of its cadets have a record. A cadet's service period
    runs from their first record to their last. Each service year is joined to the unit's parades in that year (at
    most 366), and the join emits only the gaps.
    """
    attendance = drop_null_keys(
        TableResolver(spark, source).posted_attendance("unit"), ["unit"]
    )
    cadet_years = summarize(
        attendance,
        ["dli_number", "unit", year("parade_date").alias("year")],
        days=day_bitmap_agg("parade_date"),
        first=F.min("parade_date"),
        last=F.max("parade_date"),
    )
    cadet_years = materialize(cadet_years)
    has_record = bitmap_contains_day("days", "parade_date")

    recorded_days = cadet_years.withColumn(
        "parade_date", explode(sequence("first", "last"))
    ).filter(has_record)
    unit_days = summarize(
        recorded_days, ["unit", "year", "parade_date"], cadets_on_roll=count("*")
    )
    parades = unit_days.filter(col("cadets_on_roll") >= min_cadets)

    service = summarize(
        cadet_years, ["dli_number", "unit"], first=F.min("first"), last=F.max("last")
    )
    service = service.withColumn("year", explode(sequence(year("first"), year("last"))))
    service = enrich(
        service,
        ["dli_number", "year"],
        cadet_years.select("dli_number", "year", "days"),
    )

    is_missing = col("parade_date").between(col("first"), col("last")) & ~has_record
    gaps = lookup(service, parades, ["unit", "year"], "inner", where=is_missing)
    return gaps.select("dli_number", "parade_date", "unit", "cadets_on_roll")


def top_cadets_per_unit(spark: SparkSession, source: str, top_n: int = 3) -> DataFrame:
    """Return the top cadets per unit and year by most days present, then fewest days late. Ties share a place."""
    tables = TableResolver(spark, source)
    cadet_years = summarize(
        tables[s.ATTENDANCE].filter(is_present()),
        ["dli_number", year("parade_date").alias("year")],
        present_days=count_distinct_days("parade_date"),
        late_days=count_distinct_days(when(is_late(), col("parade_date"))),
    )
    cadets = drop_null_keys(tables[s.CADETS], ["unit"]).select(
        "dli_number", "full_name", "unit"
    )
    candidates = lookup(cadet_years, cadets, "dli_number", "inner")
    score_columns = ["present_days", "late_days"]
    order_by = [desc("present_days"), asc("late_days")]
    top_cadets = top_n_with_ties(
        candidates, ["unit", "year"], score_columns, order_by, top_n
    )
    return top_cadets.select(
        "unit", "year", "place", "dli_number", "full_name", *score_columns
    )


def _ceil_to_day(timestamp_column: str) -> Column:
    """Round a timestamp up to a date. A timestamp at midnight keeps its own date."""
    day = to_date(timestamp_column)
    return when(
        day.cast("timestamp_ntz") < col(timestamp_column), date_add(day, 1)
    ).otherwise(day)


def attendance_by_posting(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each attendance record to the cadet's unit as of the start of the parade date.

    ``moved_records`` counts the records attributed to a unit other than the cadet's current one.
    """
    tables = TableResolver(spark, source)
    history = build_posting_history(tables[s.POSTINGS], tables[s.POSTING_UPDATES])
    periods = history.select(
        "dli_number",
        "unit",
        _ceil_to_day("valid_from").alias("since"),
        _ceil_to_day("valid_to").alias("until"),
    )
    # Drop postings that were never in effect at midnight, leaving at most one per cadet per day.
    periods = periods.filter(coalesce(col("since") < col("until"), lit(True)))
    current_unit = latest_value("unit", "since").over(Window.partitionBy("dli_number"))
    periods = periods.withColumn("has_moved", ~col("unit").eqNullSafe(current_unit))

    daily = summarize(
        tables[s.ATTENDANCE],
        ["dli_number", "parade_date"],
        **attendance_count_measures(),
    )
    return summarize(
        join_periods(daily, periods, "dli_number", "parade_date", "since", "until"),
        ["unit", year("parade_date").alias("year")],
        records=F.sum("records"),
        cadets=count_distinct("dli_number"),
        present_count=F.sum("present_count"),
        moved_records=sum_if(col("has_moved"), "records"),
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each join-year cohort that attended a parade in each quarter of the course."""
    tables = TableResolver(spark, source)
    join_year = year("joining_date").alias("join_year")
    months_served = month_number("parade_date") - month_number("joining_date")
    quarter = floor(months_served / MONTHS_PER_QUARTER).cast("int")

    present = tables.posted_attendance("joining_date").filter(
        is_present() & (months_served < rules.COURSE_MONTHS)
    )
    retained = summarize(
        present,
        [join_year, quarter.alias("quarter_no")],
        retained_cadets=count_distinct("dli_number"),
    )
    cohorts = summarize(
        drop_null_keys(tables[s.POSTINGS], ["joining_date"]),
        [join_year],
        cohort_size=count("*"),
    )
    quarters = explode(lit(list(range(rules.COURSE_MONTHS // MONTHS_PER_QUARTER))))
    cohort_quarters = cohorts.withColumn("quarter_no", quarters).join(
        retained, ["join_year", "quarter_no"], "left"
    )
    cohort_quarters = cohort_quarters.fillna(0, ["retained_cadets"])
    return cohort_quarters.withColumn(
        "retention", col("retained_cadets") / col("cohort_size")
    )
