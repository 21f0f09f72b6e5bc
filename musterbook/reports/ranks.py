"""Rank and promotion reports. Silver has at most one rank per cadet and level, which bounds window partition sizes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    year,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.dates import month_end, month_number
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.shaping import append_copies, drop_null_keys
from musterbook.operators.timeline import join_periods
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import is_late, is_present, present_rate


def _rank_history_window() -> WindowSpec:
    return Window.partitionBy("dli_number").orderBy("assigned_date")


def build_rank_periods(ranks: DataFrame) -> DataFrame:
    """Add ``ended_date``, the start of the cadet's next rank. A null ``assigned_date`` means an unbounded start."""
    return ranks.withColumn(
        "ended_date", lead("assigned_date").over(_rank_history_window())
    )


def days_in_rank(
    spark: SparkSession, source: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Return each rank's validity period and duration in days. A cadet's latest rank is measured up to ``as_of``."""
    periods = build_rank_periods(
        TableResolver(spark, source)[s.RANKS]
    ).withColumnRenamed("rank_id", "source_id")
    end_date = coalesce("ended_date", greatest("assigned_date", lit(as_of)))
    return periods.withColumn("days_in_rank", datediff(end_date, "assigned_date"))


def rank_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count promotions per rank transition, with the minimum, median and maximum days to promotion.

    The exact median is computed from pre-aggregated frequencies per duration rather than individual promotions.
    """
    ranks = build_rank_periods(TableResolver(spark, source)[s.RANKS]).withColumn(
        "to_rank", lead("rank_name").over(_rank_history_window())
    )
    days_to_promotion = datediff("ended_date", "assigned_date").alias("wait")
    group_keys = [col("rank_name").alias("from_rank"), "to_rank", days_to_promotion]
    return summarize(
        summarize(ranks.filter(isnotnull("ended_date")), group_keys, cadets=count("*")),
        ["from_rank", "to_rank"],
        promotions=F.sum("cadets"),
        dated_promotions=sum_if(isnotnull("wait"), "cadets"),
        min_days=F.min("wait"),
        median_days=percentile("wait", 0.5, col("cadets")),
        max_days=F.max("wait"),
    )


def attendance_by_rank_held(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate attendance and lateness by year and by the cadet's rank as of the parade date."""
    tables = TableResolver(spark, source)
    periods = build_rank_periods(tables[s.RANKS])
    attendance = join_periods(
        tables[s.ATTENDANCE],
        periods,
        "dli_number",
        "parade_date",
        "assigned_date",
        "ended_date",
    )
    return summarize(
        attendance.fillna(rules.ENTRY_RANK, ["rank_name"]),
        [year("parade_date").alias("year"), "rank_name"],
        records=count("*"),
        cadets=count_distinct("dli_number"),
        present_count=count_if(is_present()),
        late_count=count_if(is_late()),
    ).withColumn("present_rate", present_rate())


def rank_strength_by_month(
    spark: SparkSession, source: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """Return the month-end headcount of serving cadets per rank and directorate, up to ``as_of``.

    The feeds have no leaving date, so cadets are assumed to serve for the length of the course. Cadets who hold a
    rank over the same month range are pre-aggregated before the range is exploded into months.
    """
    tables = TableResolver(spark, source)
    cadets = drop_null_keys(tables[s.POSTINGS], ["joining_date"]).select(
        "dli_number", "directorate", "joining_date"
    )
    periods = build_rank_periods(tables[s.RANKS]).withColumn(
        "step", row_number().over(_rank_history_window())
    )
    # A cadet holds the entry rank until their first dated rank assignment.
    cadet_ranks = append_copies(
        cadets.join(periods, "dli_number", "left"),
        (col("step") == 1) & isnotnull("assigned_date"),
        rank_name=lit(None),
        assigned_date=lit(None),
        ended_date=col("assigned_date"),
    ).fillna(rules.ENTRY_RANK, ["rank_name"])

    join_month = month_number("joining_date")
    assigned_month = month_number("assigned_date")
    start = greatest(
        join_month, assigned_month, month_number(lit(rules.CALENDAR_START))
    )
    stop = least(
        join_month + rules.COURSE_MONTHS,
        month_number("ended_date"),
        month_number(lit(as_of) + 1),
    )
    group_keys = ["directorate", "rank_name", start.alias("first"), stop.alias("stop")]
    month_ranges = summarize(
        cadet_ranks.filter(start < stop),
        group_keys,
        holders=count("*"),
        promoted=count_if(assigned_month == start),
    )

    monthly = month_ranges.withColumn(
        "month", explode(sequence("first", col("stop") - 1))
    )
    return summarize(
        monthly,
        [month_end(col("month")).alias("month_end"), "directorate", "rank_name"],
        cadets=F.sum("holders"),
        newly_ranked=sum_if(col("month") == col("first"), "promoted"),
    )
