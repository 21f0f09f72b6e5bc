"""Audits of how cleaning changes or drops raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
    year,
)

from musterbook import schemas as s
from musterbook.operators.aggregates import summarize
from musterbook.operators.dedup import flag_first
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import explode_variants, labelled_union, union_all
from musterbook.operators.timeline import add_prior_min_level
from musterbook.plans import certificates, silver
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import attendance_count_measures
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse
from musterbook.sources.scratch import materialize

QUARANTINE = Table(
    "attendance_quarantine",
    f"{s.RAW_ATTENDANCE.ddl}, reason string",
    stamps=("dwh_create_date",),
)


def _outcome_deltas(
    df: DataFrame,
    from_outcome: str | None,
    to_outcome: Column,
    count_expr: Column | None = None,
) -> DataFrame:
    """Return signed counts that move rows from one outcome to another. ``count_expr`` defaults to ``count(*)``."""
    counts = summarize(
        df,
        [to_outcome.alias("outcome")],
        rows=count("*") if count_expr is None else count_expr,
    )
    increments = {"outcome": col("outcome"), "rows": col("rows")}
    decrements = {"outcome": lit(from_outcome), "rows": -col("rows")}
    return (
        counts.select(explode_variants(increments, decrements))
        if from_outcome
        else counts
    )


def _count_attendance_outcomes(
    deduplicated: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count deduplicated attendance by rejection reason, cadet and year, for both reconciliation and grading."""
    classified = silver.standardize_attendance(
        silver.add_attendance_rejection_reason(deduplicated, postings)
    )
    group_keys = ["rejection", "dli_number", year("parade_date").alias("year")]
    return materialize(summarize(classified, group_keys, **attendance_count_measures()))


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile raw and silver row counts by outcome: kept, dropped for a given reason, or added as an exam retry.

    Rows with a key start as superseded, and each cleaning step reassigns the rows that reach it. The outcomes
    therefore account for every raw row without having to compute the discarded duplicates.
    """
    tables = TableResolver(spark, source)
    postings = tables.reuse(s.POSTINGS)
    kept_outcome = lit("kept")
    deduplicated = {feed: silver.winners(tables[feed], feed) for feed in s.FEEDS}
    attendance_counts = _count_attendance_outcomes(
        deduplicated[s.RAW_ATTENDANCE], postings
    )
    rank_records = silver.rank_records(deduplicated[s.RAW_RANKS], postings)
    graded = certificates.clean_certificates(
        tables[s.RAW_CERTIFICATES],
        postings,
        attendance_counts.filter(isnull("rejection")),
    )

    deltas_by_feed = {
        feed: [_outcome_deltas(df, "superseded", kept_outcome)]
        for feed, df in deduplicated.items()
    }
    deltas_by_feed[s.RAW_ATTENDANCE] = [
        _outcome_deltas(
            attendance_counts,
            "superseded",
            coalesce("rejection", kept_outcome),
            F.sum("records"),
        )
    ]
    deltas_by_feed[s.RAW_RANKS] = [
        _outcome_deltas(deduplicated[s.RAW_RANKS], "superseded", lit("no_unit")),
        _outcome_deltas(rank_records, "no_unit", lit("not_promotion")),
        _outcome_deltas(
            silver.filter_promotions(rank_records), "not_promotion", kept_outcome
        ),
    ]
    deltas_by_feed[s.RAW_CERTIFICATES].append(
        _outcome_deltas(graded, None, lit("retry_added"), F.sum("is_retry"))
    )

    def build_feed_deltas(feed: Table) -> DataFrame:
        initial_outcome = when(isnull(*feed.key), "null_key").otherwise("superseded")
        return union_all(
            [
                _outcome_deltas(tables[feed], None, initial_outcome),
                *deltas_by_feed[feed],
            ]
        )

    deltas = labelled_union(
        {feed.name: build_feed_deltas(feed) for feed in s.FEEDS}, "table_name"
    )
    return summarize(deltas, ["table_name", "outcome"], row_count=F.sum("rows")).filter(
        col("row_count") > 0
    )


def attendance_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw attendance records that cleaning drops, with a reason for each, for manual correction."""
    tables = TableResolver(spark, source)
    dedup_order = silver.get_dedup_order(s.RAW_ATTENDANCE)
    flagged = flag_first(
        tables[s.RAW_ATTENDANCE], [trim("attendance_id")], dedup_order, "is_winner"
    )
    reason = (
        when(isnull("attendance_id"), "null_key")
        .when(~col("is_winner"), "superseded")
        .otherwise(col("rejection"))
    )
    classified = silver.add_attendance_rejection_reason(
        flagged, tables[s.POSTINGS]
    ).withColumn("reason", reason)
    with Warehouse(spark, target).silver.load() as load:
        return load.replace(QUARANTINE, classified.filter(isnotnull("reason")))


def rank_timeline_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each rank record's date adjustment and classify it as a first rank, promotion, repeat or demotion."""
    tables = TableResolver(spark, source)
    rank_records = silver.rank_records(
        silver.winners(tables[s.RAW_RANKS], s.RAW_RANKS), tables[s.POSTINGS]
    )
    with_prior_level = add_prior_min_level(
        rank_records, "dli_number", silver.RANK_ORDER, "rank_level", "best_prior_level"
    )
    level = col("rank_level")
    best_prior_level = col("best_prior_level")
    change_type = (
        when(best_prior_level.isNull(), "first")
        .when(level < best_prior_level, "promotion")
        .when(level == best_prior_level, "repeat")
        .otherwise("demotion")
    )
    return with_prior_level.select(
        *s.RANKS.columns,
        level,
        "days_moved",
        best_prior_level,
        change_type.alias("verdict"),
    )


def grade_override_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare the examiners' grades with the curved grades that override them, by passing year."""
    tables = TableResolver(spark, source)
    repaired = certificates.repair_years(tables[s.RAW_CERTIFICATES], tables[s.POSTINGS])
    graded = certificates.grade_on_curve(repaired, tables[s.ANNUAL_ATTENDANCE])
    group_keys = ["passing_year", "source_grade", col("grade").alias("curve_grade")]
    grade_pair_counts = summarize(graded, group_keys, attempts=count("*"))
    yearly_totals = summarize(
        grade_pair_counts, ["passing_year"], total=F.sum("attempts")
    )
    with_totals = lookup(
        grade_pair_counts, yearly_totals, "passing_year", null_safe=True
    )
    return with_totals.withColumn("share_of_year", col("attempts") / col("total")).drop(
        "total"
    )
