"""Checks for the warehouse's declared constraints: unique keys, required columns, foreign keys and column widths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
    year,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.operators.aggregates import status_counts, summarize
from musterbook.operators.dedup import dedup_by_order, find_duplicate_rows
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import (
    drop_null_keys,
    explode_variants,
    labelled_union,
    melt,
    union_all,
)
from musterbook.plans import gates, refresh
from musterbook.plans.lineage import TableResolver
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse

# Minimum and maximum plausible age at enrollment.
ENROLLMENT_AGE_RANGE = (12, 30)

# Service records dated before this year are considered implausible.
EARLIEST_YEAR = 2000


def find_duplicate_key_rows(raw: DataFrame, feed: Table) -> DataFrame:
    """Return the distinct raw rows whose trimmed key (``key_value``) is duplicated, with their count in ``copies``."""
    keyed = drop_null_keys(raw, feed.key).withColumn("key_value", trim(*feed.key))
    return summarize(
        find_duplicate_rows(keyed, ["key_value"]),
        ["key_value", *feed.columns],
        copies=count("*"),
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in each feed, distinguishing exact duplicates from conflicting rows."""
    tables = TableResolver(spark, source)

    def find_feed_duplicates(feed: Table) -> DataFrame:
        return find_duplicate_key_rows(tables[feed], feed).select(
            "key_value", col(*feed.key).alias("spelling"), "copies"
        )

    return summarize(
        labelled_union(
            {feed.name: find_feed_duplicates(feed) for feed in s.FEEDS}, "table_name"
        ),
        ["table_name", "key_value"],
        row_count=F.sum("copies"),
        distinct_rows=count("*"),
        key_spellings=count_distinct("spelling"),
    )


def check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count null and blank values in the feeds' required columns. Only nulls fail the check."""
    tables = TableResolver(spark, source)

    def count_missing_values(feed: Table) -> DataFrame:
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
                count_if(trim(column) == "").alias("blank_count"),
            )
            for column in feed.required
        )
        return summarize(tables[feed], [], verdicts=array(*column_stats)).select(
            inline("verdicts")
        )

    counts = labelled_union(
        {feed.name: count_missing_values(feed) for feed in s.FEEDS}, "table_name"
    )
    return counts.withColumn("passed", col("null_count") == 0)


def check_orphan_cadets(spark: SparkSession, source: str) -> DataFrame:
    """List cadet keys that appear in a feed but are missing from the registration or postings feed.

    A single aggregation counts rows per key across all six feeds, checking all ten relationships without a join.
    """
    tables = TableResolver(spark, source)
    keys_by_feed = {
        feed.name: tables[feed].select(trim("dli_number").alias("dli_number"))
        for feed in s.FEEDS
    }
    all_keys = drop_null_keys(labelled_union(keys_by_feed, "feed"), ["dli_number"])
    counts = summarize(
        all_keys,
        ["dli_number"],
        **status_counts("feed", {name: name for name in keys_by_feed}),
    )
    relationships = (
        {
            "child_table": lit(child.name),
            "parent_table": lit(parent.name),
            "dli_number": col("dli_number"),
            "child_rows": col(child.name),
            "parent_rows": col(parent.name),
        }
        for parent in (s.RAW_REGISTRATION, s.RAW_POSTINGS)
        for child in s.FEEDS
        if child is not parent
    )
    is_orphan = (col("child_rows") > 0) & (col("parent_rows") == 0)
    return (
        counts.select(explode_variants(*relationships))
        .filter(is_orphan)
        .drop("parent_rows")
    )


def check_star_links(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned values for every foreign key from a gold table to a dimension.

    An orphaned cadet key raises ``IntegrityError``; others, such as dates outside the date dimension, only warn.
    If the source has no gold layer, one is built in scratch storage first.
    """
    gold = Warehouse(spark, source).gold.snapshot()
    if not all(map(gold.has, s.GOLD)):
        with Warehouse(spark).gold.load() as gold:
            refresh.write_gold(
                gold, TableResolver(spark, refresh.ensure_silver_tables(spark, source))
            )
    return gates.validate_foreign_keys(gold, s.STAR_FOREIGN_KEYS)


def check_column_widths(spark: SparkSession, source: str) -> DataFrame:
    """Find cleaned values that exceed the declared width of their silver column."""
    tables = TableResolver(spark, source)
    tables.reuse(s.ATTENDANCE)
    return union_all(
        gates.collect_findings(tables[table], table) for table in s.SILVER
    ).drop("problem")


def check_plausible_dates(
    spark: SparkSession, source: str, as_of: date = rules.AS_OF
) -> DataFrame:
    """List silver rows whose date or year is well formed but implausible, such as the placeholder 1900-01-01.

    Each value is labelled with the first match among ``too_early``, ``in_future``, ``before_joining`` and
    ``unlikely_age``. Joining dates that are themselves implausible are not used for comparison.
    """
    tables = TableResolver(spark, source, as_of)
    postings = tables.reuse(s.POSTINGS)
    tables.reuse(s.ATTENDANCE)
    plausible_postings = postings.filter(
        col("joining_date").between(date(EARLIEST_YEAR, 1, 1), as_of)
    )
    joining_years = plausible_postings.select(
        "dli_number", year("joining_date").alias("join_year")
    )
    min_age, max_age = ENROLLMENT_AGE_RANGE

    def find_implausible(
        table: Table,
        column: str,
        min_year: int = EARLIEST_YEAR,
        **joining_checks: Column,
    ) -> DataFrame:
        df = (
            lookup(tables[table], joining_years, "dli_number")
            if joining_checks
            else tables[table]
        )
        lower_bound, upper_bound = (
            (date(min_year, 1, 1), as_of)
            if table.types[column] == "date"
            else (min_year, as_of.year)
        )
        checks = {
            "too_early": col(column) < lower_bound,
            "in_future": col(column) > upper_bound,
            **joining_checks,
        }
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).alias("row_key"),
            lit(column).alias("column_name"),
            col(column).cast("string").alias("value"),
            coalesce(
                *(when(condition, problem) for problem, condition in checks.items())
            ).alias("problem"),
        ).dropna(subset="problem")

    birth_year = year("date_of_birth")
    is_unlikely_age = coalesce(
        ~(col("join_year") - birth_year).between(min_age, max_age),
        as_of.year - birth_year < min_age,
    )
    return union_all(
        [
            find_implausible(s.POSTINGS, "joining_date"),
            find_implausible(s.ATTENDANCE, "parade_date"),
            find_implausible(s.RANKS, "assigned_date"),
            find_implausible(
                s.CAMPS, "camp_year", before_joining=col("camp_year") < col("join_year")
            ),
            find_implausible(
                s.CERTIFICATES,
                "passing_year",
                before_joining=col("passing_year") < col("join_year"),
            ),
            find_implausible(
                s.REGISTRATION,
                "date_of_birth",
                EARLIEST_YEAR - max_age,
                unlikely_age=is_unlikely_age,
            ),
        ]
    )


def unit_hierarchy_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find units with postings whose directorate or group differs from the unit's most common one.

    These postings split a unit across groups in every hierarchy rollup. Each ``level`` is checked independently,
    ignoring nulls. Ties for the most common parent are broken by name.
    """
    levels = {level: col(level) for level in ("directorate", "group_name")}
    unit_parents = melt(
        TableResolver(spark, source)[s.POSTINGS], levels, ["unit"]
    ).toDF("unit", "level", "parent")
    parent_counts = summarize(
        unit_parents.dropna(), unit_parents.columns, cadets=count("*")
    )
    most_common = dedup_by_order(
        parent_counts, ["unit", "level"], [desc("cadets"), "parent"]
    )
    most_common = most_common.toDF("unit", "level", "usual_parent", "usual_cadets")
    return lookup(
        parent_counts,
        most_common,
        ["unit", "level"],
        "inner",
        where=col("parent") != col("usual_parent"),
    )


def fact_grain_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find violations of the expected fact grain: one row per cadet and parade date, or cadet and passed certificate."""
    tables = TableResolver(spark, source)
    tables.reuse(s.ATTENDANCE)
    passed_certificates = tables[s.FCT_CERTIFICATES].filter(
        (col("is_passed") == 1) & isnotnull("certificate_type")
    )

    def find_violations(
        facts: DataFrame,
        grain_column: str,
        outcome_column: str,
        outcomes: tuple[str, ...],
    ) -> DataFrame:
        max_outcome_count = greatest(
            *(count_if(col(outcome_column) == value) for value in outcomes)
        )
        groups = summarize(
            facts,
            ["dli_number", grain_column],
            row_count=count("*"),
            is_conflicting=max_outcome_count < count("*"),
        )
        return groups.filter(col("row_count") > 1).select(
            "dli_number",
            col(grain_column).cast("string").alias("grain_value"),
            "row_count",
            "is_conflicting",
        )

    attendance_violations = find_violations(
        tables[s.FCT_ATTENDANCE],
        "parade_date",
        "attendance_status",
        tuple(rules.ATTENDANCE_STATUSES),
    )
    certificate_violations = find_violations(
        passed_certificates, "certificate_type", "grade", rules.PASSING_GRADES
    )
    return labelled_union(
        {
            s.FCT_ATTENDANCE.name: attendance_violations,
            s.FCT_CERTIFICATES.name: certificate_violations,
        },
        "table_name",
    )
