"""Profiling jobs that reveal gaps in the cleaning rules for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    translate,
    trim,
    when,
    zeroifnull,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.dates import parse_date
from musterbook.functions.labels import normalize_label, map_prefixes, map_synonyms
from musterbook.functions.literals import map_lookup
from musterbook.functions.text import shape
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.shaping import (
    labelled_union,
    create_literal_df,
    melt,
    union_all,
)
from musterbook.plans.lineage import TableResolver
from musterbook.quality.checks import find_duplicate_key_rows
from musterbook.schemas import Table
from musterbook.sources import csv

DATE_COLUMNS = {
    s.RAW_REGISTRATION: ["date_of_birth"],
    s.RAW_POSTINGS: ["joining_date"],
    s.RAW_ATTENDANCE: ["parade_date"],
    s.RAW_RANKS: ["assigned_date"],
}

# Categorical columns, each with the mapping function and rule used to standardize it.
LABEL_COLUMNS = {
    "gender": (map_synonyms, rules.GENDERS),
    "squadron": (map_prefixes, rules.SQUADRONS),
    "enrollment_status": (map_synonyms, rules.STATUSES),
    "attendance_status": (map_synonyms, rules.ATTENDANCE_STATUSES),
    "late_status": (map_synonyms, rules.YES_NO_VALUES),
    "excused_leave": (map_synonyms, rules.YES_NO_VALUES),
    "rank_name": (map_synonyms, rules.RANKS),
    "camp_type": (map_synonyms, rules.CAMP_TYPES),
    "camp_location": (map_synonyms, rules.CAMP_LOCATIONS),
    "certificate_type": (map_synonyms, rules.CERTIFICATE_TYPES),
}

_COLUMN_GROUP_KEYS = ["table_name", "column_name"]


def value_counts(
    tables: TableResolver, columns_by_feed: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Count ``rows`` per column and ``value``, so that each distinct value is profiled only once."""
    unpivoted = {
        feed.name: melt(
            tables[feed], {name: col(name).cast("string") for name in names}
        )
        for feed, names in columns_by_feed.items()
    }
    return summarize(
        labelled_union(unpivoted, "table_name"),
        [*_COLUMN_GROUP_KEYS, "value"],
        rows=count("*"),
    )


def _add_placeholder_rows(
    df: DataFrame, columns_by_feed: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Add a null placeholder row per column, so that columns with no rows still appear in the aggregation."""
    placeholders = [
        (feed.name, name) for feed, names in columns_by_feed.items() for name in names
    ]
    return union_all(
        [
            df,
            create_literal_df(
                df.sparkSession, "table_name string, column_name string", placeholders
            ),
        ]
    )


def feed_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw column: nulls, blanks, padding, control and non-ASCII characters, cardinality and length."""
    columns_by_feed = {feed: feed.columns for feed in s.FEEDS}
    value = col("value")
    return summarize(
        _add_placeholder_rows(
            value_counts(TableResolver(spark, source), columns_by_feed), columns_by_feed
        ),
        _COLUMN_GROUP_KEYS,
        row_count=zeroifnull(F.sum("rows")),
        null_count=sum_if(value.isNull(), "rows"),
        empty_count=sum_if(value == "", "rows"),
        padded_count=sum_if(value != trim(value), "rows"),
        control_count=sum_if(value.rlike(r"[\x00-\x1f]"), "rows"),
        non_ascii_count=sum_if(octet_length(value) > length(value), "rows"),
        distinct_count=count(value),
        max_length=F.max(length(value)),
    )


def date_format_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the format patterns of raw dates and how many values of each pattern the cleaning rules can parse."""
    date_counts = value_counts(TableResolver(spark, source), DATE_COLUMNS).withColumn(
        "day", parse_date("value")
    )
    return summarize(
        date_counts,
        [*_COLUMN_GROUP_KEYS, shape("value").alias("shape")],
        row_count=F.sum("rows"),
        parsed_count=sum_if(isnotnull("day"), "rows"),
        min_date=F.min("day"),
        max_date=F.max("day"),
    )


def unmapped_labels(spark: SparkSession, source: str) -> DataFrame:
    """List raw labels that match no cleaning rule and therefore pass through or fall back to a default."""
    tables = TableResolver(spark, source)

    def get_unmapped_label(column: str) -> Column:
        map_fn, rule = LABEL_COLUMNS[column]
        return when(
            map_fn(column, rule, fallback=lit(None)).isNull(), normalize_label(column)
        )

    def find_unmapped_values(feed: Table) -> DataFrame:
        labels = {
            column: get_unmapped_label(column)
            for column in feed.columns
            if column in LABEL_COLUMNS
        }
        return melt(tables[feed], labels, keep=["dli_number"]).filter(
            isnotnull("value")
        )

    return summarize(
        labelled_union(
            {feed.name: find_unmapped_values(feed) for feed in s.FEEDS}, "table_name"
        ),
        [*_COLUMN_GROUP_KEYS, col("value").alias("label")],
        row_count=count("*"),
        cadets=count_distinct(trim("dli_number")),
    )


def duplicate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report the columns in which rows with the same key conflict, showing where deduplication loses information.

    A conflict is material if the values still differ after trimming and lowercasing.
    """
    tables = TableResolver(spark, source)
    columns_by_feed = {feed: feed.columns[1:] for feed in s.FEEDS}

    def unpivot_duplicates(feed: Table) -> DataFrame:
        values = {name: col(name).cast("string") for name in columns_by_feed[feed]}
        return melt(
            find_duplicate_key_rows(tables[feed], feed),
            values,
            keep=["key_value", "copies"],
        )

    def has_conflict(value: Column) -> Column:
        return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)

    conflicts_by_key = summarize(
        labelled_union(
            {feed.name: unpivot_duplicates(feed) for feed in s.FEEDS}, "table_name"
        ),
        [*_COLUMN_GROUP_KEYS, "key_value"],
        conflicts=has_conflict(col("value")),
        is_material=has_conflict(lower(trim("value"))),
    )
    return summarize(
        _add_placeholder_rows(conflicts_by_key, columns_by_feed),
        _COLUMN_GROUP_KEYS,
        repeated_keys=count("key_value"),
        conflicting_keys=count_if("conflicts"),
        material_keys=count_if("is_material"),
    )


def csv_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report loaded and rejected line counts for each CSV file, and check its header and line endings."""
    lines = csv.split_lines(TableResolver(spark, source)[s.FEED_LINES], s.FEEDS)
    outcome = col("outcome")

    def is_bad_integer(feed: Table, position: int) -> Column:
        field = csv.field_at(position)
        cast_failed = (
            csv.cell(field, "int").isNull() & (field != "") & ~csv.is_null_marker(field)
        )
        return (col("feed") == feed.name) & (outcome == csv.LOADED) & cast_failed

    integer_fields = [
        (feed, position)
        for feed in s.FEEDS
        for position, dtype in enumerate(feed.types.values())
        if dtype == "int"
    ]
    expected_header = map_lookup(
        col("feed"), {feed.name: ",".join(feed.columns) for feed in s.FEEDS}
    )
    header = lower(translate("line_text", '\N{BYTE ORDER MARK}"\r', ""))
    return summarize(
        lines,
        ["feed", "file_name"],
        total_lines=count("*"),
        lf_only_lines=count_if(~col("line_text").endswith("\r")),
        blank_lines=count_if(outcome == csv.BLANK),
        rejected_lines=count_if(outcome.isin(*csv.REJECTIONS)),
        loaded_lines=count_if(outcome == csv.LOADED),
        bad_integers=sum(
            count_if(is_bad_integer(feed, position))
            for feed, position in integer_fields
        ),
        header_ok=count_if((outcome == csv.HEADER) & (header == expected_header)) > 0,
    )
