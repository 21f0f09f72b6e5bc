"""Silver layer transformations that produce one clean row per key.

Each table is deduplicated before it is cleaned, because cleaning first would change which row is retained.
If the retained row is rejected later, it is not replaced by another row with the same key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, lower, trim, when

from musterbook import rules
from musterbook.functions.dates import parse_date
from musterbook.functions.labels import (
    normalize_label,
    map_prefixes,
    map_synonyms,
    ordinal_encode,
)
from musterbook.functions.text import collation_key, standardize_phone
from musterbook.operators.dedup import dedup_by_order, dedup_sparse
from musterbook.operators.joins import hash_lookup, lookup
from musterbook.operators.shaping import drop_null_keys, clean_columns
from musterbook.operators.timeline import (
    clamp_to_start,
    filter_after_start,
    filter_new_minimums,
)
from musterbook.schemas import (
    ATTENDANCE,
    POSTINGS,
    RANKS,
    RAW_ATTENDANCE,
    RAW_CAMPS,
    RAW_CERTIFICATES,
    RAW_POSTINGS,
    RAW_RANKS,
    RAW_REGISTRATION,
    Table,
)

# Sort order of a cadet's rank records. Within a day the highest rank sorts first, so only it can be retained.
RANK_ORDER = ("assigned_date", "rank_level", "rank_id")

# Per-feed sort expressions that determine which duplicate to keep.
_DEDUP_ORDER_BY_FEED = {
    RAW_REGISTRATION: lambda: [collation_key("full_name")],
    RAW_POSTINGS: lambda: [
        ordinal_encode(
            "enrollment_status", rules.STATUSES, default=len(rules.STATUSES) + 1
        ),
        desc("cadet_year"),
    ],
    RAW_ATTENDANCE: lambda: [collation_key("attendance_status").desc()],
    RAW_RANKS: lambda: [collation_key("assigned_date").desc()],
    RAW_CAMPS: lambda: [collation_key("camp_type").desc()],
    RAW_CERTIFICATES: lambda: [desc("passing_year")],
}


def get_dedup_order(feed: Table) -> list[Column | str]:
    """Return the sort order used to deduplicate a feed, with the preferred row first.

    All raw columns are appended as tiebreakers, so only identical rows tie and input order never affects the result.
    """
    return [*_DEDUP_ORDER_BY_FEED[feed](), *feed.columns]


def winners(raw: DataFrame, feed: Table) -> DataFrame:
    """Deduplicate a raw feed on its trimmed key, keeping the preferred row and dropping rows with a null key."""
    # The other feeds have only a few rows per cadet, so an extra scan of their keys is not worth the cost.
    dedup = dedup_sparse if feed is RAW_ATTENDANCE else dedup_by_order
    return dedup(
        drop_null_keys(raw, feed.key),
        [trim(key) for key in feed.key],
        get_dedup_order(feed),
    )


def clean_registration(raw: DataFrame) -> DataFrame:
    """Return one registration per cadet, with standardized gender, college, birth date, email and phone numbers."""
    return clean_columns(
        winners(raw, RAW_REGISTRATION),
        RAW_REGISTRATION,
        gender=map_synonyms("gender", rules.GENDERS),
        college=map_synonyms("college", rules.COLLEGES),
        date_of_birth=parse_date("date_of_birth"),
        email=lower(trim("email")),
        mobile_number=standardize_phone("mobile_number", rules.PHONE_DIGITS),
        alternate_mobile_number=standardize_phone(
            "alternate_mobile_number", rules.PHONE_DIGITS
        ),
    )


def standardize_postings(rows: DataFrame) -> DataFrame:
    """Standardize the posting columns of rows from either the feed or a change notice."""
    return clean_columns(
        rows,
        RAW_POSTINGS,
        squadron=map_prefixes("squadron", rules.SQUADRONS),
        enrollment_status=map_synonyms("enrollment_status", rules.STATUSES),
        joining_date=parse_date("joining_date"),
    )


def clean_postings(raw: DataFrame) -> DataFrame:
    """Return one posting per cadet, preferring the most active status, then the latest training year."""
    return standardize_postings(winners(raw, RAW_POSTINGS)).select(*POSTINGS.columns)


def clean_camps(raw: DataFrame) -> DataFrame:
    """Deduplicate camp records and standardize their type and location. Rows for unknown cadets are retained."""
    return clean_columns(
        winners(raw, RAW_CAMPS),
        RAW_CAMPS,
        camp_type=map_synonyms("camp_type", rules.CAMP_TYPES),
        camp_location=map_synonyms("camp_location", rules.CAMP_LOCATIONS),
    )


def standardize_attendance(entries: DataFrame) -> DataFrame:
    """Standardize raw attendance records. The cadet join key is not trimmed, so a padded key matches no posting."""
    return entries.withColumns(
        {
            "attendance_id": trim("attendance_id"),
            "parade_date": parse_date("parade_date"),
            "attendance_status": map_synonyms(
                "attendance_status", rules.ATTENDANCE_STATUSES, lit("Absent")
            ),
            "late": map_synonyms("late_status", rules.YES_NO_VALUES, lit("No")),
            "excused": map_synonyms("excused_leave", rules.YES_NO_VALUES, lit("No")),
        }
    )


def filter_valid_attendance(
    entries: DataFrame,
    postings: DataFrame,
    *posting_columns: str,
    join: Callable[..., DataFrame] = hash_lookup,
) -> DataFrame:
    """Standardize deduplicated attendance and keep rows that match a posting and fall on or after its joining date.

    ``posting_columns`` are extra columns to include from ``postings``, which avoids a second join.
    """
    cleaned = standardize_attendance(entries).select(*ATTENDANCE.columns)
    return filter_after_start(
        cleaned,
        postings,
        "dli_number",
        "parade_date",
        "joining_date",
        posting_columns,
        join,
    )


def add_attendance_rejection_reason(
    entries: DataFrame, postings: DataFrame
) -> DataFrame:
    """Add ``rejection``: the reason :func:`filter_valid_attendance` would drop a raw row, or null if it is valid."""
    joining_dates = postings.select(
        "dli_number", "joining_date", lit(True).alias("is_posted")
    )
    parade_date = parse_date("parade_date")
    rejection = (
        when(isnull("is_posted"), "no_unit")
        .when(parade_date >= col("joining_date"), None)
        .when(parade_date.isNull(), "bad_date")
        .when(isnull("joining_date"), "no_joining_date")
        .otherwise("before_joining")
    )
    return lookup(entries, joining_dates, "dli_number").select(
        *entries.columns, rejection.alias("rejection")
    )


def clean_attendance(
    raw: DataFrame,
    postings: DataFrame,
    *posting_columns: str,
    join: Callable[..., DataFrame] = hash_lookup,
) -> DataFrame:
    """Return at most one valid attendance record per ID. Records not marked present are treated as absent."""
    return filter_valid_attendance(
        winners(raw, RAW_ATTENDANCE), postings, *posting_columns, join=join
    )


def rank_records(records: DataFrame, postings: DataFrame) -> DataFrame:
    """Clean posted cadets' deduplicated rank records, clamp dates to the joining date, and add ``rank_level``."""
    cleaned = clean_columns(
        records,
        RAW_RANKS,
        rank_name=map_synonyms("rank_name", rules.RANKS, normalize_label("rank_name")),
        assigned_date=parse_date("assigned_date"),
    )
    level = ordinal_encode(
        "rank_name", rules.RANK_TITLES, default=len(rules.RANK_TITLES)
    )
    clamped = clamp_to_start(
        cleaned, postings, "dli_number", "assigned_date", "joining_date"
    )
    return clamped.withColumn("rank_level", level)


def filter_promotions(records: DataFrame) -> DataFrame:
    """Drop demotions and repeated ranks, leaving at most one record per cadet and rank level."""
    return filter_new_minimums(records, "dli_number", RANK_ORDER, "rank_level").select(
        *RANKS.columns
    )


def clean_ranks(raw: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the promotion history of each cadet with a posting."""
    return filter_promotions(rank_records(winners(raw, RAW_RANKS), postings))
