"""Warehouse table definitions: columns, keys and constraints. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from musterbook.functions.slices import (
    PartitionSpec,
    partition_by_label,
    partition_by_month,
    partition_by_value,
    partition_by_year,
)
from musterbook.rules import CERTIFICATE_CATALOG


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Attributes:
        ddl: column definitions, as ``name type`` pairs separated by a comma and a space.
        key: the primary key. Not guaranteed to hold in raw feeds.
        natural_key: the unique business key, for tables with a surrogate primary key.
        required: columns whose nulls are reported as missing values.
        bounded: numeric columns that are null only when the value overflows their type.
        defaults: default values for columns that a load may omit.
        stamps: audit timestamp columns, set to the load time on every write.
        slicing: how the stored table is partitioned into directories.
        order_by: the sort order within each file.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    bounded: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    slicing: PartitionSpec | None = None
    order_by: tuple[str, ...] = ()

    @property
    def surrogate_key(self) -> str | None:
        return self.key[0] if self.natural_key else None

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns used to match rows across loads: the natural key if defined, otherwise the primary key."""
        return self.natural_key or self.key

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def stored_ddl(self) -> str:
        return ", ".join(
            [self.ddl, *(f"{audit_column} timestamp" for audit_column in self.stamps)]
        )


@dataclass(frozen=True)
class Link:
    """A foreign key referencing a dimension's primary key. Violations fail a load only if ``enforced`` is true."""

    table: Table
    column: str
    parent: Table
    enforced: bool


# Raw feeds, with columns in file order. Bronze stores them unmodified.

RAW_REGISTRATION = Table(
    "registration",
    "dli_number string, full_name string, gender string, date_of_birth string, aadhaar_number string, "
    "email string, mobile_number string, alternate_mobile_number string, city string, state string, "
    "pincode string, father_name string, mother_name string, college string, course string, "
    "college_roll_number string",
    key=("dli_number",),
    required=("dli_number", "full_name"),
)
RAW_POSTINGS = Table(
    "ncc_unit",
    "dli_number string, unit string, group_name string, directorate string, squadron string, "
    "cadet_year int, joining_date string, enrollment_status string",
    key=("dli_number",),
    required=("dli_number",),
)
RAW_ATTENDANCE = Table(
    "attendance",
    "attendance_id string, dli_number string, parade_date string, attendance_status string, "
    "late_status string, excused_leave string",
    key=("attendance_id",),
    required=("attendance_id", "dli_number"),
)
RAW_RANKS = Table(
    "rank_details",
    "rank_id string, dli_number string, rank_name string, assigned_date string",
    key=("rank_id",),
    required=("rank_id", "dli_number"),
)
RAW_CAMPS = Table(
    "camp_details",
    "camp_id string, dli_number string, camp_type string, camp_location string, camp_year int",
    key=("camp_id",),
    required=("camp_id", "dli_number"),
)
RAW_CERTIFICATES = Table(
    "certificate_results",
    "certificate_id string, dli_number string, certificate_type string, grade string, passing_year int",
    key=("certificate_id",),
    required=("certificate_id", "dli_number"),
)
FEEDS = (
    RAW_REGISTRATION,
    RAW_POSTINGS,
    RAW_ATTENDANCE,
    RAW_RANKS,
    RAW_CAMPS,
    RAW_CERTIFICATES,
)

# Incremental inputs that arrive between full loads.

ATTENDANCE_UPDATES = Table(
    "attendance_updates", f"{RAW_ATTENDANCE.ddl}, received_at timestamp_ntz"
)
POSTING_UPDATES = Table(
    "unit_updates", f"update_id bigint, changed_at timestamp_ntz, {RAW_POSTINGS.ddl}"
)
FEED_LINES = Table(
    "feed_lines",
    "line_id bigint, feed string, file_name string, line_no int, line_text string",
)

# Silver: cleaned, typed and keyed.

_silver_table = partial(Table, stamps=("dwh_create_date",), order_by=("dli_number",))
_BY_PARADE_MONTH = {
    "slicing": partition_by_month("parade_date"),
    "order_by": ("dli_number", "parade_date"),
}

REGISTRATION = _silver_table(
    "registration",
    RAW_REGISTRATION.ddl.replace("date_of_birth string", "date_of_birth date"),
    key=("dli_number",),
)
POSTINGS = _silver_table(
    "ncc_unit",
    "dli_number string, unit string, directorate string, group_name string, squadron string, "
    "cadet_year int, joining_date date, enrollment_status string",
    key=("dli_number",),
)
ATTENDANCE = _silver_table(
    "attendance",
    "attendance_id string, dli_number string, parade_date date, attendance_status string, late string, "
    "excused string",
    key=("attendance_id",),
    **_BY_PARADE_MONTH,
)
RANKS = _silver_table(
    "rank_details",
    "rank_id string, dli_number string, rank_name string, assigned_date date",
    key=("rank_id",),
    slicing=partition_by_year("assigned_date"),
)
CAMPS = _silver_table(
    "camp_details",
    RAW_CAMPS.ddl,
    key=("camp_id",),
    slicing=partition_by_value("camp_year"),
)
CERTIFICATES = _silver_table(
    "certificate_results",
    f"{RAW_CERTIFICATES.ddl}, is_retry int",
    key=("certificate_id", "is_retry"),
    slicing=partition_by_value("passing_year"),
)
SILVER = (REGISTRATION, POSTINGS, ATTENDANCE, RANKS, CAMPS, CERTIFICATES)

# Declared maximum length, in code points, of the silver string columns whose length is not limited by cleaning.
_COLUMNS_BY_WIDTH = {
    10: "gender pincode",
    20: "dli_number attendance_id rank_id camp_id certificate_id aadhaar_number certificate_type",
    30: "enrollment_status rank_name",
    50: "city state college_roll_number camp_type",
    100: "full_name email father_name mother_name college course unit directorate group_name squadron "
    "camp_location",
}
COLUMN_WIDTHS = {
    column: width
    for width, columns in _COLUMNS_BY_WIDTH.items()
    for column in columns.split()
}

# Gold: the star schema.

_gold_table = partial(Table, stamps=("created_date",), order_by=("dli_number",))

DIM_CADET = Table(
    "dim_cadet",
    "cadet_id bigint, dli_number string, full_name string, gender string, date_of_birth date, "
    "age_at_enrollment int, aadhaar_number string, email string, mobile_number string, "
    "alternate_mobile_number string, city string, state string, pincode string, father_name string, "
    "mother_name string, college string, course string, college_roll_number string, unit string, "
    "directorate string, group_name string, squadron string, cadet_year int, joining_date date, "
    "enrollment_status string, current_rank string, latest_rank_date date, b_certificate_status string, "
    "c_certificate_status string, total_camp_count int, total_attendance_records int, is_active int",
    key=("cadet_id",),
    natural_key=("dli_number",),
    required=("full_name",),
    bounded=("total_camp_count", "total_attendance_records"),
    stamps=("created_date", "updated_date"),
    order_by=("dli_number",),
)
DIM_DATE = Table(
    "dim_date",
    "date_id int, calendar_date date, day_of_week int, day_name string, week_of_year int, month int, "
    "month_name string, quarter int, year int, is_weekend int",
    key=("date_id",),
    natural_key=("calendar_date",),
)
DIM_RANK = Table(
    "dim_rank",
    "rank_id int, rank_name string, rank_level int, rank_description string",
    key=("rank_id",),
    natural_key=("rank_name",),
)
DIM_CERTIFICATE = Table(
    "dim_certificate",
    "certificate_id int, certificate_name string, certificate_level int, requirements string, typical_year int",
    key=("certificate_id",),
    natural_key=("certificate_name",),
)
DIM_CAMP = Table(
    "dim_camp",
    "camp_id int, camp_type string, camp_description string, is_mandatory int, typical_duration_days int",
    key=("camp_id",),
    natural_key=("camp_type",),
)
FCT_ATTENDANCE = _gold_table(
    "fct_attendance",
    "attendance_id bigint, source_id string, dli_number string, cadet_id bigint, is_registered int, "
    "parade_date date, parade_date_id int, attendance_status string, is_late int, is_excused int",
    key=("attendance_id",),
    natural_key=("source_id",),
    **_BY_PARADE_MONTH,
)
FCT_CAMPS = _gold_table(
    "fct_camp_participation",
    "camp_participation_id bigint, source_id string, dli_number string, cadet_id bigint, is_registered int, "
    "camp_type string, camp_location string, camp_year int, camp_type_id int, is_completed int",
    key=("camp_participation_id",),
    natural_key=("source_id",),
    defaults={"is_completed": 1},
    slicing=partition_by_value("camp_year"),
)
FCT_RANKS = _gold_table(
    "fct_rank_assignment",
    "rank_assignment_id bigint, source_id string, dli_number string, cadet_id bigint, is_registered int, "
    "rank_name string, rank_id int, assigned_date date, assigned_date_id int, days_in_rank int, "
    "is_current_rank int",
    key=("rank_assignment_id",),
    natural_key=("source_id",),
    defaults={"days_in_rank": None},
    slicing=partition_by_year("assigned_date"),
)
FCT_CERTIFICATES = _gold_table(
    "fct_certificate_achievement",
    "certificate_achievement_id bigint, source_id string, is_retry int, dli_number string, cadet_id bigint, "
    "is_registered int, certificate_type string, certificate_id int, grade string, passing_year int, "
    "is_passed int",
    key=("certificate_achievement_id",),
    natural_key=("source_id", "is_retry"),
    slicing=partition_by_label("certificate_type", tuple(CERTIFICATE_CATALOG)),
)
ANNUAL_METRICS = _gold_table(
    "agg_cadet_annual_metrics",
    "cadet_metric_id bigint, cadet_id bigint, dli_number string, year int, total_parades int, "
    "present_count int, absent_count int, leave_count int, attendance_percentage decimal(5,2), "
    "camps_attended int, ranks_held int",
    key=("cadet_metric_id",),
    natural_key=("dli_number", "year"),
    bounded=(
        "present_count",
        "absent_count",
        "attendance_percentage",
        "camps_attended",
    ),
    slicing=partition_by_value("year"),
)
UNIT_SUMMARY = _gold_table(
    "agg_unit_summary",
    "unit_metric_id bigint, unit string, directorate string, squadron string, total_cadets int, "
    "active_cadets int, completed_cadets int, avg_attendance_percentage decimal(5,2), total_ranks_assigned int",
    key=("unit_metric_id",),
    natural_key=("unit", "directorate", "squadron"),
    bounded=(
        "total_cadets",
        "active_cadets",
        "completed_cadets",
        "total_ranks_assigned",
    ),
    order_by=("unit",),
)

DIMENSIONS = (DIM_CADET, DIM_DATE, DIM_RANK, DIM_CERTIFICATE, DIM_CAMP)
FACTS = (FCT_ATTENDANCE, FCT_CAMPS, FCT_RANKS, FCT_CERTIFICATES)
SUMMARIES = (ANNUAL_METRICS, UNIT_SUMMARY)
GOLD_GROUPS = {"DIMENSIONS": DIMENSIONS, "FACTS": FACTS, "SUMMARIES": SUMMARIES}
GOLD = DIMENSIONS + FACTS + SUMMARIES
LAYERS = {"bronze": FEEDS, "silver": SILVER, "gold": GOLD}

STAR_FOREIGN_KEYS = (
    *(
        Link(table, "cadet_id", DIM_CADET, enforced=True)
        for table in (*FACTS, ANNUAL_METRICS)
    ),
    Link(FCT_ATTENDANCE, "parade_date_id", DIM_DATE, enforced=False),
    Link(FCT_RANKS, "assigned_date_id", DIM_DATE, enforced=False),
    Link(FCT_RANKS, "rank_id", DIM_RANK, enforced=False),
    Link(FCT_CAMPS, "camp_type_id", DIM_CAMP, enforced=False),
    Link(FCT_CERTIFICATES, "certificate_id", DIM_CERTIFICATE, enforced=False),
)

# Intermediate tables shared by several tables and reports. They are derived on demand and never published.

CADETS = Table(
    "cadets",
    f"{REGISTRATION.ddl}, unit string, directorate string, group_name string, squadron string, "
    "cadet_year int, joining_date date, enrollment_status string, age_at_enrollment int, is_active int",
    key=("dli_number",),
)
ANNUAL_ATTENDANCE = Table(
    "annual_attendance",
    "dli_number string, year int, records bigint, total_parades int, present_count bigint, "
    "absent_count bigint, leave_count bigint, attendance_percentage decimal(5,2)",
    key=("dli_number", "year"),
)

# The same annual counts, aggregated from the attendance fact and stored alongside it. Unlike the annual metrics, they
# never overflow. They are invalidated when the fact is replaced without them, so reports stay consistent with the fact.
FCT_ATTENDANCE_ANNUAL = Table(
    "fct_attendance.annual",
    ANNUAL_ATTENDANCE.ddl,
    key=ANNUAL_ATTENDANCE.key,
    slicing=partition_by_value("year"),
)

# Constraint violations that do not fail the load. Each layer has its own findings table.
FINDINGS = Table(
    "findings",
    "table_name string, row_key string, column_name string, problem string, max_length int, actual_length int",
    stamps=("found_at",),
)
