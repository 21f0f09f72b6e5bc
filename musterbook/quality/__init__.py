"""Data quality jobs: checks, profiles and audits."""

from musterbook.quality.audits import (
    attendance_quarantine,
    grade_override_audit,
    load_reconciliation,
    rank_timeline_audit,
)
from musterbook.quality.checks import (
    check_column_widths,
    check_orphan_cadets,
    check_plausible_dates,
    check_required_columns,
    check_star_links,
    check_unique_keys,
    fact_grain_violations,
    unit_hierarchy_conflicts,
)
from musterbook.quality.profiles import (
    csv_file_audit,
    date_format_profile,
    duplicate_conflicts,
    feed_column_profile,
    unmapped_labels,
)

__all__ = [
    "attendance_quarantine",
    "check_column_widths",
    "check_orphan_cadets",
    "check_plausible_dates",
    "check_required_columns",
    "check_star_links",
    "check_unique_keys",
    "csv_file_audit",
    "date_format_profile",
    "duplicate_conflicts",
    "fact_grain_violations",
    "feed_column_profile",
    "grade_override_audit",
    "load_reconciliation",
    "rank_timeline_audit",
    "unit_hierarchy_conflicts",
    "unmapped_labels",
]
