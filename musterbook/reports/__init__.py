"""Reports on attendance, ranks, camps and certificates."""

from musterbook.reports.attendance import (
    absence_streaks,
    attendance_by_posting,
    cohort_retention,
    parade_roll_gaps,
    top_cadets_per_unit,
    weekly_turnout_trend,
)
from musterbook.reports.dashboards import cadet_service_record, summary_dashboard
from musterbook.reports.estimates import (
    approx_attendance_quantiles,
    approx_cadets_on_parade,
    approx_heavy_keys,
)
from musterbook.reports.progress import certificate_funnel, mandatory_camp_gaps
from musterbook.reports.ranks import (
    attendance_by_rank_held,
    days_in_rank,
    rank_strength_by_month,
    rank_transitions,
)

__all__ = [
    "absence_streaks",
    "approx_attendance_quantiles",
    "approx_cadets_on_parade",
    "approx_heavy_keys",
    "attendance_by_posting",
    "attendance_by_rank_held",
    "cadet_service_record",
    "certificate_funnel",
    "cohort_retention",
    "days_in_rank",
    "mandatory_camp_gaps",
    "parade_roll_gaps",
    "rank_strength_by_month",
    "rank_transitions",
    "summary_dashboard",
    "top_cadets_per_unit",
    "weekly_turnout_trend",
]
