"""Warehouse table transformations and load jobs."""

from musterbook.plans.loads import (
    agg_cadet_annual_metrics,
    agg_unit_summary,
    certificate_year_repair,
    clustered_fact_write,
    dim_cadet,
    fct_attendance,
    fct_camp_participation,
    fct_certificate_achievement,
    fct_rank_assignment,
    silver_attendance,
    silver_camps,
    silver_certificates,
    silver_ranks,
    silver_registration,
    silver_unit,
)
from musterbook.plans.refresh import (
    bronze_load,
    csv_ingest,
    gold_refresh,
    silver_refresh,
    silver_strict_publish,
    warehouse_refresh,
)

__all__ = [
    "agg_cadet_annual_metrics",
    "agg_unit_summary",
    "certificate_year_repair",
    "clustered_fact_write",
    "csv_ingest",
    "dim_cadet",
    "fct_attendance",
    "fct_camp_participation",
    "fct_certificate_achievement",
    "fct_rank_assignment",
    "gold_refresh",
    "silver_attendance",
    "silver_camps",
    "silver_certificates",
    "silver_ranks",
    "silver_refresh",
    "silver_registration",
    "silver_strict_publish",
    "silver_unit",
]
