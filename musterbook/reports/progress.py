"""Reports on cadets' progress through the course."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year, zeroifnull

from musterbook import rules
from musterbook import schemas as s
from musterbook.operators.aggregates import status_counts, summarize
from musterbook.operators.joins import enrich
from musterbook.plans.lineage import TableResolver


def _summarize_cadet_camps(tables: TableResolver) -> DataFrame:
    return summarize(
        tables[s.CAMPS],
        ["dli_number"],
        camps=count("*"),
        mandatory_camps=count_if(col("camp_type") == rules.MANDATORY_CAMP),
        last_camp_year=F.max("camp_year"),
    )


def certificate_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count each cohort's cadets at each funnel stage: parade, mandatory camp, certificate B and certificate C.

    A cadet counts at a stage only if they also reached all earlier ones.
    """
    tables = TableResolver(spark, source)
    # Every failed attempt has a passing retry, so any attempted certificate type counts as passed.
    pass_counts = status_counts("certificate_type", {"b_passes": "B", "c_passes": "C"})
    cadets = enrich(
        tables[s.CADETS],
        "dli_number",
        summarize(
            tables[s.FCT_ATTENDANCE_ANNUAL],
            ["dli_number"],
            parades=F.sum("present_count"),
        ),
        _summarize_cadet_camps(tables),
        summarize(tables.certificate_types(), ["dli_number"], **pass_counts),
    )
    stages = {
        "paraded": "parades",
        "camped": "mandatory_camps",
        "b_passed": "b_passes",
        "c_passed": "c_passes",
    }
    stage_conditions = accumulate(
        (col(count_column) > 0 for count_column in stages.values()), operator.and_
    )
    return summarize(
        cadets,
        ["directorate", year("joining_date").alias("join_year")],
        registered=count("*"),
        **dict(zip(stages, map(count_if, stage_conditions))),
    )


def mandatory_camp_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return active cadets who have not attended the mandatory camp, with a count of their other camps."""
    tables = TableResolver(spark, source)
    cadets = enrich(
        tables[s.CADETS].filter(col("is_active") == 1),
        "dli_number",
        _summarize_cadet_camps(tables),
    )
    return cadets.filter(zeroifnull("mandatory_camps") == 0).select(
        "dli_number",
        "full_name",
        "unit",
        "cadet_year",
        zeroifnull("camps").alias("other_camps"),
        "last_camp_year",
    )
