"""Transformations for certificate attempts: year correction, grading on a yearly curve and retry generation.

Warehouse grades are derived from attendance rather than actual exam results. The examiners' source grades are
excluded from silver, and the retries are synthetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_add, when

from musterbook import rules
from musterbook.functions.labels import normalize_label, map_synonyms
from musterbook.functions.literals import map_lookup
from musterbook.functions.numbers import (
    bucketize,
    numeric_sort_key,
    extract_key_number,
    label_by_last_digit,
    rounded_ratio,
)
from musterbook.operators.joins import attach_aggregates, lookup
from musterbook.operators.ranking import cohort_percent_rank
from musterbook.operators.shaping import append_copies, clean_columns
from musterbook.plans.silver import winners
from musterbook.schemas import CERTIFICATES, RAW_CERTIFICATES


def deduplicate_attempts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate attempts by ID, normalize the type, and keep the source's ``source_grade`` and ``raw_year``."""
    cleaned_df = clean_columns(
        winners(raw_df, RAW_CERTIFICATES),
        RAW_CERTIFICATES,
        certificate_type=map_synonyms(
            "certificate_type",
            rules.CERTIFICATE_TYPES,
            normalize_label("certificate_type"),
        ),
        grade=normalize_label("grade"),
    )
    return cleaned_df.withColumnsRenamed(
        {"grade": "source_grade", "passing_year": "raw_year"}
    )


def _next_year(year: Column | str) -> Column:
    return try_add(year, lit(1))


def _ensure_year_after(year: Column, lower_bound: Column) -> Column:
    """Return ``year``, clamped to at least ``lower_bound + 1``. If either is null, ``year`` is unchanged."""
    return when(year <= lower_bound, _next_year(lower_bound)).otherwise(year)


def repair_years(raw_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return attempts with ``join_year`` and a corrected ``passing_year``: A in the joining year, then B, then C."""
    df = deduplicate_attempts(raw_df)
    certificate_type = col("certificate_type")
    raw_year = col("raw_year")
    join_year = col("join_year")
    df = attach_aggregates(
        df, df.filter(certificate_type == "B"), "dli_number", last_raw_b=F.max(raw_year)
    )
    df = lookup(
        df,
        postings_df.select("dli_number", F.year("joining_date").alias("join_year")),
        "dli_number",
    )

    # The correction is monotonic, so correcting the latest raw B year gives the latest corrected B year.
    latest_b_year = coalesce(
        _ensure_year_after(col("last_raw_b"), join_year), _next_year(join_year)
    )
    prerequisite_year = when(certificate_type == "B", join_year).when(
        certificate_type == "C", latest_b_year
    )
    repaired_year = when(certificate_type == "A", join_year).otherwise(
        _ensure_year_after(raw_year, prerequisite_year)
    )
    return df.withColumn("passing_year", repaired_year).drop("last_raw_b")


def curve_grade(year: Column, percent_rank: Column) -> Column:
    """Map a percent rank to a grade using the year's inclusive cutoffs."""
    year_cutoffs = map_lookup(year, rules.GRADE_CUTOFFS, "array<double>")
    cutoffs = coalesce(year_cutoffs, lit(list(rules.DEFAULT_GRADE_CUTOFFS)))
    return bucketize(
        percent_rank, cutoffs, rules.PASSING_GRADES, rules.CURVE_FAILING_GRADE
    )


def grade_on_curve(
    repaired_df: DataFrame, annual_attendance_df: DataFrame
) -> DataFrame:
    """Add a ``grade`` based on each attempt's percent rank within its year.

    The score is the fraction of the cadet's attendance records marked Present that year. Without attendance, it
    falls back to the numeric part of the cadet key, which is deterministic and, for real keys, exceeds any fraction.
    """
    present_rate = rounded_ratio(
        col("present_count"), col("records"), rules.SCORE_DECIMAL_PLACES
    )
    scaled_score = (
        (present_rate * 10**rules.SCORE_DECIMAL_PLACES).cast("bigint").cast("string")
    )
    attendance_scores_df = annual_attendance_df.select(
        "dli_number", col("year").alias("passing_year"), scaled_score.alias("score")
    )
    fallback_score = extract_key_number(
        "dli_number", dropped=rules.KEY_SCORE_EXPONENT - rules.SCORE_DECIMAL_PLACES
    )
    scored_df = lookup(
        repaired_df, attendance_scores_df, ["dli_number", "passing_year"]
    )
    scored_df = scored_df.withColumn(
        "score", numeric_sort_key(coalesce("score", fallback_score))
    )
    ranked_df = cohort_percent_rank(
        scored_df, ["passing_year"], "score", "percent_rank"
    )
    return ranked_df.withColumn(
        "grade", curve_grade(col("passing_year"), col("percent_rank"))
    )


def append_retries(graded_df: DataFrame) -> DataFrame:
    """Select the silver columns and append a passing retry in the following year for each failed attempt."""
    return append_copies(
        graded_df.withColumn("is_retry", lit(0)).select(*CERTIFICATES.columns),
        col("grade") == rules.CURVE_FAILING_GRADE,
        is_retry=lit(1),
        passing_year=_next_year("passing_year"),
        certificate_id=concat("certificate_id", lit(rules.RETRY_SUFFIX)),
        grade=label_by_last_digit(
            "dli_number", rules.RETRY_GRADES, rules.DEFAULT_RETRY_GRADE
        ),
    )


def clean_certificates(
    raw_df: DataFrame, postings_df: DataFrame, annual_attendance_df: DataFrame
) -> DataFrame:
    """Build the silver certificates table: correct years, grade attempts and append retries."""
    return append_retries(
        grade_on_curve(repair_years(raw_df, postings_df), annual_attendance_df)
    )
