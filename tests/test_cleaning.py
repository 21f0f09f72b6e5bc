"""Test error-prone cleaning and modelling rules against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from musterbook import plans
from musterbook import schemas as s
from musterbook.plans import gold
from musterbook.sources.layers import Warehouse
from tests.support import assert_rows_equal, make_posting, write_source


def test_registration_dedup_orders_by_collated_name_then_code_point(spark, tmp_path):
    # The names are synthetic. A no-break space sorts the same as a regular space.
    rows = [
        ("K1", "Zed Oak"),
        ("K1", "émile Oak"),
        ("K2", "Asha Rao"),
        ("K2", "ASHA\N{NO-BREAK SPACE}RAO"),
    ]
    result_df = plans.silver_registration(
        spark, write_source(tmp_path, registration=rows)
    )
    assert_rows_equal(result_df.select("dli_number", "full_name"), [rows[1], rows[3]])


def test_posting_dedup_orders_by_status_then_year(spark, tmp_path):
    rows = [
        make_posting("K1", enrollment_status="Inactive", cadet_year=3),
        make_posting(" K1", enrollment_status=" active", cadet_year=1),
        make_posting("K1", enrollment_status="ACTIVE", cadet_year=None),
        make_posting("k1", enrollment_status="Withdrawn", cadet_year=2),
        make_posting(None),
    ]
    result_df = plans.silver_unit(spark, write_source(tmp_path, ncc_unit=rows))
    expected = [("K1", "Active", 1), ("k1", "Withdrawn", 2)]
    assert_rows_equal(
        result_df.select("dli_number", "enrollment_status", "cadet_year"), expected
    )


def test_attendance_is_deduplicated_on_raw_values_before_validation(spark, tmp_path):
    rows = [
        ("case", "K1", "2023-07-01", "absent"),
        ("case", "K1", "02/07/2023", "Present", "y"),
        ("rejected winner", "K1", "2023-06-30", "Present"),
        ("rejected winner", "K1", "2023-07-05", "Absent"),
        ("padded cadet", "K1 ", "2023-07-05", "Present"),
        (" ", "K1", "2023-07-01", "Leave", None, "YES"),
    ]
    result_df = plans.silver_attendance(
        spark, write_source(tmp_path, ncc_unit=[make_posting("K1")], attendance=rows)
    )
    expected = [
        ("case", "K1", date(2023, 7, 2), "Present", "Yes", "No"),
        ("", "K1", date(2023, 7, 1), "Absent", "No", "Yes"),
    ]
    assert_rows_equal(result_df, expected)


def test_keeps_highest_rank_per_day_after_date_clamping(spark, tmp_path):
    rows = [
        ("R1", "K1", "major", "N/A"),
        ("R2", "K1", "l/cpl", "2023-01-01"),
        ("R3", " K1", "Sergeant", "2023-02-01"),
        ("R4", "K1", "CPL", "2024-01-01"),
        # Deduplication by ID keeps the date that sorts last as a string, not the latest date.
        ("R5", "K1", "JUO", "2026-01-01"),
        ("R5", "K1", "SUO", "30/01/2025"),
    ]
    result_df = plans.silver_ranks(
        spark, write_source(tmp_path, ncc_unit=[make_posting("K1")], rank_details=rows)
    )
    expected = [
        ("R1", "MAJOR", None),
        ("R3", "SGT", date(2023, 7, 1)),
        ("R5", "SUO", date(2025, 1, 30)),
    ]
    assert_rows_equal(result_df.drop("dli_number"), expected)


def test_certificate_year_repair_enforces_course_order(spark, tmp_path):
    cases = {
        ("1", "K1", "A", "A", 2025): 2023,
        ("2", "K1", "b cert", "F", 2022): 2024,
        ("3", "K1", "C", "A", 2024): 2025,
        ("4", "only C", "C", "A", 2023): 2025,
        ("5", "unposted", "A", "A", 2023): None,
        ("6", "unposted", "B", "A", 2024): 2024,
        ("7", "unposted", "C", "A", 2020): 2025,
        ("8", None, "B", "A", 2024): 2024,
        ("9", None, "C", "A", 2020): 2020,
    }
    source = write_source(
        tmp_path,
        ncc_unit=[make_posting("K1"), make_posting("only C")],
        certificate_results=cases,
    )
    repaired_df = plans.certificate_year_repair(spark, source).select(
        "certificate_id", "passing_year"
    )
    assert_rows_equal(repaired_df, [(row[0], year) for row, year in cases.items()])


def test_grade_curve_overrides_source_grades_and_adds_retries_for_failures(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        ncc_unit=[make_posting("K1"), make_posting("K2")],
        attendance=[("1", "K1", "2025-01-01", "P"), ("2", "K2", "2025-01-01", "A")],
        certificate_results=[
            ("X0", "K25000046", "B", "F", 2025),
            ("X1", "K2", "B", "A", 2025),
            ("X2", "K1", "B", "D", 2025),
        ],
    )
    result_df = plans.silver_certificates(spark, source).select(
        "certificate_id", "grade", "passing_year", "is_retry"
    )
    assert_rows_equal(
        result_df,
        [
            ("X0", "A", 2025, 0),
            ("X2", "A", 2025, 0),
            ("X1", "F", 2025, 0),
            ("X1-R", "B", 2026, 1),
        ],
    )


def test_summaries_treat_missing_and_out_of_range_percentages_as_zero(spark, tmp_path):
    keys = ["regular", "never came", "catch-all"]
    attendance = [
        (f"r{day}", "regular", f"2024-01-0{day}", "A" if day == 5 else "P")
        for day in range(1, 6)
    ]
    attendance += [(f"c{n}", "catch-all", "2024-01-01", "P") for n in range(10)]
    postings = [make_posting(key, unit="1 Wing", squadron="Alpha") for key in keys]
    source = write_source(
        tmp_path,
        registration=[(key,) for key in keys],
        ncc_unit=postings,
        attendance=attendance,
    )

    annual_df = plans.agg_cadet_annual_metrics(spark, source, source).select(
        "dli_number", "attendance_percentage"
    )
    assert_rows_equal(annual_df, [("regular", Decimal("80.00")), ("catch-all", None)])
    findings_df = (
        Warehouse(spark, source)
        .gold.read(s.FINDINGS)
        .select("row_key", "column_name", "problem")
    )
    assert_rows_equal(
        findings_df, [("catch-all/2024", "attendance_percentage", "out_of_range")]
    )
    assert_rows_equal(
        plans.agg_unit_summary(spark, source).select("avg_attendance_percentage"),
        [(Decimal("26.67"),)],
    )


def test_lookup_dimension_surrogate_keys_follow_rule_order(spark):
    assert gold.build_rank_dimension(spark).collect()[4] == (5, "SGT", 5, "Sergeant")
    certificates_df = gold.build_certificate_dimension(spark).drop("requirements")
    assert_rows_equal(certificates_df, [(1, "A", 1, 3), (2, "B", 2, 2), (3, "C", 3, 1)])
    assert_rows_equal(
        gold.build_camp_dimension(spark)
        .filter("is_mandatory = 1")
        .drop("camp_description"),
        [(1, "CATC", 1, 14)],
    )
