"""Test jobs on small datasets with hand-computed expected results. All people and numbers are fictional."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

import pytest

from musterbook import matching, quality, reports
from musterbook.cli import get_jobs
from tests.support import assert_rows_equal, make_posting, write_source

RECEIVED = datetime(2024, 6, 1)
MOVED = datetime(2024, 1, 20)
JOINED = date(2023, 7, 1)
AUGUST_5 = date(2023, 8, 5)
JANUARY_6, JANUARY_13, JANUARY_27 = (date(2024, 1, day) for day in (6, 13, 27))

# K1 never misses a parade, K2 misses all of 2024, K3 has no posting, and K9 no registration. Parades are on Saturdays.
EXAMPLE_TABLES = {
    "registration": [
        ("K1", "Asha Rao", "female", "2005-01-01", None, "home@mail.example"),
        ("K2", "Ben Oak", "Male", "01/01/2006", None, "HOME@mail.example"),
        ("K3", None, "not stated here"),
    ],
    "ncc_unit": [
        ("K1", "U1", "G1", "North", "Alpha", 1, "2023-07-01", "Active"),
        ("K1 ", "U1", "G1", "North", "ALPHA ", 1, "2023-07-01", "Inactive"),
        ("K2", "U1", "G1", "North", "Alpha", 2, "01/07/2023", "Completed"),
        ("K9", "U2", "G1", "North", "Bravo", 1, "2023-07-01", "Withdrawn"),
    ],
    "attendance": [
        ("A1", "K1", "2024-01-06", "Present", "Y"),
        ("A1", "K1", "2024-01-06", "Absent", "Y"),
        ("A2", "K1", "2024-01-27", "P"),
        ("A3", "K2", "2024-01-06", "Absent", None, "Yes"),
        ("A4", "K2", "2024-01-13", "A"),
        ("A5", "K2", "2024-01-27", "Leave"),
        ("A6", "K2", "2024-01-27", "Absent"),
        ("A7", "K2", "2023-08-05", "Present"),
        ("A8", "K1", "2023-06-01", "Present"),
        ("A9", "k-1", "2024-01-06", "P"),
        ("A10", "K1", "soon", "P"),
        (None, "K1", "2024-01-06", "P"),
    ],
    "rank_details": [
        ("R1", "K1", "Cadet", "2023-06-21"),
        ("R2", "K1", "CPL", "2024-01-10"),
        ("R3", "K1", "LCPL", "2024-03-01"),
        ("R4", "K9", "SGT", "2031-01-01"),
    ],
    "camp_details": [
        ("C1", "K1", "CAT Camp", "Dehli", 2024),
        ("C2", "K3", "Trek", "Assam", 2023),
    ],
    "certificate_results": [
        ("E1", "K1", "B Cert", "c", 2024),
        ("E2", "K2", "B", "A", 2024),
    ],
    "attendance_updates": [
        (*record, None, None, RECEIVED)
        for record in [
            ("A11", "K1", "2024-02-03", "A"),
            ("A12", "K1", "2024-02-10", "A"),
            ("A3", "K2", "2024-01-06", "Present"),
            ("A4", "K2", "2024-01-13", "Present"),
            ("A5", "K2", "2024-01-27", "Present"),
        ]
    ],
    "unit_updates": [
        (1, MOVED, "K1", "U2", "G1", "North", "Alpha", 1, "2023-07-01", "Active"),
        (2, RECEIVED, "K1", "U2", "G2", "North", "alpha", 2, "2023-07-01", "Active"),
    ],
    "feed_lines": [
        (line_number, "camp_details", "camps.csv", line_number, text)
        for line_number, text in enumerate(
            [
                "CAMP_ID,dli_number,camp_type,camp_location,camp_year\r",
                "C3,K1,NIC,Goa,20x4\r",
                "\r",
                "C4,K1",
            ],
            1,
        )
    ],
}


class ExampleCase(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"


def test_placeholder_joining_date_does_not_cause_cascading_violations(spark, tmp_path):
    birth_dates = {
        "stand-in": "2005-01-01",
        "infant": "2020-01-01",
        "ancient": "1900-01-01",
        "unposted": "1990-01-01",
    }
    source = write_source(
        tmp_path,
        registration=[
            (key, None, None, birth_date) for key, birth_date in birth_dates.items()
        ],
        ncc_unit=[
            make_posting("stand-in", "1900-01-01"),
            make_posting("infant"),
            make_posting("late", "2099-12-31"),
        ],
        camp_details=[
            ("C1", "infant", "", "", 2022),
            ("C2", "late", "", "", 2024),
            ("C3", "x", "", "", 21),
        ],
        certificate_results=[
            (f"E{year}", "unposted", "B", None, year) for year in (0, 2024, 2100)
        ],
    )
    expected = [
        ("stand-in", "joining_date", "too_early"),
        ("late", "joining_date", "in_future"),
        ("infant", "date_of_birth", "unlikely_age"),
        ("ancient", "date_of_birth", "too_early"),
        ("C1", "camp_year", "before_joining"),
        ("C3", "camp_year", "too_early"),
        ("E0", "passing_year", "too_early"),
        ("E2100", "passing_year", "in_future"),
    ]
    assert_rows_equal(
        quality.check_plausible_dates(spark, source).select(
            "row_key", "column_name", "problem"
        ),
        expected,
    )


def test_hierarchy_levels_are_checked_independently(spark, tmp_path):
    hierarchies = [
        ("G1", "North"),
        ("G1", "North"),
        (None, "South"),
        ("G2", None),
        ("G1", None),
    ]
    source = write_source(
        tmp_path,
        ncc_unit=[
            (f"K{n}", "U1", *hierarchy) for n, hierarchy in enumerate(hierarchies)
        ],
    )
    expected = [
        ("U1", "directorate", "South", 1, "North", 2),
        ("U1", "group_name", "G2", 1, "G1", 3),
    ]
    assert_rows_equal(quality.unit_hierarchy_conflicts(spark, source), expected)


def test_jobs_with_minimum_count_thresholds(spark, tmp_path):
    registrations = [
        {
            "dli_number": f"K{n}",
            "city": "Marden" if n else "Mardin",
            "mobile_number": "0" * 10,
        }
        | ({"email": "a@mail.example"} if n else {})
        for n in range(21)
    ]
    # K0 has no attendance record for the second of three parades, and K1 has none for the last.
    records = [
        (f"A{n}-{day}", f"K{n}", f"2024-01-0{day}")
        for n in range(6)
        for day in (1, 2, 3)
        if day != n + 2
    ]
    postings = [make_posting(f"K{n}", unit="U1") for n in range(6)]
    source = write_source(
        tmp_path, registration=registrations, ncc_unit=postings, attendance=records
    )
    assert_rows_equal(
        reports.parade_roll_gaps(spark, source), [("K0", date(2024, 1, 2), "U1", 5)]
    )
    assert_rows_equal(
        matching.placeholder_identifiers(spark, source), [("phone", "0" * 10, 21)]
    )
    assert_rows_equal(
        matching.spelling_suggestions(spark, source),
        [("city", "MARDIN", "MARDEN", 1, 1, 20)],
    )
