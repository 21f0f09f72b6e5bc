"""Test column expressions against hand-computed results. Phone numbers and names are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, explode, lit

from musterbook import rules
from musterbook.functions import dates, daysets, labels, numbers, text
from musterbook.operators.shaping import create_literal_df
from musterbook.plans.certificates import curve_grade


def assert_expression_results(spark, ddl, expression, cases):
    """Check ``expression`` against ``cases``, which maps each input (a value or tuple) to its expected result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0]
        for row in create_literal_df(spark, ddl, rows).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_date_accepts_only_two_strict_formats(spark):
    valid = {
        "2024-03-05": date(2024, 3, 5),
        "05/03/2024": date(2024, 3, 5),
        "29/02/2024": date(2024, 2, 29),
    }
    malformed = ["5/3/2024", " 2024-03-05", "2024-03-05\r", "2024-03-05\n", "", None]
    invalid = [*malformed, "2023-02-30", "11/23/2025", "01/01/0000"]
    assert_expression_results(
        spark, "x string", dates.parse_date("x"), valid | dict.fromkeys(invalid)
    )


def test_age_is_calendar_year_difference(spark):
    cases = {
        (date(2004, 12, 31), date(2022, 7, 1)): 18,
        (date(2004, 1, 1), None): 26,
        (None, date(2022, 7, 1)): None,
    }
    assert_expression_results(
        spark,
        "born date, joined date",
        dates.age_at_event("born", "joined", date(2030, 1, 1)),
        cases,
    )


def test_weeks_start_on_sunday(spark):
    week_numbers = {
        date(2021, 1, 1): 0,
        date(2021, 1, 3): 1,
        date(2023, 1, 1): 1,
        date(2023, 12, 31): 53,
    }
    assert_expression_results(
        spark, "x date", dates.calendar_attributes("x")["week_of_year"], week_numbers
    )
    week_starts = {
        date(2021, 1, 2): date(2020, 12, 27),
        date(2021, 1, 3): date(2021, 1, 3),
    }
    assert_expression_results(spark, "x date", dates.week_start("x"), week_starts)


def test_month_number_converts_to_month_end(spark):
    cases = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(2023, 12, 31): date(2023, 12, 31),
    }
    assert_expression_results(
        spark, "x date", dates.month_end(dates.month_number("x")), cases
    )


def test_standardize_phone_keeps_last_ten_digits(spark):
    cases = {
        "+91 12345-67890": "1234567890",
        "01234567890": "1234567890",
        "123": "123",
        "n/a": "",
        None: None,
    }
    assert_expression_results(spark, "x string", text.standardize_phone("x", 10), cases)


def test_tokenize_name_normalizes_case_accents_and_punctuation(spark):
    cases = {
        "D'Árcy,  Zoë": ["darcy", "zoe"],
        "D.T.U.": ["dtu"],
        "आशा राव": ["आशा", "राव"],
        "--": [],
        None: None,
    }
    assert_expression_results(spark, "x string", text.tokenize_name("x"), cases)


def test_map_synonyms_falls_back_to_default_or_trimmed_input(spark):
    statuses = {
        " p ": "Present",
        "Leave": "Absent",
        "Present\t": "Absent",
        None: "Absent",
    }
    assert_expression_results(
        spark,
        "x string",
        labels.map_synonyms("x", rules.ATTENDANCE_STATUSES, lit("Absent")),
        statuses,
    )
    locations = {"KERLA": "Kerala", " Goa ": "Goa", None: None}
    assert_expression_results(
        spark, "x string", labels.map_synonyms("x", rules.CAMP_LOCATIONS), locations
    )


def test_prefix_mapping_and_ordinal_encoding(spark):
    squadrons = {" charlie-2": "Charlie", "Alphabet": "Alpha", " HQ": "HQ", None: None}
    assert_expression_results(
        spark, "x string", labels.map_prefixes("x", rules.SQUADRONS), squadrons
    )
    assert_expression_results(
        spark,
        "x string",
        labels.ordinal_encode("x", rules.STATUSES, 6),
        {"passed out ": 4, "?": 6, None: 6},
    )


def test_percentages_round_half_up_and_overflow_to_null(spark):
    cases = {
        (1, 32): Decimal("3.13"),
        (2, 1): Decimal("200.00"),
        (999_994, 100_000): Decimal("999.99"),
        (999_995, 100_000): None,
        (10**12, 3 * 10**12): Decimal("33.33"),
        (1, 0): None,
    }
    assert_expression_results(
        spark,
        "part bigint, whole bigint",
        numbers.rounded_percentage(col("part"), col("whole")),
        cases,
    )


def test_key_numbers_are_exact_beyond_64_bits(spark):
    cases = {
        "AB25CD000049": "250000",
        "AB25CD000050": "250001",
        "K0019950": "200",
        "9" * 25: str(10**23),
        "1" * 60: "1" * 58,
        "UNKNOWN": "0",
        None: None,
    }
    assert_expression_results(
        spark, "x string", numbers.extract_key_number("x", dropped=2), cases
    )


def test_numeric_strings_of_any_length_sort_by_value(spark):
    values = [0, 9, 10, 10**60, 10**60 + 1, 2 * 10**60, 10**100]
    df = spark.range(1).select(
        explode(lit([str(value) for value in reversed(values)])).alias("x")
    )
    assert [
        int(row.x) for row in df.orderBy(numbers.numeric_sort_key(col("x"))).collect()
    ] == values


def test_retry_grade_is_derived_from_last_digit(spark):
    cases = {"K10": "C", "K21x": "B", "K2": "B", "K3": "A", "none": "C", None: "A"}
    assert_expression_results(
        spark,
        "x string",
        numbers.label_by_last_digit("x", rules.RETRY_GRADES, "A"),
        cases,
    )


def test_grade_cutoffs_are_inclusive(spark):
    year_cases = {
        (2024, 0.50): "A",
        (2024, 0.51): "B",
        (2024, 0.96): "C",
        (2024, 0.97): "F",
    }
    default_cases = {
        (2027, 0.70): "A",
        (None, 0.90): "B",
        (2027, 0.97): "C",
        (None, 0.98): "F",
    }
    assert_expression_results(
        spark,
        "year int, share double",
        curve_grade(col("year"), col("share")),
        year_cases | default_cases,
    )


def test_day_bitmaps_match_set_count_union_and_membership(spark):
    leap_year = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    groups = {
        "all": leap_year,
        "some": random.Random(1).choices(leap_year, k=200),
        "none": [None],
    }
    pairs = [(name, day) for name, days in groups.items() for day in days]
    df = spark.createDataFrame(pairs, "name string, day date")
    bitmaps_df = df.groupBy("name").agg(daysets.day_bitmap_agg("day").alias("days"))
    counts = dict(
        bitmaps_df.select("name", daysets.bitmap_day_count(col("days"))).collect()
    )
    assert counts == {name: len(set(days) - {None}) for name, days in groups.items()}
    assert (
        bitmaps_df.agg(
            daysets.bitmap_day_count(daysets.day_bitmap_union_agg(col("days")))
        ).first()[0]
        == 366
    )
    members_df = bitmaps_df.withColumn("day", explode(lit(leap_year))).filter(
        daysets.bitmap_contains_day("days", "day")
    )
    assert {(row.name, row.day) for row in members_df.collect()} == set(pairs) - {
        ("none", None)
    }
