"""Test entity resolution against known matches. All people, numbers and colleges are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

from musterbook import matching
from musterbook import schemas as s
from musterbook.matching.golden import (
    CROSSWALK,
    FACT_TABLES_BY_COUNT_COLUMN,
    REKEYED_FACT_TABLES,
)
from musterbook.plans.lineage import TableResolver
from musterbook.sources.layers import Warehouse
from tests.support import assert_rows_equal, make_posting, write_source


def test_college_name_variants_merge_only_when_unambiguous(spark, tmp_path):
    lakeside = "Lakeside Institute of Technology"
    dtu = "Delhi Technological University (DTU)"
    expected = [
        (lakeside, lakeside, "canonical", 60),
        ("LAKESIDE INST. OF TECH.", lakeside, "variant", 9),
        (f"{lakeside} (Autonomous), Evening Wing", lakeside, "variant", 1),
        ("Lakesdie Institute of Technology", lakeside, "typo", 2),
        ("Lakeside Institute fo Technology", lakeside, "typo", 1),
        ("Lakeside Institute ofTechnology", lakeside, "typo", 1),
        ("Lakeside Institute of Techn", lakeside, "truncation", 20),
        ("Lakeside Institute", lakeside, "truncation", 1),
        ("Lakeside Institute o", lakeside, "truncation", 2),
        ("Lakesi", lakeside, "truncation", 4),
        (f"{lakeside} (L.I.T.)", lakeside, "variant", 30),
        ("Government College (Boys)", "Government College (Boys)", "canonical", 50),
        ("Government College (Girls)", "Government College (Girls)", "canonical", 40),
        ("Govt. College (Girls)", "Government College (Girls)", "variant", 3),
        ("Oak School (North)", "Oak School (North)", "canonical", 90),
        ("Oak School (South)", "Oak School (South)", "canonical", 2),
        ("L.I.T.", lakeside, "abbreviation", 80),
        ("Marden College", "Marden College", "canonical", 200),
        ("Morden College", "Morden College", "canonical", 15),
        ("Marden College of Arts", "Marden College of Arts", "canonical", 30),
        ("MC", "MC", "canonical", 3),
        ("d.t.u.", dtu, "variant", 2),
        ("???", "???", "canonical", 1),
    ]
    colleges = [
        None,
        "",
        *(college for college, *_, cadet_count in expected for _ in range(cadet_count)),
    ]
    registration = [
        {"dli_number": f"K{n}", "college": college}
        for n, college in enumerate(colleges)
    ]
    assert_rows_equal(
        matching.canonical_college_names(
            spark, write_source(tmp_path, registration=registration)
        ),
        expected,
    )


def make_registration(key, name, born="2005-01-01", **columns):
    return {"dli_number": key, "full_name": name, "date_of_birth": born, **columns}


def test_golden_records_merge_duplicates_but_not_relatives(spark, tmp_path):
    family = {
        "mother_name": "Mira Rao",
        "father_name": "Dev Rao",
        "mobile_number": "1000000001",
    }
    source = write_source(
        tmp_path,
        registration=[
            make_registration(
                "old", "Ashwini Rao", city="Northfield", course="B.A.", **family
            ),
            make_registration(
                "new",
                "RAO, Áshwni",
                born="01/01/2005",
                city="",
                course="M.A.",
                email="a@mail.example",
                **family,
            ),
            make_registration("script", "अश्विनी राव", email="A@mail.example"),
            make_registration("twin", "Bhavana Rao", **family),
            make_registration("namesake", "Ashwini Rao", mother_name="Lata Rao"),
            make_registration(
                "friend", "Cy Elm", born="2006-02-02", mobile_number="1000000001"
            ),
        ],
        ncc_unit=[make_posting("old", "2021-07-01"), make_posting("new", "2024-07-01")],
        attendance=[("A1", "old", "2022-01-01"), ("A2", "new", "2025-01-01")],
        camp_details=[("C1", "script"), ("C2", "twin"), ("C3", "unregistered")],
    )
    golden_df = matching.cadet_golden_records(spark, source, source)

    result_df = golden_df.select(
        "dli_number",
        "merged_keys",
        "city",
        "course",
        "attendance_records",
        "camp_records",
    )
    unmerged_rows = [
        (key, 1, None, None, 0, int(key == "twin"))
        for key in ("twin", "namesake", "friend")
    ]
    assert_rows_equal(
        result_df, [("new", 3, "Northfield", "M.A.", 2, 1), *unmerged_rows]
    )
    camps_df = (
        Warehouse(spark, source)
        .mart("golden_records")
        .read(REKEYED_FACT_TABLES[s.CAMPS])
    )
    assert_rows_equal(
        camps_df.select("dli_number", "booked_key"),
        [("new", "script"), ("twin",) * 2, ("unregistered",) * 2],
    )


def test_golden_records_distinguish_duplicates_from_shared_emails_and_placeholder_ids(
    spark, tmp_path
):
    family = {"mother_name": "Mira Rao", "email": "rao@mail.example"}
    rows = [
        make_registration("sister", "Asha Rao", "2003-01-01", **family),
        make_registration("sister again", "Asha Rau", None, **family),
        make_registration("brother", "Vikram Rao", "2006-01-01", **family),
        make_registration("twin", "Nikhil Rao", "2006-01-01", **family),
        make_registration("elm", "Cyrus Elm", email="cy@mail.example"),
        make_registration("elm initials", "C. Elm", email="cy@mail.example"),
        *(
            make_registration(
                f"often {n}", "Di Ash", None, aadhaar_number="111122223333"
            )
            for n in range(25)
        ),
        *(
            make_registration(
                f"stranger{n}", f"Name {n}", aadhaar_number="000000000000"
            )
            for n in range(25)
        ),
    ]
    source = write_source(tmp_path, registration=rows)
    golden_df = matching.cadet_golden_records(spark, source).filter("merged_keys > 1")
    assert_rows_equal(
        golden_df.select("dli_number", "merged_keys"),
        [("sister", 2), ("elm", 2), ("often 0", 25)],
    )


def test_golden_records_precision_and_recall_on_injected_duplicates(spark, tmp_path):
    rng = random.Random(11)

    def random_name():
        return "".join(
            rng.choices(
                ["ba", "den", "kir", "lom", "nev", "qua", "sor", "thi", "vel", "zan"],
                k=3,
            )
        )

    def perturb_name(name):
        index = rng.randrange(1, len(name) - 1)
        return rng.choice(
            [
                name.upper(),
                ", ".join(name.split()[::-1]),
                name[:index] + name[index + 1 :],
            ]
        )

    rows, ground_truth = [], {}
    for i in range(400):
        # A third of the records have a placeholder birth date and phone number.
        dob, phone = (
            ("1900-01-01", "0000000000")
            if i % 3 == 0
            else (f"2005-01-{rng.randint(10, 28)}", None)
        )
        record = make_registration(
            f"P{i}",
            f"{random_name()} {random_name()}",
            dob,
            mother_name=random_name(),
            mobile_number=phone,
        )
        duplicates = [
            record
            | {"dli_number": f"P{i}b", "full_name": perturb_name(record["full_name"])}
        ] * (i < 120)
        rows += [record, *duplicates]
        ground_truth |= {row["dli_number"]: i for row in (record, *duplicates)}
    source = write_source(tmp_path, registration=rows)
    matching.cadet_golden_records(spark, source, source)
    crosswalk = dict(
        Warehouse(spark, source).mart("golden_records").read(CROSSWALK).collect()
    )

    true_pairs = {
        (a, b)
        for a, b in combinations(ground_truth, 2)
        if ground_truth[a] == ground_truth[b]
    }
    matched_pairs = {
        (a, b) for a, b in combinations(ground_truth, 2) if crosswalk[a] == crosswalk[b]
    }
    assert matched_pairs <= true_pairs
    assert len(matched_pairs) >= 0.93 * len(true_pairs)


def test_golden_records_preserve_all_keys_and_fact_rows(spark, tmp_path, messy_source):
    golden_rows = matching.cadet_golden_records(
        spark, messy_source, str(tmp_path)
    ).collect()
    tables = TableResolver(spark, messy_source)
    mart = Warehouse(spark, str(tmp_path)).mart("golden_records")
    assert sum(row.merged_keys for row in golden_rows) == tables[s.REGISTRATION].count()
    assert {row.dli_number for row in golden_rows} == {
        row.surviving_key for row in mart.read(CROSSWALK).collect()
    }
    for table in FACT_TABLES_BY_COUNT_COLUMN.values():
        rekeyed_df = mart.read(REKEYED_FACT_TABLES[table])
        assert_rows_equal(
            rekeyed_df.withColumn("dli_number", rekeyed_df.booked_key).drop(
                "booked_key"
            ),
            tables[table],
        )


def test_matching_accepts_empty_tables(spark, empty_source):
    assert_rows_equal(matching.canonical_college_names(spark, empty_source), [])
    assert_rows_equal(matching.cadet_golden_records(spark, empty_source), [])
