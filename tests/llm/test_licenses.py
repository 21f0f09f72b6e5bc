"""Tests for license scanning, compared with a brute-force containment check of every template in every window."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import Row

from musterbook.llm import queries
from musterbook.llm.license_templates import TEMPLATES, LicenseTemplate
from musterbook.llm.licenses import ROWS_PER_BAND, plan_windows, scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, sample_folder


def shingles(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def scan_all_windows(text: str) -> list[tuple[str, int]]:
    matches, text_shingles = [], shingles(text)
    for template in TEMPLATES:
        template_shingles = shingles(template.text)
        max_span = 2 * len(template_shingles) - math.ceil(
            80 * len(set(template_shingles)) / 100
        )
        width = next(2**power for power in range(2, 20) if 3 * 2**power >= 4 * max_span)
        overlap = max(
            len(set(text_shingles[start : start + width]) & set(template_shingles))
            for start in range(len(text_shingles))
        )
        matches += [(template.license, overlap)] * (
            100 * overlap >= 80 * len(set(template_shingles))
        )
    return sorted(matches)


def test_lsh_scan_matches_brute_force_scan(spark):
    rng, texts = random.Random(1), []
    for i, template in enumerate(TEMPLATES * 3):
        words = template.text.split()
        for position in rng.sample(
            range(len(words)), i // len(TEMPLATES) * (1 + len(words) // 20)
        ):
            words[position] = "changed"
        texts.append(
            f"{generate_text(i, rng.randrange(70))} {' '.join(words)} {generate_text(-i, rng.randrange(9))}"
        )
    rows = sorted(scan_licenses(create_corpus(spark, texts)).collect())
    actual = [
        sorted((match.license, match.shared) for match in row.license_matches)
        for row in rows
    ]
    assert actual == [scan_all_windows(text) for text in texts]
    assert [row.licenses for row in rows[: len(TEMPLATES)]] == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_notices_with_inserted_words_at_every_offset(spark):
    # The reworded notices are synthetic. The last one spans a full window.
    notices = {
        "Licensed under the Apache Software License, Version 2.0": "Apache-2.0",
        "licensed under a CC BY-NC-SA 4.0 license": "CC-BY-NC-SA-4.0",
        "Licensed under the CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under the terms of CC BY-NC 4.0": "CC-BY-NC-4.0",
        f"Licensed under the Apache {'very ' * 9}License, Version 2.0": "Apache-2.0",
    }
    cases = [
        (f"{generate_text(n, n)} {notice} {generate_text(n, 20)}", license_id)
        for notice, license_id in notices.items()
        for n in range(17)
    ]
    rows = sorted(
        scan_licenses(create_corpus(spark, [text for text, _ in cases])).collect()
    )
    assert [row.licenses for row in rows] == [[license_id] for _, license_id in cases]
    actual = [
        sorted((match.license, match.shared) for match in row.license_matches)
        for row in rows
    ]
    assert actual == [scan_all_windows(text) for text, _ in cases]


def test_detects_multiple_licenses_in_one_window(spark):
    # The combined notices are synthetic.
    notices = {
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            "MIT",
        ],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache-2.0",
            "MIT",
        ],
        "Licensed under CC BY-NC-SA 4.0. Licensed under CC BY-ND 4.0.": [
            "CC-BY-NC-SA-4.0",
            "CC-BY-ND-4.0",
        ],
    }
    assert (
        dict(
            scan_licenses(create_corpus(spark, notices))
            .select("text", "licenses")
            .collect()
        )
        == notices
    )


def test_scans_edge_case_rows_independently(spark):
    expected = [
        (1, None, []),
        (1, "", []),
        (1, "// ALL  rights\n// reserved!", ["All-Rights-Reserved"]),
        (
            None,
            "Licensed under CC BY-NC 4.0, or else under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (None, "All rights are far from being rights reserved.", []),
        (
            2,
            "Licensed under the GNU General Public License, version 7.",
            ["GPL-2.0", "GPL-3.0"],
        ),
        (
            3,
            generate_text(1, 200_000) + " All rights reserved." * 300,
            ["All-Rights-Reserved"],
        ),
    ] * 2
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in expected]),
        "Licenses",
        "matches",
        "fingerprint",
    )
    result_df = scan_licenses(docs_df).cache()
    assert_conflicting_columns_preserved(result_df)
    assert [
        (row.doc_id, row.text, row.licenses) in expected for row in result_df.collect()
    ] == [True] * len(expected)
    (match,) = result_df.filter("doc_id = 3").first().license_matches
    assert match == (200_000, 200_002, "All-Rights-Reserved", 1.0, 2)
    result_df.unpersist()


def test_validates_custom_templates_and_handles_empty_input(spark):
    assert (
        scan_licenses(
            create_corpus(spark, []), [LicenseTemplate("Own", "for members only")]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_corpus(spark, []), [LicenseTemplate("Own", "private")])


def test_band_count_bounds_false_negative_rate_at_min_similarity():
    templates = [
        Row(width=16, shingles=range(8), needed=7),
        Row(width=16, shingles=range(13), needed=11),
    ]
    (plan,) = plan_windows(templates, 1e-6)
    assert (plan.least_shared, plan.least_similarity) == (7, 7 / 17)
    assert (1 - plan.least_similarity**ROWS_PER_BAND) ** plan.bands <= 1e-6


def test_detects_sample_licenses_without_python_udfs(spark):
    source = sample_folder("sf0.01")
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    texts = (
        queries.read_table(spark, source, "documents")
        .select("doc_id", "text")
        .collect()
    )
    shingled_docs = [(doc_id, set(shingles(text))) for doc_id, text in texts]
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for license_id, notice in notices.items()
                if doc_shingles >= set(shingles(notice))
            ),
        )
        for doc_id, doc_shingles in shingled_docs
    ]
    result_df = queries.license_scan(spark, source)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
