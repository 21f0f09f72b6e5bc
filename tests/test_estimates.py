"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from musterbook import reports
from musterbook import schemas as s
from musterbook.plans.lineage import TableResolver
from tests.support import assert_rows_equal, sample_folder, write_source


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, messy_source, empty_source):
    return {
        "sample": sample_folder("sf0.01"),
        "messy": messy_source,
        "empty": empty_source,
    }[request.param]


def test_approx_distinct_cadet_count_is_within_five_percent(spark, source):
    tables = TableResolver(spark, source)
    exact = defaultdict(Counter)
    directorates = dict(
        tables[s.POSTINGS].select("dli_number", "directorate").collect()
    )
    present_df = tables[s.ATTENDANCE].filter("attendance_status = 'Present'")
    for key, day in present_df.select("dli_number", "parade_date").collect():
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            exact[directorates[key], period][key] += 1

    estimates = reports.approx_cadets_on_parade(spark, source).collect()
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*group, counts.total()) for group, counts in exact.items()],
    )
    for directorate, period, _, estimate in estimates:
        assert estimate == pytest.approx(len(exact[directorate, period]), rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, source):
    tables = TableResolver(spark, source)
    exact = defaultdict(list)
    metrics_df = (
        tables[s.ANNUAL_METRICS]
        .join(tables[s.CADETS], "dli_number")
        .dropna(subset="attendance_percentage")
    )
    for directorate, year, value in metrics_df.select(
        "directorate", "year", "attendance_percentage"
    ).collect():
        exact[directorate, year].append(value)

    estimates = defaultdict(dict)
    for (
        directorate,
        year,
        percentile,
        count,
        value,
    ) in reports.approx_attendance_quantiles(spark, source).collect():
        values = sorted(exact[directorate, year])
        assert count == len(values)
        assert any(
            v == value and abs(rank - count * percentile / 100) <= count / 100 + 1
            for rank, v in enumerate(values, 1)
        )
        estimates[directorate, year][percentile] = value
    assert estimates.keys() == exact.keys()
    assert all(
        [quantiles[p] for p in (10, 25, 50, 75, 90)] == sorted(quantiles.values())
        for quantiles in estimates.values()
    )


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    key_counts = {
        " hot": 10_000,
        "hot": 10_000,
        "": 600,
        "edge": 600,
        "light": 299,
        None: 3_000,
    }
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    keys += [f"K{n}" for n in range(60_000 - len(keys))]
    source = write_source(tmp_path, attendance=[(None, key) for key in keys])
    result = reports.approx_heavy_keys(spark, source).collect()

    assert {(row.table_name, row.table_rows) for row in result} == {
        ("attendance", 60_000)
    }
    estimates = {row.dli_number: row.approx_rows for row in result}
    assert estimates == pytest.approx(
        {"hot": 20_000, "": 600, "edge": 600}, abs=0.0025 * 60_000
    )
