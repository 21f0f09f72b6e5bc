"""Test that the attendance fact keeps each cadet's monthly rows in one file, even when a month spans several files."""

from __future__ import annotations

import pyarrow.parquet as pq

from musterbook import plans
from musterbook.operators import grid
from tests.support import make_posting, capture_query_plans
from tests.volumes.support import (
    CADETS,
    ENTRIES,
    write_attendance_source,
    get_shuffled_columns,
    count_shuffled_rows,
)


def test_multi_file_month_is_clustered_by_cadet_and_sorted(
    spark, tmp_path, monkeypatch, executed_plans
):
    monkeypatch.setattr(grid, "ROWS_PER_CELL", 200)
    keys = [f"K{n}" for n in range(100)]
    days = [f"2024-0{month}-0{day}" for month in (1, 2) for day in range(1, 6)]
    records = [(f"{key}/{day}", key, day) for day in days for key in keys]
    source = write_attendance_source(
        tmp_path, ncc_unit=map(make_posting, keys), attendance=records
    )
    monthly_stats = plans.clustered_fact_write(spark, source, source).collect()
    assert sorted(row[:4] for row in monthly_stats) == [
        (2024, 1, 500, 100),
        (2024, 2, 500, 100),
    ]
    assert count_shuffled_rows(executed_plans(), "excused|is_excused") == len(records)

    paths = tmp_path.glob("gold/fct_attendance/*/*/*.parquet")
    file_rows = [
        [
            (row["dli_number"], row["parade_date"])
            for row in pq.read_table(path).to_pylist()
        ]
        for path in paths
    ]
    assert len(file_rows) == 6
    assert all(
        rows == sorted(rows) and len({day.month for _, day in rows}) == 1
        for rows in file_rows
    )
    assert sum(len({key for key, _ in rows}) for rows in file_rows) == 2 * len(keys)


def test_surrogate_keys_are_shuffled_without_source_ids(
    spark, tmp_path, executed_plans
):
    plans.clustered_fact_write(spark, write_attendance_source(tmp_path))
    assert "source_id" not in get_shuffled_columns(executed_plans(), "attendance_id")


def test_postings_are_replicated_once_per_period(
    spark, tmp_path, monkeypatch, executed_plans
):
    monkeypatch.setattr(grid, "ROWS_PER_CELL", ENTRIES)
    plans.clustered_fact_write(spark, write_attendance_source(tmp_path))
    (write_plan,) = (plan for plan in executed_plans() if "is_excused" in plan)
    assert count_shuffled_rows([write_plan], "joining_date") == 2 * CADETS


def test_distinct_cadet_count_shuffles_only_key_columns(spark, tmp_path):
    monthly_stats_df = plans.clustered_fact_write(
        spark, write_attendance_source(tmp_path)
    )
    executed_plans = capture_query_plans(spark)
    assert sorted(row[:4] for row in monthly_stats_df.collect()) == [
        (2024, n, ENTRIES // 2, CADETS) for n in (1, 2)
    ]
    assert get_shuffled_columns(executed_plans(), "dli_number") == {
        "year",
        "month",
        "dli_number",
    }
