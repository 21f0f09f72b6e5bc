"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from musterbook import specs, streaming
from musterbook import schemas as s
from musterbook.plans import gold
from musterbook.plans.lineage import TableResolver
from musterbook.sources.layers import LoadTransaction
from musterbook.streaming import runner
from musterbook.streaming.runner import read_parquet_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_rows,
    write_source,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job with one file per micro-batch. By default it fails once just after and once just before publishing."""
    original_publish = LoadTransaction.publish

    def fail_after_publish(load):
        original_publish(load)
        raise InterruptedError("stopped by the test")

    def fail_before_publish(load):
        raise InterruptedError("stopped by the test")

    def run_batches(
        job, table, batches, failures=(fail_after_publish, fail_before_publish)
    ):
        input_dir = tmp_path / "inbox"

        def process_available():
            return job(
                read_parquet_stream(spark, str(input_dir), table, files_per_batch=1),
                target=str(tmp_path / "warehouse"),
            )

        for index, rows in enumerate(batches):
            write_rows(input_dir / f"{index}.parquet", table, rows)
            if index < len(failures):
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="by the test"
                ):
                    patch.setattr(LoadTransaction, "publish", failures[index])
                    process_available()
            else:
                result_df = process_available()
        return result_df

    return run_batches


def split_into_three_batches(rows):
    return [rows[start::3] for start in range(3)]


def test_streamed_attendance_matches_full_load(deliver, messy_tables, messy_source):
    job = partial(streaming.stream_silver_attendance, source=messy_source)
    result_df = deliver(
        job, s.RAW_ATTENDANCE, split_into_three_batches(messy_tables["attendance"])
    )
    assert_matches_sql(
        result_df, specs.get_statement("silver_attendance"), messy_source
    )


def test_daily_turnout_counts_only_deduplicated_records(
    spark, deliver, messy_tables, messy_source
):
    tables = TableResolver(spark, messy_source)
    unit_by_cadet = dict(tables[s.POSTINGS].select("dli_number", "unit").collect())
    groups = defaultdict(list)
    for row in tables[s.ATTENDANCE].collect():
        indicators = (
            1,
            row.attendance_status == "Present",
            row.late == "Yes",
            row.excused == "Yes",
        )
        groups[unit_by_cadet[row.dli_number], row.parade_date].append(indicators)

    job = partial(streaming.stream_daily_turnout, source=messy_source)
    result_df = deliver(
        job, s.RAW_ATTENDANCE, split_into_three_batches(messy_tables["attendance"])
    )
    assert_rows_equal(
        result_df,
        [(*group, *map(sum, zip(*indicators))) for group, indicators in groups.items()],
    )


def test_streamed_ranks_match_full_load(spark, deliver, messy_tables, messy_source):
    job = partial(streaming.stream_current_rank, source=messy_source)
    result_df = deliver(
        job, s.RAW_RANKS, split_into_three_batches(messy_tables["rank_details"])
    )
    assert_rows_equal(
        result_df, gold.get_current_ranks(TableResolver(spark, messy_source)[s.RANKS])
    )


def test_reassigned_rank_record_recomputes_both_cadets(tmp_path, deliver):
    source = write_source(tmp_path / "source", ncc_unit=[("K1",), ("K2",)])
    initial = [
        ("R1", "K1", "CPL", "2024-01-01"),
        ("R2", "K1", "SGT", "2025-01-01"),
        ("R3", "K2", "CPL", "2022-01-01"),
    ]
    updates = [("R3", "K1", "JUO", "2023-01-01")]
    result_df = deliver(
        partial(streaming.stream_current_rank, source=source),
        s.RAW_RANKS,
        [initial, updates, []],
        failures=(),
    )
    assert_rows_equal(result_df, [("K1", "JUO", date(2023, 1, 1), 1)])


def test_stream_restart_fails_without_checkpoint(spark, tmp_path, deliver):
    deliver(
        streaming.stream_reporting_lag,
        s.ATTENDANCE_UPDATES,
        [[{"received_at": datetime(2025, 3, 9)}]],
        failures=(),
    )
    copy_dir = shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_streams"),
    )
    with pytest.raises(FileNotFoundError, match="_streams/lag"):
        streaming.stream_reporting_lag(
            read_parquet_stream(spark, str(tmp_path / "inbox"), s.ATTENDANCE_UPDATES),
            str(copy_dir),
        )


def test_stream_cleans_up_temp_tables_and_old_versions(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "RETAINED_VERSIONS", 1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    batches = [[{"received_at": datetime(2025, 3, day)}] for day in (8, 9)]
    assert (
        deliver(
            streaming.stream_reporting_lag, s.ATTENDANCE_UPDATES, batches, failures=()
        ).count()
        == 2
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert (
        len(list(tmp_path.glob("warehouse/marts/reporting_lag/reporting_lag/*"))) == 1
    )


def test_reporting_lag_deduplicates_and_keeps_late_data(deliver):
    def make_update(parade_date, received_at, row_id=None):
        return row_id, "K1", parade_date, "P", None, None, received_at

    end_of_day = datetime(2025, 3, 9, 23, 59, 59)
    previous_year = datetime(2024, 3, 9)
    on_time = make_update("2025-03-02", end_of_day)
    overdue = make_update("01/03/2025", end_of_day)
    batches = [
        [on_time, on_time, make_update("N/A", datetime(2025, 3, 10))],
        [on_time, overdue, make_update("2025-03-02", end_of_day, row_id="")],
        [overdue, make_update("2024-03-12", previous_year)],
    ]
    expected = [
        (date(2025, 3, 9), 3, 0, 1, 8),
        (date(2025, 3, 10), 1, 1, 0, None),
        (date(2024, 3, 9), 1, 0, 0, -3),
    ]
    assert_rows_equal(
        deliver(streaming.stream_reporting_lag, s.ATTENDANCE_UPDATES, batches), expected
    )
