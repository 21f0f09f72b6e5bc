"""Test the command-line interface."""

from __future__ import annotations

from datetime import date, datetime

from musterbook import cli
from musterbook import schemas as s
from tests.support import assert_rows_equal, write_rows, write_source


def run(spark, *argv):
    arguments = vars(cli.build_parser().parse_args(map(str, argv)))
    del arguments["local"]
    cli.run(spark, **arguments)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_jobs())


def test_passes_options_to_job_and_writes_output(spark, tmp_path):
    source = write_source(
        tmp_path, ncc_unit=[("K1",)], rank_details=[("R1", "K1", "CPL", "2024-01-01")]
    )
    run(
        spark,
        "days_in_rank",
        source,
        "--as-of",
        "2024-01-31",
        "--output",
        tmp_path / "out",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        [("R1", "K1", "CPL", date(2024, 1, 1), None, 30)],
    )


def test_streaming_job_processes_available_files_and_prints_result(
    spark, tmp_path, capsys
):
    write_rows(
        tmp_path / "inbox" / "0.parquet",
        s.ATTENDANCE_UPDATES,
        [{"received_at": datetime(2025, 3, 9)}],
    )
    run(
        spark,
        "stream_reporting_lag",
        tmp_path / "inbox",
        "--target",
        tmp_path / "warehouse",
    )
    assert "2025-03-09" in capsys.readouterr().out
