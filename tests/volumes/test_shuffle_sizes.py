"""Larger tables increase the shuffle partition count rather than the partition size."""

from __future__ import annotations

import re

import pytest

from musterbook import plans, quality, reports, session
from musterbook import schemas as s
from musterbook.plans.lineage import TableResolver
from tests.support import override_spark_conf
from tests.volumes.support import write_attendance_source

PARTITIONS = "spark.sql.shuffle.partitions"
TASK = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

CLEANING_JOBS = [
    reports.approx_cadets_on_parade,
    quality.check_column_widths,
    quality.check_plausible_dates,
    quality.fact_grain_violations,
    plans.silver_attendance,
]


@pytest.mark.parametrize("job", CLEANING_JOBS)
def test_attendance_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, executed_plans, job
):
    source = write_attendance_source(tmp_path)
    monkeypatch.setattr(
        session,
        "STORED_BYTES_PER_PARTITION",
        (tmp_path / "attendance.parquet").stat().st_size // 9,
    )
    with override_spark_conf(spark, {PARTITIONS: "2"}):
        job(spark, source).collect()
    partition_counts = re.findall(
        r"Exchange\nInput.*attendance_id#.*\nArguments: .*, (\d+)\), ",
        "\n".join(executed_plans()),
    )
    assert set(partition_counts) == {"9"}


def test_shuffle_tuning_applies_only_to_large_tables_and_never_increases_partition_size(
    spark, tmp_path, monkeypatch
):
    source = write_attendance_source(tmp_path)
    plans.silver_attendance(spark, source, source)

    def get_conf_after_read(num_partitions, advisory_size):
        with override_spark_conf(
            spark, {PARTITIONS: num_partitions, TASK: advisory_size}
        ):
            TableResolver(spark, source)[s.ATTENDANCE]
            return int(spark.conf.get(PARTITIONS)), spark.conf.get(TASK)

    assert get_conf_after_read("2", "32m") == (2, "32m")
    table_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("silver/attendance/*/*/*.parquet")
    )
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", table_bytes // 9)
    monkeypatch.setattr(session, "LARGE_TABLE_BYTES", table_bytes)
    assert get_conf_after_read("2", "32m") == (9, str(16 * 2**20))
    assert get_conf_after_read("50", "1m") == (50, "1m")
