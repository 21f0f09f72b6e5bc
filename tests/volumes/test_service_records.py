"""Matching events to cadets does not shuffle the events."""

from __future__ import annotations

import pytest

from musterbook import reports
from tests.volumes.support import (
    CADETS,
    ENTRIES,
    write_attendance_source,
    count_shuffled_rows,
)


@pytest.mark.usefixtures("many_partitions")
def test_registered_cadet_events_are_shuffled_only_for_numbering_and_partitioning(
    spark, tmp_path, executed_plans
):
    source = write_attendance_source(
        tmp_path, registration=[(f"K{n}",) for n in range(1, CADETS)]
    )
    assert (
        reports.cadet_service_record(spark, source).count()
        == ENTRIES - ENTRIES // CADETS
    )
    assert count_shuffled_rows(executed_plans(), "source_id") < 3 * ENTRIES
