"""Only fact rows with retired keys are joined to the crosswalk."""

from __future__ import annotations

import pytest

from musterbook import matching
from tests.volumes.support import (
    CADETS,
    ENTRIES,
    write_attendance_source,
    count_shuffled_rows,
)


@pytest.mark.usefixtures("many_partitions")
def test_facts_with_unchanged_keys_are_shuffled_only_for_validation_and_partitioning(
    spark, tmp_path, executed_plans
):
    # The name and national ID are synthetic.
    duplicates = [
        (key, "Asha Rao", None, "2005-01-01", "234567890123") for key in ("K0", "K1")
    ]
    (golden_record,) = matching.cadet_golden_records(
        spark, write_attendance_source(tmp_path, registration=duplicates)
    ).collect()
    assert (golden_record.merged_keys, golden_record.attendance_records) == (
        2,
        2 * ENTRIES // CADETS,
    )
    assert count_shuffled_rows(executed_plans(), "excused") < 2.5 * ENTRIES
