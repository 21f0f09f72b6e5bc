"""Helpers to write a source with many attendance records and few updates, and to measure shuffle volume."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

from tests.support import make_posting, write_source

ENTRIES, CADETS = 3_000, 10

_SHUFFLE_PATTERN = r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+).*\n.*- Exchange \((\d+)\)"


def write_attendance_source(folder: Path, **tables: list) -> str:
    """Write a source with all cadets absent in January and February. Updates correct ``A0`` and insert one record."""
    received_at = datetime(2025, 1, 1)
    keys = [f"K{n}" for n in range(CADETS)]
    days = ["2024-01-01"] * (ENTRIES // 2) + ["2024-02-01"] * (ENTRIES // 2)
    default_tables = {
        "registration": [(key,) for key in keys],
        "ncc_unit": [make_posting(key) for key in keys],
        "attendance": [
            (f"A{n}", keys[n % CADETS], day, "Absent") for n, day in enumerate(days)
        ],
        "attendance_updates": [
            (key, "K0", days[0], "Present", None, None, received_at)
            for key in ("A0", "late")
        ],
    }
    return write_source(folder, **(default_tables | tables))


def count_shuffled_rows(plans: list[str], column_pattern: str) -> float:
    """Sum the row counts of shuffles with a matching column. Plans report counts to three significant digits."""
    shuffles = [
        (plan, *match) for plan in plans for match in re.findall(_SHUFFLE_PATTERN, plan)
    ]
    assert shuffles
    return sum(
        float(count)
        for plan, count, node_id in shuffles
        if re.search(rf"\({node_id}\) Exchange\nInput.*\b({column_pattern})#", plan)
    )


def get_shuffled_columns(plans: list[str], column: str) -> set[str]:
    """Return the names of all columns in the shuffles that include ``column``."""
    exchange_inputs = (
        line
        for plan in plans
        for line in re.findall(rf"\) Exchange\nInput.*\b{column}#.*", plan)
    )
    return {name for line in exchange_inputs for name in re.findall(r"(\w+)#", line)}
