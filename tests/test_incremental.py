"""Test that incremental merges match a full load, regardless of how the input is batched or replayed."""

from __future__ import annotations

import pytest

from musterbook import incremental, specs
from musterbook.incremental.postings import ROSTER
from musterbook.sources.layers import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, write_source


def split_into_two_sources(tmp_path, tables, table_name):
    """Write two sources that each hold half of the named table and return their paths, second half first."""
    rows = tables[table_name]
    halves = (rows[len(rows) // 2 :], rows[: len(rows) // 2])
    return [
        write_source(tmp_path / f"half{n}", **(tables | {table_name: half}))
        for n, half in enumerate(halves)
    ]


def stop(load):
    raise InterruptedError


def test_roster_upsert_is_idempotent_and_independent_of_order_and_batching(
    spark, tmp_path, messy_tables, messy_source
):
    target = str(tmp_path / "warehouse")
    mart = Warehouse(spark, target).mart("roster")
    for source in split_into_two_sources(tmp_path, messy_tables, "unit_updates"):
        roster_df = incremental.unit_roster_upsert(spark, source, target, batches=1)
    assert_matches_sql(
        roster_df, specs.get_statement("unit_roster_upsert"), messy_source
    )

    rows_before_replay = mart.read(ROSTER, stamps=True).collect()
    incremental.unit_roster_upsert(spark, messy_source, target, batches=3)
    assert_rows_equal(mart.read(ROSTER, stamps=True), rows_before_replay)
