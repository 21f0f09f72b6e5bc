"""Deduplication sorts and shuffles only attendance records with duplicate keys."""

from __future__ import annotations

import pytest

from musterbook import schemas as s
from musterbook.operators import sieve
from musterbook.operators.dedup import dedup_by_order, dedup_sparse
from musterbook.plans import silver
from musterbook.plans.lineage import TableResolver
from tests.support import assert_rows_equal
from tests.volumes.support import ENTRIES, write_attendance_source, count_shuffled_rows


def test_records_with_unique_ids_are_not_shuffled(spark, tmp_path, executed_plans):
    tables = TableResolver(spark, write_attendance_source(tmp_path))
    raw_df = tables[s.RAW_ATTENDANCE].union(
        tables[s.ATTENDANCE_UPDATES].drop("received_at")
    )
    assert len(silver.winners(raw_df, s.RAW_ATTENDANCE).collect()) == ENTRIES + 1
    assert count_shuffled_rows(executed_plans(), "attendance_status") == 2


@pytest.mark.parametrize("word_bits", [1, sieve.WORD_BITS])
def test_dedup_sparse_matches_dedup_by_order_even_with_saturated_bloom_filter(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    df = spark.range(500).selectExpr("nullif(id % 450, 7) as key", "-id as value")
    assert_rows_equal(
        dedup_sparse(df, ["key"], ["value"]), dedup_by_order(df, ["key"], ["value"])
    )
