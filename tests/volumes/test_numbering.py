"""Surrogate key assignment shuffles only the input columns."""

from __future__ import annotations

from pyspark.sql.functions import xxhash64

from musterbook.operators.keys import add_surrogate_keys
from tests.support import assert_rows_equal
from tests.volumes.support import get_shuffled_columns, count_shuffled_rows


def test_surrogate_keys_follow_hash_order_without_shuffling_hash_column(
    spark, executed_plans
):
    df = spark.range(500).selectExpr("id", "id * 2 as payload")
    hash_sorted_rows = sorted(df.select(xxhash64("id"), "*").collect())
    assert_rows_equal(
        add_surrogate_keys(df, "number", ["id"]),
        [(n, *row[1:]) for n, row in enumerate(hash_sorted_rows, start=1)],
    )
    assert get_shuffled_columns(executed_plans(), "payload") == {"id", "payload"}
    assert count_shuffled_rows(executed_plans(), "payload") == 500
