"""Test that key constraint checks shuffle the key columns unmodified."""

from __future__ import annotations

from musterbook.operators.constraints import count_key_violations
from tests.support import assert_rows_equal
from tests.volumes.support import get_shuffled_columns


def test_count_key_violations_shuffles_only_keys_and_counts(spark, executed_plans):
    keys_df = spark.range(7).selectExpr("nullif(id % 5, 4) as serial")
    assert_rows_equal(
        count_key_violations(
            {"strict": keys_df, "lenient": keys_df}, nullable=["lenient"]
        ),
        [("strict", 3), ("lenient", 2)],
    )
    assert get_shuffled_columns(executed_plans(), "serial") == {"serial", "count"}
