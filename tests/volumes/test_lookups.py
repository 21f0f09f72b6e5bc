"""A lookup join adds minimal overhead to the rows it shuffles."""

from __future__ import annotations

import re

import pytest

from musterbook.operators.joins import lookup
from tests.support import assert_rows_equal


@pytest.mark.usefixtures("many_partitions")
def test_lookup_does_not_shuffle_join_key_hash(spark, executed_plans):
    df = spark.range(9).selectExpr("id % 3 as key", "id * 2 as payload")
    lookup_df = spark.range(1).toDF("key")
    assert_rows_equal(
        lookup(df, lookup_df, "key", "left_semi"), [(0, 0), (0, 6), (0, 12)]
    )
    (plan,) = executed_plans()
    assert "xxhash64(key#" in plan and not re.search(
        r"xxhash64\(key#\w+, 42\) AS ", plan
    )
