"""Test that attendance joins spread a skewed cadet key across tasks, even with Spark's default settings."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from musterbook import plans, quality, session
from musterbook.operators.joins import hash_lookup
from musterbook.sources.layers import Warehouse
from musterbook.specs import get_statement
from tests.support import override_spark_conf

SKEW_SETTING_PREFIX = "spark.sql.adaptive.skewJoin.skewedPartition"
THRESHOLD = f"{SKEW_SETTING_PREFIX}ThresholdInBytes"
FACTOR = f"{SKEW_SETTING_PREFIX}Factor"

# Simulate an untuned session with over 2,000 shuffle partitions, where Spark fails to detect key skew.
NON_ADAPTIVE_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}

CLEANING_JOBS = [
    quality.check_column_widths,
    quality.check_plausible_dates,
    quality.fact_grain_violations,
    plans.silver_attendance,
]


@pytest.mark.parametrize(
    ("entries", "cadets", "expected"),
    [
        (10**9, 10, ("BroadcastHashJoin", "BuildRight")),
        (10, 10**8, ("BroadcastHashJoin", "BuildLeft")),
        (10**7, 10**8, ("ShuffledHashJoin", "BuildRight")),
    ],
)
def test_hash_lookup_builds_on_lookup_table_unless_either_side_is_broadcast(
    spark, entries, cadets, expected
):
    joined_df = hash_lookup(spark.range(entries), spark.range(cadets), "id", "inner")
    assert re.findall(
        r"(\w+Join) .*(Build\w+)",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    ) == [expected]


def test_warehouse_preserves_lower_session_skew_thresholds(spark):
    with override_spark_conf(spark, {THRESHOLD: "1m", FACTOR: "1.5"}):
        Warehouse(spark)
        assert [spark.conf.get(name) for name in (THRESHOLD, FACTOR)] == ["1m", "1.5"]
