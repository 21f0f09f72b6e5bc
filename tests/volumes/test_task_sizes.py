"""Scan and shuffle partitions stay small regardless of table size."""

from __future__ import annotations

from musterbook.sources.layers import Warehouse
from tests.support import override_spark_conf

SCAN = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_warehouse_init_caps_partition_sizes_and_preserves_smaller_settings(spark):
    with override_spark_conf(spark, {SCAN: "128m", SHUFFLE: "64m"}):
        Warehouse(spark)
        assert [spark.conf.get(name) for name in (SCAN, SHUFFLE)] == [
            str(16 * 2**20),
            str(32 * 2**20),
        ]
    with override_spark_conf(spark, {SCAN: "1m", SHUFFLE: "2k"}):
        Warehouse(spark)
        assert [spark.conf.get(name) for name in (SCAN, SHUFFLE)] == ["1m", "2k"]
