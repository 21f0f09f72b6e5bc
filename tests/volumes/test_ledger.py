"""Initializing a ledger and merging into it shuffle few raw rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col
from musterbook.functions.slices import partition_by_value
from musterbook.schemas import Table
from musterbook.sources.layers import Layer
from tests.support import assert_rows_equal


def test_unclustered_bulk_rows_are_written_to_one_file_per_partition(spark, tmp_path):
    table = Table(
        "shelves", "id bigint, shelf int", slicing=partition_by_value("shelf")
    )
    df = spark.range(0, 400, 1, 20).withColumn("shelf", col("id") % 2)
    with Layer(spark, str(tmp_path)).load() as load:
        stored_df = load.replace(table, df.limit(0), bulk=df)
    assert_rows_equal(stored_df, df)
    assert len(stored_df.inputFiles()) == 2
