"""Key-range partitioning co-locates adjacent keys."""

from __future__ import annotations

from pyspark.sql.functions import expr, format_string

from musterbook.functions.slices import partition_by_key_range


def test_each_key_range_maps_to_one_writer_and_all_writers_are_used(spark):
    partitioning = partition_by_key_range("key")
    keys_df = spark.range(100_000).select(
        format_string("A%07d", "id").alias("key"), expr("id div 1000").alias("run")
    )
    range_writer_pairs = (
        keys_df.select("run", partitioning.writer_of_row()).distinct().collect()
    )
    assert len(range_writer_pairs) == 100
    assert {writer for _, writer in range_writer_pairs} == set(
        range(partitioning.writers)
    )
