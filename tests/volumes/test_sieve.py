"""A Bloom filter reduces the number of shuffled rows without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, nullif

from musterbook.functions.slices import partition_by_value
from musterbook.operators import sieve
from musterbook.schemas import Table
from tests.support import assert_rows_equal

SHELVES = Table(
    "shelves",
    "item bigint, shelf int",
    key=("item",),
    slicing=partition_by_value("shelf"),
    order_by=("item",),
)


@pytest.mark.parametrize("word_bits", [1, sieve.WORD_BITS])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_matches_join_even_with_saturated_bloom_filter(
    spark, monkeypatch, word_bits, how
):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    df = spark.range(900).select(nullif(col("id") % 300, lit(0)).alias("key"), "id")
    lookup_df = spark.range(0, 400, 3).select(
        nullif("id", lit(0)).alias("key"), col("id").alias("value")
    )
    assert_rows_equal(
        sieve.sparse_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_bloom_filter_rejects_mismatched_key_type(spark):
    with pytest.raises(TypeError):
        sieve.BloomFilter(spark.range(3)).split(spark.range(3), [col("id").cast("int")])
