"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftright, xxhash64

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKET_BITS = 20


def surrogate_key_order(natural_key: Sequence[str]) -> list[Column | str]:
    """Return the sort order in which surrogate keys are assigned."""
    return [xxhash64(*natural_key), *natural_key]


def key_bucket(natural_key: Sequence[str], num_bits: int) -> Column:
    """Return the row's bucket among ``2**num_bits`` equal hash ranges, which follow :func:`surrogate_key_order`."""
    return shiftright(xxhash64(*natural_key), 64 - num_bits)


def add_surrogate_keys(
    df: DataFrame, output_col: str, natural_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive surrogate keys starting at ``after + 1``. ``natural_key`` must be unique.

    Rows are numbered in order of their natural key's hash, so the result depends only on the set of keys, not
    on row order, partitioning, cluster size or task retries. The leading bits of the hash split that order
    into even buckets, which are numbered in parallel. Only the bucket sizes, at most 2**20 values, pass
    through a single task and are broadcast as offsets. The input is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bits = min(
        (num_partitions * _BUCKETS_PER_PARTITION).bit_length(), _MAX_BUCKET_BITS
    )
    bucket = key_bucket(natural_key, num_bits)

    bucket_sizes_df = df.groupBy(bucket.alias("_bucket")).agg(count("*").alias("_size"))
    preceding_count = F.sum("_size").over(Window.orderBy("_bucket")) - col("_size")
    offsets_df = bucket_sizes_df.select(
        "_bucket", (preceding_count + after).alias("_offset")
    )

    # Repartition explicitly, because the window's own shuffle would add the incompressible hash to every row.
    bucketed_df = df.repartition(bucket).withColumn("_bucket", bucket)
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*surrogate_key_order(natural_key))
    )
    numbered_df = bucketed_df.withColumn("_position", row_number).join(
        broadcast(offsets_df), "_bucket"
    )
    return numbered_df.select(
        (col("_offset") + col("_position")).alias(output_col), *df.columns
    )
