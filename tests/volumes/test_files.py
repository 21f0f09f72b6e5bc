"""Test that Parquet files are compressed and split into multiple row groups."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from musterbook.sources.files import write_parquet


def test_large_file_is_compressed_and_has_multiple_row_groups(spark, tmp_path):
    row_count, bytes_per_row = 400_000, 64
    write_parquet(
        spark.range(0, row_count, 1, 1).select(sha2(F.hex("id"), 256).alias("text")),
        str(tmp_path / "rows"),
    )
    (file,) = tmp_path.glob("rows/*.parquet")
    assert file.stat().st_size < 0.7 * row_count * bytes_per_row
    assert pq.read_metadata(file).num_row_groups > 1
