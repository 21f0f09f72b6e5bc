"""Test that the fact load shuffles attendance records once and assigns the same keys as plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id, trunc

from musterbook import plans
from musterbook import schemas as s
from musterbook.operators import grid
from musterbook.operators.keys import add_surrogate_keys
from musterbook.plans import gold
from musterbook.plans.lineage import TableResolver
from tests.support import assert_rows_equal, capture_query_plans
from tests.volumes.support import ENTRIES, write_attendance_source, count_shuffled_rows


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("silver_is_stored", [False, True])
def test_fact_join_key_assignment_and_clustering_share_one_shuffle(
    spark, tmp_path, silver_is_stored
):
    source = write_attendance_source(tmp_path)
    if silver_is_stored:
        plans.silver_attendance(spark, source, source)
    executed_plans = capture_query_plans(spark)
    fact_df = plans.fct_attendance(spark, source)
    assert count_shuffled_rows(executed_plans(), "excused|is_excused") == ENTRIES
    # A single-partition feed is also shuffled for deduplication.
    assert (
        count_shuffled_rows(executed_plans(), "parade_date")
        == (1 if silver_is_stored else 2) * ENTRIES
    )

    tables = TableResolver(spark, source)
    expected_df = gold.assign_surrogate_keys(
        tables[s.FCT_ATTENDANCE],
        s.FCT_ATTENDANCE,
        gold.generate_cadet_ids(tables[s.REGISTRATION]),
    )
    assert_rows_equal(fact_df, expected_df.select(*fact_df.columns))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_grid_matches_plain_join_and_bounds_partition_size_with_hot_and_null_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(grid, "ROWS_PER_CELL", 100)
    df = spark.range(4_000).selectExpr(
        "id",
        "case id % 5 when 0 then id % 499 when 1 then null else 7 end as key",
        "if(id % 97 = 0, null, date_add(date'2023-01-01', int(id % 731))) as day",
    )
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) as key", "-id as value")
    partitioner = grid.GridPartitioner(df, "key", "day", lookup_df.count())
    keyed_df = partitioner.number(
        partitioner.lookup(df, lookup_df, "key", how), "number", ["id"]
    )
    assert_rows_equal(
        keyed_df,
        add_surrogate_keys(df.join(lookup_df, "key", how), "number", ["id"]).select(
            *keyed_df.columns
        ),
    )

    stats_df = keyed_df.groupBy(spark_partition_id()).agg(
        count("number"), count_distinct(trunc("day", "month"))
    )
    assert all(
        row_count < 150 and month_count <= 4
        for _, row_count, month_count in stats_df.collect()
    )
