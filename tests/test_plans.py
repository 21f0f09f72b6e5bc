"""Test the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha1, spark_partition_id, when

from musterbook import matching, plans, quality
from musterbook import schemas as s
from musterbook.operators.dedup import dedup_by_order
from musterbook.operators.joins import lookup
from musterbook.operators.similarity import edit_distance_join
from musterbook.plans.lineage import TableResolver
from tests.support import make_posting, override_spark_conf, write_source

# Thresholds scaled down so that a few thousand rows count as a skewed partition.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("many_partitions")
def test_lookup_uses_skew_join_where_plain_join_does_not(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    events_df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), sha1(col("id").cast("string")).alias("payload")
    )
    parents_df = dedup_by_order(
        spark.range(2000).select((col("id") % 1000).alias("key"), "id"), ["key"], ["id"]
    )

    def count_skew_joins(join_fn):
        joined_df = join_fn(
            join_fn(events_df, parents_df, "key", "left"),
            parents_df.toDF("key", "other"),
            "key",
            "left",
        )
        totals_df = joined_df.groupBy("key").agg(
            F.max("payload"), F.sum("id"), F.sum("other")
        )
        return get_final_plan(totals_df).count("Join(skew=true)")

    with override_spark_conf(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert (
            count_skew_joins(lambda left, right, on, how: left.join(right, on, how))
            == 0
        )
        assert count_skew_joins(lookup) == 2


def test_edit_distance_join_does_not_broadcast_signatures(spark):
    texts_df = spark.range(100, 400).select(
        concat(lit("no"), col("id").cast("string")).alias("one")
    )
    plan = get_final_plan(
        edit_distance_join(
            texts_df, texts_df.toDF("other"), "one", "other", [], max_edits=1
        )
    )
    assert re.findall(r"(\w+Join) .*Inner", plan) == ["SortMergeJoin"] * 2


def test_duplicates_are_dropped_before_shuffle(spark, sample_source):
    plan = get_final_plan(TableResolver(spark, sample_source)[s.ATTENDANCE])
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(exchange_children) == 2
    assert all(
        "WindowGroupLimit" in child and "Partial" in child
        for child in exchange_children
    )
    assert "PushedFilters: [IsNotNull(attendance_id)]" in plan


def test_orphan_check_reads_one_column_and_shuffles_once(spark, sample_source):
    plan = get_final_plan(quality.check_orphan_cadets(spark, sample_source))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<dli_number:string>"] * 6
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("many_partitions")
def test_silver_attendance_uses_skew_join_for_hot_key(spark, tmp_path, executed_plans):
    records = [
        (f"A{n}", "K0" if n % 3 == 0 else f"K{n % 500}", "2024-01-01")
        for n in range(30_000)
    ]
    source = write_source(
        tmp_path,
        ncc_unit=[make_posting(f"K{n}") for n in range(500)],
        attendance=records,
    )
    with override_spark_conf(
        spark,
        LOW_SKEW_THRESHOLD_SETTINGS
        | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"},
    ):
        assert plans.silver_attendance(spark, source).count() == len(records)
    assert any("skew=true" in plan for plan in executed_plans())


@pytest.mark.usefixtures("many_partitions")
def test_fct_attendance_shuffles_fact_rows_twice(spark, sample_source, executed_plans):
    plans.fct_attendance(spark, sample_source)
    shuffles = []
    for plan in executed_plans():
        for node_id in re.findall(
            r"- Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
        ):
            shuffles += re.findall(
                rf"\({node_id}\) Exchange\nInput.*attendance_status", plan
            )
    assert len(shuffles) == 2


def test_fct_attendance_does_not_broadcast_fact_rows(
    spark, sample_source, executed_plans
):
    plans.fct_attendance(spark, sample_source)
    broadcasts = [
        columns
        for plan in executed_plans()
        for columns in re.findall(r"BroadcastExchange\nInput.*", plan)
    ]
    assert broadcasts and not any(
        "attendance_status" in columns for columns in broadcasts
    )


def test_near_duplicate_pairs_for_skewed_name_span_multiple_partitions(spark, tmp_path):
    # The name is fictional.
    registrations = [
        (f"K{n}", "Asha Rao" if n % 100 else "Asha Roa", None, "2005-01-01")
        for n in range(2_000)
    ]
    pairs_df = matching.near_duplicate_registrations(
        spark, write_source(tmp_path, registration=registrations)
    )
    partition_ids_df = pairs_df.select(spark_partition_id().alias("task"))
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2_000 * 1_999 // 2
    assert len(partition_sizes) > 2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )
