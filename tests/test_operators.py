"""Compare operators with reference implementations on multi-partition data with a third of the rows on one key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    percent_rank,
    rank,
    unix_seconds,
    zeroifnull,
)

from musterbook.operators import timeline
from musterbook.operators.dedup import dedup_by_order, flag_first
from musterbook.operators.graph import connected_components
from musterbook.operators.joins import lookup
from musterbook.operators.keys import add_surrogate_keys
from musterbook.operators.ranking import cohort_percent_rank, top_n_with_ties
from musterbook.operators.shaping import conform_to_schema, create_literal_df
from musterbook.operators.similarity import edit_distance_join
from musterbook.operators.windows import (
    RangePartitionedWindow,
    lead_value,
    group_total,
    lag_value,
    running_total,
)
from musterbook.schemas import Table
from tests.support import assert_rows_equal, override_spark_conf

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] + [f"k{n}" for n in range(19)]
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(12)])) for step in range(600)
    ]
    return spark.createDataFrame(
        [*rows, ("hot", None, 5), ("alone", 1, 1)], "key string, step int, value int"
    )


def test_range_partitioned_window_matches_native_window(skewed):
    value = col("value")
    filled = zeroifnull("value")
    window = RangePartitionedWindow(["key"], ["step"])
    partitioned_df = window.split(skewed)
    assert partitioned_df.filter("key = 'hot'").select("_range").distinct().count() > 1
    result_df = window.apply(
        partitioned_df,
        before=lag_value(value),
        after=lead_value(value),
        so_far=running_total(filled),
        total=group_total(filled),
    )
    native_window = Window.partitionBy("key").orderBy("step")
    window_cols = [
        lag(value).over(native_window),
        lead(value).over(native_window),
        F.sum(filled).over(native_window),
    ]
    expected_df = skewed.select(
        "*", *window_cols, F.sum(filled).over(Window.partitionBy("key"))
    )
    assert_rows_equal(result_df.drop("_range"), expected_df)


def test_cohort_percent_rank_matches_native_percent_rank(skewed):
    native_rank = percent_rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_rows_equal(
        cohort_percent_rank(skewed, ["key"], "value", "share"),
        skewed.select("*", native_rank),
    )


def test_top_n_keeps_all_ties(skewed):
    order = [desc("value")]
    expected_df = skewed.withColumn(
        "place", rank().over(Window.partitionBy("key").orderBy(*order))
    ).filter("place <= 3")
    assert_rows_equal(
        top_n_with_ties(skewed, ["key"], ["value"], order, 3), expected_df
    )


def test_flag_first_flags_one_row_per_key_despite_duplicates(skewed):
    df = skewed.drop("step")
    flagged_df = flag_first(df, ["key"], ["value"], "is_first")
    assert_rows_equal(flagged_df.drop("is_first"), df)
    assert_rows_equal(
        flagged_df.filter("is_first").drop("is_first"),
        dedup_by_order(df, ["key"], ["value"]),
    )


def test_prior_min_level_matches_running_minimum(skewed):
    events_df = skewed.fillna(8, ["value"])
    prior_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events_df.select("*", F.min("value").over(prior_window))
    assert_rows_equal(
        timeline.add_prior_min_level(events_df, "key", ["step"], "value", "best"),
        expected_df,
    )


def test_filter_new_minimums_compares_with_all_prior_events(spark):
    rows = [(1, step, level) for step, level in enumerate([8, 5, 8, 6, 5, 2])]
    events_df = create_literal_df(spark, "key int, step int, level int", rows)
    assert_rows_equal(
        timeline.filter_new_minimums(events_df, "key", ["step"], "level"),
        [(1, 0, 8), (1, 1, 5), (1, 5, 2)],
    )


def test_events_before_start_date_are_filtered_or_clamped(spark):
    start = date(2023, 7, 2)
    day_before = date(2023, 7, 1)
    parents_df = create_literal_df(
        spark, "key string, start date", [("a", start), ("undated", None)]
    )
    rows = [
        ("a", day_before),
        ("a", start),
        ("a", None),
        ("orphan", start),
        ("undated", start),
    ]
    args = (
        create_literal_df(spark, "key string, day date", rows),
        parents_df,
        "key",
        "day",
        "start",
    )
    assert_rows_equal(timeline.filter_after_start(*args), [("a", start)])
    clamped = [
        ("a", start, 1),
        ("a", start, 0),
        ("a", None, None),
        ("undated", start, 0),
    ]
    assert_rows_equal(timeline.clamp_to_start(*args), clamped)


def test_surrogate_keys_are_contiguous_and_independent_of_order_and_partitioning(
    spark, skewed
):
    keyed_rows = add_surrogate_keys(skewed, "id", ["key", "step"], after=100).collect()
    assert sorted(row.id for row in keyed_rows) == list(
        range(101, 101 + len(keyed_rows))
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            add_surrogate_keys(
                skewed.orderBy(desc("value")), "id", ["key", "step"], after=100
            ),
            keyed_rows,
        )


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = create_literal_df(spark, "key int", [(1,), (None,), (2,)])
    lookup_df = create_literal_df(
        spark, "key int, name string", [(1, "one"), (None, "none")]
    )
    assert_rows_equal(
        lookup(df, lookup_df, "key"), [(1, "one"), (None, None), (2, None)]
    )
    assert_rows_equal(
        lookup(df, lookup_df, "key", "inner", null_safe=True),
        [(1, "one"), (None, "none")],
    )
    with pytest.raises(TypeError, match="bigint"):
        lookup(df, spark.range(3).toDF("key"), "key")


def test_conform_to_schema_reorders_casts_and_adds_defaults_and_timestamps(spark):
    table = Table(
        "t",
        "a bigint, flag int, small int",
        defaults={"flag": 1},
        bounded=("small",),
        stamps=("at",),
    )
    df = create_literal_df(
        spark, "small bigint, extra string, a int", [(2**40, "x", 7)]
    )
    conformed_df = conform_to_schema(
        df, table, datetime(2026, 1, 1, tzinfo=timezone.utc)
    )
    assert conformed_df.dtypes == [
        ("a", "bigint"),
        ("flag", "int"),
        ("small", "int"),
        ("at", "timestamp"),
    ]
    assert_rows_equal(
        conformed_df.withColumn("at", unix_seconds("at")), [(7, 1, None, 1_767_225_600)]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(2, 0), (2, 3), (2, 1000), (1, 3), (3, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, crowd):
    rng = random.Random(5)
    texts = {
        (rng.randrange(2), "".join(rng.choices("aab😀", k=rng.randrange(11))))
        for _ in range(260)
    }
    long_text = "".join(rng.choices("abc", k=150))
    texts |= {
        (0, long_text),
        (0, f"x{long_text[:70]}{long_text[71:]}"),
        (0, long_text[:-2]),
    }
    df = spark.createDataFrame(sorted(texts), "block int, one string")
    pairs_df = edit_distance_join(
        df, df.toDF("block", "other"), "one", "other", ["block"], max_edits, crowd=crowd
    )
    same_block_pairs = [
        (a, left, right) for (a, left), (b, right) in product(texts, texts) if a == b
    ]
    scored_pairs = [
        (block, left, right, edit_distance(left, right))
        for block, left, right in same_block_pairs
    ]
    assert_rows_equal(
        pairs_df, [pair for pair in scored_pairs if pair[-1] <= max_edits]
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    shuffled = random.Random(7).sample(range(1000, 1100), 100)
    chains = [list(range(130)), shuffled, [2000, 2001, 2002, 2000], [3000, 3000]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (4500, n) for n in range(4000, 4200)
    ]
    groups = [*map(set, chains), {4500, *range(4000, 4200)}, {5000}]
    nodes_df = spark.createDataFrame(
        [(node,) for group in groups for node in group], "key int"
    )
    result_df = connected_components(
        nodes_df, "key", spark.createDataFrame(edges, "node int, neighbour int"), "root"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (node, min(group)) for group in groups for node in group
    )
