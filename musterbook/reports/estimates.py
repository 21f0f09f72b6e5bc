"""Approximate reports that use fixed-size sketches where an exact result would shuffle every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    trim,
    trunc,
    xxhash64,
)

from musterbook import schemas as s
from musterbook.operators.aggregates import star_query, summarize
from musterbook.operators.shaping import explode_variants, labelled_union
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import is_present
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse

MONTHLY_SKETCHES = Table(
    "cadets_on_parade_sketches",
    "directorate string, month string, records bigint, cadets binary",
    key=("directorate", "month"),
    stamps=("created_date",),
)

# 2**14 HyperLogLog registers take 16 KB at most and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (10, 25, 50, 75, 90)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Enough counters to keep each key's count error below 0.05% of the total row count.
MAX_TRACKED_KEYS = 6_000

# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
NUM_MERGE_GROUPS = 1_024

# Midpoint between the key frequency that must be reported (1%) and the frequency that must not be (0.5%).
HEAVY_HITTER_THRESHOLD = 0.0075


def estimate_cadets_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cadets per month, per year and overall by merging the monthly sketches."""
    periods = explode(array("month", substring("month", 1, 4), lit("all")))
    return summarize(
        sketches.withColumn("period", periods),
        ["directorate", "period"],
        records=F.sum("records"),
        approx_cadets=hll_sketch_estimate(hll_union_agg("cadets")),
    )


def approx_cadets_on_parade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and estimate each directorate's distinct attendees per month, year and overall."""
    present = (
        TableResolver(spark, source)
        .posted_attendance("directorate")
        .filter(is_present())
    )
    monthly = summarize(
        present,
        ["directorate", trunc("parade_date", "month").alias("month")],
        records=count("*"),
        # Hash the key first: the sketch ignores empty strings, but an empty key still counts as a cadet.
        cadets=hll_sketch_agg(xxhash64("dli_number"), HLL_LG_CONFIG_K),
    )
    with Warehouse(spark, target).mart("cadets_on_parade").load() as load:
        sketches = load.replace(
            MONTHLY_SKETCHES,
            monthly.withColumn("month", col("month").cast("string").substr(1, 7)),
        )
    return estimate_cadets_per_period(sketches)


def approx_attendance_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of cadets' annual attendance percentages per directorate and year."""
    tables = TableResolver(spark, source)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = star_query(
        tables[s.ANNUAL_METRICS].filter(isnotnull("attendance_percentage")),
        {"dli_number": tables[s.CADETS]},
        ["directorate", "year"],
        cadets=count("*"),
        quantiles=percentile_approx(
            "attendance_percentage", probabilities, QUANTILE_ACCURACY
        ),
    )
    percentile_rows = (
        {
            "percent_point": lit(percentile),
            "cadets": col("cadets"),
            "attendance_percentage": get("quantiles", i),
        }
        for i, percentile in enumerate(PERCENTILES)
    )
    return quantiles.select("directorate", "year", explode_variants(*percentile_rows))


def _build_key_sketches(raw_df: DataFrame) -> DataFrame:
    sketch = call_function(
        "approx_top_k_accumulate", trim("dli_number"), lit(MAX_TRACKED_KEYS)
    )
    grouped = raw_df.withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)
    return summarize(grouped, ["merge_group"], rows=count("*"), sketch=sketch)


def approx_heavy_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find hot cadet keys (about 1% or more of a raw feed's rows) in a single pass that shuffles only sketches."""
    tables = TableResolver(spark, source)
    feeds = (s.RAW_ATTENDANCE, s.RAW_RANKS, s.RAW_CAMPS, s.RAW_CERTIFICATES)
    merged = summarize(
        labelled_union(
            {feed.name: _build_key_sketches(tables[feed]) for feed in feeds},
            "table_name",
        ),
        ["table_name"],
        table_rows=F.sum("rows"),
        sketch=call_function("approx_top_k_combine", "sketch", lit(MAX_TRACKED_KEYS)),
    )
    # At most 1 / HEAVY_HITTER_THRESHOLD keys can be heavy hitters; allow one extra slot for null.
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(int(1 / HEAVY_HITTER_THRESHOLD) + 1)
    )
    key_counts = merged.select(
        "table_name", "table_rows", inline(top_k).alias("dli_number", "approx_rows")
    )
    heavy_hitters = key_counts.filter(
        isnotnull("dli_number")
        & (col("approx_rows") >= HEAVY_HITTER_THRESHOLD * col("table_rows"))
    )
    return heavy_hitters.select("table_name", "dli_number", "table_rows", "approx_rows")
