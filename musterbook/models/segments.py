"""K-means segmentation of cadets by attendance behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, least, lit

from musterbook import schemas as s
from musterbook.operators.aggregates import summarize
from musterbook.operators.clustering import fit_kmeans, nearest_centre
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import is_excused, is_late, is_present, fraction_where
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse
from musterbook.sources.scratch import materialize

SEGMENT_PROFILES = Table(
    "segment_profiles",
    "segment int, cadets bigint, present_rate double, late_rate double, excused_rate double",
    key=("segment",),
    stamps=("created_date",),
)

NUM_SEGMENTS = 4

# Rates computed from fewer attendance records than this are unreliable.
MIN_RECORDS = 10


def engagement_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster cadets into four segments by their present, late and excused rates.

    K-means is initialized from four equal-width bins of attendance rate. Segments are numbered in ascending order
    of attendance, and their means and sizes are stored.
    """
    rates = {
        "present_rate": fraction_where(is_present()),
        "late_rate": fraction_where(is_late()),
        "excused_rate": fraction_where(is_excused()),
    }
    feature_cols = list(rates)
    features_df = summarize(
        TableResolver(spark, source)[s.ATTENDANCE],
        ["dli_number"],
        records=count("*"),
        **rates,
    )
    features_df = materialize(
        features_df.filter(col("records") >= MIN_RECORDS).drop("records")
    )

    initial_cluster = least(
        floor(col("present_rate") * NUM_SEGMENTS), lit(NUM_SEGMENTS - 1)
    )
    segmented_df = features_df.withColumn(
        "segment",
        nearest_centre(
            feature_cols,
            fit_kmeans(features_df, feature_cols, NUM_SEGMENTS, initial_cluster),
        ),
    )
    with Warehouse(spark, target).mart("engagement_segments").load() as load:
        means = {column: avg(column) for column in feature_cols}
        load.replace(
            SEGMENT_PROFILES,
            summarize(segmented_df, ["segment"], cadets=count("*"), **means),
        )
    return segmented_df
