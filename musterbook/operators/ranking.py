"""Ranking within cohorts of any size. Rows are counted per score, and only these counts are sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from musterbook.operators.joins import lookup
from musterbook.operators.windows import (
    RangePartitionedWindow,
    group_total,
    running_total,
)
from musterbook.sources.scratch import materialize


def cohort_percent_rank(
    df: DataFrame, cohort_cols: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add the fraction of the cohort's other rows that score strictly higher, or 0 for a single-row cohort.

    Ties get the same value, null scores rank lowest, and a null cohort key forms its own cohort.
    """
    df = materialize(df)
    window = RangePartitionedWindow(cohort_cols, [score_col])
    counts_df = window.split(
        df.groupBy(*cohort_cols, score_col).agg(count("*").alias("_tied"))
    )
    counts_df = window.apply(
        counts_df,
        _not_higher=running_total(col("_tied")),
        _size=group_total(col("_tied")),
    )
    percent_rank = (col("_size") - col("_not_higher")) / greatest(
        col("_size") - 1, lit(1)
    )
    return lookup(
        df,
        counts_df.select(*cohort_cols, score_col, percent_rank.alias(output_col)),
        [*cohort_cols, score_col],
        null_safe=True,
    )


def top_n_with_ties(
    df: DataFrame,
    cohort_cols: Sequence[str],
    score_cols: Sequence[str],
    order: Sequence[Column],
    max_rank: int,
) -> DataFrame:
    """Return the rows whose cohort rank (``place``, 1 plus the number of strictly better rows) is at most ``max_rank``.

    All ties are kept. ``order`` sorts ``score_cols`` best first. These columns must have low cardinality, such as
    day counts, because each cohort's distinct scores are sorted in one task.
    """
    df = materialize(df)
    counts_df = df.groupBy(*cohort_cols, *score_cols).agg(count("*").alias("_tied"))
    rank = (
        F.sum("_tied").over(Window.partitionBy(*cohort_cols).orderBy(*order))
        - col("_tied")
        + 1
    )
    top_scores_df = counts_df.select(
        *cohort_cols, *score_cols, rank.alias("place")
    ).filter(col("place") <= max_rank)
    top_scores_df = top_scores_df.withColumn("place", col("place").cast("int"))
    return lookup(
        df, top_scores_df, [*cohort_cols, *score_cols], "inner", null_safe=True
    )
