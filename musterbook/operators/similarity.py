"""An exact edit-distance join that avoids comparing all pairs within a block.

Two filters generate the candidate pairs, and neither has false negatives:

* When a string is split into ``k + 1`` segments, ``k`` edits leave one intact, near its original position (Li, Deng,
  Wang and Feng, "Pass-Join", 2011). This needs few signatures per string, but is not selective when many strings
  share a segment, such as a common surname or the suffix "of Technology".
* Strings within ``k`` edits become equal after at most ``k`` deletions from each (Mor and Fraenkel, 1982). This
  needs about ``length ** k`` signatures, but pairs only similar strings. It is the fallback for strings with a
  frequent segment: one shared by so many strings that comparing with all of them would cost more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from musterbook.operators.aggregates import summarize
from musterbook.operators.joins import lookup


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_text: str,
    right_text: str,
    blocking_keys: Sequence[str],
    max_edits: int,
    where: Column | None = None,
    crowd: int | None = None,
) -> DataFrame:
    """Join rows with equal ``blocking_keys`` whose strings are within ``max_edits``, adding the distance as ``edits``.

    An edit inserts, deletes or replaces one code point. On each side, strings must be unique within a block. The two
    sides must share no column names other than the blocking keys.

    Args:
        where: an additional join condition.
        crowd: the number of strings above which a segment counts as frequent; by default ``length ** max_edits``.
            It affects only performance.
    """
    segments = range(max_edits + 1)
    index_placements = [(segment, 0, 0) for segment in segments]
    # At least one intact segment has at most `segment` edits before it and `max_edits - segment` after it.
    probe_placements = [
        (segment, shift, shift + suffix_delta)
        for segment in segments
        for shift in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]
    # Spark sizes partitions by their input, so it would use too few just before the strings explode into signatures.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes_df = _segment_signatures(
        left_df.repartition(num_partitions, left_text, *blocking_keys),
        left_text,
        len(segments),
        probe_placements,
    )
    index_df = _segment_signatures(
        right_df, right_text, len(segments), index_placements
    )
    join_keys = [*blocking_keys, "_signature"]
    threshold = (
        F.max(F.length(right_text)) ** max_edits if crowd is None else lit(crowd)
    )
    frequent_df = (
        summarize(index_df, join_keys, is_crowded=count("*") > threshold)
        .filter("is_crowded")
        .select(*join_keys)
    )

    def build_fallback_signatures(signatures_df: DataFrame, text: str) -> DataFrame:
        texts_df = (
            lookup(signatures_df, frequent_df, join_keys, "left_semi")
            .drop("_signature")
            .repartition(num_partitions, text, *blocking_keys)
        )
        return _deletion_signatures(texts_df.distinct(), text, max_edits)

    def join_on_signature(
        left_signatures_df: DataFrame, right_signatures_df: DataFrame
    ) -> DataFrame:
        # Force a sort-merge join: Spark's size estimates ignore generators, so it could wrongly broadcast either side.
        return lookup(
            left_signatures_df,
            right_signatures_df.hint("merge"),
            join_keys,
            "inner",
            where=where,
        )

    segment_pairs_df = join_on_signature(
        probes_df, lookup(index_df, frequent_df, join_keys, "left_anti")
    )
    deletion_pairs_df = join_on_signature(
        build_fallback_signatures(probes_df, left_text),
        build_fallback_signatures(index_df, right_text),
    )
    candidates_df = segment_pairs_df.unionByName(deletion_pairs_df).drop("_signature")
    distances_df = candidates_df.withColumn(
        "edits", levenshtein(left_text, right_text, max_edits)
    )
    return distances_df.filter(col("edits") >= 0).distinct()


def _segment_signatures(
    df: DataFrame,
    text: str,
    num_segments: int,
    placements: Sequence[tuple[int, int, int]],
) -> DataFrame:
    """Return one signature row per string and placement: a (segment index, position shift, length difference) tuple."""
    placement_array = array(*(struct(*map(lit, placement)) for placement in placements))
    exploded_df = df.select(
        "*", inline(placement_array).alias("_segment", "_shift", "_growth")
    )
    length = F.length(text) - col("_growth")
    start = floor(length * col("_segment") / num_segments).cast("int")
    end = floor(length * (col("_segment") + 1) / num_segments).cast("int")
    segment_text = col(text).substr(start + col("_shift") + 1, end - start)
    return exploded_df.select(
        *df.columns, xxhash64(length, "_segment", segment_text).alias("_signature")
    )


def _deletion_signatures(df: DataFrame, text: str, max_deletions: int) -> DataFrame:
    """Return one signature row per string variant with up to ``max_deletions`` code points deleted, left to right."""
    remaining, position = col("_rest"), col("_at")
    variants_df = df.withColumns({"_rest": col(text), "_from": lit(1)})
    for _ in range(max_deletions):
        # The position past the end deletes nothing. In a run of repeated characters, only the first is tried.
        variants_df = variants_df.withColumn(
            "_at", explode(sequence("_from", F.length(remaining) + 1))
        )
        is_run_start = remaining.substr(position, lit(1)) != remaining.substr(
            position - 1, lit(1)
        )
        variants_df = variants_df.filter((position == col("_from")) | is_run_start)
        variants_df = variants_df.withColumns(
            {"_rest": overlay(remaining, lit(""), position, 1), "_from": position}
        )
    return variants_df.select(*df.columns, xxhash64(remaining).alias("_signature"))
