"""Quality filtering that rejects documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from musterbook.llm.frames import broadcast_if_small, filter_with_evaluator, text_column
from musterbook.llm.joins import enrich_from_lookup
from musterbook.llm.mcd import (
    chi_square_quantile,
    max_estimate_row_bytes,
    fit_mcd,
    squared_mahalanobis_distance,
)
from musterbook.llm.text_statistics import add_text_statistics
from musterbook.operators.joins import lookup
from musterbook.sources.scratch import materialize

# Per-feature variation to tolerate even in a zero-variance group, such as that from a repeated heading or a price.
NOISE_FLOORS = {
    "length": 0.05,
    "word_length": 0.04,
    "symbols": 0.06,
    "repeated_lines": 0.1,
    "repeated_words": 0.1,
}

# Features are rounded to multiples of 1 / _QUANTIZATION_SCALE, so sums are exact in any order and cardinality is low.
_QUANTIZATION_SCALE = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base quality checks and outlier detection.

    Attributes:
        min_words: Minimum word count to pass the base checks.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base checks.
        support: Fraction of a group used to fit its estimate. The rest can be outliers without affecting the fit.
        level: Fraction of normally distributed feature vectors that fall within the distance threshold.
        min_group: Minimum number of eligible documents for a group to get its own estimate. A smaller source falls
            back to its language, and a smaller language falls back to the whole corpus, whatever its size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    level: float = 0.9999
    min_group: int = 30

    def fails_outright(self) -> Column:
        n_words = col("n_words")
        return (n_words < max(self.min_words, 1)) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def fit_estimates(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit and materialize a robust estimate per ``lang`` and ``source`` from the full output of ``add_text_statistics``.

    Rows that fail the base checks are excluded. Null is treated as a regular language or source, and duplicates count.
    Every source with an eligible row gets an estimate at the source, language or corpus level, based on ``min_group``.
    """
    feature_cols = (value.alias(name) for name, value in _quality_features().items())
    eligible_rows = statistics.filter(~rules.fails_outright())
    keys = _key("lang", "source").alias("own"), _key("lang").alias("language")
    features = materialize(eligible_rows.select(*keys, *feature_cols))

    source_key = col("own")
    language_key = col("language")
    corpus_key = _key()
    source_counts = features.groupBy(source_key, language_key).count()
    language_counts = source_counts.groupBy(language_key).agg(
        F.sum("count").alias("total")
    )
    fallback_key = when(col("total") >= rules.min_group, language_key).otherwise(
        corpus_key
    )
    group_key = when(col("count") >= rules.min_group, source_key).otherwise(
        fallback_key
    )
    groups = materialize(
        lookup(source_counts, language_counts, "language", "inner").select(
            source_key, language_key, group_key.alias("group")
        )
    )

    # A source with its own estimate still contributes to the language and corpus estimates that others fall back to.
    rollup_groups = groups.select(
        source_key, explode(array(source_key, language_key, corpus_key)).alias("group")
    )
    memberships = lookup(
        rollup_groups, groups.select("group").distinct(), "group", "left_semi"
    )
    group_features = lookup(
        features,
        broadcast_if_small(memberships, 3 * groups.count(), 32),
        "own",
        "inner",
    )
    estimates = fit_mcd(
        materialize(group_features.select("group", *NOISE_FLOORS)),
        NOISE_FLOORS,
        rules.support,
    )
    return materialize(
        lookup(groups, estimates, "group", "inner").drop("language", "group")
    )


def evaluate_quality(
    statistics: DataFrame, estimates: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to ``add_text_statistics`` output that has ``lang`` and ``source``.

    A document is kept unless it fails the base checks (as null and empty texts do) or its Mahalanobis distance from
    its group's estimate exceeds the threshold. The distance is null if the base checks fail. Estimates fitted on other
    data may not cover a document's source, in which case the distance is also null and only the base checks apply.
    Rows are evaluated independently, so identical rows get identical results, and empty input returns an empty result.
    Other columns pass through, except that existing columns with the output names are overwritten.
    """
    threshold = chi_square_quantile(rules.level, len(NOISE_FLOORS))
    squared_distance = squared_mahalanobis_distance(
        [col(name) for name in NOISE_FLOORS]
    )
    feature_cols = {
        name: when(~rules.fails_outright(), value)
        for name, value in _quality_features().items()
    }
    output_cols = {
        "base_failed": col("failed"),
        "distance": F.round(sqrt(F.abs(squared_distance)), 4),
        "kept": ~col("failed") & coalesce(squared_distance <= threshold, lit(True)),
    }
    lookup_df = broadcast_if_small(
        estimates, estimates.count(), max_estimate_row_bytes(len(NOISE_FLOORS))
    )
    carry_cols = {"failed": rules.fails_outright(), **feature_cols}
    return enrich_from_lookup(
        statistics,
        lookup_df,
        {"own": _key("lang", "source")},
        output_cols,
        carry=carry_cols,
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents (``text``, ``lang``, ``source``) that pass ``evaluate_quality``, with all columns unchanged.

    Texts are scanned twice, to fit and to evaluate, which is cheaper than shuffling them to join with the results.
    """
    estimates = fit_estimates(
        add_text_statistics(documents.select("text", "lang", "source")), rules
    )

    def evaluate(df: DataFrame) -> DataFrame:
        return evaluate_quality(add_text_statistics(df), estimates, rules)

    return filter_with_evaluator(
        documents, ["text", "lang", "source"], evaluate, col("kept")
    )


def _key(*column_names: str) -> Column:
    return xxhash64(to_json(array(*map(text_column, column_names))))


def _quality_features() -> dict[str, Column]:
    """Build quantized features from the text statistics, transformed to be roughly symmetric for ordinary prose."""
    n_words = col("n_words")
    features = {
        "length": log(log1p(n_words)),
        "word_length": log(try_divide("word_chars", n_words)),
        "symbols": sqrt(try_divide("n_symbols", n_words)),
        "repeated_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", n_words),
    }
    return {
        name: rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
        for name, value in features.items()
    }
