"""Tests comparing text statistics with a pure Python reference, and distributed MCD with in-memory C-steps."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, isnull

from musterbook.llm import queries
from musterbook.llm.mcd import chi_square_cdf, chi_square_quantile, fit_mcd
from musterbook.llm.quality import drop_low_quality, fit_estimates, evaluate_quality
from musterbook.llm.text_statistics import STATISTICS, add_text_statistics
from musterbook.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, sample_folder

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_text_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [*"aab  \n\n\r\t\v#|é😀 \x1c\0", "a b c"]
    texts = [None, "", " \n \n", "a a a a", "x y z", "x y z", generate_text(1, 400_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    stats_df = add_text_statistics(create_corpus(spark, texts)).select(
        "doc_id", *STATISTICS
    )
    assert_rows_equal(
        stats_df,
        [(doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_chi_square_quantiles_match_published_tables():
    expected = {
        (0.975, 5): 12.833,
        (0.5, 2): 1.386,
        (0.999, 1): 10.828,
        (0.9999, 5): 25.745,
    }
    assert {args: round(chi_square_quantile(*args), 3) for args in expected} == expected


def reweighted_mcd(
    points: np.ndarray, support_fraction: float = 0.75
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted MCD fit from the best of many random starts, running C-steps on exactly sorted distances."""

    def estimate_moments(
        subset: np.ndarray, fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 2), 4
        )
        return subset.mean(0), np.cov(subset.T, bias=True) * consistency_factor

    def squared_mahalanobis(centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre
        )

    rng, fits = np.random.default_rng(0), []
    for _ in range(30):
        fit = estimate_moments(rng.choice(points, 4, replace=False), support_fraction)
        for _ in range(20):
            fit = estimate_moments(
                points[
                    np.argsort(squared_mahalanobis(*fit))[
                        : int(support_fraction * len(points))
                    ]
                ],
                support_fraction,
            )
        fits.append(fit)
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return estimate_moments(
        points[squared_mahalanobis(*best_fit) <= chi_square_quantile(0.975, 2)], 0.975
    )


@pytest.mark.usefixtures("many_partitions")
def test_mcd_matches_reference_per_group_despite_outliers(spark):
    rng = np.random.default_rng(3)
    correlated = rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 800)
    # 20% of each group is an outlier cluster, detectable only by correlation (group 1) or only by location (group 2).
    groups = {
        1: np.vstack([correlated, rng.normal([2, -2], 0.4, (200, 2))]),
        2: np.vstack(
            [
                rng.normal([50, -7], [3, 0.5], (400, 2)),
                rng.normal([90, 20], 1, (100, 2)),
            ]
        ),
    }
    rows = [
        (group, *point) for group, points in groups.items() for point in points.tolist()
    ]
    points = materialize(create_df(spark, rows, "group bigint, x double, y double"))
    estimates = {
        row.group: row for row in fit_mcd(points, {"x": 1e-3, "y": 1e-3}).collect()
    }
    for group, points in groups.items():
        centre, covariance = reweighted_mcd(points)
        assert estimates[group].centre == pytest.approx(centre, abs=0.05)
        precision = np.reshape(estimates[group].precision, (2, 2))
        assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.05, abs=0.03)


def test_quality_is_evaluated_per_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 120).replace(" ", " | ")

    rows = [(n, generate_text(n, 80 + 7 * n), "en", "news") for n in range(60)]
    rows += [(100 + n, make_table_text(n), "en", None) for n in range(40)]
    rows += [(200 + n, generate_text(n, 100 + n), None, f"tiny {n}") for n in range(40)]
    expected = dict.fromkeys((row[0] for row in rows), (False, True))
    edge_cases = {
        (300, make_table_text(1), "en", "news"): (False, False),
        (301, generate_text(1, 240), "en", None): (False, False),
        (302, make_table_text(2), None, "tiny 1"): (False, False),
        (303, make_table_text(3), "a rare language", "news"): (False, True),
        (304, None, "en", "news"): (True, False),
        (305, "", None, None): (True, False),
        (306, generate_text(2, 49), "en", "news"): (True, False),
        (307, "one two three " * 30, "en", "news"): (True, False),
        (None, generate_text(3, 200), "en", "news"): (False, True),
    }
    expected |= {row[0]: flags for row, flags in edge_cases.items()}
    rows += [*edge_cases, *edge_cases]

    docs_df = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "KEPT",
        "n_words",
        "own",
        "centre",
        "length",
    )
    stats_df = materialize(add_text_statistics(docs_df))
    result_df = evaluate_quality(stats_df, fit_estimates(stats_df))
    assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "base_failed", "kept"),
        [(row[0], *expected[row[0]]) for row in rows],
    )
    assert_rows_equal(
        result_df.filter(isnull("distance")).select("doc_id").distinct(),
        [(n,) for n in range(304, 308)],
    )


def test_small_sources_fall_back_to_language_and_rare_languages_to_corpus(spark):
    # The tables and symbol-heavy texts are synthetic.
    def make_text(seed: int, separator: str = " ") -> str:
        return generate_text(seed, 100 + seed % 150).replace(" ", separator)

    inliers = [(n, make_text(n), "en", "hot") for n in range(300)]
    inliers += [(n, make_text(n, " | "), "tables", "hot") for n in range(300, 340)]
    inliers += [
        (400, make_text(400), "en", "thin"),
        (401, make_text(401, " | "), "tables", "thin"),
        (402, make_text(402), "rare", "a"),
    ]
    outliers = [
        (500, make_text(500, "### "), "en", "thin"),
        (501, make_text(501), "tables", "thin"),
    ]
    outliers += [
        (502, make_text(502, "### "), "rare", "a"),
        (503, make_text(503, " | "), None, None),
    ]
    # Small sources with only low-quality documents must not serve as each other's baseline.
    inliers += [(n, make_text(n), "de", "hot") for n in range(600, 750)]
    outliers += [
        (n, make_text(n, "### "), "de", f"thin {n % 2}") for n in range(800, 830)
    ]

    filtered_df = drop_low_quality(
        create_df(spark, inliers + outliers, DOCUMENTS_SCHEMA)
    )
    assert_rows_equal(filtered_df.select("doc_id"), [row[:1] for row in inliers])


def test_small_corpus_uses_corpus_level_estimate(spark):
    inliers = [(n, generate_text(n, 100 + 5 * n), "en", "news") for n in range(20)]
    # The symbol-heavy text is synthetic.
    outlier = (20, generate_text(20, 150).replace(" ", "### "), "en", "news")
    assert_rows_equal(
        drop_low_quality(create_df(spark, [*inliers, outlier], DOCUMENTS_SCHEMA)),
        inliers,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_predictions_match_labels_not_used_in_fitting(spark):
    source = sample_folder("sf0.01")
    predictions_df = queries.quality_outliers(spark, source).filter(~col("base_failed"))
    labelled_df = predictions_df.join(
        queries.read_table(spark, source, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
