"""Evaluate models on holdout data and compare them with simple baselines."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from musterbook import models, specs
from musterbook.models.forecast import FORECAST_ERRORS
from musterbook.models.risk import HOLDOUT_QUALITY
from musterbook.models.segments import SEGMENT_PROFILES
from musterbook.sources.layers import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_posting,
    sample_folder,
    override_spark_conf,
    write_source,
)

RISK_MODELS = [
    (
        models.dropout_risk_model,
        "dropout_risk",
        "early_attendance",
        "early_absence_rate",
    ),
    (
        models.exam_failure_model,
        "exam_failure",
        "attendance_before_exams",
        "prior_absence_rate",
    ),
]


def area_under_curve(rows, score_col):
    scores = [
        np.array([row[score_col] for row in rows if row.label == label])
        for label in (0, 1)
    ]
    return (np.sign(scores[1][:, None] - scores[0]).mean() + 1) / 2


@pytest.mark.parametrize(("job", "mart", "inputs", "baseline"), RISK_MODELS)
def test_risk_scores_are_calibrated_and_meet_holdout_auc_threshold(
    spark, tmp_path, job, mart, inputs, baseline
):
    scored_df = job(spark, sample_folder("sf0.01"), str(tmp_path))
    assert_matches_sql(
        scored_df.drop("risk"), specs.get_statement(inputs), sample_folder("sf0.01")
    )
    rows = scored_df.collect()
    assert all(0 <= row.risk <= 1 for row in rows)

    training = [row for row in rows if row.label is not None and not row.is_holdout]
    assert np.mean([row.risk - row.label for row in training]) == pytest.approx(
        0, abs=0.005
    )
    holdout = [row for row in rows if row.is_holdout]
    aucs = (area_under_curve(holdout, "risk"), area_under_curve(holdout, baseline))
    assert aucs[0] >= max(aucs[1] - 0.05, 0.55)
    metrics = Warehouse(spark, str(tmp_path)).mart(mart).read(HOLDOUT_QUALITY).first()
    assert (metrics.model_auc, metrics.baseline_auc) == pytest.approx(aucs, abs=0.001)


@pytest.mark.parametrize(
    ("job", "inputs"), [(job, inputs) for job, _, inputs, _ in RISK_MODELS]
)
def test_risk_scores_on_dirty_data_are_independent_of_partitioning(
    spark, messy_source, job, inputs
):
    scored_df = job(spark, messy_source)
    assert_matches_sql(
        scored_df.drop("risk"), specs.get_statement(inputs), messy_source
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(job(spark, messy_source), scored_df)


def write_attendance_source(tmp_path, codes_by_cadet, statuses=None):
    """Write a source with one attendance record per cadet per day: P (present), A (absent), L (late) or E (excused)."""
    raw_values = {"P": ("P",), "A": ("A",), "L": ("P", "Y"), "E": ("A", "N", "Y")}
    postings = [
        make_posting(key, "2024-01-01", enrollment_status=(statuses or {}).get(key))
        for key in codes_by_cadet
    ]
    records = [
        (
            f"{key}/{n}",
            key,
            str(date(2024, 1, 1) + timedelta(days=n)),
            *raw_values[code],
        )
        for key, codes in codes_by_cadet.items()
        for n, code in enumerate(codes)
    ]
    return write_source(tmp_path, ncc_unit=postings, attendance=records)


def test_holdout_is_excluded_from_training(spark, tmp_path):
    source = write_attendance_source(
        tmp_path, {"K1": "AAA", "K3": "PPP"}, {"K1": "withdrawn", "K3": "Completed"}
    )
    expected = [("K1", 3, 1.0, 1, True, 0.5), ("K3", 3, 0.0, 0, False, 0.5)]
    assert_rows_equal(models.dropout_risk_model(spark, source), expected)


def test_segments_are_compact_deterministic_and_persisted(spark, tmp_path):
    source = sample_folder("sf0.01")
    result_df = models.engagement_segments(spark, source, str(tmp_path))
    assert_matches_sql(
        result_df.drop("segment"), specs.get_statement("engagement_rates"), source
    )
    rows = result_df.collect()
    points = np.array([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])

    def compute_inertia(labels):
        return sum(
            points[labels == g].var(axis=0).sum() * (labels == g).sum()
            for g in set(labels)
        )

    centroids = np.array([points[segments == g].mean(axis=0) for g in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert compute_inertia(segments) <= compute_inertia(
        np.minimum(points[:, 0] // 0.25, 3)
    )
    profiles_df = (
        Warehouse(spark, str(tmp_path))
        .mart("engagement_segments")
        .read(SEGMENT_PROFILES)
    )
    assert_rows_equal(
        profiles_df,
        [(g, (segments == g).sum(), *centroids[g].tolist()) for g in range(4)],
    )

    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(models.engagement_segments(spark, source), rows)


@pytest.mark.parametrize("distinct_points", [1, 4, 6])
def test_no_segment_is_empty_when_attendance_rates_are_equal(
    spark, tmp_path, distinct_points
):
    codes = {
        f"K{late}{suffix}": "L" * late + "P" * (10 - late)
        for late in range(distinct_points)
        for suffix in "ab"
    }
    rows = models.engagement_segments(
        spark, write_attendance_source(tmp_path, codes | {"too few": "E" * 9})
    ).collect()
    assert len(rows) == len(codes)
    assert len({(row.late_rate, row.segment) for row in rows}) == distinct_points
    assert {row.segment for row in rows} == set(range(min(distinct_points, 4)))


def test_forecast_outperforms_baseline(spark, tmp_path):
    source = sample_folder("sf0.01")
    result_df = models.turnout_forecast(spark, source, str(tmp_path))
    assert_matches_sql(
        result_df.drop("forecast_rate"), specs.get_statement("turnout_baseline"), source
    )
    record_counts, actual, baseline, forecast = np.array(
        [row[2:] for row in result_df.collect()]
    ).T
    errors = [
        np.average((rates - actual) ** 2, weights=record_counts)
        for rates in (forecast, baseline)
    ]
    assert errors[0] < errors[1]
    metrics = (
        Warehouse(spark, str(tmp_path))
        .mart("turnout_forecast")
        .read(FORECAST_ERRORS)
        .first()
    )
    assert list(metrics) == pytest.approx([len(record_counts), *errors])


def test_forecast_has_no_data_leakage_from_forecast_year(spark, tmp_path):
    postings = [make_posting("K1", unit=None), make_posting("K2", unit="new")]

    def run_forecast(status, history):
        future = [
            ("2", "K1", "2026-03-01", status),
            ("3", "K2", "2026-04-01", status),
            ("4", "K1", "2027-03-01", status),
        ]
        records = history + future
        source = write_source(
            tmp_path / f"{status}{len(history)}", ncc_unit=postings, attendance=records
        )
        return models.turnout_forecast(spark, source).select(
            "unit", "baseline_rate", "forecast_rate"
        )

    history = [("0", "K1", "2024-04-01", "A"), ("1", "K1", "2025-03-01", "P")]
    assert_rows_equal(run_forecast("P", history), run_forecast("A", history))
    assert_rows_equal(run_forecast("P", []), [(None, 0.5, 0.5), ("new", 0.5, 0.5)])


@pytest.mark.parametrize("name", models.__all__)
def test_models_accept_empty_tables(spark, empty_source, name):
    assert_rows_equal(getattr(models, name)(spark, empty_source), [])
