"""Logistic regression risk models trained on attendance data.

Cadets whose key ends in 0, 1 or 2 are held out of training for evaluation, but are still scored.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lead,
    lit,
    right,
    row_number,
    when,
    year,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.labels import indicator, is_any_of
from musterbook.operators.aggregates import summarize
from musterbook.operators.joins import enrich
from musterbook.operators.shaping import create_literal_df
from musterbook.operators.timeline import join_periods
from musterbook.plans import certificates
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import is_excused, is_late, is_present
from musterbook.schemas import Table
from musterbook.session import run_concurrently
from musterbook.sources.layers import Layer, Warehouse
from musterbook.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_QUALITY = Table(
    "holdout_quality",
    "training_rows bigint, holdout_rows bigint, model_auc double, baseline_auc double, model_folder string",
    stamps=("created_date",),
)

EARLY_DAYS = 180
DROPOUT_STATUSES = ("Inactive", "Withdrawn")
COMPLETED_STATUSES = ("Completed", "Passed Out")

HOLDOUT_SUFFIXES = ("0", "1", "2")
REGULARIZATION = 0.02

# Floating-point sums vary slightly between runs, so round to keep published risk scores reproducible.
RISK_DECIMAL_PLACES = 6


def _binary_label(
    column: str, positive: Sequence[str], negative: Sequence[str]
) -> Column:
    return when(is_any_of(column, positive), 1).when(is_any_of(column, negative), 0)


def _attendance_counts() -> dict[str, Column]:
    return {
        "records": count("*"),
        "absences": count_if(~is_present()),
        "unexcused": count_if(~is_present() & ~is_excused()),
        "lates": count_if(is_late()),
    }


def predict_risk(df: DataFrame, model_path: str | None) -> DataFrame:
    """Add a ``risk`` column by scoring ``features`` with a saved model. Defaults to 0.5 if there is no model."""
    if model_path is None:
        return df.withColumn("risk", lit(0.5))
    risk = F.round(vector_to_array(col("probability"))[1], RISK_DECIMAL_PLACES)
    return (
        LogisticRegressionModel.load(model_path)
        .transform(df)
        .select(*df.columns, risk.alias("risk"))
    )


def train_and_score_risk(
    examples_df: DataFrame, feature_cols: Sequence[str], mart: Layer
) -> DataFrame:
    """Train on the labelled examples outside the holdout, save the model, and score all examples with it.

    The mart's ``holdout_quality`` table records the model path, its ROC AUC, and a baseline AUC computed from
    the first feature alone.
    """
    spark = examples_df.sparkSession
    examples_df = materialize(
        examples_df.withColumn(
            "is_holdout", right("dli_number", lit(1)).isin(*HOLDOUT_SUFFIXES)
        )
    )
    examples_df = examples_df.withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    is_labelled = isnotnull("label")
    is_holdout = col("is_holdout")
    label_counts = (
        examples_df.filter(is_labelled).groupBy(is_holdout, "label").count().collect()
    )
    train_counts, holdout_counts = (
        Counter(
            {label: n for row_split, label, n in label_counts if row_split == split}
        )
        for split in (False, True)
    )

    model_path = (
        f"{mart.folder}/models/{uuid4().hex}" if len(train_counts) == 2 else None
    )
    if model_path:
        LogisticRegression(regParam=REGULARIZATION).fit(
            examples_df.filter(is_labelled & ~is_holdout)
        ).save(model_path)
    scored_df = predict_risk(examples_df, model_path)

    def compute_holdout_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
        return (
            evaluator.evaluate(scored_df.filter(is_labelled & is_holdout))
            if len(holdout_counts) == 2
            else None
        )

    auc_scores = run_concurrently(
        spark,
        (partial(compute_holdout_auc, column) for column in ("risk", feature_cols[0])),
    )
    log.info(
        "holdout area under the ROC curve: %s, against %s for %s alone",
        *auc_scores,
        feature_cols[0],
    )
    with mart.load() as load:
        metrics_row = (
            train_counts.total(),
            holdout_counts.total(),
            *auc_scores,
            model_path,
        )
        load.replace(
            HOLDOUT_QUALITY,
            create_literal_df(spark, HOLDOUT_QUALITY.ddl, [metrics_row]),
        )
    return scored_df


def dropout_risk_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a dropout model on cadets' first 180 days of attendance, and score everyone with records in that period."""
    tables = TableResolver(spark, source)
    early_df = tables.posted_attendance("joining_date").filter(
        datediff("parade_date", "joining_date") < EARLY_DAYS
    )
    daily_df = summarize(
        early_df, ["dli_number", "parade_date"], **_attendance_counts()
    )
    daily_df = daily_df.withColumn(
        "step",
        row_number().over(Window.partitionBy("dli_number").orderBy("parade_date")),
    )
    features = {
        "early_absence_rate": F.sum("absences") / F.sum("records"),
        "unexcused_rate": F.sum("unexcused") / F.sum("records"),
        "late_rate": F.sum("lates") / F.sum("records"),
        # Weight later parades more heavily to distinguish declining attendance from a slow start.
        "recent_absence_rate": F.sum(col("step") * col("absences"))
        / F.sum(col("step") * col("records")),
    }
    label = _binary_label("enrollment_status", DROPOUT_STATUSES, COMPLETED_STATUSES)
    features_df = summarize(
        daily_df, ["dli_number"], early_records=F.sum("records"), **features
    )
    examples_df = enrich(
        features_df,
        "dli_number",
        tables[s.POSTINGS].select("dli_number", label.alias("label")),
    )
    scored_df = train_and_score_risk(
        examples_df, list(features), Warehouse(spark, target).mart("dropout_risk")
    )
    return scored_df.select(
        "dli_number",
        "early_records",
        "early_absence_rate",
        "label",
        "is_holdout",
        "risk",
    )


def exam_failure_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a model on attendance in prior years, and score the failure risk of certificate exam attempts."""
    tables = TableResolver(spark, source)
    counts = _attendance_counts()
    yearly_df = summarize(
        tables[s.ATTENDANCE],
        ["dli_number", (year("parade_date") + 1).alias("since")],
        **counts,
    )
    cadet_window = Window.partitionBy("dli_number").orderBy("since")
    running_totals = {name: F.sum(name).over(cadet_window) for name in counts}
    history_df = yearly_df.withColumns(
        {**running_totals, "until": lead("since").over(cadet_window)}
    )

    attempts_df = certificates.repair_years(
        tables[s.RAW_CERTIFICATES], tables[s.POSTINGS]
    )
    attempts_df = join_periods(
        attempts_df, history_df, "dli_number", "passing_year", "since", "until"
    )
    features = {
        "prior_absence_rate": col("absences") / col("records"),
        "unexcused_rate": col("unexcused") / col("records"),
        "late_rate": col("lates") / col("records"),
        "is_c_certificate": indicator(col("certificate_type") == "C"),
    }
    label = _binary_label("source_grade", rules.FAILING_GRADES, rules.PASSING_GRADES)
    examples_df = attempts_df.filter(isnotnull("records")).withColumns(
        {**features, "label": label}
    )
    scored_df = train_and_score_risk(
        examples_df, list(features), Warehouse(spark, target).mart("exam_failure")
    )
    history_cols = [col("records").alias("prior_records"), "prior_absence_rate"]
    return scored_df.select(
        "certificate_id", "dli_number", *history_cols, "label", "is_holdout", "risk"
    )
