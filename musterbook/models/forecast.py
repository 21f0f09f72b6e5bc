"""Additive forecast of monthly turnout: the corps-wide rate plus a seasonal effect and a unit effect."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from musterbook import rules
from musterbook.operators.aggregates import summarize
from musterbook.operators.joins import lookup
from musterbook.plans.lineage import TableResolver
from musterbook.plans.measures import (
    present_rate,
    sum_measures,
    attendance_count_measures,
)
from musterbook.schemas import Table
from musterbook.sources.layers import Warehouse
from musterbook.sources.scratch import materialize

log = logging.getLogger(__name__)

FORECAST_ERRORS = Table(
    "forecast_errors",
    "unit_months bigint, forecast_mse double, baseline_mse double",
    stamps=("created_date",),
)

# Pseudo-count that shrinks each effect towards zero, to avoid overfitting small samples.
PRIOR_RECORDS = 100

# Yearly decay factor that down-weights older records in a unit's effect, to account for cadet turnover.
YEARLY_DECAY = 0.7

DEFAULT_RATE = 0.5

# Floating-point sums vary slightly between runs, so round to keep published forecasts reproducible.
RATE_DECIMAL_PLACES = 6


def _corps_rates(history_df: DataFrame) -> tuple[float, list[float]]:
    """Return the corps-wide attendance rate and the smoothed rate for each of the twelve months."""
    monthly_totals = {
        row.month: row
        for row in summarize(
            history_df, ["month"], **sum_measures("records", "present_count")
        ).collect()
    }
    total_records = sum(row.records for row in monthly_totals.values())
    overall_rate = (
        sum(row.present_count for row in monthly_totals.values()) / total_records
        if total_records
        else DEFAULT_RATE
    )

    def estimate_rate(month: int) -> float:
        if month not in monthly_totals:
            return overall_rate
        return (monthly_totals[month].present_count + PRIOR_RECORDS * overall_rate) / (
            monthly_totals[month].records + PRIOR_RECORDS
        )

    return overall_rate, [estimate_rate(month) for month in range(1, 13)]


def _weighted_mse(rate_col: str) -> Column:
    return try_divide(
        F.sum(col("records") * (col(rate_col) - col("actual_rate")) ** 2),
        F.sum("records"),
    )


def turnout_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = rules.AS_OF.year,
) -> DataFrame:
    """Forecast each unit's monthly turnout in ``year`` from earlier years, and compare it with actual turnout.

    The baseline is the unit's unadjusted historical rate. The mean squared errors of the forecast and the baseline,
    weighted by record count, are stored and logged.
    """
    period_cols = [
        F.year("parade_date").alias("year"),
        F.month("parade_date").alias("month"),
    ]
    monthly_df = materialize(
        summarize(
            TableResolver(spark, source).posted_attendance("unit"),
            ["unit", *period_cols],
            **attendance_count_measures(),
        )
    )
    history_df = monthly_df.filter(col("year") < year)

    overall_rate, monthly_rates = _corps_rates(history_df)
    seasonal_rate = element_at(lit(monthly_rates), col("month"))
    weight = F.pow(lit(YEARLY_DECAY), year - 1 - col("year"))
    residual = col("present_count") - seasonal_rate * col("records")
    unit_effects_df = summarize(
        history_df,
        ["unit"],
        own_rate=F.sum("present_count") / F.sum("records"),
        effect=F.sum(weight * residual)
        / (F.sum(weight * col("records")) + PRIOR_RECORDS),
    )
    predicted_rate = greatest(
        lit(0.0), least(lit(1.0), seasonal_rate + zeroifnull("effect"))
    )
    forecast_df = lookup(
        monthly_df.filter(col("year") == year), unit_effects_df, "unit", null_safe=True
    ).select(
        "unit",
        "month",
        "records",
        present_rate().alias("actual_rate"),
        coalesce("own_rate", lit(overall_rate)).alias("baseline_rate"),
        F.round(predicted_rate, RATE_DECIMAL_PLACES).alias("forecast_rate"),
    )

    error_metrics = {
        "forecast_mse": _weighted_mse("forecast_rate"),
        "baseline_mse": _weighted_mse("baseline_rate"),
    }
    with Warehouse(spark, target).mart("turnout_forecast").load() as load:
        metrics_df = load.replace(
            FORECAST_ERRORS,
            summarize(forecast_df, [], unit_months=count("*"), **error_metrics),
        )
    log.info(
        "over %d unit months the forecast's mean squared error is %s, the baseline's %s",
        *metrics_df.first(),
    )
    return forecast_df
