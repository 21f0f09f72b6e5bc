"""Structured Streaming jobs that incrementally update stored tables."""

from musterbook.streaming.jobs import (
    stream_bronze_landing,
    stream_current_rank,
    stream_daily_turnout,
    stream_reporting_lag,
    stream_silver_attendance,
)

__all__ = [
    "stream_bronze_landing",
    "stream_current_rank",
    "stream_daily_turnout",
    "stream_reporting_lag",
    "stream_silver_attendance",
]
