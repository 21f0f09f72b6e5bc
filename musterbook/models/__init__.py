"""Models trained on attendance data."""

from musterbook.models.forecast import turnout_forecast
from musterbook.models.risk import dropout_risk_model, exam_failure_model
from musterbook.models.segments import engagement_segments

__all__ = [
    "dropout_risk_model",
    "engagement_segments",
    "exam_failure_model",
    "turnout_forecast",
]
