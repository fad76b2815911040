"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they run inside whole-stage generated code."""

from trailwatch.functions.grading import anomaly_label, risk_tier, severity
from trailwatch.functions.text import fill_unknown, is_missing, null_if_missing, strip_unicode
from trailwatch.functions.time import parse_wall_clock

__all__ = [
    "anomaly_label", "fill_unknown", "is_missing", "null_if_missing", "parse_wall_clock",
    "risk_tier", "severity", "strip_unicode",
]
