"""Labels, severities and risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailwatch.schema import HIGH_BELOW, MEDIUM_BELOW


def is_anomaly(score: Column) -> Column:
    """A score strictly below zero is anomalous; 0.0 and -0.0 are not."""
    return score < F.lit(0.0)


def anomaly_label(score: Column) -> Column:
    return F.when(is_anomaly(score), F.lit("Anomaly")).otherwise(F.lit("Normal"))


def severity(score: Column, high: float = HIGH_BELOW, medium: float = MEDIUM_BELOW) -> Column:
    """Normal for non-anomalies; High below ``high``, Medium below ``medium``, else Low."""
    return (F.when(~is_anomaly(score), F.lit("Normal"))
            .when(score < F.lit(high), F.lit("High"))
            .when(score < F.lit(medium), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def severity_order(sev: Column) -> Column:
    """1 for High, 2 for Medium, 3 for Low, 4 for Normal."""
    return (F.when(sev == "High", 1).when(sev == "Medium", 2)
            .when(sev == "Low", 3).otherwise(4)).cast("int")


def risk_tier(count: Column) -> Column:
    """A user's tier from an anomaly count: Low 1-2, Medium 3-5, High 6+, null for 0."""
    return (F.when(count >= 6, F.lit("High")).when(count >= 3, F.lit("Medium"))
            .when(count >= 1, F.lit("Low")))
