"""Incident ranking and alert text for anomalous events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.functions import alerts as wording
from trailwatch.functions.grading import severity
from trailwatch.operators.analytics import only_anomalies
from trailwatch.operators.joins import global_row_number


def rank_incidents(scored: DataFrame) -> DataFrame:
    """Number every anomaly 1..N from the lowest score up, ties by row_id, without gaps.

    The numbering is range-partitioned on (score, row_id), so no single task holds
    all anomalies."""
    anoms = only_anomalies(scored).withColumn("severity", severity(F.col("anomaly_score")))
    return global_row_number(anoms, [F.asc("anomaly_score"), F.asc("row_id")], "incident_number")


def with_reasons(df: DataFrame, large_mb: float = 500.0) -> DataFrame:
    return df.withColumn("reasons", wording.reasons(
        F.col("is_night_login"), F.col("is_foreign_location"), F.col("data_volume_mb"),
        F.col("is_failed"), large_mb))


def with_recommendation(df: DataFrame) -> DataFrame:
    """Adds severity (if absent), reasons and the recommended action."""
    if "severity" not in df.columns:
        df = df.withColumn("severity", severity(F.col("anomaly_score")))
    if "reasons" not in df.columns:
        df = with_reasons(df)
    return df.withColumn("recommendation", wording.recommendation(F.col("severity"), F.col("reasons")))


def alert_reasons(scored: DataFrame) -> DataFrame:
    return with_reasons(only_anomalies(scored)).select("row_id", "reasons")


def alert_recommendations(scored: DataFrame) -> DataFrame:
    return with_recommendation(only_anomalies(scored)).select("row_id", "severity", "recommendation")


def format_incidents(scored: DataFrame) -> DataFrame:
    """The eleven-line report block of each ranked incident."""
    ranked = with_recommendation(rank_incidents(scored))
    block = wording.incident_block(
        F.col("incident_number"), F.col("severity"), F.col("timestamp"), F.col("user_id"),
        F.col("action"), F.col("resource"), F.col("location"), F.col("ip_address"),
        F.col("data_volume_mb"), F.col("anomaly_score"), F.col("recommendation"))
    return ranked.select("incident_number", "row_id", block.alias("block"))
