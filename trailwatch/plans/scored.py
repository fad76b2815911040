"""Jobs over a stored scored event table: labels, summaries, rankings, chart data and
alert text. Each takes a session and the folder holding the tables.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables;
the test suite compares the two."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trailwatch.operators import alerts, analytics
from trailwatch.schema import FEATURES
from trailwatch.tables import load


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "scored_events")


ANOMALY = "anomaly_score < CAST(0.0 AS DOUBLE)"
SEVERITY = ("CASE WHEN NOT (anomaly_score < CAST(0.0 AS DOUBLE)) THEN 'Normal' "
            "WHEN anomaly_score < CAST(-0.15 AS DOUBLE) THEN 'High' "
            "WHEN anomaly_score < CAST(-0.05 AS DOUBLE) THEN 'Medium' ELSE 'Low' END")
LABEL = f"CASE WHEN {ANOMALY} THEN 'Anomaly' ELSE 'Normal' END"


def label_and_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.label_and_grade(_scored(spark, tables_dir)).select(
        "row_id", "anomaly_score", "anomaly_label", "severity")


LABEL_AND_GRADE_SQL = f"SELECT row_id, anomaly_score, {LABEL} AS anomaly_label, {SEVERITY} AS severity FROM scored_events"


def anomalous_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.label_and_grade(analytics.only_anomalies(_scored(spark, tables_dir)))


ANOMALOUS_EVENTS_SQL = f"""
SELECT *, 'Anomaly' AS anomaly_label, {SEVERITY} AS severity FROM scored_events WHERE {ANOMALY}
"""


def volume_by_hour_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.volume_by_hour_points(_scored(spark, tables_dir))


VOLUME_BY_HOUR_POINTS_SQL = f"SELECT row_id, {LABEL} AS anomaly_label, hour_of_day, data_volume_mb FROM scored_events"


def anomalies_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.anomalies_by_action(_scored(spark, tables_dir))


ANOMALIES_BY_ACTION_SQL = f"""
SELECT action, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE {ANOMALY}) AS BIGINT) AS anomalies,
       CAST(COUNT(*) FILTER (WHERE {ANOMALY}) AS DOUBLE) / COUNT(*) AS anomaly_rate
FROM scored_events GROUP BY action
"""


def _top_sql(key: str, k: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, {key}) AS INTEGER) AS rank, {key}, anomaly_count
FROM (SELECT {key}, CAST(COUNT(*) AS BIGINT) AS anomaly_count FROM scored_events WHERE {ANOMALY} GROUP BY {key})
ORDER BY anomaly_count DESC, {key} LIMIT {k}
"""


def anomalies_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.anomalies_by_resource(_scored(spark, tables_dir), k=10)


ANOMALIES_BY_RESOURCE_SQL = _top_sql("resource", 10)


def top_anomalous_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_anomalous_users(_scored(spark, tables_dir), k=5)


TOP_ANOMALOUS_USERS_SQL = _top_sql("user_id", 5)


def top_suspicious_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_suspicious_hours(_scored(spark, tables_dir), k=5)


TOP_SUSPICIOUS_HOURS_SQL = _top_sql("hour_of_day", 5)


def user_risk_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_risk_leaderboard(_scored(spark, tables_dir), k=10)


USER_RISK_LEADERBOARD_SQL = f"""
SELECT *, CASE WHEN anomaly_count >= 6 THEN 'High' WHEN anomaly_count >= 3 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM ({_top_sql("user_id", 10)})
"""


def largest_anomalous_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.largest_anomalous_transfers(_scored(spark, tables_dir), k=3)


LARGEST_ANOMALOUS_TRANSFERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY data_volume_mb DESC, row_id) AS INTEGER) AS rank,
       row_id, user_id, hour_of_day, data_volume_mb
FROM scored_events WHERE {ANOMALY} ORDER BY data_volume_mb DESC, row_id LIMIT 3
"""


def user_weekly_anomaly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_weekly_anomaly_trend(_scored(spark, tables_dir))


USER_WEEKLY_ANOMALY_TREND_SQL = f"""
SELECT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS anomaly_count
FROM scored_events WHERE {ANOMALY} AND "timestamp" IS NOT NULL GROUP BY ALL
"""


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.table_row_count(_scored(spark, tables_dir))


TABLE_ROW_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS total_rows FROM scored_events"


def anomalies_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.anomalies_by_severity(_scored(spark, tables_dir))


ANOMALIES_BY_SEVERITY_SQL = f"""
SELECT severity, CAST(COUNT(*) AS BIGINT) AS anomaly_count,
       CAST(CASE severity WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS INTEGER) AS level_order
FROM (SELECT {SEVERITY} AS severity FROM scored_events WHERE {ANOMALY}) GROUP BY severity
"""


def foreign_anomalies_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.foreign_anomalies_by_location(_scored(spark, tables_dir))


FOREIGN_ANOMALIES_BY_LOCATION_SQL = f"""
SELECT location, anomaly_count,
       CAST(row_number() OVER (ORDER BY anomaly_count DESC, location) AS INTEGER) AS rank
FROM (SELECT location, CAST(COUNT(*) AS BIGINT) AS anomaly_count FROM scored_events
      WHERE {ANOMALY} AND is_foreign_location = 1 GROUP BY location)
"""


def daily_anomalies(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                    days: int = 30) -> DataFrame:
    """Anomalies per day from ``days`` before ``as_of`` (default today) onward."""
    return analytics.daily_anomalies(_scored(spark, tables_dir), as_of, days)


def daily_anomalies_sql(as_of: str, days: int = 30) -> str:
    return f"""
SELECT CAST("timestamp" AS DATE) AS event_date, CAST(COUNT(*) AS BIGINT) AS anomaly_count
FROM scored_events
WHERE {ANOMALY} AND "timestamp" IS NOT NULL
  AND CAST("timestamp" AS DATE) >= DATE '{as_of}' - INTERVAL {days} DAY
GROUP BY 1
"""


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.detection_summary(_scored(spark, tables_dir))


DETECTION_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE {ANOMALY}) AS BIGINT) AS anomalies,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {ANOMALY}) / COUNT(*) END AS anomaly_pct,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'High') AS BIGINT) AS high,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'Medium') AS BIGINT) AS medium,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'Low') AS BIGINT) AS low
FROM scored_events
"""


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.executive_summary(_scored(spark, tables_dir))


EXECUTIVE_SUMMARY_SQL = f"""
WITH d AS ({DETECTION_SUMMARY_SQL}),
u AS (SELECT user_id, COUNT(*) AS n FROM scored_events WHERE {ANOMALY} GROUP BY user_id),
h AS (SELECT hour_of_day, COUNT(*) AS n FROM scored_events WHERE {ANOMALY} GROUP BY hour_of_day)
SELECT d.*,
       (SELECT user_id FROM u ORDER BY n DESC, user_id LIMIT 1) AS top_user,
       CAST((SELECT hour_of_day FROM h ORDER BY n DESC, hour_of_day LIMIT 1) AS INTEGER) AS peak_hour,
       CAST((SELECT COUNT(*) FROM scored_events WHERE {ANOMALY} AND is_foreign_location = 1) AS BIGINT)
         AS foreign_anomalies
FROM d
"""


def hourly_anomaly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_anomaly_histogram(_scored(spark, tables_dir))


HOURLY_ANOMALY_HISTOGRAM_SQL = f"""
SELECT CAST(h.hour_of_day AS INTEGER) AS hour_of_day, CAST(COALESCE(c.n, 0) AS BIGINT) AS anomaly_count,
       CAST(CASE WHEN h.hour_of_day >= 22 OR h.hour_of_day <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_night
FROM (SELECT range AS hour_of_day FROM range(24)) h
LEFT JOIN (SELECT hour_of_day, COUNT(*) AS n FROM scored_events WHERE {ANOMALY} GROUP BY 1) c
  ON c.hour_of_day = h.hour_of_day
"""


def user_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_risk_summary(_scored(spark, tables_dir))


USER_RISK_SUMMARY_SQL = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE {ANOMALY}) AS BIGINT) AS anomalies,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'High') AS BIGINT) AS high,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'Medium') AS BIGINT) AS medium,
       CAST(COUNT(*) FILTER (WHERE {SEVERITY} = 'Low') AS BIGINT) AS low,
       MIN(anomaly_score) AS worst_score,
       MAX("timestamp") FILTER (WHERE {ANOMALY}) AS last_anomaly_at,
       CASE WHEN COUNT(*) FILTER (WHERE {ANOMALY}) >= 6 THEN 'High'
            WHEN COUNT(*) FILTER (WHERE {ANOMALY}) >= 3 THEN 'Medium'
            WHEN COUNT(*) FILTER (WHERE {ANOMALY}) >= 1 THEN 'Low' END AS risk_tier
FROM scored_events GROUP BY user_id
"""


def watchlist_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.watchlist_check(_scored(spark, tables_dir), load(spark, tables_dir, "watchlist"), k=5)


WATCHLIST_CHECK_SQL = f"""
WITH t AS ({_top_sql("user_id", 5)})
SELECT w.user_id, CASE WHEN t.rank IS NOT NULL THEN 'PASS' ELSE 'FAIL' END AS result, t.rank
FROM watchlist w LEFT JOIN t ON t.user_id = w.user_id
"""


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_score_quantiles(_scored(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.standardize(_scored(spark, tables_dir), FEATURES, ["row_id"])


def _z(f: str) -> str:
    return (f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE "
            f"({f} - avg({f}) OVER ()) / stddev_pop({f}) OVER () END AS {f}")


STANDARDIZE_FEATURES_SQL = "SELECT row_id, " + ", ".join(_z(f) for f in FEATURES) + " FROM scored_events"


def rank_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.rank_incidents(_scored(spark, tables_dir)).select(
        "incident_number", "row_id", "user_id", "anomaly_score", "severity")


RANK_INCIDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_score, row_id) AS BIGINT) AS incident_number,
       row_id, user_id, anomaly_score, {SEVERITY} AS severity
FROM scored_events WHERE {ANOMALY}
"""

REASONS = """CASE WHEN concat_ws(', ',
    CASE WHEN is_night_login = 1 THEN 'after-hours login detected' END,
    CASE WHEN is_foreign_location = 1 THEN 'foreign location detected' END,
    CASE WHEN data_volume_mb > 500 THEN 'unusually large data transfer' END,
    CASE WHEN is_failed = 1 THEN 'failed authentication attempt' END) = ''
  THEN 'behavior deviates from normal baseline'
  ELSE concat_ws(', ',
    CASE WHEN is_night_login = 1 THEN 'after-hours login detected' END,
    CASE WHEN is_foreign_location = 1 THEN 'foreign location detected' END,
    CASE WHEN data_volume_mb > 500 THEN 'unusually large data transfer' END,
    CASE WHEN is_failed = 1 THEN 'failed authentication attempt' END) END"""

RECOMMENDATION = f"""CASE {SEVERITY}
  WHEN 'High' THEN 'SUSPEND ACCOUNT IMMEDIATELY. ' || {REASONS} || '. Escalate to security team.'
  WHEN 'Medium' THEN 'MONITOR CLOSELY. Verify with user directly. ' || {REASONS} || '. Review in 24 hours.'
  ELSE 'LOG AND REVIEW. Flag for weekly audit. ' || {REASONS} || '. No immediate action.' END"""


def alert_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_reasons(_scored(spark, tables_dir))


ALERT_REASONS_SQL = f"SELECT row_id, {REASONS} AS reasons FROM scored_events WHERE {ANOMALY}"


def alert_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_recommendations(_scored(spark, tables_dir))


ALERT_RECOMMENDATIONS_SQL = f"""
SELECT row_id, {SEVERITY} AS severity, {RECOMMENDATION} AS recommendation FROM scored_events WHERE {ANOMALY}
"""


def format_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.format_incidents(_scored(spark, tables_dir))


FORMAT_INCIDENTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY anomaly_score, row_id) AS n FROM scored_events WHERE {ANOMALY})
SELECT CAST(n AS BIGINT) AS incident_number, row_id,
  '[INCIDENT #' || printf('%03d', n) || '] ['
    || upper({SEVERITY}) || ']' || chr(10) ||
  'Timestamp   : ' || COALESCE(CASE WHEN microsecond("timestamp") % 1000000 = 0
       THEN strftime("timestamp", '%Y-%m-%d %H:%M:%S')
       ELSE strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') END, 'NaT') || chr(10) ||
  'User        : ' || user_id || chr(10) ||
  'Action      : ' || action || chr(10) ||
  'Resource    : ' || resource || chr(10) ||
  'Location    : ' || location || chr(10) ||
  'IP Address  : ' || ip_address || chr(10) ||
  'Data Volume : ' || CAST(data_volume_mb AS VARCHAR) || ' MB' || chr(10) ||
  'Risk Score  : ' || printf('%.4f', anomaly_score) || chr(10) ||
  'Recommended : ' || {RECOMMENDATION} || chr(10) ||
  repeat('-', 50) AS block
FROM r
"""
