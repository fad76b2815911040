"""Jobs over the raw activity log: cleaning, its audit, features and per-user profiles.

Each job takes a session and the folder holding the tables and returns a DataFrame.
The ``*_SQL`` constants state the same result in DuckDB SQL over the same tables; the
test suite compares the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from trailwatch.operators import cleaning, features
from trailwatch.plans.sql_fragments import (
    CLEAN_ACTIVITY, ENGINEERED_ACTIVITY, NORMALIZED_ACTIVITY, TRUSTED_CITY_LIST, _TOKENS, _parse)
from trailwatch.tables import load


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "activity_log")


def clean_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed, de-duplicated events (collected_at kept)."""
    return cleaning.clean_activity(_activity(spark, tables_dir))


CLEAN_ACTIVITY_LOG_SQL = CLEAN_ACTIVITY


def parse_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their time parsed to a wall-clock timestamp; unparsable rows dropped."""
    return cleaning.parse_event_times(_activity(spark, tables_dir))


PARSE_EVENT_TIMES_SQL = f"""
SELECT user_id, {_parse('"timestamp"')} AS "timestamp", action, resource, ip_address, location,
       data_volume_mb, status, collected_at
FROM activity_log WHERE {_parse('"timestamp"')} IS NOT NULL
"""


def fill_ingest_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with the ingest-time defaults applied."""
    return cleaning.fill_ingest_defaults(_activity(spark, tables_dir))


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN 'unknown' ELSE {c} END"


FILL_INGEST_DEFAULTS_SQL = f"""
SELECT {_fill('user_id')} AS user_id, "timestamp", {_fill('action')} AS action,
       {_fill('resource')} AS resource, {_fill('ip_address')} AS ip_address,
       {_fill('location')} AS location,
       CASE WHEN data_volume_mb IS NULL OR isnan(data_volume_mb) THEN 0.0 ELSE data_volume_mb END
         AS data_volume_mb,
       lower({_fill('status')}) AS status, collected_at
FROM activity_log
"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, unparsable times, duplicates removed, rows out."""
    return cleaning.cleaning_audit(_activity(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""
WITH n AS ({NORMALIZED_ACTIVITY}),
g AS (SELECT "timestamp", COUNT(*) AS k FROM n GROUP BY ALL)
SELECT CAST((SELECT COUNT(*) FROM activity_log) AS BIGINT) AS rows_in,
       CAST((SELECT COUNT(*) FROM n WHERE "timestamp" IS NULL) AS BIGINT) AS bad_timestamps,
       CAST((SELECT COUNT(*) FROM n WHERE "timestamp" IS NOT NULL)
            - (SELECT COUNT(*) FROM ({CLEAN_ACTIVITY})) AS BIGINT) AS duplicates,
       CAST((SELECT COUNT(*) FROM ({CLEAN_ACTIVITY})) AS BIGINT) AS rows_out
"""


def engineered_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events with time, location, failure and per-user columns."""
    return features.engineer_raw(_activity(spark, tables_dir))


ENGINEERED_ACTIVITY_SQL = ENGINEERED_ACTIVITY


def flag_foreign_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cleaned location, its event count and whether it is foreign."""
    clean = cleaning.clean_activity(_activity(spark, tables_dir))
    return features.location_flags(clean, load(spark, tables_dir, "trusted_places"))


FLAG_FOREIGN_LOCATION_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY})
SELECT location, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(CASE WHEN location IN (SELECT place FROM trusted_places) THEN 0 ELSE 1 END AS INTEGER)
         AS is_foreign_location
FROM c GROUP BY location
"""


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: event count, mean volume and failure count over cleaned events."""
    return features.user_profiles(cleaning.clean_activity(_activity(spark, tables_dir)))


USER_ACTIVITY_PROFILE_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY})
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS actions_per_user,
       CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE) / COUNT(*) AS avg_data_volume_per_user,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_attempts_per_user
FROM c GROUP BY user_id
"""


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the engineered columns."""
    return features.feature_summary(engineered_activity(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and each column's name and SQL type, in table order."""
    from trailwatch.operators.evaluation import profile_table as describe
    return describe(_activity(spark, tables_dir))


def indicator_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: deep-night, listed-country, very large and failed events."""
    return features.indicator_counts(engineered_activity(spark, tables_dir))


INDICATOR_COUNTS_SQL = f"""
WITH e AS ({ENGINEERED_ACTIVITY})
SELECT user_id,
       CAST(SUM(CASE WHEN hour_of_day BETWEEN 1 AND 4 THEN 1 ELSE 0 END) AS BIGINT) AS night_events,
       CAST(SUM(CASE WHEN location IN ('russia', 'china') THEN 1 ELSE 0 END) AS BIGINT) AS country_events,
       CAST(SUM(CASE WHEN data_volume_mb >= 1000 THEN 1 ELSE 0 END) AS BIGINT) AS large_transfers,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_events
FROM e GROUP BY user_id
"""


def approx_distinct_ips_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct source addresses per user."""
    return features.distinct_ips_estimate(cleaning.clean_activity(_activity(spark, tables_dir)))




def failure_ratio_by_user_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and hour of day: events, failures and the failure share."""
    return features.failure_ratio_by_user_hour(cleaning.clean_activity(_activity(spark, tables_dir)))


FAILURE_RATIO_BY_USER_HOUR_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY})
SELECT user_id, CAST(hour("timestamp") AS INTEGER) AS hour_of_day, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_events,
       CAST(SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS failure_ratio
FROM c GROUP BY 1, 2
"""


def locations_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct cleaned locations and how many are foreign."""
    return features.locations_per_user(cleaning.clean_activity(_activity(spark, tables_dir)))


LOCATIONS_PER_USER_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY}), p AS (SELECT DISTINCT user_id, location FROM c)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS locations,
       CAST(SUM(CASE WHEN location IN ({TRUSTED_CITY_LIST}) THEN 0 ELSE 1 END) AS BIGINT) AS foreign_locations
FROM p GROUP BY user_id
"""
