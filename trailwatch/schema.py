"""Stage schemas and the fixed lists the detection rules depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# Text cells that count as missing when read from uploads: the default
# missing-value markers of common CSV readers, compared exactly (no trimming).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# After cleaning, these exact values in a text column mean "no value" and become 'unknown'.
UNKNOWN_MARKERS = ["", "nan", "None"]

# The ten trusted cities; any other location (including 'unknown') is foreign.
TRUSTED_CITIES = [
    "mumbai", "delhi", "bangalore", "chennai", "hyderabad",
    "pune", "kolkata", "ahmedabad", "jaipur", "lucknow",
]

# Model features in the order the forest reads them.
FEATURES = [
    "hour_of_day", "day_of_week", "data_volume_mb", "is_night_login",
    "is_foreign_location", "is_failed", "actions_per_user",
    "avg_data_volume_per_user", "failed_attempts_per_user",
]

# Engineered columns summarised by the feature report (volume is left out).
SUMMARY_FEATURES = [
    "hour_of_day", "day_of_week", "is_night_login", "is_foreign_location", "is_failed",
    "actions_per_user", "avg_data_volume_per_user", "failed_attempts_per_user",
]

# The eight columns every upload must provide, in their canonical order.
REQUIRED_COLUMNS = [
    "user_id", "timestamp", "action", "resource", "ip_address", "location",
    "data_volume_mb", "status",
]

# What each required column holds, for people who prepare uploads.
COLUMN_GUIDE = {
    "user_id": "Who acted: one account name or id per person or service",
    "timestamp": "When it happened, such as 2024-01-31 17:45:00",
    "action": "What was done, such as GetObject or ConsoleLogin",
    "resource": "What it was done to, such as a bucket or server name",
    "ip_address": "The network address that the request came from",
    "location": "The city or region that the request came from",
    "data_volume_mb": "Megabytes moved, as a plain number; 0 if none",
    "status": "How it ended: success or failed",
}

# Names that other systems give to required columns.
OTHER_NAMES = {"user_id": "username", "timestamp": "event_time", "action": "event_type"}

TEXT_COLUMNS = ["user_id", "action", "resource", "ip_address", "location", "status"]

RAW_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("data_volume_mb", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

ENGINEERED_COLUMNS = [
    "hour_of_day", "day_of_week", "is_night_login", "is_foreign_location", "is_failed",
    "actions_per_user", "avg_data_volume_per_user", "failed_attempts_per_user",
]

# The scored stage as stored: a caller key, the cleaned event, its features and the score.
SCORED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("data_volume_mb", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_night_login", T.IntegerType()),
    T.StructField("is_foreign_location", T.IntegerType()),
    T.StructField("is_failed", T.IntegerType()),
    T.StructField("actions_per_user", T.LongType()),
    T.StructField("avg_data_volume_per_user", T.DoubleType()),
    T.StructField("failed_attempts_per_user", T.LongType()),
    T.StructField("anomaly_score", T.DoubleType()),
])

# Severity cuts on the shifted score; both bounds are strict.
HIGH_BELOW = -0.15
MEDIUM_BELOW = -0.05

DEFAULT_CONTAMINATION = 0.08
DEFAULT_TREES = 100
DEFAULT_SAMPLE_SIZE = 256
DEFAULT_SEED = 42
