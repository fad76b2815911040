"""Publishing the scored stage: a CSV round trip, the queryable ``cloud_logs`` table with
its standard summaries, a date-partitioned table whose reruns replace only their dates, and
the dashboard's table of subtotals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import analytics
from trailwatch.plans.logs import log_rows
from trailwatch.plans.scored import LABEL, SEVERITY
from trailwatch.schema import SCORED_SCHEMA
from trailwatch.session import fresh_folder
from trailwatch.sources.stage_files import read_stage_csv, write_stage_csv
from trailwatch.tables import load

log = logging.getLogger(__name__)


def round_trip_scored_stage(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the scored stage as a CSV folder and read it back with the stage schema."""
    folder = folder or fresh_folder(spark, "scored_csv")
    write_stage_csv(load(spark, tables_dir, "scored_events"), folder)
    return read_stage_csv(spark, folder, SCORED_SCHEMA)


ROUND_TRIP_SCORED_STAGE_SQL = "SELECT * FROM scored_events"


def standard_summaries(table: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The six summaries run after each publication."""
    return {
        "table_row_count": analytics.table_row_count(table),
        "anomalies_by_severity": analytics.anomalies_by_severity(table),
        "top_anomalous_users": analytics.top_anomalous_users(table, 5),
        "top_suspicious_hours": analytics.top_suspicious_hours(table, 5),
        "foreign_anomalies_by_location": analytics.foreign_anomalies_by_location(table),
        "daily_anomalies": analytics.daily_anomalies(table, as_of),
    }


def publish_table(scored: DataFrame, location: str, name: str = "cloud_logs", as_of=None,
                  summaries_dir: str | None = None) -> DataFrame:
    """Replace catalog table ``name`` (stored at ``location``) with the labelled scored
    events, then run the standard summaries against it; each summary is stored under
    ``summaries_dir`` (default: beside the table) and a bounded sample is logged."""
    spark = scored.sparkSession
    labelled = analytics.label_and_grade(scored)
    labelled.write.mode("overwrite").option("path", location).saveAsTable(name)
    table = spark.table(name)
    summaries_dir = summaries_dir or f"{location.rstrip('/')}_summaries"
    for title, df in standard_summaries(table, as_of).items():
        df.write.mode("overwrite").parquet(f"{summaries_dir}/{title}")
        log_rows(log, spark.read.parquet(f"{summaries_dir}/{title}"), title)
    return table


def publish_scored_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Publish the stored scored events as ``cloud_logs`` and run the summaries."""
    location = location or fresh_folder(spark, "cloud_logs")
    return publish_table(load(spark, tables_dir, "scored_events"), location)


PUBLISH_SCORED_TABLE_SQL = f"SELECT *, {LABEL} AS anomaly_label, {SEVERITY} AS severity FROM scored_events"


def publish_by_date(scored: DataFrame, folder: str, dates: list | None = None) -> DataFrame:
    """Write labelled rows partitioned by event_date (null dates in their own
    partition). With ``dates`` only those dates are rewritten; dynamic partition
    overwrite replaces exactly the partitions present in the written rows."""
    spark = scored.sparkSession
    rows = analytics.label_and_grade(scored).select(
        "row_id", "user_id", F.col("timestamp").cast("date").alias("event_date"),
        "anomaly_score", "anomaly_label", "severity")
    if dates is not None:
        wanted = [str(d) for d in dates if d is not None]
        keep = F.col("event_date").cast("string").isin(wanted)
        if any(d is None for d in dates):
            keep = keep | F.col("event_date").isNull()
        rows = rows.filter(keep)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(folder))
    return spark.read.parquet(folder).select("row_id", "user_id", "event_date", "anomaly_score",
                                              "anomaly_label", "severity")


def publish_scored_by_date(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           dates: list | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "scored_by_date")
    return publish_by_date(load(spark, tables_dir, "scored_events"), folder, dates)


PUBLISH_SCORED_BY_DATE_SQL = f"""
SELECT row_id, user_id, CAST("timestamp" AS DATE) AS event_date, anomaly_score, {LABEL} AS anomaly_label,
       {SEVERITY} AS severity
FROM scored_events
"""


def dashboard_cube(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the dashboard's summary table, with all subtotals, and return it."""
    folder = folder or fresh_folder(spark, "dashboard_cube")
    analytics.dashboard_cube(load(spark, tables_dir, "scored_events")).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


DASHBOARD_CUBE_SQL = f"""
WITH g AS (SELECT *, CAST("timestamp" AS DATE) AS event_date, {SEVERITY} AS severity FROM scored_events)
SELECT GROUPING(event_date) = 0 AS by_date, GROUPING(location) = 0 AS by_location, GROUPING(action) = 0 AS by_action,
       event_date, location, action, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (severity = 'High') AS BIGINT) AS high, CAST(COUNT(*) FILTER (severity = 'Medium') AS BIGINT) AS medium,
       CAST(COUNT(*) FILTER (severity = 'Low') AS BIGINT) AS low, SUM(data_volume_mb) AS volume_mb, MIN(anomaly_score) AS worst_score
FROM g GROUP BY CUBE (event_date, location, action)
"""
