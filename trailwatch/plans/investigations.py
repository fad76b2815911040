"""Jobs that gather what an analyst looks into: cases of related alerts, signs of privilege escalation and
accesses that don't suit the user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import access, cases
from trailwatch.operators.cleaning import clean_activity
from trailwatch.plans.activity import clean_activity_log
from trailwatch.plans.ingest import read_cloudtrail_records
from trailwatch.plans.scored import ANOMALY, SEVERITY
from trailwatch.session import fresh_folder
from trailwatch.sources.cloudtrail import map_records
from trailwatch.tables import load


def alert_cases(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Anomalous events that share a user or an address within six hours, combined into cases.
    ``stage_dir/case_events`` holds every anomalous event with its case."""
    location = f"{stage_dir or fresh_folder(spark, 'alert_cases')}/case_events"
    cases.events_with_cases(load(spark, tables_dir, "scored_events")).write.mode("overwrite").parquet(location)
    return cases.summarize_cases(spark.read.parquet(location))


ALERT_CASES_SQL = f"""
WITH RECURSIVE a AS (SELECT * FROM scored_events WHERE {ANOMALY}),
l AS (SELECT x.row_id AS one, y.row_id AS two FROM a x JOIN a y ON x."timestamp" - y."timestamp" BETWEEN INTERVAL (-6) HOUR AND INTERVAL 6 HOUR
      AND (x.user_id = y.user_id AND x.user_id NOT IN ('unknown', 'unknown_user')
           OR x.ip_address = y.ip_address AND x.ip_address NOT IN ('unknown', 'unknown_user'))),
r AS (SELECT row_id, row_id AS reached FROM a UNION SELECT r.row_id, l.two FROM r JOIN l ON l.one = r.reached),
c AS (SELECT row_id, MIN(reached) AS case_id FROM r GROUP BY row_id),
s AS (SELECT case_id, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
             CAST(COUNT(DISTINCT ip_address) AS BIGINT) AS addresses, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen,
             MIN(anomaly_score) AS anomaly_score, CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE) AS volume_mb
      FROM a JOIN c USING (row_id) GROUP BY case_id)
SELECT case_id, events, users, addresses, first_seen, last_seen, anomaly_score AS worst_score, {SEVERITY} AS severity, volume_mb FROM s
"""


def rights_gained_after_refusal(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Users who were refused an action for lack of rights and could do it the next time, from CloudTrail
    documents. Those that are not valid JSON are listed in ``stage_dir/quarantine``."""
    records = map_records(read_cloudtrail_records(spark, tables_dir, stage_dir), "errorCode")
    error = F.coalesce("errorCode", F.lit(""))
    refused = F.when(error.contains("AccessDenied") | error.contains("UnauthorizedOperation"), True).when(error == "", False)
    events = records.withColumn("refused", refused).where("refused is not null").drop("errorCode", "file_id", "record_index")
    return access.rights_gained(clean_activity(events))


def unusual_resource_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each resource that a user accessed suits that user; the lowest are worth a look."""
    return access.resource_familiarity(clean_activity_log(spark, tables_dir))
