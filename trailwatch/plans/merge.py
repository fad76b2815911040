"""Idempotent day-by-day merge of the raw activity log into a cleaned event store.

The store is partitioned by ``batch_date``, the collection date of the batch that
inserted a row. Rows equal in every column share their collected_at and therefore
their batch, so a batch only has to be checked against its own partition: new
cleaned rows are anti-joined with that partition and appended. Applying a batch twice
appends nothing; a log of applied dates lets a restart resume after the last one."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import cleaning
from trailwatch.plans.sql_fragments import CLEAN_ACTIVITY
from trailwatch.session import fresh_folder, read_parquet_if_exists
from trailwatch.tables import load

log = logging.getLogger(__name__)

STORE_COLUMNS = ["user_id", "timestamp", "action", "resource", "ip_address", "location",
                 "data_volume_mb", "status", "collected_at"]


def applied_dates(spark: SparkSession, store_dir: str) -> set:
    applied = read_parquet_if_exists(spark, f"{store_dir}/applied")
    if applied is None:
        return set()
    return {r["batch_date"] for r in applied.select("batch_date").distinct().collect()}


def merge_batches(raw: DataFrame, store_dir: str, dates_per_job: int = 16, max_jobs: int | None = None,
                  reapply: list | None = None) -> DataFrame:
    """Apply every not-yet-applied collection day of ``raw`` (plus ``reapply``) in date
    order, ``dates_per_job`` days per Spark job; return the store."""
    spark = raw.sparkSession
    with_day = raw.withColumn("batch_date", F.to_date("collected_at"))
    days = sorted(r["batch_date"] for r in with_day.select("batch_date").distinct().collect())
    done = applied_dates(spark, store_dir)
    todo = [d for d in days if d not in done or (reapply and d in reapply)]
    for i in range(0, len(todo), dates_per_job):
        if max_jobs is not None and i // dates_per_job >= max_jobs:
            log.info("stopping with %d days left; rerun to resume", len(todo) - i)
            break
        group = todo[i:i + dates_per_job]
        # The range reaches the scan, so each job reads only its days.
        first, after = (F.lit(str(d)).cast(raw.schema["collected_at"].dataType) for d in (group[0], group[-1] + dt.timedelta(days=1)))
        days_rows = raw.filter((F.col("collected_at") >= first) & (F.col("collected_at") < after))
        batch = cleaning.clean_activity(days_rows.filter(F.to_date("collected_at").isin(group)))
        batch = batch.withColumn("batch_date", F.to_date("collected_at"))
        stored = read_parquet_if_exists(spark, f"{store_dir}/events")
        if stored is not None:
            stored = stored.filter(F.col("batch_date").isin(group))
            batch = batch.join(stored, STORE_COLUMNS + ["batch_date"], "left_anti")
        batch.select(*STORE_COLUMNS, "batch_date").write.mode("append").partitionBy("batch_date") \
            .parquet(f"{store_dir}/events")
        spark.createDataFrame([(d,) for d in group], "batch_date date") \
            .withColumn("applied_at", F.current_timestamp()) \
            .write.mode("append").parquet(f"{store_dir}/applied")
    return spark.read.parquet(f"{store_dir}/events").select(*STORE_COLUMNS, "batch_date")


def merge_cleaned_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    store_dir = store_dir or fresh_folder(spark, "event_store")
    return merge_batches(load(spark, tables_dir, "activity_log"), store_dir)


MERGE_CLEANED_EVENTS_SQL = f"""
SELECT *, CAST(collected_at AS DATE) AS batch_date FROM ({CLEAN_ACTIVITY})
"""
