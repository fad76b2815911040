"""The scored events as a table that is quick to search by user or by time.

The table is cut into bands of users, and each band into stretches of time, about as many of each.
A lookup of one user reads the files of a band or two, one of a day a file or two of each band. Users
with very many events take several bands, so they don't slow down their neighbours. Beside the table
lies a list of its files with the users and times they hold; lookups read it to open no others."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators.analytics import label_and_grade
from trailwatch.operators.lineage import materialize
from trailwatch.plans.scored import LABEL, SEVERITY
from trailwatch.session import fresh_folder
from trailwatch.tables import load

ROWS_PER_FILE = 1_000_000


def publish_user_history(scored: DataFrame, location: str, name: str = "user_history", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the catalog table ``name``, stored at ``location``, by the labelled scored events."""
    files = max(1, -(-scored.count() // rows_per_file))
    bands = label_and_grade(scored).repartitionByRange(math.isqrt(files - 1) + 1, "user_id", "timestamp").withColumn("_band", F.spark_partition_id())
    laid_out = materialize(bands, "user_bands").repartitionByRange(files, "_band", "timestamp").sortWithinPartitions("user_id", "timestamp")
    laid_out.drop("_band").write.mode("overwrite").option("path", location).saveAsTable(name)
    held = scored.sparkSession.table(name).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    held.write.mode("overwrite").parquet(f"{location}_files")


def find_events(spark: SparkSession, location: str, users: DataFrame | None = None, since=None, until=None) -> DataFrame:
    """The events of ``users`` (a small table with a column user_id) from ``since`` to before ``until``,
    each of the three optional. Only files that can hold such events are read."""
    files = spark.read.parquet(f"{location}_files")
    if users is not None:
        files = files.join(users.select("user_id").distinct(), F.col("user_id").between(F.col("first_user"), F.col("last_user")), "left_semi")
    wanted = F.lit(True)
    if since is not None:
        files, wanted = files.where(F.col("last_time") >= F.lit(since)), wanted & (F.col("timestamp") >= F.lit(since))
    if until is not None:
        files, wanted = files.where(F.col("first_time") < F.lit(until)), wanted & (F.col("timestamp") < F.lit(until))
    paths = [unquote(r["file"]) for r in files.select("file").collect()]
    found = (spark.read.parquet(*paths) if paths else spark.read.parquet(location).limit(0)).where(wanted)
    return found if users is None else found.join(users.select("user_id").distinct(), "user_id", "left_semi")


CASE_COLUMNS = ["row_id", "user_id", "timestamp", "action", "resource", "ip_address", "location", "data_volume_mb", "status", "anomaly_score", "anomaly_label", "severity"]


def watchlist_case_files(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Publish the stored scored events as ``user_history`` and pull the full history of every
    watchlisted user from it, with the watchlist's note and whether the user was listed by then."""
    location = location or fresh_folder(spark, "user_history")
    publish_user_history(load(spark, tables_dir, "scored_events"), location)
    watchlist = load(spark, tables_dir, "watchlist")
    found = find_events(spark, location, watchlist).join(watchlist.select("user_id", "note", "listed_at"), "user_id")
    return found.select(*CASE_COLUMNS, "note", (F.col("timestamp") >= F.col("listed_at").cast("timestamp_ntz")).alias("since_listing"))


WATCHLIST_CASE_FILES_SQL = f"""
SELECT row_id, user_id, "timestamp", action, resource, ip_address, location, data_volume_mb, status, anomaly_score, {LABEL} AS anomaly_label,
       {SEVERITY} AS severity, note, "timestamp" >= listed_at AS since_listing
FROM scored_events JOIN watchlist USING (user_id)
"""
