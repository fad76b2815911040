"""Stage jobs of the batch detector: clean and engineer, detect, and score with a saved
forest. Stage tables are Parquet folders; each job also writes its small reports
(audit, feature summary, detection summary, top users, watchlist check) next to the
stage and logs them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from trailwatch.operators import analytics, cleaning, detection, features
from trailwatch.operators.lineage import materialize
from trailwatch.plans.logs import log_rows
from trailwatch.plans.models import latest_forest
from trailwatch.plans.sql_fragments import ENGINEERED_ACTIVITY
from trailwatch.schema import TRUSTED_CITIES
from trailwatch.session import fresh_folder
from trailwatch.tables import load

log = logging.getLogger(__name__)


def write_report(df: DataFrame, path: str, title: str) -> DataFrame:
    """Store a small report table and log its rows."""
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    log_rows(log, stored, title)
    return stored


def clean_and_engineer(raw: DataFrame, stage_dir: str, trusted: list[str] = TRUSTED_CITIES) -> DataFrame:
    """Clean, de-duplicate and engineer ``raw``; write the cleaned stage to
    ``stage_dir/events`` with its audit and feature summary; return the stored stage."""
    spark = raw.sparkSession
    clean, audit = cleaning.clean_with_audit(raw)
    engineered = features.engineer(clean, trusted, max_users=features.user_count_bound(raw))
    engineered.write.mode("overwrite").parquet(f"{stage_dir}/events")
    stage = spark.read.parquet(f"{stage_dir}/events")
    write_report(audit, f"{stage_dir}/audit", "cleaning audit")
    write_report(features.feature_summary(stage), f"{stage_dir}/feature_summary", "feature summary")
    return stage


def clean_and_engineer_activity(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The cleaned stage of the activity log, written to a fresh folder unless given."""
    stage_dir = stage_dir or fresh_folder(spark, "cleaned_stage")
    return clean_and_engineer(load(spark, tables_dir, "activity_log"), stage_dir)


CLEAN_AND_ENGINEER_ACTIVITY_SQL = ENGINEERED_ACTIVITY


def detect_and_store(engineered: DataFrame, stage_dir: str, watchlist: DataFrame | None = None,
                     key_cols: list[str] | None = None) -> DataFrame:
    """Fit, score, label and grade; write the scored stage, the forest and the reports."""
    spark = engineered.sparkSession
    scored, forest, offset = detection.detect(engineered, key_cols)
    scored.write.mode("overwrite").parquet(f"{stage_dir}/events")
    forest.nodes.write.mode("overwrite").parquet(f"{stage_dir}/forest_nodes")
    stage = spark.read.parquet(f"{stage_dir}/events")
    log.info("forest fitted: %d trees, psi %d, offset %r", forest.trees, forest.sample_size, offset)
    write_report(analytics.detection_summary(stage), f"{stage_dir}/detection_summary", "detection summary")
    write_report(analytics.top_anomalous_users(stage, 5), f"{stage_dir}/top_users", "top anomalous users")
    if watchlist is not None:
        write_report(analytics.watchlist_check(stage, watchlist, 5), f"{stage_dir}/watchlist_check",
                     "watchlist check")
    return stage


def detect_anomalies_activity(spark: SparkSession, tables_dir: str, stage_dir: str | None = None,
                              trusted: list[str] = TRUSTED_CITIES) -> DataFrame:
    """The scored stage of the activity log: clean, engineer, fit, score and grade."""
    stage_dir = stage_dir or fresh_folder(spark, "detection")
    engineered = clean_and_engineer(load(spark, tables_dir, "activity_log"), f"{stage_dir}/cleaned", trusted)
    return detect_and_store(engineered, f"{stage_dir}/scored", load(spark, tables_dir, "watchlist"))


def score_with_saved_forest(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Engineered activity rows scored by the latest saved forest (or ``model_id``)."""
    engineered = features.engineer_raw(load(spark, tables_dir, "activity_log"))
    model = latest_forest(spark, tables_dir, model_id)
    return detection.score_with_saved(engineered, model)


def most_anomalous_users(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The users with most anomalies after a fresh detection run over the activity log:
    clean, engineer, fit the forest, score, then rank users."""
    engineered = materialize(features.engineer_raw(load(spark, tables_dir, "activity_log")))
    scored, _, _ = detection.detect(engineered)
    return analytics.top_anomalous_users(scored, k)
