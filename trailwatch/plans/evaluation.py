"""Detector evaluation jobs: planted attack scenarios and how many the detector finds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailwatch.operators import analytics, detection, evaluation, features
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load


def _engineered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.engineer_raw(load(spark, tables_dir, "activity_log"))


def plant_scenarios(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The engineered activity rows with the four attack scenarios planted."""
    return evaluation.plant_scenarios(_engineered(spark, tables_dir), load(spark, tables_dir, "watchlist"), seed)


def planted_scenario_recall(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Plant, fit and score, then count flagged planted rows per scenario."""
    watchlist = load(spark, tables_dir, "watchlist")
    planted = materialize(evaluation.plant_scenarios(_engineered(spark, tables_dir), watchlist, seed))
    scored, _, _ = detection.detect(planted, key_cols=evaluation.BASE_COLUMNS + ["scenario"], seed=seed)
    scored = materialize(scored)
    users = evaluation.scenario_targets(watchlist)
    return evaluation.scenario_recall(scored, users, analytics.top_anomalous_users(scored, 5))
