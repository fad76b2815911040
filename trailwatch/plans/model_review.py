"""Jobs that explain the forest's verdicts, watch for drift, and retrain it month by month.

The ``*_SQL`` constant states the same result in DuckDB SQL; the test suite compares the two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import detection, forest as forest_ops
from trailwatch.operators.analytics import only_anomalies
from trailwatch.operators.distributions import drift_by_period, typical_values
from trailwatch.operators.explanations import explain_by_feature
from trailwatch.operators.lineage import materialize
from trailwatch.plans.models import latest_forest
from trailwatch.schema import DEFAULT_CONTAMINATION, FEATURES
from trailwatch.session import fresh_folder
from trailwatch.tables import load


def explain_anomalies_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features made each anomalous stored event's score low, under the latest saved forest."""
    events, model = load(spark, tables_dir, "scored_events"), latest_forest(spark, tables_dir)
    return explain_by_feature(only_anomalies(events), model, typical_values(events, model.features))


def feature_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's feature values have moved from all earlier ones, to decide when the forest
    needs retraining."""
    events = load(spark, tables_dir, "scored_events").where("timestamp is not null")
    drift = drift_by_period(events.withColumn("week_start", F.trunc("timestamp", "week")), "week_start", FEATURES)
    return drift.select(F.col("period").alias("week_start"), "feature", F.col("events").alias("week_events"), "earlier_events", "distance")


FEATURE_DRIFT_BY_WEEK_SQL = f"""
WITH e AS (SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in FEATURES)}
           FROM scored_events WHERE "timestamp" IS NOT NULL),
w AS (SELECT week_start, CAST(COUNT(*) AS BIGINT) AS week_events, CAST(SUM(COUNT(*)) OVER (ORDER BY week_start) - COUNT(*) AS BIGINT) AS earlier_events
      FROM e GROUP BY week_start),
f AS (UNPIVOT e ON {', '.join(FEATURES)} INTO NAME feature VALUE x),
c AS (SELECT feature, x, week_start, COUNT(*) AS n FROM f GROUP BY ALL),
g AS (SELECT v.feature, v.x, w.week_start, COALESCE(c.n, 0) AS n FROM (SELECT DISTINCT feature, x FROM c) v CROSS JOIN w
      LEFT JOIN c ON c.feature = v.feature AND c.x = v.x AND c.week_start = w.week_start),
own AS (SELECT *, SUM(n) OVER (PARTITION BY feature, week_start ORDER BY x) AS k FROM g),
both_ AS (SELECT *, SUM(k) OVER (PARTITION BY feature, x ORDER BY week_start) - k AS earlier_k FROM own)
SELECT week_start, feature, week_events, earlier_events, MAX(ABS(k / week_events - earlier_k / earlier_events)) AS distance
FROM both_ JOIN w USING (week_start) WHERE earlier_events > 0 GROUP BY ALL
"""


def retrain_monthly(events: DataFrame, models_dir: str, id_column: str = "row_id", contamination: float = DEFAULT_CONTAMINATION) -> DataFrame:
    """For every month with events but the first, fit a forest on all earlier months and score the
    month with it, so that no event helps to judge itself and later events change nothing.

    Each forest is saved under ``models_dir`` in the layout of saved forests (tables forest_models and
    forest_nodes; the model id is the month, such as 202402), and the scores are made from what is
    saved. A month that is run again replaces its own model. ``events`` needs the model features
    and a ``timestamp``; rows without one are left out."""
    spark = events.sparkSession
    events = materialize(events.where("timestamp is not null").select(id_column, F.trunc("timestamp", "month").alias("event_month"), *FEATURES), "monthly_events")
    months = sorted(tuple(r) for r in events.groupBy("event_month").count().collect())
    saved = lambda name: spark.read.parquet(f"{models_dir}/{name}").withColumn("model_id", F.col("model_id").cast("long"))
    save = lambda df, name: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(f"{models_dir}/{name}")
    scored, earlier = [], 0
    for month, size in months:
        own = events.where(F.col("event_month") == F.lit(month))
        if earlier:
            model_id, train = month.year * 100 + month.month, events.where(F.col("event_month") < F.lit(month))
            forest = forest_ops.fit_forest(train, FEATURES, [id_column], n=earlier)
            save(forest.nodes.withColumn("model_id", F.lit(model_id)), "forest_nodes")
            forest.nodes = saved("forest_nodes").where(F.col("model_id") == model_id)
            offset = detection.offset_for(materialize(forest_ops.add_raw_scores(train, forest).select("raw_score"), "training_scores"), contamination)
            save(spark.range(1).select(F.lit(model_id).alias("model_id"), F.lit(month).cast("timestamp_ntz").alias("trained_at"), F.lit(forest.trees).alias("trees"),
                                       F.lit(forest.sample_size).alias("sample_size"), F.lit(contamination).alias("contamination"), F.lit(offset).alias("offset"),
                                       F.array(*map(F.lit, FEATURES)).alias("features")), "forest_models")
            forest = forest_ops.load_saved_forest(saved("forest_models"), saved("forest_nodes"), model_id)
            scored.append(detection.score_with_saved(own.withColumns({"train_events": F.lit(earlier).cast("long"), "offset": F.lit(forest.offset)}), forest))
        earlier += size
    if not scored:
        empty = events.limit(0).withColumns({"train_events": F.lit(0).cast("long"), "offset": F.lit(0.0), "anomaly_score": F.lit(0.0)})
        scored = [detection.grade(empty)]
    columns = [id_column, "event_month", "train_events", "offset", "anomaly_score", "anomaly_label", "severity"]
    return reduce(DataFrame.union, [s.select(columns) for s in scored])


def monthly_retrain_and_score(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """The stored events, each scored by a forest that knows only the months before."""
    return retrain_monthly(load(spark, tables_dir, "scored_events"), models_dir or fresh_folder(spark, "monthly_models"))
