"""Summaries, rankings and chart data over a scored event table.

Every count is a plain aggregation (partial on the map side, so hot users or hours do
not stall a task); every top-k uses Spark's take-ordered operator; unbounded rankings
use a range-partitioned numbering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch.functions.grading import anomaly_label, is_anomaly, risk_tier, severity, severity_order
from trailwatch.operators.joins import global_row_number, top_k_ranked


def _anom():
    return is_anomaly(F.col("anomaly_score"))


def label_and_grade(scored: DataFrame) -> DataFrame:
    """Add anomaly_label (score < 0) and severity (High < -0.15, Medium < -0.05, else Low)."""
    return scored.withColumns({
        "anomaly_label": anomaly_label(F.col("anomaly_score")),
        "severity": severity(F.col("anomaly_score")),
    })


def only_anomalies(scored: DataFrame) -> DataFrame:
    return scored.filter(_anom())


def volume_by_hour_points(scored: DataFrame) -> DataFrame:
    """Each event's label, hour and volume, for the volume-by-hour scatter chart."""
    return scored.select("row_id", anomaly_label(F.col("anomaly_score")).alias("anomaly_label"),
                         "hour_of_day", "data_volume_mb")


def anomalies_by_action(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("action").agg(F.count(F.lit(1)).alias("events"),
                                       F.count_if(_anom()).alias("anomalies"))
    return agg.select("action", F.col("events").cast("bigint"), F.col("anomalies").cast("bigint"),
                      (F.col("anomalies") / F.col("events")).cast("double").alias("anomaly_rate"))


def _anomaly_counts(scored: DataFrame, key: str) -> DataFrame:
    return (only_anomalies(scored).groupBy(key)
            .agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count")))


def top_by_anomalies(scored: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with most anomalies, ties by key ascending, with rank 1..k."""
    counts = _anomaly_counts(scored, key)
    ranked = top_k_ranked(counts, [F.desc("anomaly_count"), F.asc(key)], k)
    return ranked.select("rank", key, "anomaly_count")


def top_anomalous_users(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_by_anomalies(scored, "user_id", k)


def top_suspicious_hours(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_by_anomalies(scored, "hour_of_day", k)


def anomalies_by_resource(scored: DataFrame, k: int = 10) -> DataFrame:
    return top_by_anomalies(scored, "resource", k)


def user_risk_leaderboard(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top users by anomaly count with a tier from the count (Low 1-2, Medium 3-5, High 6+)."""
    return top_anomalous_users(scored, k).withColumn("risk_tier", risk_tier(F.col("anomaly_count")))


def largest_anomalous_transfers(scored: DataFrame, k: int = 3) -> DataFrame:
    cols = only_anomalies(scored).select("row_id", "user_id", "hour_of_day", "data_volume_mb")
    ranked = top_k_ranked(cols, [F.desc("data_volume_mb"), F.asc("row_id")], k)
    return ranked.select("rank", "row_id", "user_id", "hour_of_day", "data_volume_mb")


def user_weekly_anomaly_trend(scored: DataFrame) -> DataFrame:
    """Anomalies per user per calendar week starting on Monday."""
    anoms = only_anomalies(scored).filter(F.col("timestamp").isNotNull())
    week = F.date_trunc("week", F.col("timestamp")).cast("date")
    return (anoms.groupBy("user_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count")))


def table_row_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def anomalies_by_severity(scored: DataFrame) -> DataFrame:
    graded = only_anomalies(scored).withColumn("severity", severity(F.col("anomaly_score")))
    counts = graded.groupBy("severity").agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count"))
    return counts.select("severity", "anomaly_count", severity_order(F.col("severity")).alias("level_order"))


def foreign_anomalies_by_location(scored: DataFrame) -> DataFrame:
    """Foreign anomalies per location, all locations, ranked largest first."""
    foreign = only_anomalies(scored).filter(F.col("is_foreign_location") == 1)
    counts = foreign.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count"))
    ranked = global_row_number(counts, [F.desc("anomaly_count"), F.asc("location")], "rank")
    return ranked.select("location", "anomaly_count", F.col("rank").cast("int"))


def daily_anomalies(scored: DataFrame, as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Anomalies per wall-clock date from ``days`` before ``as_of`` onward (inclusive lower
    bound, no upper bound); ``as_of`` defaults to today."""
    as_of = as_of or dt.date.today()
    bound = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    day = F.col("timestamp").cast("date")
    anoms = only_anomalies(scored).filter(F.col("timestamp").isNotNull() & (day >= bound))
    return (anoms.groupBy(day.alias("event_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("anomaly_count")))


def _percentage() -> Column:
    return F.when(F.col("total_rows") > 0, F.lit(100.0) * F.col("anomalies") / F.col("total_rows")).cast("double")


def detection_summary(scored: DataFrame) -> DataFrame:
    """Total rows, anomalies, their percentage and counts per severity, in one pass."""
    sev = severity(F.col("anomaly_score"))
    agg = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(_anom()).cast("bigint").alias("anomalies"),
        F.count_if(sev == "High").cast("bigint").alias("high"),
        F.count_if(sev == "Medium").cast("bigint").alias("medium"),
        F.count_if(sev == "Low").cast("bigint").alias("low"),
    )
    return agg.select("total_rows", "anomalies", _percentage().alias("anomaly_pct"), "high", "medium", "low")


def executive_summary(scored: DataFrame) -> DataFrame:
    """detection_summary plus the most anomalous user and hour and the foreign anomalies.

    One scan counts events by user and by hour at once; the totals are the sums over users."""
    sev = severity(F.col("anomaly_score"))
    counts = {"total_rows": F.lit(True), "anomalies": _anom(), "high": sev == "High", "medium": sev == "Medium",
              "low": sev == "Low", "foreign_anomalies": _anom() & (F.col("is_foreign_location") == 1)}
    both = scored.groupingSets([["user_id"], ["hour_of_day"]], "user_id", "hour_of_day").agg(
        (F.grouping("user_id") == 0).alias("by_user"), *[F.count_if(c).alias(name) for name, c in counts.items()])

    def most(key: str, wanted: Column) -> Column:
        """The key with the most anomalies, ties to the smallest key; null without any."""
        return F.min_by(key, F.when(wanted & (F.col("anomalies") > 0), F.struct(-F.col("anomalies"), F.col(key))))

    by_user = F.col("by_user")
    total = both.agg(*[F.coalesce(F.sum(F.when(by_user, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in counts],
                     most("user_id", by_user).alias("top_user"), most("hour_of_day", ~by_user).cast("int").alias("peak_hour"))
    return total.select("total_rows", "anomalies", _percentage().alias("anomaly_pct"), "high", "medium", "low",
                        "top_user", "peak_hour", "foreign_anomalies")


def dashboard_cube(scored: DataFrame) -> DataFrame:
    """Events, anomalies by severity, volume and worst score for every combination of date,
    location and action, with all subtotals.

    Events are added up by all three first, so only those sums are repeated for the subtotals."""
    sev = severity(F.col("anomaly_score"))
    keys = ["event_date", "location", "action"]
    cells = scored.withColumn("event_date", F.col("timestamp").cast("date")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(sev == level.title()).alias(level) for level in ("high", "medium", "low")],
        F.sum("data_volume_mb").alias("volume_mb"), F.min("anomaly_score").alias("worst_score"))
    flags = {"by_date": "event_date", "by_location": "location", "by_action": "action"}
    sums = [F.sum(c).alias(c) for c in ("events", "high", "medium", "low", "volume_mb")]
    cube = cells.cube(*keys).agg(*[(F.grouping(key) == 0).alias(flag) for flag, key in flags.items()], *sums,
                                 F.min("worst_score").alias("worst_score"))
    return cube.select(*flags, *keys, "events", "high", "medium", "low", "volume_mb", "worst_score")


def hourly_anomaly_histogram(scored: DataFrame) -> DataFrame:
    """Anomaly counts for all 24 hours, zero-filled, with a night flag (22-5)."""
    spark = scored.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    counts = _anomaly_counts(scored, "hour_of_day")
    h = F.col("hour_of_day")
    return (hours.join(F.broadcast(counts.filter(h.between(0, 23))), "hour_of_day", "left")
            .select("hour_of_day", F.coalesce("anomaly_count", F.lit(0)).cast("bigint").alias("anomaly_count"),
                    F.when((h >= 22) | (h <= 5), 1).otherwise(0).cast("int").alias("is_night")))


def user_risk_summary(scored: DataFrame) -> DataFrame:
    """Per user: events, anomalies by severity, worst score, last anomaly time and tier."""
    sev = severity(F.col("anomaly_score"))
    agg = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(_anom()).cast("bigint").alias("anomalies"),
        F.count_if(sev == "High").cast("bigint").alias("high"),
        F.count_if(sev == "Medium").cast("bigint").alias("medium"),
        F.count_if(sev == "Low").cast("bigint").alias("low"),
        F.min("anomaly_score").alias("worst_score"),
        F.max(F.when(_anom(), F.col("timestamp"))).alias("last_anomaly_at"),
    )
    return agg.withColumn("risk_tier", risk_tier(F.col("anomalies")))


def watchlist_check(scored: DataFrame, watchlist: DataFrame, k: int = 5) -> DataFrame:
    """PASS for each watchlisted user among the top ``k`` users by anomalies, else FAIL."""
    top = top_anomalous_users(scored, k).select("user_id", "rank")
    users = watchlist.select("user_id").distinct()
    joined = users.join(F.broadcast(top), "user_id", "left")
    return joined.select("user_id",
                         F.when(F.col("rank").isNotNull(), "PASS").otherwise("FAIL").alias("result"),
                         F.col("rank").cast("int"))


def approx_score_quantiles(scored: DataFrame, quantiles=(0.01, 0.05, 0.08, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch merged across partitions); the rank
    error is at most n / accuracy, 0.01% of the rows by default."""
    qs = [float(q) for q in quantiles]
    agg = scored.agg(F.percentile_approx("anomaly_score", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("score"))
    return agg.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("score").cast("double"))


def standardize(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0. The means and
    deviations come from one aggregation pass and are applied as constants."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{i}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}")]
    stats = df.agg(*aggs).first()
    cols = []
    for i, f in enumerate(features):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if sd is None or sd == 0 or mean is None:
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(((F.col(f).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f))
    return df.select(*keep, *cols)


