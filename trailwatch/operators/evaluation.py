"""Detector evaluation: table profiles, planted attack scenarios and their recall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, lower-case SQL type and the
    table's row count (one counting pass; the column list comes from the schema)."""
    cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"))
                     for i, f in enumerate(df.schema.fields)])
    counted = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counted.select(F.inline(cols), "row_count").select(
        F.col("position").cast("int"), "column_name", "data_type", "row_count")


BASE_COLUMNS = ["user_id", "timestamp", "action", "resource", "ip_address", "location",
                "data_volume_mb", "status", "collected_at"]

# The planted attack scenarios, in target order: name and number of rows changed.
SCENARIOS = [("night", 15), ("foreign", 8), ("exfiltration", 3), ("brute_force", 12)]
PLANTED_COUNTRIES = ("russia", "china")


def scenario_targets(watchlist: DataFrame, count: int = len(SCENARIOS)) -> list[str]:
    """The watchlist users with the earliest listed_at, one per scenario."""
    rows = watchlist.orderBy("listed_at", "user_id").limit(count).select("user_id").collect()
    return [r["user_id"] for r in rows]


def _planted_values(picks: DataFrame, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.lit("value"), *[F.col(c) for c in BASE_COLUMNS])
    u = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    scenario = F.col("scenario")
    ts = F.col("timestamp")
    night_hour = F.pmod(F.col("_h"), F.lit(4)) + 1
    night_ts = ts - F.make_dt_interval(F.lit(0), F.hour(ts), F.lit(0), F.lit(0)) \
        + F.make_dt_interval(F.lit(0), night_hour.cast("int"), F.lit(0), F.lit(0))
    return picks.withColumn("_h", h).select(
        *BASE_COLUMNS, "scenario",
        F.when(scenario == "night", night_ts).alias("_ts"),
        F.when(scenario == "foreign", F.when(F.pmod(F.col("_h"), F.lit(2)) == 0, F.lit(PLANTED_COUNTRIES[0]))
               .otherwise(F.lit(PLANTED_COUNTRIES[1]))).alias("_location"),
        F.when(scenario == "foreign", F.concat(F.lit("203.0.113."),
                                               (F.pmod(F.shiftright("_h", 8), F.lit(254)) + 1).cast("string"))
               ).alias("_ip"),
        F.when(scenario == "exfiltration", F.round(F.lit(1000.0) + u * F.lit(1000.0), 2)).alias("_volume"),
        F.when(scenario == "brute_force", F.lit("failed")).alias("_status"),
    )


def plant_scenarios(engineered: DataFrame, watchlist: DataFrame, seed: int = 42,
                    trusted: list[str] | None = None) -> DataFrame:
    """Overwrite a few rows of four watchlisted users with known attack patterns, then
    recompute every derived column (per-user figures included).

    Picks use Spark's distributed top-k on a seeded hash (or on collected_at, then
    timestamp, for brute force), so a hot target user never lands in one task; the
    at most 38 picked rows are broadcast back to the table."""
    from trailwatch.operators import features
    from trailwatch.schema import TRUSTED_CITIES
    base = engineered.select(*BASE_COLUMNS)
    users = scenario_targets(watchlist)
    picks = None
    for (name, n), user in zip(SCENARIOS, users):
        rows = base.filter(F.col("user_id") == user)
        if name == "brute_force":
            order = [F.col("collected_at"), F.col("timestamp"),
                     F.xxhash64(F.lit(seed), *[F.col(c) for c in BASE_COLUMNS])]
        else:
            order = [F.xxhash64(F.lit(seed), F.lit(name), *[F.col(c) for c in BASE_COLUMNS])] + \
                    [F.col(c) for c in BASE_COLUMNS]
        chosen = rows.orderBy(*order).limit(n).withColumn("scenario", F.lit(name))
        picks = chosen if picks is None else picks.unionByName(chosen)
    changed = _planted_values(picks, seed)
    joined = base.join(F.broadcast(changed), BASE_COLUMNS, "left")
    planted = joined.select(
        "user_id",
        F.coalesce("_ts", "timestamp").alias("timestamp"), "action", "resource",
        F.coalesce("_ip", "ip_address").alias("ip_address"),
        F.coalesce("_location", "location").alias("location"),
        F.coalesce("_volume", "data_volume_mb").alias("data_volume_mb"),
        F.coalesce("_status", "status").alias("status"), "collected_at", "scenario")
    out = features.engineer(planted, trusted or TRUSTED_CITIES)
    return out.select(*BASE_COLUMNS, "hour_of_day", "day_of_week", "is_night_login", "is_foreign_location",
                      "is_failed", "actions_per_user", "avg_data_volume_per_user", "failed_attempts_per_user",
                      "scenario")


def scenario_recall(scored: DataFrame, users: list[str], top: DataFrame) -> DataFrame:
    """Per scenario: target user, planted rows, how many are labelled Anomaly and the
    user's rank among the top users (null when outside)."""
    spark = scored.sparkSession
    targets = spark.createDataFrame([(name, user) for (name, _), user in zip(SCENARIOS, users)],
                                    "scenario string, user_id string")
    counts = scored.filter(F.col("scenario").isNotNull()).groupBy("scenario").agg(
        F.count(F.lit(1)).cast("bigint").alias("planted"),
        F.count_if(F.col("anomaly_label") == "Anomaly").cast("bigint").alias("flagged"))
    return (targets.join(counts, "scenario", "left")
            .join(top.select("user_id", F.col("rank").alias("user_rank")), "user_id", "left")
            .select("scenario", "user_id", F.coalesce("planted", F.lit(0)).cast("bigint").alias("planted"),
                    F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
                    F.col("user_rank").cast("int")))
