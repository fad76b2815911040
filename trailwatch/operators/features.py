"""Time, location, failure and per-user features of cleaned events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.operators.joins import MAX_BROADCAST_ROWS, attach_per_key
from trailwatch.operators.lineage import materialize
from trailwatch.schema import SUMMARY_FEATURES, TRUSTED_CITIES

# Volume sums are exact decimals so per-user means do not depend on summation order.
EXACT_SUM = "decimal(38,9)"


def add_time_features(df: DataFrame, night_start: int = 22, night_end: int = 5) -> DataFrame:
    """hour_of_day (0-23), day_of_week (Monday 0 .. Sunday 6) and is_night_login
    (hour >= night_start or hour <= night_end), for any action."""
    hour = F.hour("timestamp")
    return df.withColumns({
        "hour_of_day": hour.cast("int"),
        "day_of_week": F.weekday("timestamp").cast("int"),
        "is_night_login": F.when((hour >= night_start) | (hour <= night_end), 1).otherwise(0).cast("int"),
    })


def foreign_flag(location, trusted: list[str] = TRUSTED_CITIES):
    """0 when the location is exactly a trusted place, else 1 (null and 'unknown' are foreign)."""
    return F.when(location.isin(list(trusted)), 0).otherwise(1).cast("int")


def add_flags(df: DataFrame, trusted: list[str] = TRUSTED_CITIES) -> DataFrame:
    """is_foreign_location against a list of trusted places and is_failed (status
    exactly 'failed'; 'failure' and 'denied' do not count)."""
    return df.withColumns({
        "is_foreign_location": foreign_flag(F.col("location"), trusted),
        "is_failed": F.when(F.col("status") == "failed", 1).otherwise(0).cast("int"),
    })


def user_profiles(df: DataFrame) -> DataFrame:
    """Per user: event count, mean volume (filled zeros counted) and failure count.

    This is a plain aggregation, so Spark combines partial results on the map side
    and a user holding a large share of the rows costs no more than any other."""
    failed = F.when(F.col("status") == "failed", 1).otherwise(0)
    agg = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions_per_user"),
        F.sum(F.col("data_volume_mb").try_cast(EXACT_SUM)).alias("_volume"),
        F.sum(failed).cast("bigint").alias("failed_attempts_per_user"),
    )
    return agg.select(
        "user_id",
        F.col("actions_per_user").cast("bigint").alias("actions_per_user"),
        (F.col("_volume").cast("double") / F.col("actions_per_user")).alias("avg_data_volume_per_user"),
        "failed_attempts_per_user",
    )


def add_user_profiles(df: DataFrame, max_users: int | None = None) -> DataFrame:
    """Attach the user's whole-history figures to every event (aggregate, then join).

    With a proven bound on the number of users at or under the broadcast limit, the
    per-user table is broadcast within the same job (it shares the events' shuffle, so
    nothing is computed twice). Otherwise its size is checked after materializing it,
    and a salted join takes over when it is too large to broadcast."""
    profiles = user_profiles(df)
    if max_users is not None and max_users <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(profiles), "user_id", "left")
    return attach_per_key(df, profiles, ["user_id"])


def user_count_bound(raw: DataFrame) -> int:
    """An exact upper bound on the number of cleaned user ids: the distinct raw ids plus
    one ('unknown'). Cleaning only trims, blanks or replaces ids, so it never adds more.
    Reading one column and de-duplicating it is cheap next to the event pipeline."""
    return raw.select("user_id").distinct().count() + 1


def engineer(clean: DataFrame, trusted: list[str] = TRUSTED_CITIES, max_users: int | None = None) -> DataFrame:
    """Cleaned events plus the eight engineered columns, in stage order. ``max_users``
    is a proven bound on distinct users (see ``user_count_bound``), if known."""
    base_cols = clean.columns
    feats = add_flags(add_time_features(clean), trusted)
    out = add_user_profiles(feats, max_users)
    return out.select(*base_cols, "hour_of_day", "day_of_week", "is_night_login",
                      "is_foreign_location", "is_failed", "actions_per_user",
                      "avg_data_volume_per_user", "failed_attempts_per_user")


def engineer_raw(raw: DataFrame, trusted: list[str] = TRUSTED_CITIES) -> DataFrame:
    """Clean ``raw`` and engineer it. The cleaned rows are stored once in the shared
    folder, so the events and their per-user aggregate read them instead of
    each re-reading, re-normalizing and re-shuffling the raw log; the per-user table is
    bounded first so it can be broadcast."""
    from trailwatch.operators.cleaning import clean_activity
    bound = user_count_bound(raw)
    return engineer(materialize(clean_activity(raw)), trusted, bound)


def feature_summary(engineered: DataFrame, features: list[str] = SUMMARY_FEATURES) -> DataFrame:
    """Mean and sample standard deviation of each feature, one aggregation pass,
    then unpivoted to one row per feature with its position."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = engineered.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
                     for i, f in enumerate(features)])
    return wide.select(F.inline(rows)).select(
        F.col("position").cast("int"), "feature", F.col("mean").cast("double"),
        F.col("stddev").cast("double"))


def flag_against_places(df: DataFrame, trusted_places: DataFrame) -> DataFrame:
    """Set is_foreign_location from a table of trusted places (exact text match)."""
    places = trusted_places.select(F.col("place").alias("location")).distinct().withColumn("_trusted", F.lit(1))
    joined = attach_per_key(df, places, ["location"], materialize=False)
    return joined.withColumn("is_foreign_location", F.when(F.col("_trusted") == 1, 0).otherwise(1).cast("int")).drop("_trusted")


def location_flags(clean: DataFrame, trusted_places: DataFrame) -> DataFrame:
    """One row per distinct cleaned location with its event count and whether it is
    foreign against a table of trusted places (exact text match)."""
    counts = clean.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
    return flag_against_places(counts, trusted_places).select("location", "event_count", "is_foreign_location")


def indicator_counts(engineered: DataFrame, countries: tuple[str, ...] = ("russia", "china"),
                     large_mb: float = 1000.0) -> DataFrame:
    """Per user: deep-night events (hours 1-4), events from listed countries, transfers
    of at least ``large_mb`` and failures."""
    h = F.col("hour_of_day")
    return engineered.groupBy("user_id").agg(
        F.count_if((h >= 1) & (h <= 4)).cast("bigint").alias("night_events"),
        F.count_if(F.col("location").isin(list(countries))).cast("bigint").alias("country_events"),
        F.count_if(F.col("data_volume_mb") >= large_mb).cast("bigint").alias("large_transfers"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_events"),
    )


def distinct_ips_estimate(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct source addresses per user (HyperLogLog++), 'unknown' excluded.

    With a 1% relative standard deviation the estimate stays well inside a 5%
    error for almost all users while each user's state is a few kilobytes."""
    ip = F.when(F.col("ip_address") != "unknown", F.col("ip_address"))
    return clean.groupBy("user_id").agg(
        F.approx_count_distinct(ip, relative_sd).cast("bigint").alias("distinct_ips"))


def failure_ratio_by_user_hour(clean: DataFrame) -> DataFrame:
    """Per user and hour of day: events, failures (status exactly 'failed') and their
    share, to tell habitual failures from bursts. One partial aggregation."""
    hour = F.hour("timestamp").cast("int")
    agg = clean.groupBy("user_id", hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_events"))
    return agg.withColumn("failure_ratio", (F.col("failed_events") / F.col("events")).cast("double"))


def locations_per_user(clean: DataFrame, trusted: list[str] = TRUSTED_CITIES) -> DataFrame:
    """Per user: distinct cleaned locations and how many of them are foreign (exact; the
    distinct step groups by (user, location), so a hot user is spread by location)."""
    pairs = clean.select("user_id", "location").distinct()
    return pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("locations"),
        F.count_if(foreign_flag(F.col("location"), trusted) == 1).cast("bigint").alias("foreign_locations"))
