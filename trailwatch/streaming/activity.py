"""Streams over collected activity.

Layout: a cleaning query turns raw files arriving in a landing folder into a stream of
cleaned, de-duplicated events (file sink, exactly once). The monitors and the scorer
each read that cleaned stream with their own checkpoint:

- hourly activity per user, failed-login bursts, new foreign locations and user profiles: sums of
  each batch that add up to the answer, so rows count however late they come;
- scoring: running totals per user, kept from batch to batch, then the saved forest in a
  vectorized UDF; alerts read the scored stream.

Re-deliveries are exact or normalised copies that share their collected_at, so new rows
are compared only with stored rows of the same collection days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwatch.functions import alerts as wording
from trailwatch.functions.grading import anomaly_label, severity
from trailwatch.operators import cleaning, features
from trailwatch.operators.forest import Forest, add_raw_scores
from trailwatch.schema import TRUSTED_CITIES
from trailwatch.session import read_parquet_if_exists, ship_package
from trailwatch.streaming.totals import Totals, counted, write_batch

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("data_volume_mb", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

CLEAN_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("data_volume_mb", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _files(spark: SparkSession, schema: T.StructType, folder: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ---------------------------------------------------------------- cleaned event stream

def clean_stream(spark: SparkSession, landing: str, silver: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = True):
    """Raw activity files -> cleaned, de-duplicated events appended to ``silver``.

    Copies of an event share their collected_at, so each batch is compared with the stored
    rows of its own collection days, however late its files land. A batch that runs again
    finds its rows stored and adds none."""
    raw = _files(spark, ACTIVITY_SCHEMA, landing, max_files)

    def store(batch: DataFrame, _batch_id: int) -> None:
        columns = [f.name for f in CLEAN_SCHEMA.fields]
        rows = cleaning.clean_activity(batch).select(*columns, F.to_date("collected_at").alias("collected_on"))
        first, last = batch.agg(F.to_date(F.min("collected_at")), F.to_date(F.max("collected_at"))).first()
        stored = read_parquet_if_exists(batch.sparkSession, silver)
        if stored is not None and first is not None:
            stored = stored.filter(F.col("collected_on").between(first, last))
            rows = rows.join(stored, columns + ["collected_on"], "left_anti")
        rows.write.mode("append").partitionBy("collected_on").parquet(silver)

    return _run(raw.writeStream.foreachBatch(store), checkpoint, available_now)


def cleaned_events(spark: SparkSession, silver: str, max_files: int | None = None) -> DataFrame:
    return _files(spark, CLEAN_SCHEMA, silver, max_files).select(*[f.name for f in CLEAN_SCHEMA.fields])


# ---------------------------------------------------------------- monitors

def _failed():
    return F.col("status") == "failed"


def _volume() -> tuple:
    return F.sum(F.col("data_volume_mb").try_cast("decimal(38,9)")), F.sum


def _keep_totals(events: DataFrame, totals: Totals, checkpoint: str, available_now: bool) -> None:
    _run(events.writeStream.foreachBatch(totals.add_batch), checkpoint, available_now)


def _current(spark: SparkSession, totals: Totals, schema: str) -> DataFrame:
    rows = totals.current(spark)
    return spark.createDataFrame([], schema) if rows is None else rows


HOURLY_SCHEMA = ("user_id string, window_start timestamp_ntz, events bigint, failed_events bigint, "
                 "volume_mb decimal(38,9)")


def hourly_user_activity(spark: SparkSession, silver: str, out: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Per user and one-hour event-time window: events, failures and volume (exact
    decimal sum, so late rows give the same total as the whole-table answer)."""
    totals = Totals(out, ["user_id", "window_start"], {"events": counted(), "failed_events": counted(_failed()), "volume_mb": _volume()})
    events = cleaned_events(spark, silver, max_files).withColumn("window_start", F.date_trunc("hour", "timestamp").cast("timestamp_ntz"))
    _keep_totals(events, totals, checkpoint, available_now)
    return _current(spark, totals, HOURLY_SCHEMA).withColumn("volume_mb", F.col("volume_mb").cast("double"))


BURST_SCHEMA = "user_id string, window_start timestamp_ntz, failed_events bigint"


def failed_login_bursts(spark: SparkSession, silver: str, out: str, checkpoint: str, threshold: int = 5,
                        max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Users with at least ``threshold`` failed events in a ten-minute event-time window."""
    totals = Totals(out, ["user_id", "window_start"], {"failed_events": counted()})
    start = F.date_trunc("hour", "timestamp").cast("timestamp_ntz") + F.make_dt_interval(mins=(F.floor(F.minute("timestamp") / 10) * 10).cast("int"))
    _keep_totals(cleaned_events(spark, silver, max_files).filter(_failed()).withColumn("window_start", start), totals, checkpoint, available_now)
    return _current(spark, totals, BURST_SCHEMA).filter(F.col("failed_events") >= threshold)


FOREIGN_SCHEMA = "user_id string, location string, first_seen timestamp_ntz, events bigint"


def new_foreign_locations(spark: SparkSession, silver: str, out: str, checkpoint: str,
                          trusted: list[str] = TRUSTED_CITIES, max_files: int | None = None,
                          available_now: bool = True) -> DataFrame:
    """Each user's foreign locations with the earliest event time seen and the count."""
    totals = Totals(out, ["user_id", "location"], {"first_seen": (F.min("timestamp"), F.min), "events": counted()})
    foreign = cleaned_events(spark, silver, max_files).filter(features.foreign_flag(F.col("location"), trusted) == 1)
    _keep_totals(foreign, totals, checkpoint, available_now)
    return _current(spark, totals, FOREIGN_SCHEMA)


PROFILE_SCHEMA = "user_id string, actions_per_user bigint, avg_data_volume_per_user double, failed_attempts_per_user bigint"


def profile_stream(spark: SparkSession, silver: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Keep a table of every user's event count, mean volume and failures up to date in ``out``.

    After each batch the whole table is written anew from the sums of all batches, which lie in the
    checkpoint folder. Two copies take turns, so readers of one aren't disturbed by the next batch."""
    totals = Totals(f"{checkpoint}/user_totals", ["user_id"], {"count": counted(), "volume": _volume(), "failures": counted(_failed())})

    def update(batch: DataFrame, batch_id: int) -> None:
        totals.add_batch(batch, batch_id)
        users = totals.current(batch.sparkSession, batch_id + 1).select(
            "user_id", F.col("count").alias("actions_per_user"), (F.col("volume").cast("double") / F.col("count")).alias("avg_data_volume_per_user"),
            F.col("failures").alias("failed_attempts_per_user"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        users.write.mode("overwrite").parquet(f"{out}/copy={batch_id % 2}")

    return _run(cleaned_events(spark, silver, max_files).writeStream.foreachBatch(update), checkpoint, available_now)


def current_profiles(spark: SparkSession, out: str) -> DataFrame:
    """The latest table that ``profile_stream`` has written to ``out``."""
    rows = read_parquet_if_exists(spark, out)
    if rows is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    return rows.where(F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0])).drop("batch_id", "copy")


# ---------------------------------------------------------------- scoring

SCORED_STREAM_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_night_login", T.IntegerType()),
    T.StructField("is_foreign_location", T.IntegerType()),
    T.StructField("is_failed", T.IntegerType()),
    T.StructField("actions_per_user", T.LongType()),
    T.StructField("avg_data_volume_per_user", T.DoubleType()),
    T.StructField("failed_attempts_per_user", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("anomaly_label", T.StringType()),
    T.StructField("severity", T.StringType()),
])
# Narrower than a decimal sum, so that adding two of them keeps all nine places.
_TOTAL = "decimal(36,9)"


def _sums(per=None) -> dict:
    """Events, exact volume and failures, as aggregates or over the window ``per``."""
    found = {"count": F.count(F.lit(1)), "volume": F.sum(F.col("data_volume_mb").try_cast("decimal(38,9)")),
             "failures": F.count_if(F.col("status") == "failed")}
    return {f"_{k}": F.coalesce(v.over(per) if per is not None else v, F.lit(0)).cast(_TOTAL if k == "volume" else "bigint") for k, v in found.items()}


def running_figures(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-user figures as of each event's collection, on top of ``totals`` (columns user_id,
    _count, _volume and _failures). Rows collected at the same instant see each other.

    Running sums are taken within each minute of a user; what came before that minute is added
    from the sums of minutes. So no task needs all events of a user."""
    rows = events.withColumn("_minute", F.coalesce(F.date_trunc("minute", "collected_at"), F.lit("1970-01-01").cast("timestamp")))
    minutes = rows.groupBy("user_id", "_minute").agg(*[v.alias(k) for k, v in _sums().items()])
    earlier = Window.partitionBy("user_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    kinds = {"_count": "bigint", "_volume": _TOTAL, "_failures": "bigint"}
    before = minutes.select("user_id", "_minute", *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).cast(t).alias(f"{k}_today") for k, t in kinds.items()])
    before = before.join(totals, "user_id", "left").select(
        "user_id", "_minute", *[(F.col(f"{k}_today") + F.coalesce(F.col(k), F.lit(0).cast(t))).cast(t).alias(f"{k}_before") for k, t in kinds.items()])
    so_far = Window.partitionBy("user_id", "_minute").orderBy("collected_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns(_sums(so_far)).join(before, ["user_id", "_minute"])
    count = F.col("_count") + F.col("_count_before")
    return rows.select(*events.columns, count.alias("actions_per_user"),
                       ((F.col("_volume") + F.col("_volume_before")).cast("double") / count).alias("avg_data_volume_per_user"),
                       (F.col("_failures") + F.col("_failures_before")).alias("failed_attempts_per_user"))


def _still_valid(rows: DataFrame, restarts: DataFrame | None) -> DataFrame:
    """Rows of scored batches without those that a later batch has scored again."""
    if restarts is None:
        return rows
    later = restarts.select(F.col("user_id").alias("_user"), "since", F.col("batch_id").alias("_by"))
    return rows.join(later, (F.col("user_id") == F.col("_user")) & (F.col("batch_id") < F.col("_by")) & (F.col("collected_at") >= F.col("since")), "left_anti")


def _restarts(spark: SparkSession, out: str) -> DataFrame | None:
    return read_parquet_if_exists(spark, f"{out}/_restarts")


def score_stream(spark: SparkSession, silver: str, out: str, checkpoint: str, forest: Forest,
                 trusted: list[str] = TRUSTED_CITIES, max_files: int | None = None, available_now: bool = True):
    """Score cleaned events as they arrive: features, running per-user figures, then the saved
    forest. Scored rows are appended to ``out``, each batch once; read them with ``scored_events``.

    A user's figures count the events collected up to each event. Where a batch brings some that
    were collected before others already scored, the user's rows from that time on are scored again
    and replace the earlier ones (``_restarts`` says from when). Other users' rows only need the sums
    of earlier batches, which lie in the checkpoint folder."""
    ship_package(spark)
    totals = Totals(f"{checkpoint}/user_days", ["user_id", "day"], {
        "_count": counted(), "_volume": _volume(), "_failures": counted(_failed()), "last": (F.max("collected_at"), F.max)})
    day = F.to_date("collected_at").alias("day")
    raw_columns = [f.name for f in CLEAN_SCHEMA.fields]

    def score(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select(*raw_columns, day)
        totals.add_batch(batch, batch_id)
        known = totals.current(session, batch_id)
        rows, earlier, since = batch.drop("day"), None, None
        if known is not None:
            first = batch.groupBy("user_id").agg(F.min("collected_at").alias("since"), F.max("collected_at").alias("until"))
            last = known.groupBy("user_id").agg(F.max("last").alias("last"))
            late = first.join(last, "user_id").where("since <= last").select("user_id", "since")
            write_batch(late, batch_id, f"{out}/_restarts")
            since = _restarts(session, out)
            since = since.where(F.col("batch_id") == batch_id).drop("batch_id") if since is not None else late
            # Late users start again with the day of their earliest new event.
            from_day = F.to_date(F.col("since"))
            earlier = known.join(since, "user_id", "left").where(F.col("since").isNull() | F.col("day").isNull() | (F.col("day") < from_day))
            earlier = earlier.groupBy("user_id").agg(F.sum("_count").alias("_count"), F.sum("_volume").cast(_TOTAL).alias("_volume"), F.sum("_failures").alias("_failures"))
            scored = read_parquet_if_exists(session, out)
            start = since.agg(F.min(from_day)).first()[0]
            if scored is not None and start is not None:
                again = _still_valid(scored.where((F.col("batch_id") < batch_id) & (F.col("collected_at") >= F.lit(start))), _restarts_before(session, out, batch_id))
                rows = rows.unionByName(again.join(since, "user_id").where(F.to_date("collected_at") >= from_day).select(raw_columns))
        if earlier is None:
            earlier = session.createDataFrame([], f"user_id string, _count bigint, _volume {_TOTAL}, _failures bigint")
        figures = running_figures(rows, earlier)
        if since is not None:
            figures = figures.join(since, "user_id", "left").where("since is null or collected_at is null or collected_at >= since").drop("since")
        feats = features.add_flags(features.add_time_features(figures), trusted)
        value = F.col("raw_score") - F.lit(forest.offset)
        scored = (add_raw_scores(feats, forest).withColumn("model_id", F.lit(forest.model_id).cast("bigint"))
                  .withColumns({"anomaly_score": value, "anomaly_label": anomaly_label(value), "severity": severity(value)}))
        write_batch(scored.select(*[f.name for f in SCORED_STREAM_SCHEMA.fields]), batch_id, out)

    return _run(cleaned_events(spark, silver, max_files).writeStream.foreachBatch(score), checkpoint, available_now)


def _restarts_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    restarts = _restarts(spark, out)
    return None if restarts is None else restarts.where(F.col("batch_id") < batch_id)


def scored_events(spark: SparkSession, out: str) -> DataFrame:
    """All rows that ``score_stream`` has written to ``out``, each in its latest version."""
    rows = read_parquet_if_exists(spark, out)
    columns = [f.name for f in SCORED_STREAM_SCHEMA.fields]
    return spark.createDataFrame([], SCORED_STREAM_SCHEMA) if rows is None else _still_valid(rows, _restarts(spark, out)).select(columns)


def alert_stream(spark: SparkSession, scored_dir: str, out: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = True):
    """One alert per anomalous scored event, with reasons and the recommended action, appended to an
    alert table (exactly once through the file sink). Read it with ``current_alerts``, which leaves
    out those that scoring has withdrawn since."""
    scored = spark.readStream.schema(T.StructType(SCORED_STREAM_SCHEMA.fields + [T.StructField("batch_id", T.LongType())]))
    if max_files:
        scored = scored.option("maxFilesPerTrigger", max_files)
    anomalies = scored.parquet(scored_dir).filter(F.col("anomaly_label") == "Anomaly")
    why = wording.reasons(F.col("is_night_login"), F.col("is_foreign_location"), F.col("data_volume_mb"),
                          F.col("is_failed"))
    alerts = anomalies.withColumn("reasons", why).select(
        "collected_at", "user_id", "timestamp", "action", "resource", "ip_address", "location",
        "data_volume_mb", "status", "anomaly_score", "severity", "reasons",
        wording.recommendation(F.col("severity"), F.col("reasons")).alias("recommendation"), "batch_id")
    return _run(alerts.writeStream.format("parquet").option("path", out).outputMode("append"),
                checkpoint, available_now)


def current_alerts(spark: SparkSession, scored_dir: str, out: str) -> DataFrame:
    """The alerts in ``out`` whose events still have the score that raised them."""
    return _still_valid(spark.read.parquet(out), _restarts(spark, scored_dir)).drop("batch_id")
