import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tests.duckdb_compare import data_dir
from trailwatch.operators import cleaning, features
from trailwatch.session import fresh_folder
from trailwatch.streaming import activity
from trailwatch.streaming.landing import land_in_order
from trailwatch.streaming.totals import Totals, counted


def _silver(spark, d, work, max_files=None, groups=5):
    land_in_order(spark.read.parquet(f"{d}/activity_log.parquet"), "collected_at", f"{work}/landing", groups)
    activity.clean_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/ck/clean", max_files)
    return f"{work}/silver"


def _clean(spark, d):
    return cleaning.clean_activity(spark.read.parquet(f"{d}/activity_log.parquet"))


def test_clean_stream_equals_batch_cleaning_in_small_batches(spark):
    d = data_dir("sf0.001")
    work = fresh_folder(spark, "stream_clean_test")
    silver = _silver(spark, d, work, max_files=1)
    got = spark.read.parquet(silver).drop("collected_on")
    want = _clean(spark, d)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_monitors_equal_batch_answers(spark):
    d = data_dir("sf0.001")
    work = fresh_folder(spark, "stream_monitor_test")
    silver = _silver(spark, d, work)
    clean = _clean(spark, d)
    hourly = activity.hourly_user_activity(spark, silver, f"{work}/h", f"{work}/ck/h", max_files=2).toPandas()
    want = clean.groupBy("user_id", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("status") == "failed").alias("failed_events"),
        F.sum("data_volume_mb").alias("volume_mb")).toPandas()
    m = hourly.merge(want, on=["user_id", "window_start"], suffixes=("", "_b"))
    assert len(m) == len(hourly) == len(want)
    assert (m.events == m.events_b).all() and (m.failed_events == m.failed_events_b).all()
    assert ((m.volume_mb - m.volume_mb_b).abs() < 1e-9).all()
    foreign = activity.new_foreign_locations(spark, silver, f"{work}/f", f"{work}/ck/f").toPandas()
    fw = features.add_flags(clean).filter("is_foreign_location = 1").groupBy("user_id", "location").agg(
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("events")).toPandas()
    mf = foreign.merge(fw, on=["user_id", "location"], suffixes=("", "_b"))
    assert len(mf) == len(foreign) == len(fw)
    assert (mf.first_seen == mf.first_seen_b).all() and (mf.events == mf.events_b).all()
    bursts = activity.failed_login_bursts(spark, silver, f"{work}/b", f"{work}/ck/b", threshold=2).toPandas()
    start = F.date_trunc("hour", "timestamp") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.floor(F.minute("timestamp") / 10) * 10).cast("int"), F.lit(0))
    bw = clean.filter("status = 'failed'").groupBy("user_id", start.alias("window_start")).count() \
        .filter("count >= 2").toPandas()
    assert len(bursts) == len(bw)


def test_late_files_and_future_events_lose_nothing(spark):
    """Made-up events: the second file was collected three hours before the first one, and
    one event is dated years ahead."""
    work = fresh_folder(spark, "late_files")
    row = lambda user, at, collected: (user, at, "GetObject", "r", "1.1.1.1", "berlin", 1.0, "failed", dt.datetime.fromisoformat(collected))
    files = [[row("a", "2031-01-01 00:00:00", "2024-03-01 12:00:00"), row("a", "2024-03-01 11:00:00", "2024-03-01 12:00:00")],
             [row("b", "2024-03-01 08:00:00", "2024-03-01 09:00:00"), row("b", "2024-03-01 08:00:00", "2024-03-01 09:00:00")],
             [row("a", "2024-03-01 11:00:00", "2024-03-01 12:00:00"), row("c", "2024-02-01 08:00:00", "2024-03-01 13:00:00")]]
    for rows in files:
        spark.createDataFrame(rows, activity.ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        activity.clean_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/ck/clean")
        hourly = activity.hourly_user_activity(spark, f"{work}/silver", f"{work}/hourly", f"{work}/ck/hourly")
    assert dict(hourly.dtypes)["window_start"] == "timestamp_ntz"
    assert sorted((r.user_id, r.window_start.year, r.events) for r in hourly.collect()) == [("a", 2024, 1), ("a", 2031, 1), ("b", 2024, 1), ("c", 2024, 1)]


def test_sums_of_any_number_of_batches(spark, tmp_path):
    totals = Totals(str(tmp_path), ["k"], {"n": counted(), "low": (F.min("v"), F.min), "odd": counted(F.col("v") % 2 == 1)})
    assert totals.current(spark) is None
    want = {}
    for batch in range(11):
        rows = [(k % 3, batch * 10 + k) for k in range(batch % 4)]
        totals.add_batch(spark.createDataFrame(rows, "k int, v int"), batch)
        if batch == 5:  # a batch that runs again
            totals.add_batch(spark.createDataFrame(rows, "k int, v int"), batch)
        for k, v in rows:
            n, low, odd = want.get(k, (0, v, 0))
            want[k] = (n + 1, min(low, v), odd + v % 2)
        assert {r.k: (r.n, r.low, r.odd) for r in (totals.current(spark, batch + 1).collect())} == want
    assert {r.k: (r.n, r.low, r.odd) for r in totals.current(spark).collect()} == want


def _made_up_files():
    """Made-up events of three users in six files. Their collection times overlap, repeat and run
    backwards between files; some events are delivered twice."""
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1, 9)
    files = []
    for late in (0, 30, 10, 29, 1, 0):
        rows = []
        for _ in range(12):
            collected = start + dt.timedelta(hours=late, minutes=rng.randrange(0, 180, 15))
            rows.append((rng.choice("abc"), str(collected - dt.timedelta(minutes=rng.randrange(99))), "GetObject", "r", "1.1.1.1", "berlin",
                         float(rng.randrange(9)), rng.choice(["failed", "success"]), collected))
        files.append(rows + (files[-1][:3] if files else []))
    return files


def test_profiles_follow_every_batch(spark):
    work = fresh_folder(spark, "profile_batches")
    received = set()
    assert activity.current_profiles(spark, f"{work}/profiles").count() == 0
    for rows in _made_up_files():
        spark.createDataFrame(rows, activity.ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        activity.clean_stream(spark, f"{work}/landing", f"{work}/silver", f"{work}/ck/clean")
        activity.profile_stream(spark, f"{work}/silver", f"{work}/profiles", f"{work}/ck/profiles", max_files=1)
        received |= set(rows)
        own = {u: [r for r in received if r[0] == u] for u in {r[0] for r in received}}
        got = activity.current_profiles(spark, f"{work}/profiles").collect()
        assert {tuple(r) for r in got} == {(u, len(e), sum(r[6] for r in e) / len(e), sum(r[7] == "failed" for r in e)) for u, e in own.items()}
