import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.plans import user_history
from trailwatch.session import fresh_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_files_match_duckdb_also_after_a_second_run(spark, scale):
    d, location = data_dir(scale), fresh_folder(spark, "case_files_test")
    for _ in range(2):
        assert_same_rows(user_history.watchlist_case_files(spark, d, location), d, user_history.WATCHLIST_CASE_FILES_SQL)
    rows = spark.table("user_history")
    assert rows.count() == rows.select("row_id").distinct().count() == spark.read.parquet(f"{d}/scored_events.parquet").count()


def test_lookups_read_few_files(spark):
    location = fresh_folder(spark, "lookup_test")
    # Made-up events: one user has a third of them, the others one in 300 each.
    start = dt.datetime(2024, 1, 1)
    user = F.when(F.col("id") % 3 == 0, "m150").otherwise(F.concat(F.lit("m"), F.format_string("%03d", F.xxhash64("id") % 150 + 150)))
    events = spark.range(40_000).select(F.col("id").alias("row_id"), user.alias("user_id"), F.lit(-0.1).alias("anomaly_score"),
                                        (F.lit(start) + F.make_dt_interval(mins=(F.col("id") * 7919 % 40_000).cast("int"))).alias("timestamp"))
    user_history.publish_user_history(events, location, "lookup_test", rows_per_file=200)
    files = lambda df: df.select("_metadata.file_path").distinct().count()
    total = files(spark.table("lookup_test"))
    assert total >= 200
    users = lambda name: spark.createDataFrame([(name,)], "user_id string")
    day = start + dt.timedelta(days=9), start + dt.timedelta(days=9, hours=6)
    for got, want in [(user_history.find_events(spark, location, users(n)), events.where(F.col("user_id") == n)) for n in ("m149", "m151", "m290")] + [
            (user_history.find_events(spark, location, since=day[0], until=day[1]), events.where((F.col("timestamp") >= day[0]) & (F.col("timestamp") < day[1])))]:
        assert sorted(r.row_id for r in got.collect()) == sorted(r.row_id for r in want.collect())
        assert len(got.inputFiles()) <= total / 4
    assert user_history.find_events(spark, location, users("nobody")).count() == 0
