import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.functions.time import parse_wall_clock
from trailwatch.operators import cleaning, features
from trailwatch.plans import activity

RAW_DDL = ("user_id string, timestamp string, action string, resource string, ip_address string, "
           "location string, data_volume_mb double, status string, collected_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 10, 0, 0, 0)


def dirty_rows(spark):
    """Made-up activity rows covering padding, case, missing tokens, bad times and a copy."""
    rows = [
        ("u1", "2024-01-01 05:59:59", "GetObject", "Bucket_A", "192.0.2.1", "Mumbai", 10.0, "SUCCESS", T0),
        (" u1 ", "2024-01-01 05:59:59", " GETOBJECT ", "Bucket_A", "192.0.2.1", " mumbai ", 10.0, "success", T0),
        ("u1", "2024-01-01 06:00:00", "PutObject", 'a, "b"', "192.0.2.1", "Oslo", None, "Failed", T0),
        ("u2", "2024-01-07 21:59:59", "Login", " None ", "192.0.2.2", " None ", 500.0, "failure", T0),
        ("u2", "2024-01-07 22:00:00", "Login", "Bucket_B", "192.0.2.2", "Pune", 501.0, "FAILED", T0),
        (None, "2024-01-03 12:00:00", None, "NULL", None, "NA", None, None, T0),
        ("u3", "not a time", "Login", "Bucket_B", "192.0.2.3", "Delhi", 1.0, "success", T0),
        ("u3", "", "Login", "Bucket_B", "192.0.2.3", "Delhi", 1.0, "success", T0),
    ]
    return spark.createDataFrame(rows, RAW_DDL)


@pytest.mark.parametrize("name", ["clean_activity_log", "fill_ingest_defaults", "cleaning_audit",
                                  "flag_foreign_location", "user_activity_profile", "indicator_counts",
                                  "failure_ratio_by_user_hour", "locations_per_user"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(activity, name)(spark, d), d, getattr(activity, name.upper() + "_SQL"))


def test_engineered_matches_duckdb_sql(spark):
    d = data_dir("sf0.01")
    assert_same_rows(activity.engineered_activity(spark, d), d, activity.ENGINEERED_ACTIVITY_SQL)


def test_dirty_rows_audit_and_values(spark):
    raw = dirty_rows(spark)
    audit = cleaning.cleaning_audit(raw).first().asDict()
    assert audit == {"rows_in": 8, "bad_timestamps": 2, "duplicates": 1, "rows_out": 5}
    eng = features.engineer(cleaning.clean_activity(raw)).orderBy("user_id", "timestamp").collect()
    got = [(r.user_id, r.resource, r.location, r.status, r.hour_of_day, r.day_of_week, r.is_night_login,
            r.is_foreign_location, r.is_failed, r.actions_per_user, r.avg_data_volume_per_user,
            r.failed_attempts_per_user) for r in eng]
    assert got == [
        ("u1", "Bucket_A", "mumbai", "success", 5, 0, 1, 0, 0, 2, 5.0, 1),
        ("u1", 'a, "b"', "oslo", "failed", 6, 0, 0, 1, 1, 2, 5.0, 1),
        ("u2", "unknown", "none", "failure", 21, 6, 0, 1, 0, 2, 500.5, 1),
        ("u2", "Bucket_B", "pune", "failed", 22, 6, 1, 0, 1, 2, 500.5, 1),
        ("unknown", "unknown", "unknown", "unknown", 12, 2, 0, 1, 0, 1, 0.0, 0),
    ]


def test_clean_with_audit_agrees_with_separate_steps(spark):
    raw = dirty_rows(spark)
    clean, audit = cleaning.clean_with_audit(raw)
    assert sorted(clean.collect()) == sorted(cleaning.clean_activity(raw).collect())
    assert audit.first() == cleaning.cleaning_audit(raw).first()


def test_audit_law_and_empty_input(spark):
    d = data_dir("sf0.01")
    a = activity.cleaning_audit(spark, d).first()
    assert a.rows_in == a.bad_timestamps + a.duplicates + a.rows_out
    empty = dirty_rows(spark).limit(0)
    assert cleaning.cleaning_audit(empty).first().asDict() == {
        "rows_in": 0, "bad_timestamps": 0, "duplicates": 0, "rows_out": 0}


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024-01-05T10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
    ("2024-01-05T10:11:12Z", dt.datetime(2024, 1, 5, 10, 11, 12)),
    (" 2024-01-05 10:11:12.123456\t", dt.datetime(2024, 1, 5, 10, 11, 12, 123456)),
    ("2024-01-05 10:11:12.5", dt.datetime(2024, 1, 5, 10, 11, 12, 500000)),
    ("2024-02-30 10:00:00", None), ("2024-01-05 25:00:00", None), ("31/01/2024 09:15", None),
    ("1704067200", None), ("not a time", None), ("", None), (None, None),
    ("2024-01-05 10:11:12.1234567", None), ("2024-01-05  10:11:12", None),
])
def test_parse_wall_clock(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_wall_clock(F.col("t")).alias("p")).first().p == expected


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-05T10:11:12Z",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(parse_wall_clock(F.col("t")).alias("p")).first().p == dt.datetime(2024, 1, 5, 10, 11, 12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_feature_summary_and_profile(spark):
    d = data_dir("sf0.001")
    summary = activity.feature_summary(spark, d).orderBy("position").collect()
    assert [r.feature for r in summary] == ["hour_of_day", "day_of_week", "is_night_login", "is_foreign_location",
                                           "is_failed", "actions_per_user", "avg_data_volume_per_user",
                                           "failed_attempts_per_user"]
    pdf = activity.engineered_activity(spark, d).toPandas()
    for r in summary:
        assert r.mean == pytest.approx(pdf[r.feature].mean(), rel=1e-9)
        assert r.stddev == pytest.approx(pdf[r.feature].std(ddof=1), rel=1e-9)
    prof = activity.profile_table(spark, d).orderBy("position").collect()
    assert [r.column_name for r in prof][:2] == ["user_id", "timestamp"]
    assert prof[-1].data_type == "timestamp_ntz" and prof[0].row_count == spark.read.parquet(
        f"{d}/activity_log.parquet").count()


def test_approx_distinct_ips_within_error(spark):
    d = data_dir("sf0.01")
    approx = {r.user_id: r.distinct_ips for r in activity.approx_distinct_ips_per_user(spark, d).collect()}
    clean = activity.clean_activity_log(spark, d)
    exact = {r.user_id: r.n for r in clean.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("ip_address") != "unknown", F.col("ip_address"))).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errs = [abs(approx[u] - exact[u]) / max(exact[u], 1) for u in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
