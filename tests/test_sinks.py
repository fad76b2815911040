import datetime as dt

import numpy as np

from tests.duckdb_compare import data_dir, plan_text
from trailwatch.plans import activity, merge, publish, report

from trailwatch.session import fresh_folder
from trailwatch.sources.stage_files import read_stage_csv, write_stage_csv


def test_csv_round_trip_is_exact(spark):
    d = data_dir("odd")
    back = publish.round_trip_scored_stage(spark, d)
    orig = spark.read.parquet(f"{d}/scored_events.parquet")
    assert back.count() == orig.count()
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    a = back.toPandas().sort_values("row_id").reset_index(drop=True)
    b = orig.toPandas().sort_values("row_id").reset_index(drop=True)
    for c in ("data_volume_mb", "anomaly_score", "avg_data_volume_per_user"):
        assert (np.signbit(a[c]) == np.signbit(b[c])).all()


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up rows with quotes, commas, padding, newlines, empty text and negative zero.
    rows = [(1, ' a, "b" ', dt.datetime(2024, 1, 1, 0, 0, 0, 1), "x\ny", "", None, -0.0),
            (2, "zürich \t", None, "ok", "naïve", "c", 1e-300)]
    df = spark.createDataFrame(rows, "row_id long, user_id string, timestamp timestamp_ntz, action string, "
                                     "resource string, location string, anomaly_score double")
    folder = fresh_folder(spark, "csv-test")
    write_stage_csv(df, folder)
    back = read_stage_csv(spark, folder, df.schema).orderBy("row_id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("row_id").collect()]
    assert str(back[0].anomaly_score) == "-0.0"


def test_publish_replaces_table(spark):
    d = data_dir("sf0.001")
    loc = fresh_folder(spark, "cloud_logs_test")
    first = publish.publish_scored_table(spark, d, loc).count()
    second = publish.publish_scored_table(spark, d, loc).count()
    n = spark.read.parquet(f"{d}/scored_events.parquet").count()
    assert first == second == n
    assert set(spark.table("cloud_logs").columns) >= {"anomaly_label", "severity"}


def test_publish_by_date_reruns_replace_only_their_dates(spark):
    d = data_dir("sf0.001")
    folder = fresh_folder(spark, "by_date_test")
    full = publish.publish_scored_by_date(spark, d, folder)
    n = full.count()
    rerun = publish.publish_scored_by_date(spark, d, folder, dates=["2024-01-05", None])
    assert rerun.count() == n and rerun.select("row_id").distinct().count() == n
    plan = plan_text(rerun.filter("event_date = DATE'2024-01-05'"))
    assert "PartitionFilters" in plan


def test_merge_equals_cleaning_and_is_idempotent(spark):
    d = data_dir("sf0.001")
    store = fresh_folder(spark, "store_test")
    raw = spark.read.parquet(f"{d}/activity_log.parquet")
    merge.merge_batches(raw, store, dates_per_job=10, max_jobs=2)
    merged = merge.merge_batches(raw, store, dates_per_job=10, reapply=[dt.date(2024, 1, 2)])
    again = merge.merge_batches(raw, store, dates_per_job=10)
    clean = activity.clean_activity_log(spark, d)
    cols = clean.columns
    assert merged.count() == again.count() == clean.count()
    assert merged.select(*cols).exceptAll(clean).count() == 0
    assert clean.exceptAll(merged.select(*cols)).count() == 0


def test_report_and_charts(spark):
    d = data_dir("sf0.001")
    folder = fresh_folder(spark, "report_test")
    lines = report.incident_report(spark, d, folder, generated_at="2024-04-01 00:00:00").collect()
    anomalies = spark.read.parquet(f"{d}/scored_events.parquet").filter("anomaly_score < 0").count()
    assert sum(1 for r in lines if r.section == 2) == anomalies
    text = spark.read.text(f"{folder}/report").collect()
    assert text[0].value == "=" * 50 and text[-1].value == "=" * 50
    charts = {r.chart: r.rows for r in report.chart_tables(spark, d, fresh_folder(spark, "charts_test")).collect()}
    assert charts["hourly_anomaly_histogram"] == 24 and charts["user_risk_leaderboard"] <= 10


def test_stage_round_trip_both_formats(spark):
    from trailwatch.sources.stage_files import read_stage, write_stage
    scored = spark.read.parquet(f"{data_dir('sf0.001')}/scored_events.parquet")
    for fmt in ("parquet", "csv"):
        folder = fresh_folder(spark, f"stage_{fmt}")
        write_stage(scored, folder, fmt)
        back = read_stage(spark, folder, scored.schema, fmt)
        assert back.exceptAll(scored).count() == 0 and scored.exceptAll(back).count() == 0
