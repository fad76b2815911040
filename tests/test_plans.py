"""Physical-plan checks: work stays in the JVM, filters and columns reach the scan, and
nothing funnels all events through one task."""

from tests.duckdb_compare import data_dir, plan_text
from trailwatch.operators import alerts
from trailwatch.plans import scored


def _plan(df) -> str:
    return plan_text(df)


def test_filters_and_columns_reach_the_scan(spark):
    d = data_dir("sf0.001")
    df = scored.largest_anomalous_transfers(spark, d)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(anomaly_score), LessThan(anomaly_score,0.0)]" in plan
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(c.split(":")[0] for c in read.split(",")) == [
        "anomaly_score", "data_volume_mb", "hour_of_day", "row_id", "user_id"]


def test_top_k_uses_take_ordered(spark):
    plan = _plan(scored.top_anomalous_users(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_incident_numbering_avoids_single_partition(spark):
    df = alerts.rank_incidents(spark.read.parquet(f"{data_dir('sf0.001')}/scored_events.parquet"))
    df.collect()
    plan = plan_text(df)
    windows = [line for line in plan.split("\n") if line.strip().startswith("Window (")]
    # The only window runs over one count per range partition; events get their
    # offset through a broadcast join instead of a window over all rows.
    assert len(windows) <= 1
    assert "BroadcastHashJoin" in plan and "_pid" in plan


def test_summary_reads_the_events_once(spark):
    df = scored.executive_summary(spark, data_dir("sf0.001"))
    assert plan_text(df, "simple").count("FileScan") == 1
