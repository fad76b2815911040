import pytest
from pyspark.sql import functions as F

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.functions import alerts as wording
from trailwatch.functions.grading import risk_tier, severity
from trailwatch.operators import alerts, analytics
from trailwatch.plans import scored

QUERIES = [n[:-4].lower() for n in dir(scored) if n.endswith("_SQL")]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(scored, name)(spark, d), d, getattr(scored, name.upper() + "_SQL"))


def test_daily_anomalies_window(spark):
    d = data_dir("sf0.01")
    assert_same_rows(scored.daily_anomalies(spark, d, as_of="2024-03-15"), d,
                     scored.daily_anomalies_sql("2024-03-15"))


def test_severity_bounds(spark):
    scores = [-0.1501, -0.15, -0.0501, -0.05, -0.00001, 0.0, -0.0]
    df = spark.createDataFrame([(s,) for s in scores], "anomaly_score double")
    got = [r.s for r in df.select(severity(F.col("anomaly_score")).alias("s")).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Low", "Normal", "Normal"]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 2, 3, 5, 6]], "n bigint")
    assert [r.t for r in df.select(risk_tier(F.col("n")).alias("t")).collect()] == [
        None, "Low", "Low", "Medium", "Medium", "High"]


def test_reason_and_number_formats(spark):
    df = spark.createDataFrame([(0, 0, 500.0, 0), (0, 0, 500.01, 0), (1, 1, 10.0, 1)],
                               "n int, f int, v double, x int")
    got = [r.w for r in df.select(wording.reasons(F.col("n"), F.col("f"), F.col("v"), F.col("x")).alias("w")).collect()]
    assert got == ["behavior deviates from normal baseline", "unusually large data transfer",
                   "after-hours login detected, foreign location detected, failed authentication attempt"]
    vols = spark.createDataFrame([(v,) for v in [10.0, 1387.02, 1e7, 1e-5, 0.1, -0.0, 123456789012.5]], "v double")
    assert [r.t for r in vols.select(wording.volume_text(F.col("v")).alias("t")).collect()] == [
        "10.0", "1387.02", "10000000.0", "0.00001", "0.1", "-0.0", "123456789012.5"]


def _scored_rows(spark, rows):
    """Made-up scored events (row_id, user, hour, score, foreign, volume)."""
    base = spark.read.parquet(f"{data_dir('sf0.001')}/scored_events.parquet").limit(0)
    data = [(rid, user, None, "getobject", "bkt", "192.0.2.1", "oslo", vol, "success", hour, 0, 0, foreign, 0,
             1, vol, 0, score) for rid, user, hour, score, foreign, vol in rows]
    return spark.createDataFrame(data, base.schema)


def test_no_anomalies(spark):
    df = _scored_rows(spark, [(1, "a", 3, 0.1, 1, 1.0), (2, "b", 4, 0.0, 0, 2.0), (3, "c", 5, -0.0, 0, 2.0)])
    hist = analytics.hourly_anomaly_histogram(df).orderBy("hour_of_day").collect()
    assert len(hist) == 24 and all(r.anomaly_count == 0 for r in hist)
    s = analytics.executive_summary(df).first()
    assert (s.anomalies, s.top_user, s.peak_hour, s.foreign_anomalies) == (0, None, None, 0)
    assert analytics.top_anomalous_users(df).count() == 0
    assert alerts.rank_incidents(df).count() == 0


def test_empty_summary(spark):
    df = _scored_rows(spark, []).limit(0)
    s = analytics.detection_summary(df).first()
    assert (s.total_rows, s.anomalies, s.anomaly_pct, s.high) == (0, 0, None, 0)


def test_incident_numbering_and_blocks(spark):
    rows = [(i, f"u{i % 3}", i % 24, -0.001 * (i % 50) - 0.00001, i % 2, float(i)) for i in range(1, 1300)]
    df = _scored_rows(spark, rows)
    ranked = alerts.rank_incidents(df)
    nums = sorted(r.incident_number for r in ranked.collect())
    assert nums == list(range(1, len(rows) + 1))
    order = [r.row_id for r in ranked.orderBy("incident_number").collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[3], r[0]))]
    assert order == expected
    blocks = {r.incident_number: r.block for r in alerts.format_incidents(df).collect()}
    assert blocks[7].startswith("[INCIDENT #007] [LOW]") and blocks[1234].startswith("[INCIDENT #1234]")
    lines = blocks[7].split("\n")
    assert len(lines) == 11 and lines[1] == "Timestamp   : NaT" and lines[-1] == "-" * 50
    low = [b for b in blocks.values() if "Risk Score  : -0.0000" in b]
    assert low, "a score of -0.00001 prints as -0.0000"


def test_foreign_ranking_has_no_gaps(spark):
    d = data_dir("sf0.01")
    ranks = sorted(r["rank"] for r in scored.foreign_anomalies_by_location(spark, d).collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_approx_score_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    values = sorted(r.anomaly_score for r in spark.read.parquet(f"{d}/scored_events.parquet").collect())
    n = len(values)
    got = scored.approx_score_quantiles(spark, d).orderBy("quantile").collect()
    prev = None
    for r in got:
        below = sum(v < r.score for v in values)
        at_or_below = sum(v <= r.score for v in values)
        assert r.score in values
        assert below <= r.quantile * n + 0.001 * n and at_or_below >= r.quantile * n - 0.001 * n
        assert prev is None or r.score >= prev
        prev = r.score


def test_standardized_columns(spark):
    d = data_dir("sf0.01")
    pdf = scored.standardize_features(spark, d).toPandas()
    for c in pdf.columns[1:]:
        if pdf[c].abs().sum() > 0:
            assert abs(pdf[c].mean()) < 1e-9 and abs(pdf[c].var(ddof=0) - 1) < 1e-9
