"""The threat report and the chart datasets of the visual report.

The report is a DataFrame of lines ``(section, position, text)``: a banner, the
executive summary, one eleven-line block per ranked incident and a footer. It is
written with a global sort, so the text files come out in report order without
gathering the incidents in one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.operators import alerts, analytics
from trailwatch.session import fresh_folder
from trailwatch.tables import load

BANNER_RULE = "=" * 50
SECTION_RULE = "-" * 50
DEFAULT_TITLE = "CLOUD ACTIVITY ANOMALY REPORT"
DEFAULT_SUBTITLE = "Scored by isolation forest, most anomalous events first"
DEFAULT_FOOTER = "Generated by trailwatch"


def _lines(spark: SparkSession, section: int, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(section, i + 1, t) for i, t in enumerate(texts)],
                                 "section int, position bigint, text string")


def report_lines(scored: DataFrame, generated_at: str | None = None, title: str = DEFAULT_TITLE,
                 subtitle: str = DEFAULT_SUBTITLE, footer: str = DEFAULT_FOOTER) -> DataFrame:
    spark = scored.sparkSession
    generated_at = generated_at or dt.datetime.now().isoformat(sep=" ")
    banner = _lines(spark, 0, [BANNER_RULE, title, subtitle, f"Generated: {generated_at}", BANNER_RULE, ""])
    s = analytics.executive_summary(scored)
    pct = F.coalesce(F.format_string("%.1f", F.col("anomaly_pct")), F.lit("N/A"))
    summary_texts = [
        F.format_string("%d of %d events are anomalous (%s%%).", "anomalies", "total_rows", pct),
        F.format_string("By severity: %d high, %d medium, %d low.", "high", "medium", "low"),
        F.format_string("%d came from places outside the trusted list.", "foreign_anomalies"),
        F.concat(F.lit("Look first at user "), F.coalesce(F.col("top_user"), F.lit("(none)")),
                 F.lit(" and at the hour "), F.coalesce(F.format_string("%02d:00", "peak_hour"), F.lit("(none)")), F.lit(".")),
        F.lit(SECTION_RULE),
        F.lit(""),
    ]
    summary = s.select(F.posexplode(F.array(*summary_texts)).alias("p", "text")).select(
        F.lit(1).alias("section"), (F.col("p") + 1).cast("bigint").alias("position"), "text")
    incidents = alerts.format_incidents(scored).select(
        F.lit(2).alias("section"), F.col("incident_number").alias("position"), F.col("block").alias("text"))
    tail = _lines(spark, 3, ["", BANNER_RULE, footer, BANNER_RULE])
    return banner.unionByName(summary).unionByName(incidents).unionByName(tail)


def write_report(lines: DataFrame, folder: str) -> None:
    """Write the report text in order (range-partitioned sort, files numbered in order)."""
    lines.orderBy("section", "position").select("text").write.mode("overwrite").text(folder)


def incident_report(spark: SparkSession, tables_dir: str, folder: str | None = None,
                    generated_at: str | None = None) -> DataFrame:
    """Write the threat report for the stored scored events; return its lines."""
    folder = folder or fresh_folder(spark, "incident_report")
    lines = report_lines(load(spark, tables_dir, "scored_events"), generated_at)
    write_report(lines, f"{folder}/report")
    return lines


def write_chart_tables(scored: DataFrame, folder: str) -> DataFrame:
    """Write the three chart datasets and return ``chart, path, rows`` per dataset."""
    spark = scored.sparkSession
    charts = {
        "volume_by_hour_points": analytics.volume_by_hour_points(scored),
        "hourly_anomaly_histogram": analytics.hourly_anomaly_histogram(scored),
        "user_risk_leaderboard": analytics.user_risk_leaderboard(scored, 10),
    }
    written = None
    for name, df in charts.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("chart"), F.lit(path).alias("path"), "rows")
        written = stored if written is None else written.unionByName(stored)
    return written


def chart_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "charts")
    return write_chart_tables(load(spark, tables_dir, "scored_events"), folder)
