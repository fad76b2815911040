"""How the values of numeric columns are distributed: typical values, and drift between periods.

Rows are first counted by column and value. The counts are then split into ranges of values, and
a value's place in its column is the sum of all ranges before plus a running sum within its own.
So no task holds a whole column, and one frequent value is a single count. Missing values count
as NaN, and NaN as the largest value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.operators.lineage import materialize
from trailwatch.session import ship_package

# Distinct values that one task puts in order, and those whose sums are worked out at once.
RANGE_VALUES = 1_000_000
_STEP_VALUES = 10_000


def _counts_in_ranges(df: DataFrame, columns: list[str], *by: str) -> DataFrame:
    """Rows by column (``feature``), ``value`` and the columns ``by``, as ``n``, stored in ranges of
    ascending values; ``part`` numbers the ranges in order."""
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns]))
    counts = materialize(df.select(*by, cells).groupBy("feature", "value", *by).agg(F.count("*").alias("n")), "value_counts")
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-counts.count() // RANGE_VALUES))
    return materialize(counts.repartitionByRange(parts, "feature", "value").withColumn("part", F.spark_partition_id()), "value_ranges")


def typical_values(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """For each column the smallest value that at least half of all rows don't exceed. An empty
    table has none."""
    counts = _counts_in_ranges(df, columns)
    whole, in_order = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part")
    parts = counts.groupBy("feature", "part").agg(F.sum("n").alias("own"))
    parts = parts.select("feature", "part", (F.sum("own").over(in_order) - F.col("own")).alias("before"), "own", F.sum("own").over(whole).alias("rows"))
    middle = parts.where("2 * before < rows and 2 * (before + own) >= rows")
    # One range for each column.
    inside = counts.join(F.broadcast(middle), ["feature", "part"])
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("feature").orderBy("value"))
    found = inside.withColumn("reached", reached).where("2 * reached >= rows").groupBy("feature").agg(F.min("value").alias("value"))
    return {r["feature"]: r["value"] for r in found.collect()}


def _largest_gaps(periods: list, sizes: list[int]):
    """For one range of one column: the largest difference between the shares of rows up to a value,
    of each period and of all before it."""
    own, earlier = np.array(sizes, float), np.cumsum([0, *sizes[:-1]]).astype(float)

    def run(rows: pa.Table) -> pa.Table:
        period, n, is_sum = rows["place"].to_numpy(), rows["n"].to_numpy(), rows["is_sum"].to_numpy()
        below = np.zeros(len(sizes), np.int64)
        np.add.at(below, period[is_sum], n[is_sum])
        values, value = np.unique(rows["value"].to_numpy()[~is_sum], return_inverse=True)
        order = np.argsort(value, kind="stable")
        value, period, n = value[order], period[~is_sum][order], n[~is_sum][order]
        gaps = np.zeros(len(sizes))
        for first in range(0, len(values), _STEP_VALUES):
            a, b = np.searchsorted(value, [first, first + _STEP_VALUES])
            up_to = np.zeros((min(_STEP_VALUES, len(values) - first), len(sizes)), np.int64)
            np.add.at(up_to, (value[a:b] - first, period[a:b]), n[a:b])
            up_to = below + np.cumsum(up_to, axis=0)
            below = up_to[-1]
            before = np.cumsum(up_to, axis=1) - up_to
            gaps[1:] = np.maximum(gaps[1:], np.abs(up_to / own - before / np.maximum(earlier, 1)).max(axis=0)[1:])
        k = len(sizes) - 1
        return pa.table({"feature": pa.array([rows["feature"][0].as_py()] * k, pa.string()), "period": pa.array(periods[1:], pa.date32()),
                         "events": pa.array(sizes[1:], pa.int64()), "earlier_events": pa.array(earlier[1:].astype(np.int64)), "distance": gaps[1:]})

    return run


def drift_by_period(df: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """How far each period's values of each column are from those of all earlier periods: the
    largest distance between the two cumulative distributions (0 to 1).

    ``period`` is a date column without nulls. One row per column and period that has rows, but for the
    earliest period: feature, period, events, earlier_events, distance. Only the list of periods and
    their sizes reaches the driver."""
    ship_package(df.sparkSession)
    known = sorted(tuple(r) for r in df.groupBy(period).count().collect())
    periods, sizes = [p for p, _ in known], [n for _, n in known]
    place = F.array_position(F.array(*[F.lit(p) for p in periods]).cast("array<date>"), F.col(period)).cast("int") - 1
    counts = _counts_in_ranges(df.select(place.alias("place"), *columns), columns, "place")
    # The rows of each period in all ranges before, for every range.
    parts = counts.groupBy("feature", "part").agg(F.lit(0)).select("feature", "part", F.explode(F.sequence(F.lit(0), F.lit(max(0, len(sizes) - 1)))).alias("place"))
    parts = parts.join(counts.groupBy("feature", "part", "place").agg(F.sum("n").alias("own")), ["feature", "part", "place"], "left")
    before = F.sum("own").over(Window.partitionBy("feature", "place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sums = parts.select("feature", "part", "place", F.lit(None).cast("double").alias("value"), F.coalesce(before, F.lit(0)).alias("n"), F.lit(True).alias("is_sum"))
    rows = counts.select("feature", "part", "place", "value", "n", F.lit(False).alias("is_sum")).union(sums)
    gaps = rows.groupBy("feature", "part").applyInArrow(_largest_gaps(periods, sizes), "feature string, period date, events long, earlier_events long, distance double")
    return gaps.groupBy("feature", "period", "events", "earlier_events").agg(F.max("distance").alias("distance"))
