"""Exact order statistics of a numeric column without gathering the column in one place.

Spark's exact ``percentile`` keeps every distinct value in a single aggregation buffer.
Here the value at a given rank is found by narrowing a value range until few rows
remain inside it: a quantile sketch gives a first bracket, per-bucket counts narrow
it further if needed, and only the rows inside the final bracket (at most
``max_collect``) are sorted on the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLLECT = 100_000
_BUCKETS = 4096


def _inside(lo, hi):
    v = F.col("v")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def _sorted_values(vals: DataFrame, lo, hi) -> list[float]:
    part = vals.filter(_inside(lo, hi)).select("v")
    return sorted(part.toPandas()["v"].tolist())


def _value_at_rank(vals: DataFrame, rank: int, n: int, max_collect: int) -> float:
    margin = max(n // 500, 8)
    qlo, qhi = max(0.0, (rank - margin) / n), min(1.0, (rank + margin) / n)
    a, b = vals.agg(F.percentile_approx("v", [qlo, qhi], 10_000)).first()[0]
    lo = a if qlo > 0 else None
    hi = b if qhi < 1 else None
    while True:
        below_expr = F.count_if(F.col("v") < F.lit(lo)) if lo is not None else F.lit(0)
        below, inside = vals.agg(below_expr, F.count_if(_inside(lo, hi))).first()
        if rank < below:
            lo = None
            continue
        if rank >= below + inside:
            hi = None
            continue
        if inside <= max_collect:
            return _sorted_values(vals, lo, hi)[rank - below]
        part = vals.filter(_inside(lo, hi))
        mn, mx = part.agg(F.min("v"), F.max("v")).first()
        if mn == mx:
            return mn
        width = (mx - mn) / _BUCKETS
        bucket = F.least(F.floor((F.col("v") - F.lit(mn)) / F.lit(width)), F.lit(_BUCKETS - 1))
        hist = (part.groupBy(bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .orderBy("b").collect())
        seen = below
        for row in hist:
            if rank < seen + row["k"]:
                lo, hi = row["lo"], row["hi"]
                break
            seen += row["k"]


def values_at_ranks(df: DataFrame, column: str, ranks: list[int], n: int | None = None,
                    max_collect: int = MAX_COLLECT) -> dict[int, float]:
    """Values at the given 0-based ascending ranks (nulls and NaN excluded)."""
    vals = df.select(F.col(column).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v"))
    if n is None:
        n = vals.count()
    if n == 0:
        return {r: None for r in ranks}
    return {r: _value_at_rank(vals, r, n, max_collect) for r in sorted(set(ranks))}


def interpolated_quantiles(df: DataFrame, column: str, qs: list[float], n: int | None = None,
                           max_collect: int = MAX_COLLECT) -> list[float | None]:
    """Linearly interpolated quantiles: position p = q (n - 1), between the values at
    floor(p) and ceil(p)."""
    vals = df.select(F.col(column).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v"))
    if n is None:
        n = vals.count()
    if n == 0:
        return [None for _ in qs]
    ranks = set()
    for q in qs:
        p = q * (n - 1)
        ranks.update({math.floor(p), math.ceil(p)})
    at = values_at_ranks(vals, "v", sorted(ranks), n, max_collect)
    out = []
    for q in qs:
        p = q * (n - 1)
        lo, hi = at[math.floor(p)], at[math.ceil(p)]
        frac = p - math.floor(p)
        out.append(lo + (hi - lo) * frac if frac else lo)
    return out
