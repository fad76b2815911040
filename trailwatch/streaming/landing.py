"""Landing folders: a table re-laid as files arriving over time, for stream sources.

Collectors drop files into a folder; a file stream source picks them up oldest first.
``land_in_order`` writes a table that way, one group of rows after another in the
order of a time column, so the files' modification times follow that order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_ROWS_PER_FILE = 2_000_000


def land_in_order(df: DataFrame, order_col: str, folder: str, groups: int = 8) -> int:
    """Write ``df`` to ``folder`` as successive single-file appends, each holding a
    contiguous range of ``order_col`` (split at approximate quantiles), so that files
    are created, and picked up, in that order. At least ``groups`` files are written,
    more when needed to keep each under ``MAX_ROWS_PER_FILE`` rows. Returns the number
    of files written."""
    groups = max(groups, -(-df.count() // MAX_ROWS_PER_FILE))
    qs = [i / groups for i in range(1, groups)]
    numeric = F.unix_micros(F.col(order_col).cast("timestamp")) if dict(df.dtypes)[order_col].startswith(
        "timestamp") else F.col(order_col)
    cuts = df.agg(F.percentile_approx(numeric, qs, 10_000)).first()[0] if groups > 1 else []
    bounds = [None] + sorted(set(cuts or [])) + [None]
    written = 0
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (numeric > F.lit(lo))
        if hi is not None:
            cond = cond & (numeric <= F.lit(hi))
        df.filter(cond).coalesce(1).write.mode("append").parquet(folder)
        written += 1
    return written
