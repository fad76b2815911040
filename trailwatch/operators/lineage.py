"""Storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailwatch.session import fresh_folder


# Rows that a task should handle at least before it writes a file of its own.
_ROWS_PER_FILE = 5000


def materialize(df: DataFrame, name: str = "stored", rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared root and read it
    back. Later passes read stored rows instead of recomputing them, lineage is cut (a
    lost executor costs a re-read, not a recomputation), and a pass that needs only a
    few columns reads only those columns.

    ``rows`` says about how many rows the last step of ``df`` works on. Then only as many tasks
    take and write them as that is worth: a file for each of hundreds of nearly empty shuffle
    partitions costs far more than the rows in it."""
    if rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // _ROWS_PER_FILE))
    path = fresh_folder(df.sparkSession, f"stored/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
