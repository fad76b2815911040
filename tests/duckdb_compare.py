"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "activity_log", "uploads", "upload_lines", "trail_files", "scored_events", "trusted_places",
    "watchlist", "forest_models", "forest_nodes",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel_tol: float = 1e-9) -> None:
    """Same columns, same number of rows and the same multiset of rows (floats compared
    with a relative tolerance)."""
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)

    g = sorted(rows_of(got, cols), key=key)
    w = sorted(rows_of(want, cols), key=key)
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12), (c, a, b)
            else:
                assert x == y, (c, a, b)


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints (after running, it shows the final plan)."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
