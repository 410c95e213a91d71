"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["click_log", "test_clicks", "model_scores", "rate_counts"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs reference SQL over views of the folder's tables: (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 6):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits) + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime() if hasattr(v, "hour") else v
        except Exception:
            return v
    return v


def normalise(records, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: tuple[list[str], list[tuple]], digits: int = 6) -> None:
    """Compares a Spark DataFrame with reference (columns, rows), as multisets
    of rows, doubles rounded to ``digits`` places."""
    ref_cols, ref_rows = ref
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref_cols]
    assert not missing, f"columns missing from the reference result: {missing}"
    idx = [ref_cols.index(c) for c in cols]
    a = normalise([tuple(r) for r in spark_df.collect()], digits)
    b = normalise([tuple(r[i] for i in idx) for r in ref_rows], digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, digits)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"


def _close(x, y, digits) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > 1.5 * 10 ** (-digits) * max(1.0, abs(u)):
                return False
        elif u != v:
            return False
    return True
