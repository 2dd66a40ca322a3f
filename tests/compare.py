"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import datetime as _dt

import duckdb
import pandas as pd

TABLES = ("price_bars", "landed_bars", "watchlist", "window_params", "threshold_params", "threshold_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        path = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime) and v.time() == _dt.time() and v.tzinfo is None:
        return ("ts", v)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return ("ts", _dt.datetime.combine(v, _dt.time()))
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql: str, folder: str, keys=None, rel=1e-9, abs_=1e-9):
    """Spark rows equal DuckDB rows (as multisets, floats to a tolerance), matched by key columns."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    keys = keys or cols
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    idx = [cols.index(k) for k in keys]

    def sk(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx))

    g.sort(key=sk)
    w.sort(key=sk)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"{c}: {x!r} != {y!r} in {a} vs {b}"
    return len(g)
