"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "landed_files", "forecast_models", "forecast_reports")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def _as_datetime(v):
    if isinstance(v, datetime.datetime):
        return v
    return datetime.datetime(v.year, v.month, v.day)


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is not None, str(x)) for x in row)


def assert_matches(spark_df, expected: pd.DataFrame, key=None, rel=1e-9, abs_=1e-6, ordered=False):
    """Assert the Spark rows equal the expected rows (as multisets unless ordered)."""
    got_cols = spark_df.columns
    assert list(expected.columns) == got_cols, (list(expected.columns), got_cols)
    got = _rows([r.asDict() for r in spark_df.collect()], got_cols)
    exp = _rows(expected.to_dict("records"), got_cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        idx = [got_cols.index(k) for k in key] if key else range(len(got_cols))
        sk = (lambda r: _sort_key(tuple(r[i] for i in idx))) if key else _sort_key
        got = sorted(got, key=sk)
        exp = sorted(exp, key=sk)
    for g, e in zip(got, exp):
        assert all(_same(a, b, rel, abs_) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"
