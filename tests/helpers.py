"""Comparison helpers: Spark results against DuckDB SQL or plain Python models."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np

import duckdb
import pandas as pd

from shopflow.schema import ALL_TABLES


def duckdb_frame(folder: str, sql: str, tables=None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables or ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]


def close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key, columns=None, rel=1e-9):
    columns = list(columns or want.columns)
    key = [key] if isinstance(key, str) else list(key)
    g = {tuple(_norm(r[c]) for c in key): r for r in rows_dicts(got)}
    w = {tuple(_norm(r[c]) for c in key): r for r in rows_dicts(want)}
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert set(g) == set(w), f"keys differ: {list(set(g) ^ set(w))[:5]}"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c in columns:
            if not close(_norm(gr[c]), _norm(wr[c]), rel):
                bad.append((k, c, _norm(gr[c]), _norm(wr[c])))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"


def rows_dicts(pdf: pd.DataFrame):
    return pdf.to_dict("records")
