"""Comparing a Spark job with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["accident_grid", "accident_reports", "district_registry", "state_regions"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if not isinstance(v, (int, float)) else "n",
                  round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_rows(spark_frame, sql: str, data_dir: str, rel: float = 1e-9,
              ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Compare as multisets, floats within a relative tolerance.

    Columns in ``ignore`` (surrogate keys whose values are open) are left out.
    """
    got = spark_frame.toPandas().drop(columns=list(ignore))
    want = duck(sql, data_dir).drop(columns=list(ignore))
    cols = list(got.columns)
    if [c.lower() for c in cols] != [c.lower() for c in want.columns]:
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    want.columns = cols
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(want, cols), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first difference: {x} vs {y}"
    return True, "ok"
