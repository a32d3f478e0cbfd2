"""Compare a Spark job with its expected-result SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = (
    "archive_docs", "fio_log_lines", "rados_log_lines", "telemetry_lines", "cos_lines", "host_captures",
    "daemon_meta", "perf_snapshots", "health_snapshots", "space_passes", "bulk_records",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def norm(v):
    """A value in a form that compares equal across engines."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.floating,)):
        return norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return norm(v.to_pydatetime())
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    """Empty when both hold the same rows (as multisets, floats to a relative 1e-9), else the difference."""
    e, a = sorted(expected, key=_key), sorted(actual, key=_key)
    if len(e) == len(a) and all(_close(x, y) for x, y in zip(e, a)):
        return ""
    from collections import Counter

    ce, ca = Counter(e), Counter(a)
    missing = list((ce - ca).elements())[:limit]
    extra = list((ca - ce).elements())[:limit]
    return f"expected {len(e)} rows, got {len(a)}\nmissing: {missing}\nextra: {extra}"
