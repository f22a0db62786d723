"""Row-set comparison of a Spark DataFrame with a DuckDB result, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) != len(b):
            return False
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    res = con.sql(sql)
    return res.columns, [tuple(_canon(v) for v in r) for r in res.fetchall()]


def assert_same_rows(spark_df, con, sql, keys=None, rel=1e-9, abs_=1e-9, ordered=False):
    cols, expected = duck_rows(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        sk = lambda r: _sort_key([r[i] for i in idx])
    else:
        sk = _sort_key
    if not ordered:
        got, expected = sorted(got, key=sk), sorted(expected, key=sk)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
