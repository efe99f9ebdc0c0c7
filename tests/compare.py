"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return float(f"{v:.12g}")
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return canon(float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(canon(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame):
    cols = list(spark_pdf.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in sql_pdf.columns], (cols, list(sql_pdf.columns))
    sql_pdf = sql_pdf.copy()
    sql_pdf.columns = cols
    a, b = rows(spark_pdf, cols), rows(sql_pdf, cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:3]}; only sql: {sorted(sb - sa, key=repr)[:3]}"
        )
