"""Order-insensitive comparison of result tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd


def _norm(value, digits):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, bool) or isinstance(value, np.bool_):
        return bool(value)
    if isinstance(value, int):
        return round(float(value), digits)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else round(float(value), digits)
    if isinstance(value, (np.integer,)):
        return round(float(value), digits)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    try:
        from decimal import Decimal
        if isinstance(value, Decimal):
            return round(float(value), digits)
    except ImportError:
        pass
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return value


def rows(df: pd.DataFrame, columns, digits: int = 6, json_columns=()) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, rec):
            if c in json_columns and isinstance(v, str):
                v = json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, digits: int = 6, json_columns=()):
    columns = list(columns or expected.columns)
    a = rows(actual, columns, digits, json_columns)
    e = rows(expected, columns, digits, json_columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first differing row:\n  actual   {x}\n  expected {y}"
