"""Plain-Python re-implementations of some jobs, row by row, to check the Spark plans against."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

CAP = dt.datetime(2038, 1, 1)


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _numbers(value):
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [_numbers(v) for v in value]
    if isinstance(value, dict):
        return {k: _numbers(v) for k, v in value.items()}
    return value


def canon(value) -> str:
    """JSON text of a value with sorted keys; 7 and 7.0 are the same JSON number."""
    return json.dumps(_numbers(value), sort_keys=True, ensure_ascii=False)


def graph_page_records(base):
    out = []
    for r in table(base, "graph_pages"):
        if r["kind"] in ("ads", "posts"):
            continue
        body = loads(r["body"])
        if body is None:
            continue
        items = body["data"] if isinstance(body, dict) and isinstance(body.get("data"), list) else [body]
        for i, rec in enumerate(items):
            out.append((r["landing_id"], r["kind"], r["team"], r["account_id"], r["batch_id"], i, canon(rec)))
    return out


def pos_page_records(base):
    out = []
    for r in table(base, "pos_pages"):
        body = loads(r["body"])
        if not isinstance(body, dict) or not isinstance(body.get("data"), list):
            continue
        for i, rec in enumerate(body["data"]):
            out.append((r["landing_id"], r["kind"], r["shop_id"], r["batch_id"], r["page_no"], i, canon(rec)))
    return out


def ms_to_ts(ms):
    if ms is None or isinstance(ms, bool):
        return None
    try:
        value = float(ms)
    except (TypeError, ValueError):
        return None
    ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(value * 1000))
    return min(ts, CAP)


def sheet_items(base, sheet=None):
    out = []
    for r in table(base, "sheet_pages"):
        if sheet is not None and r["sheet"] != sheet:
            continue
        body = loads(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        items = data.get("items") if isinstance(data, dict) else None
        if not isinstance(items, list):
            continue
        for i, item in enumerate(items):
            out.append({"landing_id": r["landing_id"], "sheet": r["sheet"], "batch_id": r["batch_id"],
                        "page_no": r["page_no"], "position": i, "record_id": item.get("record_id"),
                        "fields": item.get("fields"), "last_modified": ms_to_ts(item.get("last_modified_time"))})
    return out


def path_get(value, steps):
    for step in steps:
        if isinstance(step, int):
            value = value[step] if isinstance(value, list) and len(value) > step else None
        else:
            if isinstance(value, list):
                value = value[0] if value else None
            value = value.get(step) if isinstance(value, dict) else None
        if value is None:
            return None
    return value


def as_text(value):
    if value is None or value == "" or value == [] or value == {}:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_num(value):
    if isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def as_int(value):
    n = as_num(value)
    if n is None:
        return None
    return int(n + 0.5) if n >= 0 else -int(-n + 0.5)


def upsert_last_non_null(rows, key, order, columns):
    """Apply rows in order; per key, each column keeps its last non-null value."""
    state = {}
    for r in sorted(rows, key=order):
        k = key(r)
        cur = state.setdefault(k, {c: None for c in columns})
        for c in columns:
            if r.get(c) is not None:
                cur[c] = r[c]
    return state
