"""Typed projection of spreadsheet records through declared mappings.

A mapping lists ``(column, path, kind)``. The path steps into the record's loose ``fields`` (see
:mod:`tallyspark.functions.jsonpath`); the kind types the value:

* ``text``  – text; lists and objects as JSON text
* ``num``   – number, else NULL
* ``int``   – number rounded half away from zero
* ``ms``    – epoch milliseconds to a naive UTC timestamp, capped
* ``serial`` – spreadsheet serial day number to a timestamp
* ``list``  – the raw list value, kept for exploding

Missing or empty values are NULL. The whole mapping becomes one ``select``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules
from tallyspark.functions.jsonpath import array_items_or_null, variant_long_rounded, variant_number, variant_path, variant_text
from tallyspark.functions.timefmt import epoch_ms_capped, ntz_lit, serial_date
from tallyspark.operators.upsert import collapse_versions, last_per_key
from tallyspark.sources.landed import sheet_records

Mapping = Sequence[tuple[str, Sequence[str | int], str]]

LAST_MODIFIED_FIELD = "Last Modified Date"


def typed_value(value: Column, kind: str, rules: BusinessRules = DEFAULT_RULES) -> Column:
    if kind == "text":
        return variant_text(value)
    if kind == "num":
        return variant_number(value)
    if kind == "int":
        return variant_long_rounded(value)
    if kind == "ms":
        return epoch_ms_capped(variant_number(value), rules.timestamp_cap)
    if kind == "serial":
        return serial_date(variant_number(value))
    if kind == "list":
        return array_items_or_null(value)
    raise ValueError(f"unknown field kind {kind!r}")


def project_mapping(records: DataFrame, mapping: Mapping, keep: Sequence[str] = ("record_id", "seq"),
                    rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One typed column per mapping entry, plus the ``keep`` columns of the records."""
    cols = [typed_value(variant_path(F.col("fields"), path), kind, rules).alias(name) for name, path, kind in mapping]
    return records.select(*[F.col(k) for k in keep], *cols)


def modified_after(records: DataFrame, as_of: dt.date, days: int, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Records whose 'Last Modified Date' field is strictly after 00:00 UTC of ``as_of - days``."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    modified = epoch_ms_capped(variant_number(variant_path(F.col("fields"), [LAST_MODIFIED_FIELD])), rules.timestamp_cap)
    return records.filter(modified > ntz_lit(start))


def load_sheet(pages: DataFrame, sheet: str, mapping: Mapping, keys: Sequence[str],
               columns: Sequence[str], recent: tuple[dt.date, int] | None = None,
               rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Project a sheet's records and upsert them in arrival order per ``keys``."""
    records = sheet_records(pages, sheet)
    if recent is not None:
        records = modified_after(records, recent[0], recent[1], rules)
    rows = project_mapping(records, mapping, rules=rules)
    others = [c for c in columns if c not in keys]
    return collapse_versions(rows, list(keys), "seq", others).select(*columns)


def latest_records(pages: DataFrame, sheet: str) -> DataFrame:
    """The latest version of each record of a sheet (whole record), by arrival order."""
    return last_per_key(sheet_records(pages, sheet), ["record_id"], "seq", ["fields", "last_modified"])
