"""Spreadsheet serial dates: decode the sheet fields that are typed as serial day numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timefmt import serial_date
from tallyspark.operators.upsert import last_per_key
from tallyspark.sources.landed import sheet_records

#: Fields typed as serial days, by sheet: first and last day of a promotion.
SERIAL_FIELDS = {"promo_calendar": ("Từ ngày", "Đến ngày")}
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DAYS_HELD = 100_000_000  # a timestamp holds about this many days to either side


def serial_date_cells(pages: DataFrame, serial_fields: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``sheet``, ``record_id``, ``field``, ``serial`` and ``decoded`` for each typed field of each sheet record.

    Only fields named in ``serial_fields`` are decoded, whatever other numbers a sheet holds. The latest version of
    a record counts. Numeric text counts as a number; a missing, blank or other cell gives NULL in both columns.
    """
    typed = SERIAL_FIELDS if serial_fields is None else serial_fields
    records = sheet_records(pages.filter(F.col("sheet").isin(*typed)))
    latest = last_per_key(records, ["sheet", "record_id"], "seq", ["fields"])
    names = F.create_map(*[x for sheet, own in typed.items() for x in (F.lit(sheet), F.array(*map(F.lit, own)))])
    cells = latest.select("sheet", "record_id", F.try_variant_get("fields", "$", "map<string,variant>").alias("cells"),
                          F.explode(F.try_element_at(names, "sheet")).alias("field"))
    text = F.try_variant_get(F.try_element_at("cells", "field"), "$", "string")
    serial = F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))
    return cells.select("sheet", "record_id", "field", serial.alias("serial")).withColumn(
        "decoded", F.when(F.abs("serial") < DAYS_HELD, serial_date(F.col("serial"))))
