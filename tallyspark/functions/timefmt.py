"""Time conversions. Stored times are naive UTC (``timestamp_ntz``); the business day is UTC+7."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES


_MICROS_PER_DAY = 86_400_000_000


def ntz_lit(value: dt.datetime | dt.date) -> Column:
    """A naive UTC timestamp literal, independent of the session and Python time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def ntz_from_micros(micros: Column) -> Column:
    """Epoch microseconds to a naive UTC timestamp by interval arithmetic (no time zone involved)."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = (micros - days * F.lit(_MICROS_PER_DAY)).cast("decimal(18,0)") / F.lit(1_000_000)
    return ntz_lit(EPOCH) + F.make_dt_interval(days=days.cast("int"), secs=rest.cast("decimal(18,6)"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (naive timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_ms_capped(ms: Column, cap: dt.datetime = DEFAULT_RULES.timestamp_cap) -> Column:
    """Epoch milliseconds (long, double or numeric text) to naive UTC, capped at ``cap``; NULL stays NULL."""
    value = ms.cast("double")
    cap_ms = (cap - EPOCH).total_seconds() * 1000
    floor_ms = (dt.datetime(1, 1, 2) - EPOCH).total_seconds() * 1000
    micros = F.round(value * 1000, 0).try_cast("bigint")
    return (F.when(value > F.lit(cap_ms), ntz_lit(cap))
            .when(value >= F.lit(floor_ms), ntz_from_micros(micros)))


def serial_date(days: Column) -> Column:
    """Spreadsheet serial day number to a timestamp: 1900-01-01 plus (n - 2) days, fractions kept.

    The offset of two days is the spreadsheet convention (serial 1 is 1900-01-01 and the fictitious
    1900-02-29 exists), so serial 45292 is 2024-01-01; a fractional part is a time of day.
    """
    n = days.cast("double")
    whole = F.floor(n).try_cast("int")
    secs = F.round((n - F.floor(n)) * 86_400, 6).cast("decimal(18,6)")
    base = ntz_lit(dt.datetime(1900, 1, 1))
    return base + F.make_dt_interval(days=whole - F.lit(2), secs=secs)


# The ad platforms write offsets without a colon ('+0700'), which the ISO cast does not accept.
COMPACT_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"


_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def to_utc(text: Column) -> Column:
    """Timestamp text to naive UTC: text with an offset ('Z', '+07:00' or the platforms' '+0700') is
    converted to UTC; text without one is read as UTC already; unparseable text is NULL."""
    instant = F.coalesce(text.try_cast("timestamp"), F.try_to_timestamp(text, F.lit(COMPACT_OFFSET_FORMAT)))
    with_offset = ntz_from_micros(F.unix_micros(instant))
    return F.when(text.rlike(_OFFSET), with_offset).otherwise(text.try_cast("timestamp_ntz"))


def business_ts(ts: Column, hours: int = DEFAULT_RULES.business_hours_offset) -> Column:
    """A stored UTC time shifted by the fixed business offset."""
    return ts + F.make_dt_interval(hours=F.lit(hours))


def business_day(ts: Column, hours: int = DEFAULT_RULES.business_hours_offset) -> Column:
    """Business date of a stored UTC time: ``date(ts + hours)``."""
    return F.to_date(business_ts(ts, hours))


def to_epoch_ms(day: Column) -> Column:
    """A date to epoch milliseconds of its UTC midnight, as sheets expect dates."""
    return F.unix_date(day).cast("bigint") * F.lit(86_400_000)


def funding_period(day: Column) -> tuple[Column, Column]:
    """Funding period of a day: (start date, length). Mon–Tue start Monday (2 days), Wed–Thu start
    Wednesday (2 days), Fri–Sun start Friday (3 days)."""
    wd = F.weekday(day)  # Monday = 0
    offset = F.when(wd <= 1, wd).when(wd <= 3, wd - 2).otherwise(wd - 4)
    length = F.when(wd <= 3, F.lit(2)).otherwise(F.lit(3))
    return F.date_sub(day, offset), length
