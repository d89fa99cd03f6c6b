"""Join helpers: interval predicates."""

from __future__ import annotations

from pyspark.sql import Column


def in_half_open(day: Column, start: Column, end: Column) -> Column:
    """``start <= day < end``; a NULL bound never matches."""
    return (start <= day) & (day < end)
