"""Paths into loose JSON values held as ``VARIANT``.

Spreadsheet cells and API records may be scalars, objects or lists, and field names may contain dots,
spaces, '?' and accents. A path is a sequence of steps: a string steps into an object member (quoted, so
any name works) and an int steps into a list element. A member step that meets a list steps into the
list's first element first, as the sheet exports wrap many values in one-element lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = str | int


def _member(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def first_if_list(value: Column) -> Column:
    """The first element when ``value`` is a list, else ``value`` itself."""
    return F.coalesce(F.try_variant_get(value, "$[0]", "variant"), value)


def variant_path(value: Column, steps: Sequence[Step]) -> Column:
    """Follow ``steps`` into a ``VARIANT``; a missing step gives NULL."""
    current = value
    for step in steps:
        if isinstance(step, int):
            current = F.try_variant_get(current, f"$[{step}]", "variant")
        else:
            current = F.try_variant_get(first_if_list(current), _member(step), "variant")
    return current


def variant_text(value: Column) -> Column:
    """Text of a value: strings as they are, numbers and booleans as literals, lists and objects as JSON.

    An empty string, list or object reads as NULL, as does a JSON null.
    """
    text = F.try_variant_get(value, "$", "string")
    return F.when(~text.isin("", "[]", "{}"), text)


def variant_number(value: Column) -> Column:
    """A number as double; numeric text is parsed, anything else is NULL."""
    return F.try_variant_get(value, "$", "double")


def variant_long_rounded(value: Column) -> Column:
    """A number rounded half away from zero to a long; non-numbers are NULL."""
    return F.round(variant_number(value), 0).try_cast("bigint")


def json_path_text(json_text: Column, steps: Sequence[Step]) -> Column:
    """``variant_text`` of a path into JSON text; malformed JSON gives NULL."""
    return variant_text(variant_path(F.try_parse_json(json_text), steps))


def array_items_or_null(value: Column) -> Column:
    """A list value as ``array<variant>``; anything else (including '' and NULL) as NULL."""
    return F.try_variant_get(value, "$", "array<variant>")
