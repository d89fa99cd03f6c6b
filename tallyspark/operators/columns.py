"""Column-shaping helpers for landed rows whose fields vary between batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyspark.functions.timefmt import to_utc


def _has_path(schema: StructType, path: str) -> bool:
    node = schema
    for part in path.split("."):
        if not isinstance(node, StructType) or part not in node.fieldNames():
            return False
        node = node[part].dataType
    return True


def _path_type(schema: StructType, path: str):
    node = schema
    for part in path.split("."):
        node = node[part].dataType
    return node


def flatten_paths(df: DataFrame, paths: Mapping[str, str | None], booleans_as_int: bool = True,
                  enums: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Nested fields to top-level columns: ``{dotted.path: alias}``; a None alias swaps '.' for '_'.

    A missing parent gives a typed NULL instead of failing, booleans become 1/0 (NULL stays NULL) and an
    enum given in ``enums`` maps its names to numbers.
    """
    cols = []
    for path, alias in paths.items():
        name = alias or path.replace(".", "_")
        if not _has_path(df.schema, path):
            cols.append(F.lit(None).cast("string").alias(name))
            continue
        col = F.col(path)
        if booleans_as_int and isinstance(_path_type(df.schema, path), BooleanType):
            col = col.cast("int")
        if enums and path in enums:
            mapping = F.create_map(*[F.lit(x) for kv in enums[path].items() for x in kv])
            col = F.try_element_at(mapping, col.cast("string"))
        cols.append(col.alias(name))
    return df.select(*cols)


def select_known(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keep a whitelist of columns (absent ones become NULL text) and rename some of them."""
    renames = renames or {}
    out = []
    for c in columns:
        col = F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string")
        out.append(col.alias(renames.get(c, c)))
    return df.select(*out)


def coerce_columns(df: DataFrame, numeric: Sequence[str] = (), timestamps: Sequence[str] = (),
                   text: Sequence[str] = ()) -> DataFrame:
    """Bulk casts where unparseable values become NULL instead of failing the job."""
    exprs: dict[str, Column] = {}
    for c in numeric:
        exprs[c] = F.col(c).try_cast("double")
    for c in timestamps:
        exprs[c] = to_utc(F.col(c).cast("string"))
    for c in text:
        exprs[c] = F.col(c).cast("string")
    return df.withColumns(exprs)
