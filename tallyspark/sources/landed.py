"""Split landed API pages into one row per record.

A landed page row holds one JSON response body. Bodies are parsed once into ``VARIANT`` and their record
lists exploded with positions, so (page id, position) gives every record its arrival order. Malformed
bodies yield no records; they never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timefmt import epoch_ms_capped

LOOKUP_KINDS = ("ads", "posts")


def _data_list(body: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(body), "$.data", "array<variant>")


def graph_records(pages: DataFrame, kinds=None) -> DataFrame:
    """Records of Graph cursor pages as ``VARIANT``, one row per ``data[]`` element.

    A valid body without a ``data`` list is one record at position 0; invalid JSON gives none.
    Columns: landing_id, kind, team, account_id, batch_id, fetched_at, position, record.
    """
    if kinds is not None:
        pages = pages.filter(F.col("kind").isin(*kinds))
    parsed = F.try_parse_json("body")
    data = F.try_variant_get(parsed, "$.data", "array<variant>")
    items = F.when(data.isNotNull(), data).when(parsed.isNotNull(), F.array(parsed))
    return pages.select("landing_id", "kind", "team", "account_id", "batch_id", "fetched_at",
                        F.posexplode(items).alias("position", "record"))


def graph_lookup_members(pages: DataFrame, kinds=LOOKUP_KINDS) -> DataFrame:
    """Members of multi-id lookup bodies ``{key: object}``, one row per top-level member.

    Columns: landing_id, kind, team, account_id, batch_id, fetched_at, position, member_key, record.
    An error body gives its ``error`` member; invalid JSON gives none.
    """
    members = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    return (pages.filter(F.col("kind").isin(*kinds))
            .select("landing_id", "kind", "team", "account_id", "batch_id", "fetched_at",
                    F.posexplode(members).alias("position", "member_key", "record")))


def entity_records(pages: DataFrame, kind: str) -> DataFrame:
    """Records of one Graph entity kind, from cursor pages or from lookup bodies.

    Cursor pages give their ``data[]`` elements; a lookup body (no ``data`` list) gives one record per
    member object that has an ``id``. Ordered by (landing_id, position) through ``seq``.
    """
    one_kind = pages.filter(F.col("kind") == kind)
    parsed = F.try_parse_json("body")
    data = F.try_variant_get(parsed, "$.data", "array<variant>")
    members = F.map_values(F.try_variant_get(parsed, "$", "map<string,variant>"))
    with_id = F.filter(members, lambda m: F.try_variant_get(m, "$.id", "string").isNotNull())
    items = F.when(data.isNotNull(), data).otherwise(with_id)
    return (one_kind.select("landing_id", "team", "account_id", "batch_id",
                            F.posexplode(items).alias("position", "record"))
            .withColumn("seq", F.struct("landing_id", "position")))


def pos_records(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Records of POS pages (``data[]``), one row per element with shop, page and position."""
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    return pages.select("landing_id", "kind", "shop_id", "batch_id", "page_no", "fetched_at",
                        F.posexplode(_data_list(F.col("body"))).alias("position", "record"))


def sheet_records(pages: DataFrame, sheet: str | None = None) -> DataFrame:
    """Items of spreadsheet pages: record_id, fields (``VARIANT``), last_modified and arrival ``seq``.

    ``seq`` orders records by (batch_id, page_no, position), the order in which later fetches
    overwrite earlier ones.
    """
    if sheet is not None:
        pages = pages.filter(F.col("sheet") == sheet)
    items = F.try_variant_get(F.try_parse_json("body"), "$.data.items", "array<variant>")
    exploded = pages.select("landing_id", "sheet", "batch_id", "page_no",
                            F.posexplode(items).alias("position", "item"))
    return exploded.select(
        "landing_id", "sheet", "batch_id", "page_no", "position",
        F.try_variant_get("item", "$.record_id", "string").alias("record_id"),
        F.try_variant_get("item", "$.fields", "variant").alias("fields"),
        epoch_ms_capped(F.try_variant_get("item", "$.last_modified_time", "double")).alias("last_modified"),
        F.struct("batch_id", "page_no", "position").alias("seq"),
    )


def graph_page_records(pages: DataFrame) -> DataFrame:
    """Cursor-page records of every kind but the lookups, with the record as JSON text."""
    kinds_col = F.col("kind")
    recs = graph_records(pages.filter(~kinds_col.isin(*LOOKUP_KINDS) | kinds_col.isNull()))
    return recs.select("landing_id", "kind", "team", "account_id", "batch_id",
                       F.col("position").cast("int").alias("position"), F.to_json("record").alias("record"))


def graph_lookup_records(pages: DataFrame) -> DataFrame:
    """Lookup-body members with the member value as JSON text."""
    recs = graph_lookup_members(pages)
    return recs.select("landing_id", "kind", "team", "member_key", F.to_json("record").alias("record"))


def pos_page_records(pages: DataFrame) -> DataFrame:
    """POS page records with the record as JSON text."""
    recs = pos_records(pages)
    return recs.select("landing_id", "kind", "shop_id", "batch_id", "page_no",
                       F.col("position").cast("int").alias("position"), F.to_json("record").alias("record"))


def sheet_page_records(pages: DataFrame) -> DataFrame:
    """Sheet items with the fields object as JSON text."""
    recs = sheet_records(pages)
    return recs.select("landing_id", "sheet", "batch_id", "page_no",
                       F.col("position").cast("int").alias("position"), "record_id",
                       F.to_json("fields").alias("fields"), "last_modified")
