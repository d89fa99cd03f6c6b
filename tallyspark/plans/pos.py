"""POS dimension tables from landed source and tag pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_RULES, BusinessRules
from tallyspark.functions.jsonpath import variant_text
from tallyspark.functions.text import clean_identifier, null_tokens, strip_ws
from tallyspark.functions.timefmt import to_utc
from tallyspark.operators.upsert import collapse_versions, last_non_null
from tallyspark.sources.landed import pos_records

SOURCE_COLUMNS = ("id", "shop_id", "name", "custom_id", "link_source_id", "parent_id", "project_id",
                  "inserted_at", "updated_at")
SOURCE_KEYS = ("id", "shop_id")


def _rec_text(name: str) -> Column:
    return variant_text(F.try_variant_get(F.col("record"), f'$["{name}"]', "variant"))


def source_rows(pages: DataFrame) -> DataFrame:
    """Cleaned order-source records with their snapshot (``batch_id``) and arrival order ``seq``."""
    recs = pos_records(pages, "order_sources")
    shop = F.coalesce(_rec_text("shop_id"), F.col("shop_id").cast("string"))
    return recs.select(
        clean_identifier(_rec_text("id")).alias("id"),
        strip_ws(shop).alias("shop_id"),
        strip_ws(_rec_text("name")).alias("name"),
        strip_ws(_rec_text("custom_id")).alias("custom_id"),
        clean_identifier(_rec_text("link_source_id")).alias("link_source_id"),
        clean_identifier(_rec_text("parent_id")).alias("parent_id"),
        strip_ws(_rec_text("project_id")).alias("project_id"),
        to_utc(strip_ws(_rec_text("inserted_at"))).alias("inserted_at"),
        to_utc(strip_ws(_rec_text("updated_at"))).alias("updated_at"),
        F.col("batch_id"),
        F.struct(F.col("batch_id"), F.col("landing_id"), F.col("position")).alias("seq"),
    )


def placeholder_sources(spark, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """The fixed rows every snapshot carries under the placeholder shop: no source, UTM row without a
    source, and an advertised page not linked to POS."""
    rows = F.array(*[F.struct(F.lit(sid).alias("id"), F.lit(rules.placeholder_shop).alias("shop_id"), F.lit(name).alias("name"))
                     for sid, name in rules.placeholder_sources])
    df = spark.range(1).select(F.inline(rows))
    for c in SOURCE_COLUMNS[3:]:
        df = df.withColumn(c, F.lit(None).cast("timestamp_ntz" if c.endswith("_at") else "string"))
    return df


def pos_order_sources_load(pages: DataFrame, stored: DataFrame | None = None,
                           rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Apply every source snapshot in order with a soft-delete flag.

    Values: the last non-null per column over all snapshots (and ``stored``). Flag: 0 for keys in the
    latest snapshot that has records, -1 for every other key; a snapshot without records changes no
    flag. Values and flag come from one keyed aggregation; the latest snapshot id is a scalar
    subquery, so no rows move to the Spark driver.
    """
    spark = pages.sparkSession
    rows = source_rows(pages)
    latest_batch = rows.select(F.max("batch_id")).scalar()
    marked = rows.withColumn("_seen", (F.col("batch_id") == latest_batch).cast("int"))
    lowest = F.struct(F.lit(-1).cast("bigint").alias("batch_id"), F.lit(-1).cast("bigint").alias("landing_id"),
                      F.lit(-1).alias("position"))
    fixed = placeholder_sources(spark, rules).withColumn("seq", lowest).withColumn("_seen", F.lit(1))
    union = marked.select(*SOURCE_COLUMNS, "seq", "_seen").unionByName(fixed.select(*SOURCE_COLUMNS, "seq", "_seen"))
    union = union.withColumn("_kept", F.lit(None).cast("int"))
    if stored is not None:
        before_all = F.struct(F.lit(-2).cast("bigint").alias("batch_id"), F.lit(-2).cast("bigint").alias("landing_id"),
                              F.lit(-2).alias("position"))
        before = stored.select(*SOURCE_COLUMNS, F.col("updated_flag").cast("int").alias("_kept"))
        union = before.withColumn("seq", before_all).withColumn("_seen", F.lit(0)).unionByName(union)
    values = [last_non_null(c, F.col("seq")) for c in SOURCE_COLUMNS[2:]]
    kept = F.max("_kept").alias("_kept")  # the stored flag, which counts while no snapshot has records
    out = union.groupBy(*SOURCE_KEYS).agg(*values, F.max("_seen").alias("_seen"), kept)
    flag = F.when(F.col("_seen") == 1, F.lit(0)).when(latest_batch.isNull(), F.coalesce("_kept", F.lit(-1))).otherwise(
        F.lit(-1)).alias("updated_flag")
    return out.select(*SOURCE_COLUMNS, flag)


TAG_COLUMNS = ("shop_id", "tag_id", "tag_name", "group_id", "group_name")


def pos_tags_load(pages: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """One row per (shop, tag, group); a tag without groups keeps one row with NULL group."""
    recs = pos_records(pages, "tags")
    groups = F.try_variant_get(F.col("record"), "$.groups", "array<variant>")
    exploded = recs.select("shop_id", "record", "landing_id", "position",
                           F.posexplode_outer(groups).alias("group_pos", "grp"))
    rows = exploded.select(
        F.col("shop_id").cast("string").alias("shop_id"),
        F.try_variant_get("record", "$.id", "bigint").alias("tag_id"),
        null_tokens(_rec_text("name"), rules.null_tokens).alias("tag_name"),
        F.try_variant_get("grp", "$.id", "bigint").alias("group_id"),
        null_tokens(variant_text(F.try_variant_get("grp", "$.name", "variant")), rules.null_tokens).alias("group_name"),
        F.struct("landing_id", "position", "group_pos").alias("seq"),
    )
    return collapse_versions(rows, ["shop_id", "tag_id", "group_id"], "seq", ["tag_name", "group_name"]).select(*TAG_COLUMNS)
