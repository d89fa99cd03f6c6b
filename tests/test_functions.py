"""Edge cases of the scalar rules on small frames built here (the values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.jsonpath import variant_path, variant_text
from tallyspark.functions.money import ads_ratio, is_closed, order_sales_base, status_change
from tallyspark.functions.text import (clean_identifier, creative_link, decode_account_status, ensure_prefix,
                                       post_link, query_param, resize_avatar_url, split_return_reason, team_with_prefix)
from tallyspark.functions.timefmt import business_day, epoch_ms_capped, funding_period, serial_date, to_epoch_ms
from tallyspark.plans.orders import status_transition_time, tag_ids


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("x")).collect()]


def test_epoch_ms_capped(spark):
    got = one(spark, epoch_ms_capped(F.col("v")), [(None,), (4102444800000,), (1704067200000,)], "v long")
    assert got == [None, dt.datetime(2038, 1, 1), dt.datetime(2024, 1, 1)]


def test_serial_date(spark):
    got = one(spark, serial_date(F.col("v")), [(45292.0,), (45292.5,), (None,)], "v double")
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 12), None]


def test_business_day_boundary(spark):
    got = one(spark, business_day(F.col("t")), [(dt.datetime(2024, 1, 1, 16, 59, 59),), (dt.datetime(2024, 1, 1, 17),)],
              "t timestamp_ntz")
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_funding_period(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 8)], "d date")
    start, length = funding_period(F.col("d"))
    got = [(r[0], r[1]) for r in df.select(start, length).collect()]
    mon, wed, fri = dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 5)
    assert got == [(mon, 2), (mon, 2), (wed, 2), (wed, 2), (fri, 3), (fri, 3), (fri, 3)]


def test_epoch_ms_of_dates(spark):
    assert one(spark, to_epoch_ms(F.col("d")), [(dt.date(2024, 1, 1),)], "d date") == [1704067200000]


def test_status_transition_first_in_array_order(spark):
    # Two matching transitions, the later one listed first: the first listed wins.
    hist = [((2, 3), dt.datetime(2024, 1, 5)), ((2, 3), dt.datetime(2024, 1, 3)), ((0, 2), dt.datetime(2024, 1, 2))]
    schema = "h array<struct<status:struct<old:int,new:int>,updated_at:timestamp_ntz>>"
    df = spark.createDataFrame([([{"status": {"old": o, "new": n}, "updated_at": t} for (o, n), t in hist],), (None,)], schema)
    got = df.select(status_transition_time(F.col("h"), 2, 3), status_transition_time(F.col("h"), None, 2)).collect()
    assert tuple(got[0]) == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 2))
    assert tuple(got[1]) == (None, None)


def test_tag_ids_and_exclusion(spark):
    schema = "t array<struct<id:bigint,name:string>>"
    rows = [([{"id": 64, "name": "x"}],), (None,), ([],), ([{"id": 640, "name": "y"}, {"id": None, "name": "z"}],)]
    ids = one(spark, tag_ids(F.col("t")), rows, schema)
    assert ids == [[64], [], [], [640]]
    kept = one(spark, ~F.array_contains(tag_ids(F.col("t")), 64), rows, schema)
    assert kept == [False, True, True, True]


def test_split_return_reason(spark):
    df = spark.createDataFrame([("a/b/c",), ("a",), (None,)], "r string")
    reason, detail = split_return_reason(F.col("r"))
    assert [tuple(r) for r in df.select(reason, detail).collect()] == [("a", "b"), ("a", None), (None, None)]


def test_query_param_decoding(spark):
    url = "https://x.test/p?utm_source=&utm_source=a+b&utm_term={{ad.name}}&utm_medium=%20&utm_medium=fb%2Fads"
    df = spark.createDataFrame([(url,), (None,), ("https://x.test/p",)], "u string")
    got = df.select(*[query_param(F.col("u"), p) for p in ("utm_source", "utm_term", "utm_medium", "utm_campaign")]).collect()
    assert tuple(got[0]) == ("a b", "{{ad.name}}", "fb/ads", None)
    assert tuple(got[1]) == (None, None, None, None)
    assert tuple(got[2]) == (None, None, None, None)


def test_creative_link_rules(spark):
    bodies = [
        # Non-empty link_data without a link never falls back to video_data.
        '{"object_story_spec":{"link_data":{"message":"m"},"video_data":{"call_to_action":{"value":{"link":"https://v.test"}}}}}',
        '{"object_story_spec":{"link_data":{},"video_data":{"call_to_action":{"value":{"link":"https://v.test"}}}}}',
        '{"asset_feed_spec":{"link_urls":[{"website_url":"https://f.test"}]}}',
        '{"object_story_spec":{"link_data":{"call_to_action":{"value":{"link":""}}}},"asset_feed_spec":{"link_urls":[{"website_url":"https://f.test"}]}}',
        '{}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.parse_json("b").alias("r"))
    link, origin = creative_link(F.col("r"))
    got = [tuple(r) for r in df.select(link, origin).collect()]
    assert got == [(None, None), ("https://v.test", "object_story_spec"), ("https://f.test", "asset_feed_spec"),
                   ("https://f.test", "asset_feed_spec"), (None, None)]


def test_post_link(spark):
    bodies = ['{"message":"see http://a.test then https://b.test/x?y=1 now"}',
              '{"message":"no link","call_to_action":{"value":{"link":""}}}',
              '{"message":"https://m.test","call_to_action":{"value":{"link":"https://c.test"}}}']
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.parse_json("b").alias("r"))
    assert [r[0] for r in df.select(post_link(F.col("r"))).collect()] == ["https://b.test/x?y=1", None, "https://c.test"]


def test_prefixes_and_identifiers(spark):
    df = spark.createDataFrame([("123",), ("act_9",), (None,)], "v string")
    assert [r[0] for r in df.select(ensure_prefix(F.col("v"), "act_")).collect()] == ["act_123", "act_9", None]
    teams = spark.createDataFrame([("Ember",), ("Team Ember",), ("Teamwork",), (None,)], "v string")
    assert [r[0] for r in teams.select(team_with_prefix(F.col("v"))).collect()] == ["Team Ember", "Team Ember", "Teamwork", None]
    ids = spark.createDataFrame([("123.0",), ("\t 45 ",), (None,)], "v string")
    assert [r[0] for r in ids.select(clean_identifier(F.col("v"))).collect()] == ["123", "45", None]


def test_avatar_and_status_names(spark):
    df = spark.createDataFrame([("https://i.test/a?image_size=72x72&x=1",)], "u string")
    assert df.select(resize_avatar_url(F.col("u"))).first()[0] == "https://i.test/a?image_size=500x500&x=1"
    codes = spark.createDataFrame([(1,), (202,), (5,), (None,)], "c int")
    assert [r[0] for r in codes.select(decode_account_status(F.col("c"))).collect()] == ["ACTIVE", "ANY_CLOSED", None, None]


def test_sales_rules(spark):
    df = spark.createDataFrame([(1000, 500, 10, 25000.0, "USD"), (1000, 500, None, 25000.0, "USD"), (1, 1, 0, 1.0, None)],
                               "cod long, tr long, fee long, rate double, ccy string")
    sales = order_sales_base(F.col("cod"), F.col("tr"), F.col("fee"), F.col("rate"), F.col("ccy"))
    assert [r[0] for r in df.select(sales).collect()] == [375010.0, None, 2.0]
    st = spark.createDataFrame([(0,), (6,), (7,), (None,), (3,)], "s int")
    assert [r[0] for r in st.select(is_closed(F.col("s"))).collect()] == [0, 0, 0, 1, 1]


def test_ads_ratio(spark):
    df = spark.createDataFrame([(None, None, 0.0), (None, None, None), (10.0, None, 20.0)], "fb double, gg double, s double")
    spend, ratio = ads_ratio(F.col("fb"), F.col("gg"), F.col("s"))
    assert [tuple(r) for r in df.select(spend, ratio).collect()] == [(0.0, 1.0), (0.0, 1.0), (10.0, 0.5)]


def test_status_change(spark):
    lost = "Mất quyền truy cập"
    df = spark.createDataFrame([(lost, None), ("ACTIVE", ""), (None, "ACTIVE"), ("ACTIVE", "DISABLED"), ("ACTIVE", "ACTIVE")],
                               "old string, new string")
    changed, status = status_change(F.col("old"), F.col("new"))
    got = [tuple(r) for r in df.select(changed, status).collect()]
    assert got == [(False, None), (True, lost), (True, "ACTIVE"), (True, "DISABLED"), (False, "ACTIVE")]


def test_variant_paths(spark):
    df = spark.createDataFrame([('{"Request No.":[{"text":"R1"}],"a.b":{"c":[1,2]},"e":"","l":[]}',)], "j string")
    v = F.parse_json("j")
    got = df.select(variant_text(variant_path(v, ["Request No.", "text"])), variant_text(variant_path(v, ["a.b", "c"])),
                    variant_text(variant_path(v, ["e"])), variant_text(variant_path(v, ["l"])),
                    variant_text(variant_path(v, ["missing", "x"]))).first()
    assert tuple(got) == ("R1", "[1,2]", None, None, None)


def test_valid_escapes_decode_beside_a_stray_percent_sign(spark):
    link = spark.range(1).select(F.lit("https://x.test/?utm_source=sale%2050%&utm_term=50%25+off").alias("url"))
    assert tuple(link.select(query_param(F.col("url"), "utm_source"), query_param(F.col("url"), "utm_term")).first()) == (
        "sale 50%", "50% off")
