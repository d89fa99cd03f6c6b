"""Column shaping and the soft-delete upsert on small rows built here (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import Row

from tallyspark.operators.columns import coerce_columns, flatten_paths, select_known
from tallyspark.operators.upsert import upsert_soft_delete


def test_flatten_paths(spark):
    df = spark.createDataFrame([Row(c=Row(id=1, manager=True, status="ENABLED")), Row(c=Row(id=2, manager=None, status="X"))])
    out = flatten_paths(df, {"c.id": "id", "c.manager": None, "c.status": "status_no", "c.missing.x": None},
                        enums={"c.status": {"ENABLED": 2}})
    assert out.columns == ["id", "c_manager", "status_no", "c_missing_x"]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 1, 2, None), (2, None, None, None)]


def test_select_known_and_coerce(spark):
    df = spark.createDataFrame([("1.5", "2024-01-27T05:00:00+0700", "x"), ("bad", "nope", None)], "spend string, t string, `a.b` string")
    out = select_known(df, ["spend", "t", "a.b", "absent"], {"a.b": "ab"})
    assert out.columns == ["spend", "t", "ab", "absent"]
    typed = coerce_columns(out, numeric=["spend"], timestamps=["t"])
    rows = [tuple(r)[:2] for r in typed.collect()]
    assert rows[0][0] == 1.5 and str(rows[0][1]) == "2024-01-26 22:00:00"
    assert rows[1] == (None, None)


def test_upsert_soft_delete(spark):
    stored = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k int, v string, updated_flag int")
    snap = spark.createDataFrame([(2, None, 1), (3, "c", 2)], "k int, v string, seq long")
    out = upsert_soft_delete(stored.drop("updated_flag"), snap, ["k"], "seq")
    assert sorted(map(tuple, out.collect())) == [(1, "a", -1), (2, "b", 0), (3, "c", 0)]
    empty = spark.createDataFrame([], "k int, v string, seq long")
    assert sorted(map(tuple, upsert_soft_delete(stored.drop("updated_flag"), empty, ["k"], "seq").collect())) == [(1, "a"), (2, "b")]
