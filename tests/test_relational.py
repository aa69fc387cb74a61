"""Join and set operators on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from kulima.operators import relational as r
from kulima.operators.columns import derive
from kulima.plans.indicators import dairy_output


def test_safe_left_join_never_fans_out(spark):
    left = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u2"), (4, None)], "row long, key string")
    right = spark.createDataFrame([("u1", 5, "a"), ("u1", 3, "b"), ("u1", 3, "c"), (None, 1, "z")],
                                  "key string, ts long, val string")
    out = r.safe_left_join(left, right, "key", "key", ["ts", "val"]).select("row", "val").orderBy("row").collect()
    assert [(x.row, x.val) for x in out] == [(1, "b"), (2, "b"), (3, None), (4, None)]


def test_update_join_and_sets(spark):
    base = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id long, s string, x double")
    upd = spark.createDataFrame([(1, None, 9.0), (3, "c", 3.0)], "id long, s string, x double")
    got = r.update_join(base, upd, "id", ["s", "x"]).orderBy("id").collect()
    assert [(g.id, g.s, g.x) for g in got] == [(1, "a", 9.0), (2, "b", 2.0)]
    twice = r.update_join(base, upd.union(upd).unionByName(upd.withColumn("x", F.lit(7.0))), "id", ["s", "x"])
    assert sorted(map(tuple, twice.collect())) == [(1, "a", 9.0), (2, "b", 2.0)]
    a = spark.createDataFrame([("x",), ("y",), ("y",)], "v string")
    b = spark.createDataFrame([("y",)], "v string")
    assert [x.v for x in r.set_difference(a, b).collect()] == ["x"]
    assert r.union_by_name([a, b.withColumn("w", F.lit(1))]).count() == 4
    assert r.keep_keys(a, b, "v").count() == 2 and r.exclude_keys(a, b, "v").count() == 1


def test_keep_first_takes_whole_first_row(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), ("j", 1, "only")], "key string, t long, v string")
    got = {x.key: x.v for x in r.keep_first(df, ["key"], ["t"]).collect()}
    assert got == {"k": "early", "j": "only"}


def test_derive_and_dairy(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert derive(df, ["a", "b"], lambda c: c * 10, suffix="_x").first().asDict() == {
        "a": 2.0, "b": 3.0, "a_x": 20.0, "b_x": 30.0}
    # made-up dairy answers for the test
    milk = spark.createDataFrame([(10.0, "kg", 1.0, 0.5, 100.0, 2.0, 300.0), (9999.0, "litres", 1.0, 0.5, None, None, None)],
                                 "milk_qty double, milk_unit string, milk_day_nr double, milk_price double, "
                                 "side double, sold double, animal_price double")
    cols = dairy_output(milk_price="milk_price", side_income_month="side", animals_sold="sold", animal_price="animal_price")
    got = milk.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert got[0].milk_kg_day == 10.0 and got[0].dairy_revenue == 10.0 * 365 * 0.5 + 1200.0 + 600.0
    assert got[1].milk_kg_day is None and got[1].dairy_revenue == 0.0
