"""Row repairs on small made-up frames, NULLs included."""

from __future__ import annotations

from pyspark.sql import functions as F

from kulima.operators import repair


def _df(spark):
    return spark.createDataFrame([(5.0, 3.0), (2.0, 4.0), (None, 1.0), (3.0, None)], "sold double, produced double")


def test_enforce_order(spark):
    def rows(df):
        return [(r["sold"], r["produced"], r["sold_repaired"]) for r in df.collect()]
    assert rows(repair.enforce_order(_df(spark), "sold", "produced", "cap")) == [
        (3.0, 3.0, True), (2.0, 4.0, False), (None, 1.0, False), (3.0, None, False)]
    assert rows(repair.enforce_order(_df(spark), "sold", "produced", "swap"))[0] == (3.0, 5.0, True)
    assert rows(repair.enforce_order(_df(spark), "sold", "produced", "raise"))[0] == (5.0, 5.0, True)
    assert rows(repair.enforce_order(_df(spark), "sold", "produced", "null"))[0] == (None, 3.0, True)


def test_mask_and_rescale(spark):
    df = spark.createDataFrame([(None, 2.0, 3.0, 4.0), (10.0, 2.0, 3.0, 4.0), (10.0, None, 8.0, 4.0)],
                               "sales double, labour double, inputs double, farm double")
    masked = repair.mask_dependents(df, F.col("sales").isNotNull(), ["labour", "inputs"]).collect()
    assert (masked[0]["labour"], masked[0]["inputs"]) == (None, None) and masked[1]["labour"] == 2.0
    scaled = repair.rescale_parts(df, ["labour", "inputs"], F.col("farm")).collect()
    assert abs(scaled[0]["labour"] - 1.6) < 1e-12 and abs(scaled[0]["inputs"] - 2.4) < 1e-12
    assert scaled[2]["labour"] == 0.0 and abs(scaled[2]["inputs"] - 4.0) < 1e-12


def test_bucketize(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.99,), (5.0,), (-1.0,), (None,)], "x double")
    left = repair.bucketize("x", [0, 1, 5, float("inf")], ["<1", "1-5", "5+"])
    right = repair.bucketize("x", [0, 1, 5, float("inf")], ["<=1", "1-5", ">5"], closed="right")
    got = df.select(left.alias("l"), right.alias("r")).collect()
    assert [r.l for r in got] == ["<1", "1-5", "1-5", "5+", None, None]
    assert [r.r for r in got] == [None, "<=1", "1-5", "1-5", None, None]
