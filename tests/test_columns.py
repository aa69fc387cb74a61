"""Column-set operators and the multi-bundle reader on small made-up frames
and on the test bundles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kulima.operators import columns as c
from kulima.sources.tables import load_many, read_table


def test_resolve_and_select(spark):
    df = spark.createDataFrame([(1, "a", 2.0, "x")], "id long, pi_name string, cost_1 double, crop_other string")
    assert c.resolve(df, prefix="pi_") == ["pi_name"]
    assert c.resolve(df, regex=r"_\d+$") == ["cost_1"]
    assert c.resolve(df, types=["string"], exclude=["pi_name"]) == ["crop_other"]
    assert c.select_columns(df, drop=["pi_name"]).columns == ["id", "cost_1", "crop_other"]


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Crop Area ` long, `labour--other--` long, `q/` long, `q--opt1` long")
    assert c.normalize_names(df).columns == ["crop area", "labour_other2", "q"]
    clash = spark.createDataFrame([(1, 2)], "`A` long, `a ` long")
    with pytest.raises(ValueError):
        c.normalize_names(clash)


def test_rename_from_labels(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`How big is your farm?` long, `Practices/mulching` long, other long")
    labels = {"How big is your farm?": "farm_size", "Practices": "practices"}
    assert c.rename_from_labels(df, labels).columns == ["farm_size", "practices/mulching", "other"]
    pre = spark.createDataFrame([(1,)], "`How big is your farm? (acres)` long")
    assert c.rename_from_labels(pre, labels, mode="prefix").columns == ["farm_size"]
    assert c.rename_if_present(df, {"other": "x", "absent": "y"}).columns[-1] == "x"


def test_empty_columns_casts_and_codes(spark):
    df = spark.createDataFrame(
        [(1, None, "2,5", 9999.0, "I don't know"), (2, None, "abc", 3.0, "maize")],
        "id long, empty string, size string, amount double, crop string")
    assert c.empty_column_names(df) == ["empty"]
    assert "empty" not in c.drop_empty_columns(df).columns
    cast = c.cast_by_codebook(df, ["size"]).collect()
    assert cast[0]["size"] is None and cast[1]["size"] is None
    clean = c.null_answer_codes(df).orderBy("id").collect()
    assert clean[0]["amount"] is None and clean[0]["crop"] is None and clean[1]["crop"] == "maize"
    filled = c.fill_nulls(c.null_answer_codes(df), ["amount"]).orderBy("id").collect()
    assert filled[0]["amount"] == 0.0


def test_merge_other_and_recode(spark):
    # made-up answers for the test
    df = spark.createDataFrame([("a|b", "c", None), ("", None, "d"), (None, None, None)],
                               "labour string, labour_other string, labour_other2 string")
    got = [r["labour"] for r in c.merge_other(df).collect()]
    assert got == ["a|b|c", "d", None]
    r = spark.createDataFrame([(" Season_1",), ("short rains",), ("x",)], "s string")
    mapped = r.select(c.recode(F.regexp_replace("s", "_", " "), {"season 1": "season 1", "short rains": "season 2"},
                               default="other").alias("v")).collect()
    assert [x["v"] for x in mapped] == ["season 1", "season 2", "other"]


def test_split_repeats_and_sort(spark):
    # made-up inline repeat export
    df = spark.createDataFrame(
        [(1, 1, "yes", 5.0, None), (1, 2, None, 3.0, None), (1, 3, None, None, 2.0), (2, 1, "no", None, None)],
        "id long, repeat long, consent string, qty double, wage double")
    parts = c.split_repeats(df, "id", "repeat", {"harvest": ["qty"], "labour": ["wage"]})
    assert parts["parent"].count() == 2 and "qty" not in parts["parent"].columns
    assert parts["harvest"].count() == 2 and parts["labour"].count() == 1
    top = c.sort_rows(df, ["qty"], descending=True, limit=2).collect()
    assert [t["qty"] for t in top] == [5.0, 3.0]
    assert df.select(c.format_number(F.lit(1234567.125), 2).alias("s")).first()["s"] == "1234567.12"


def test_crosstab_complete(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "g string, h string")
    full = {(r["g"], r["h"]): r["n"] for r in c.crosstab(df, ["g", "h"], complete=True).collect()}
    assert full == {("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 1, ("b", "y"): 0}


def test_load_many_tags_rows(spark, small_dir, odd_dir):
    both = load_many(spark, {"small": small_dir, "odd": odd_dir}, "survey_cases", tag="bundle")
    got = {r["bundle"]: r["n"] for r in both.groupBy("bundle").count().withColumnRenamed("count", "n").collect()}
    assert got == {"small": read_table(spark, small_dir, "survey_cases").count(),
                   "odd": read_table(spark, odd_dir, "survey_cases").count()}


def test_decode_choices(spark, small_dir):
    iv = read_table(spark, small_dir, "interviews").select("submission_id", "case_id", "land_unit")
    ch = read_table(spark, small_dir, "choice_lists")
    out = c.decode_choices(iv, "land_unit", ch, "landunit")
    assert out.count() == iv.count() and "land_unit_label" in out.columns
    assert os.path.isdir(small_dir)


def test_load_many_reads_folder_tables(spark, small_dir, tmp_path):
    # a bundle whose table is a folder of part files, as Spark writes it
    read_table(spark, small_dir, "survey_cases").repartition(3).write.parquet(str(tmp_path / "survey_cases.parquet"))
    both = load_many(spark, {"parts": str(tmp_path), "file": small_dir}, "survey_cases")
    counts = {r["source"]: r["count"] for r in both.groupBy("source").count().collect()}
    n = read_table(spark, small_dir, "survey_cases").count()
    assert counts == {"parts": n, "file": n}


def test_bundle_staged_as_text_reads_back(spark, odd_dir, tmp_path):
    from kulima.sources.staged import write_staged
    from kulima.sources.tables import load_bundle

    names = ["interviews", "harvest_rows", "survey_cases"]
    for n in names:
        write_staged(read_table(spark, odd_dir, n), str(tmp_path / f"{n}.csv"))
    text = load_bundle(spark, str(tmp_path), names, fmt="csv")
    parquet = load_bundle(spark, odd_dir, names)
    for n in names:
        assert text[n].schema == parquet[n].schema
        assert text[n].exceptAll(parquet[n]).count() == 0 and parquet[n].exceptAll(text[n]).count() == 0
