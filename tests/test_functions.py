"""Table-driven checks of the column expressions, with NULLs and odd text."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from kulima import functions as K


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_kg_factor(spark):
    labels = ["kg", " KG ", "kgs", "kilogram", "Tonne", "tonnes", "quintal", "50 kg bag", "90kg bag",
              "2 bags of 50kg", "bags of 100kg", "2.5 kg tin", "bucket", "", None]
    want = [1.0, 1.0, 1.0, 1.0, 1000.0, 1000.0, 100.0, 50.0, 90.0, 100.0, 100.0, 2.5, None, None, None]
    assert _eval(spark, labels, K.kg_factor) == want
    assert _eval(spark, labels, lambda c: K.kg_factor(c)) == [
        r[0] for r in spark.createDataFrame([(v,) for v in labels], "v string").select(K.kg_factor("v")).collect()]


def test_parse_decimal(spark):
    raw = ["2.5", "2,5", " 3 ", "two", "9999", "", None, "1,234,5", "-1", ".5", "1e3"]
    want = [2.5, 2.5, 3.0, None, 9999.0, None, None, None, -1.0, 0.5, None]
    assert _eval(spark, raw, K.parse_decimal) == want


def test_no_codes_and_sums(spark):
    assert _eval(spark, [9999.0, 9998.0, 9997.0, 0.0, -5.0, None], K.no_codes, "double") == [
        None, None, None, 0.0, -5.0, None]
    df = spark.createDataFrame([(None, None), (1.0, None), (1.0, 2.0)], "a double, b double")
    got = df.select(K.sum_zero("a", "b").alias("z"), K.sum_or_null("a", "b").alias("n")).collect()
    assert [(r.z, r.n) for r in got] == [(0.0, None), (1.0, 1.0), (3.0, 3.0)]
    assert [r[0] for r in df.select(K.safe_ratio("b", "a")).collect()] == [None, None, 2.0]


def test_consent_gender_and_keys(spark):
    assert _eval(spark, ["yes", "Yes", "yes ", "no", None, "YES!"], K.consent_given) == [
        True, True, True, False, False, False]
    assert _eval(spark, ["Male", "m", " F", "female", "other", None], K.gender_group) == [
        "male", "male", "female", "female", "unknown", "unknown"]
    # a made-up name for the test
    assert _eval(spark, ["  Jane   DOE ", "", None], K.name_key) == ["jane doe", None, None]


def test_phone_forms(spark):
    # made-up phone numbers for the test
    df = spark.createDataFrame(
        [("0712 345 678",), ("712345678.0",), ("+254 712-345-678",), ("251712345678",), ("12345",), (None,)], "p string")
    got = df.select(K.phone_key("p", F.lit("254")).alias("k"), K.phone_national("p", F.lit("254")).alias("n")).collect()
    assert [r.k for r in got] == ["712345678", "712345678", "712345678", "712345678", None, None]
    assert [r.n for r in got] == ["0712345678", "0712345678", "0712345678", None, None, None]


def test_dates(spark):
    raw = ["01/03/2020", "31-12-2024 08:41", "29.02.2021", "2020-03-01", "", None]
    want = [datetime.date(2020, 3, 1), datetime.date(2024, 12, 31), None, None, None, None]
    assert _eval(spark, raw, K.parse_dmy) == want


def test_text_and_options(spark):
    assert _eval(spark, ["  The Co-op, Ltd.| ", "Other, please specify", "...", None], K.normalize_text) == [
        "the coop ltd", None, None, None]
    assert _eval(spark, ["a|b| a |", None, "x y"], lambda c: K.split_options(c)) == [["a", "b"], [], ["x y"]]
    assert _eval(spark, ["x y|z", " "], lambda c: K.split_options(c, r"[|\s]+")) == [["x", "y", "z"], []]
    assert _eval(spark, ["Season_1", "main season", "SHORT RAINS", "12 months", "winter", None], K.season_std) == [
        "season 1", "season 1", "season 2", "full year", None, None]


@pytest.mark.parametrize("unit,acres", [("acres", 2.0), (" Acre", 2.0), ("Hectares", 2.0 * 2.471),
                                        ("m2", 2.0 / 4047), ("decimals", 0.02), ("other", None), (None, None)])
def test_area_units(spark, unit, acres):
    df = spark.createDataFrame([(2.0, unit)], "a double, u string")
    got = df.select(K.to_acres("a", "u")).first()[0]
    assert (got is None and acres is None) or abs(got - acres) < 1e-12


def test_gps_text(spark):
    df = spark.createDataFrame([(1.5, 36.0), (None, 2.0), (None, None), (0.0001, -0.00002)], "a double, b double")
    assert [r[0] for r in df.select(K.gps_text("a", "b")).collect()] == ["1.5,36.0", "2.0", None, "0.0001,-0.00002"]


def test_value_bucket_orders_all_doubles(spark):
    from kulima.operators.ranking import value_bucket

    values = [float("-inf"), -1e300, -2.5, -1e-300, 0.0, 1e-300, 0.5, 0.5000001, 2.0, 1e300, float("inf")]
    got = _eval(spark, values, value_bucket, "double")
    assert got == sorted(got)


def test_practice_theme_scores(spark):
    from kulima.plans.indicators import practice_theme_scores

    # made-up practice answers for the test
    df = spark.createDataFrame([("mulching|Composting|mulching dont_know",), (None,), ("terracing other",)], "practices string")
    cols = practice_theme_scores({"soil": ("mulching", "composting"), "water": ("terracing",)})
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [(r.soil_n, r.soil_any, r.water_n, r.practices_total) for r in got] == [
        (2, True, 0, 2), (0, False, 0, 0), (0, False, 1, 1)]
