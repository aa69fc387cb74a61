"""Expressions and stored tables on typed-in rows with hand-written results."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from kulima.functions import text
from kulima.plans.describe import describe_numbers
from kulima.plans.indicators import harvest_totals
from kulima.plans.patches import merge_corrections
from kulima.sources import versions
from kulima.sources.delivery import write_by_case, write_delivery
from kulima.sources.tables import SCHEMAS


def one(spark, value, expression, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expression(F.col("x"))).first()[0]


def test_consent_ignores_all_white_space(spark):
    assert [one(spark, v, text.consent_given) for v in ("yes\t", "\n Yes", "no", None)] == [True, True, False, False]


def test_names_and_buyer_texts(spark):
    assert one(spark, "\tAda  Obi ", text.name_key) == "ada obi"
    assert one(spark, "ABC !", text.normalize_text) == "abc"
    assert one(spark, "¿Quién|", text.normalize_text) == "quién"


def test_dates_with_one_digit(spark):
    day = datetime.date(2024, 2, 1)
    got = [one(spark, v, text.parse_dmy) for v in ("1/2/2024", "01.02.2024 10:30", "1-2-2024 9:15", "31/2/2024", "1/2/24")]
    assert got == [day, day, day, None, None]


def test_coordinates_of_any_size(spark):
    got = [one(spark, v, text.decimal_text, "double") for v in (0.0001, 123456789.5, -1.25, 1e300)]
    assert got == ["0.0001", "123456789.5", "-1.25", "1.0E300"]


def test_mean_counts_very_large_values(spark):
    rows = spark.createDataFrame([("k", v) for v in (1e300, 2.0, 4.0)], "k string, v double")
    row = describe_numbers(rows, ["k"], ["v"]).first()
    assert row["count"] == 3 and row["mean"] > 3e299


def interviews(spark, rows):
    """Made-up interviews from (submission_id, case_id, consent)."""
    names = SCHEMAS["interviews"].names
    full = [{**dict.fromkeys(names), "submission_id": i, "case_id": c, "consent": y, "farmer_name": "A"} for i, c, y in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], SCHEMAS["interviews"])


def test_withdrawn_consent_leaves_no_personal_data(spark, scratch_dir):
    out = f"{scratch_dir}/delivery"
    write_delivery(spark, interviews(spark, [(1, "007137", "yes"), (2, "b", "yes")]), out)
    manifest = write_delivery(spark, interviews(spark, [(1, "007137", "no")]), out)
    counts = {(r["case_id"], r["table_name"]): r["rows_written"] for r in manifest.collect()}
    assert counts == {("007137", "raw"): 1, ("007137", "anonymised"): 0, ("007137", "pii"): 0}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}_restricted/pii/parts")
    assert [r["farmer_name"] for r in stored.collect() if r["farmer_name"]] == ["A"]  # the other case's


def test_case_with_every_interview_dropped_is_gone(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    write_by_case(interviews(spark, [(1, "007137", "yes"), (2, "b", "yes")]), store)
    patch = [(1, 1, None, "consent", "drop", None, datetime.datetime(2024, 1, 1))]
    columns = {"correction_id": 0, "submission_id": 1, "repeat_no": 2, "column_name": 3, "op": 4, "value": 5, "entered_at": 6}
    schema = SCHEMAS["corrections"]
    rows = [tuple(p[columns[n]] if n in columns else "007137" for n in schema.names) for p in patch]
    merge_corrections(spark, spark.createDataFrame(rows, schema), store)
    left = versions.read(spark, store).collect()
    assert [(r["submission_id"], r["case_id"]) for r in left] == [(2, "b")]


def test_season_entered_twice_counts_once(spark, scratch_dir):
    names = ["row_index", "submission_id", "repeat_no", "season", "qty_produced", "unit_produced", "qty_sold", "unit_sold",
             "price", "price_unit"]
    rows = [
        (1, 7, 1, "Season 1", 100.0, "kg", 40.0, "kg", 2.0, "kg"),
        (2, 7, 2, "main season", 90.0, "kg", 40.0, "kg", 2.0, "kg"),  # season 1 once more
        (3, 7, 3, "season 2", 10.0, "kg", 5.0, "kg", 2.0, "kg"),
        (4, 7, 4, None, 1.0, "kg", 1.0, "kg", 2.0, "kg"),
    ]
    schema = SCHEMAS["harvest_rows"]
    full = [tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{scratch_dir}/harvest_rows.parquet")
    once = harvest_totals(spark, scratch_dir, once_per_season=True).first()
    assert (once["produced_kg"], once["revenue"]) == (111.0, 92.0)
    assert harvest_totals(spark, scratch_dir).first()["produced_kg"] == 201.0
