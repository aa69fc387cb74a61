"""Whole jobs and handoffs: properties that hold whatever the data."""

from __future__ import annotations

import os

import pandas as pd

from kulima.plans import handoff, pipelines
from kulima.plans.codebook import NO_QUESTION
from kulima.sources import versions
from kulima.sources.tables import PERSONAL_COLUMNS
from tests.compare import compare, duck_tables


def _interviews(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "interviews.parquet"))


def _files(spark, *path: str):
    """All rows that lie in the files of a folder, whether a table still counts them or not."""
    return spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(*path))


def test_staged_handoff_is_exact(spark, odd_dir, scratch_dir):
    got = handoff.staged_handoff(spark, odd_dir, folder=os.path.join(scratch_dir, "csv"))
    compare(got, duck_tables(odd_dir), "SELECT submission_id, phone, farmer_name, farm_size_raw, buyer_text, "
                                       "interview_date FROM interviews")
    assert any(f.endswith(".csv") for f in os.listdir(os.path.join(scratch_dir, "csv")))


def test_intake_quarantines_and_reruns(spark, odd_dir, scratch_dir):
    first = handoff.intake_interviews(spark, odd_dir, out=scratch_dir).toPandas()
    again = handoff.intake_interviews(spark, odd_dir, out=scratch_dir).toPandas()
    assert len(first) == len(again)
    iv = _interviews(odd_dir)
    cases = set(pd.read_parquet(os.path.join(odd_dir, "survey_cases.parquet"))["case_id"])
    valid = iv[iv["case_id"].isin(cases) & (iv["uuid"].fillna("").str.strip() != "")]
    assert sorted(first["submission_id"]) == sorted(valid["submission_id"])
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).toPandas()
    assert len(quarantine) == len(iv) - len(valid)
    assert quarantine["reason"].notna().all()
    for part in os.scandir(os.path.join(scratch_dir, "valid", "parts")):
        assert any(d.startswith("case_id=") for d in os.listdir(part))


def test_write_delivery_manifest_and_privacy(spark, odd_dir, scratch_dir):
    manifest = handoff.write_delivery(spark, odd_dir, out=scratch_dir).toPandas()
    iv = _interviews(odd_dir)
    ok = iv["consent"].fillna("").str.strip().str.lower() == "yes"
    for case, g in iv.groupby("case_id"):
        m = manifest[manifest["case_id"] == case].set_index("table_name")["rows_written"]
        assert m["raw"] == len(g)
        assert m["anonymised"] == ok[g.index].sum() == m["pii"]
    anon = _files(spark, scratch_dir, "delivery", "anonymised", "parts")
    assert not set(anon.columns) & set(PERSONAL_COLUMNS)
    # a rerun replaces each case instead of adding rows
    again = handoff.write_delivery(spark, odd_dir, out=scratch_dir).toPandas()
    assert again.sort_values(["case_id", "table_name"]).reset_index(drop=True).equals(
        manifest.sort_values(["case_id", "table_name"]).reset_index(drop=True))


def test_clean_and_deliver(spark, small_dir, scratch_dir):
    clean = pipelines.clean_and_deliver(spark, small_dir, out=scratch_dir).toPandas()
    assert not set(clean.columns) & {*PERSONAL_COLUMNS, "roster_id"}
    for folder in os.listdir(os.path.join(scratch_dir, "delivery")):
        if folder != "descriptives":
            parts = ("parts",) if folder == "clean" else ()
            assert not set(_files(spark, scratch_dir, "delivery", folder, *parts).columns) & set(PERSONAL_COLUMNS)
    corrections = pd.read_parquet(os.path.join(small_dir, "corrections.parquet"))
    assert not set(corrections.loc[corrections["op"] == "drop", "submission_id"]) & set(clean["submission_id"])
    assert clean["submission_id"].is_unique
    sizes = clean["farm_size"].dropna()
    assert (sizes >= 0).all() and not sizes.isin([9999.0, 9998.0, 9997.0]).any()
    iv = _interviews(small_dir)
    consenting = iv[iv["consent"].fillna("").str.strip().str.lower() == "yes"]
    assert len(clean) <= consenting["uuid"].nunique()
    pii = versions.read(spark, os.path.join(scratch_dir, "restricted", "pii")).toPandas()
    assert sorted(pii["submission_id"]) == sorted(clean["submission_id"])
    for t in ("numeric", "single_choice", "multi_choice", "promoter_score"):
        assert spark.read.parquet(os.path.join(scratch_dir, "delivery", "descriptives", t)).count() > 0
    book = spark.read.parquet(os.path.join(scratch_dir, "delivery", "codebook")).toPandas()
    assert book["label"].notna().all()
    # Only answers that the case's own form does not list can lack a question.
    assert set(book.loc[book["label"] == NO_QUESTION, "name"]) <= set(_interviews(small_dir).columns)
    assert set(book["name"]) == set(clean.columns) - {"case_id"}


def test_field_monitoring_has_one_row_per_kept_submission(spark, odd_dir):
    got = pipelines.field_monitoring_table(spark, odd_dir).toPandas()
    iv = _interviews(odd_dir)
    co = pd.read_parquet(os.path.join(odd_dir, "corrections.parquet"))
    drops = set(co.loc[co["op"] == "drop", "submission_id"])
    assert sorted(got["submission_id"]) == sorted(set(iv["submission_id"]) - drops)


def test_cross_case_alignment_uses_library_names(spark, small_dir):
    got = pipelines.cross_case_alignment(spark, small_dir).toPandas()
    assert set(got["unit"].dropna()) <= {"hectares", "local", "kg"}
    assert got["value"].notna().any()
    assert got.groupby(["case_id", "submission_id", "case_variable"]).size().max() == 1
