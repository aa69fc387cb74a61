"""Sampling jobs: exact sizes, reproducibility and independence from layout.

The draws are random by design, so they are checked against brute-force
counts computed in pandas from the same roster."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from kulima.plans import sampling as smp


def _roster(root: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, "farmer_roster.parquet"))


def _cert(v) -> str:
    v = (v or "").strip().lower() if isinstance(v, str) else ""
    return v if v in ("yes", "no") else "unknown"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_seeded_shuffle_is_a_permutation_per_case(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = smp.seeded_shuffle(spark, root, seed=7).toPandas()
    r = _roster(root)
    assert len(got) == len(r) and got["roster_id"].is_unique
    for case, g in got.groupby("case_id"):
        assert sorted(g["position"]) == list(range(1, len(g) + 1))
    again = smp.seeded_shuffle(spark, root, seed=7).toPandas()
    other = smp.seeded_shuffle(spark, root, seed=8).toPandas()
    key = ["roster_id"]
    assert got.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert not got.sort_values(key)["position"].reset_index(drop=True).equals(
        other.sort_values(key)["position"].reset_index(drop=True))


def test_seeded_shuffle_ignores_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = smp.seeded_shuffle(spark, small_dir, seed=11).toPandas().sort_values("roster_id").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = smp.seeded_shuffle(spark, small_dir, seed=11).toPandas().sort_values("roster_id").reset_index(drop=True)
    assert a.equals(b)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stratified_sample_has_exact_sizes(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = smp.stratified_sample(spark, root, n=3, seed=5).toPandas()
    r = _roster(root)
    r["stratum"] = r["certified"].map(_cert)
    sizes = r.groupby(["case_id", "stratum"]).size()
    drawn = got.groupby(["case_id", "stratum"]).size()
    for k, size in sizes.items():
        assert drawn.get(k, 0) == min(3, size)
    assert got["roster_id"].is_unique
    assert set(got["roster_id"]) <= set(r["roster_id"])


def test_thinned_villages_keeps_one_per_shared_village(spark, odd_dir):
    got = smp.thinned_villages(spark, odd_dir, seed=3).toPandas()
    r = _roster(odd_dir)
    r["v"] = r["village"].str.strip().str.lower()
    r["l"] = r["list_name"].str.strip().str.lower()
    for (case, v), g in r.groupby(["case_id", "v"], dropna=False):
        kept = got[(got["case_id"] == case) & ((got["village"] == v) if isinstance(v, str) else got["village"].isna())]
        if g["l"].nunique(dropna=False) == 1:
            assert len(kept) == len(g)
        else:
            assert len(kept) == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_constrained_sample_meets_shares_or_reports_failure(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = smp.constrained_sample(spark, root, n=5, max_attempts=40, seed=9).toPandas()
    r = _roster(root).set_index("roster_id")
    assert set(got["case_id"]) == set(r["case_id"])
    for case, g in got.groupby("case_id"):
        if g["roster_id"].isna().all():
            assert len(g) == 1 and g["attempt"].isna().all()
            continue
        assert g["attempt"].nunique() == 1
        rows = r.loc[g["roster_id"].astype("int64")]
        assert len(rows) == min(5, (r["case_id"] == case).sum())
        female = rows["gender"].fillna("").str.strip().str.lower().isin(["female", "f"]).mean()
        cert = (rows["certified"].fillna("").str.strip().str.lower() == "yes").mean()
        assert female >= 0.30 and cert >= 0.47


def test_panel_top_up(spark, small_dir, scratch_dir):
    got = smp.panel_link_and_top_up(spark, small_dir, out=scratch_dir, per_stratum=2, seed=1).toPandas()
    assert got["roster_id"].is_unique
    flagged = smp.recurring_roster(spark, small_dir).toPandas()
    rec = flagged[flagged["recurring"]]
    assert set(rec["roster_id"]) <= set(got["roster_id"])
    pool = flagged[~flagged["recurring"]].groupby(["case_id", "stratum_gender"]).size()
    drawn = got[~got["recurring"]].groupby(["case_id", "stratum_gender"]).size()
    for k, size in pool.items():
        assert drawn.get(k, 0) == min(2, size)
    assert os.path.isdir(os.path.join(scratch_dir, "recurring")) and os.path.isdir(os.path.join(scratch_dir, "top_up"))


def test_an_attempt_draws_distinct_positions_evenly(spark):
    sizes = [1, 2, 119, 120, 121, 1000, smp.STEPS[3], smp.STEPS[3] * smp.STEPS[4], 10**12]
    cases = spark.createDataFrame([(str(s), s) for s in sizes], "case_id string, _size long")
    got = smp.drawn_positions(cases, 1, 200, 120, seed=5).toPandas()
    for (case, _), g in got.groupby(["case_id", "attempt"]):
        assert g["position"].is_unique and len(g) == min(120, int(case)) and g["position"].between(1, int(case)).all()
    assert got.groupby(["case_id", "attempt"]).ngroups == 200 * len(sizes)
    thousand = got[got["case_id"] == "1000"]["position"].value_counts()
    assert len(thousand) == 1000 and thousand.max() < 60  # 24 draws each on average
    again = smp.drawn_positions(cases.repartition(7), 1, 200, 120, seed=5).toPandas()
    order = ["case_id", "attempt", "position"]
    assert again.sort_values(order)[order].values.tolist() == got.sort_values(order)[order].values.tolist()
