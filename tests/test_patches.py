"""Corrections merge against a row-by-row fold written in plain Python."""

from __future__ import annotations

import math
import os

import pandas as pd

from kulima.plans import patches

NUMERIC = {"crop_area", "hh_size", "livestock_income"}


def _num(v):
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def _fmt(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return repr(float(v)) if isinstance(v, float) else str(v)


def expected(root: str) -> pd.DataFrame:
    iv = pd.read_parquet(os.path.join(root, "interviews.parquet"))
    co = pd.read_parquet(os.path.join(root, "corrections.parquet"))
    co = co[(co["op"] == "drop") | co["column_name"].isin(patches.PATCHABLE)]  # a drop counts whatever column it names
    co = co.sort_values(["entered_at", "correction_id"])
    rows = {r["submission_id"]: dict(r) for r in iv.to_dict("records")}
    dropped = set()
    for p in co.to_dict("records"):
        row = rows.get(p["submission_id"])
        if row is None:
            continue
        c, op, val = p["column_name"], p["op"], p["value"]
        if op == "set":
            row[c] = _num(val) if c in NUMERIC else val
        elif op == "null":
            row[c] = None
        elif op == "scale" and c in NUMERIC:
            cur, f = _num(row[c]), _num(val)
            row[c] = None if cur is None or f is None else cur * f
        elif op == "copy" and val in iv.columns:
            src = row[val]
            row[c] = _num(src) if c in NUMERIC else _fmt(src)
        elif op == "drop":
            dropped.add(p["submission_id"])
    out = [r for k, r in rows.items() if k not in dropped]
    return pd.DataFrame(out)[["submission_id", *patches.PATCHABLE]]


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_corrections_merge_matches_fold(spark, odd_dir, scratch_dir):
    got = patches.corrections_merge(spark, odd_dir, store=os.path.join(scratch_dir, "store")).toPandas()
    want = expected(odd_dir)
    assert len(got) == len(want)
    g = got.set_index("submission_id").sort_index()
    w = want.set_index("submission_id").sort_index()
    assert list(g.index) == list(w.index)
    for c in patches.PATCHABLE:
        for k, a, b in zip(g.index, g[c].tolist(), w[c].tolist()):
            assert _same(a, b), (k, c, a, b)


def test_corrections_merge_small(spark, small_dir, scratch_dir):
    got = patches.corrections_merge(spark, small_dir, store=os.path.join(scratch_dir, "store")).toPandas()
    assert len(got) == len(expected(small_dir))


def test_harvest_patches_match_fold(spark, odd_dir, scratch_dir):
    """Every row against a fold over the raw tables in plain Python."""
    harvest = pd.read_parquet(os.path.join(odd_dir, "harvest_rows.parquet")).drop_duplicates("row_index")
    co = pd.read_parquet(os.path.join(odd_dir, "corrections.parquet")).sort_values(["entered_at", "correction_id"])
    dropped = set(co[co["op"] == "drop"]["submission_id"])
    co = co[co["op"] != "drop"]
    want = {}
    for row in harvest.to_dict("records"):
        if row["submission_id"] in dropped:
            continue
        n = 0
        for p in co[(co["submission_id"] == row["submission_id"]) & (co["repeat_no"] == row["repeat_no"])].to_dict("records"):
            c, op, v = p["column_name"].lower(), p["op"], p["value"]
            if c not in ("qty_sold", "price", "unit_sold"):
                continue
            n += 1
            number = c != "unit_sold"
            if op == "set":
                row[c] = _num(v) if number else v
            elif op == "null":
                row[c] = None
            elif op == "scale" and number:
                row[c] = None if _num(row[c]) is None or _num(v) is None else row[c] * _num(v)
            elif op == "copy" and v in row and v.startswith("unit") != number and v.startswith(("qty", "unit", "price")):
                row[c] = row[v]
        want[row["row_index"]] = (row["qty_sold"], row["price"], row["unit_sold"], n)
    got = patches.harvest_corrections(spark, odd_dir, scratch_dir).collect()
    assert len(got) == len(want) and sum(n for *_, n in want.values()) > 5
    for r in got:
        assert all(_same(a, b) for a, b in zip((r["qty_sold"], r["price"], r["unit_sold"], r["n_patches"]), want[r["row_index"]])), r
    unmatched = spark.read.parquet(os.path.join(scratch_dir, "unmatched"))
    assert unmatched.join(spark.createDataFrame(harvest[["submission_id", "repeat_no"]].dropna()), ["submission_id", "repeat_no"]).isEmpty()
