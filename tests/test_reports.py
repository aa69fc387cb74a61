"""Added reports: checked against the per-farmer indicators computed
separately and against reference SQL."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from kulima.plans import indicators as ind
from kulima.plans import quality as q
from kulima.plans import reports
from tests.compare import compare, duck_tables


def _group(g):
    g = (g or "").strip().lower() if isinstance(g, str) else ""
    return "male" if g in ("male", "m") else "female" if g in ("female", "f") else "unknown"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_income_by_gender_matches_farmer_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = reports.income_by_gender(spark, root).toPandas().set_index(["case_id", "group"])
    f = ind.living_income_benchmark_columns(spark, root, ind.farm_incomes(spark, root)).toPandas()
    f = f[f["consent"].fillna("").str.strip().str.lower() == "yes"]
    f = pd.concat([f.assign(group="all farmers"), f.assign(group=f["gender"].map(_group))])
    for (case, group), g in f.groupby(["case_id", "group"]):
        row = got.loc[(case, group)]
        assert row["n_farmers"] == len(g)
        for col, src in (("median_crop_income", "crop_income"), ("median_household_income", "household_income")):
            want = g[src].dropna().median()
            if math.isnan(want):
                assert row[col] is None or math.isnan(row[col])
            else:
                assert math.isclose(row[col], want, rel_tol=1e-9, abs_tol=1e-9)
    assert len(got) == f.groupby(["case_id", "group"]).ngroups


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_enumerator_quality(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(q.enumerator_quality(spark, root), duck_tables(root), q.ENUMERATOR_QUALITY_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_side_selling(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(reports.side_selling(spark, root), duck_tables(root), reports.SIDE_SELLING_SQL)
