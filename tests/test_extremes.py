"""Every job runs on a bundle with extreme values planted in it: empty
labels, zero rates, huge and negative amounts, blank keys.  Spark runs with
ANSI semantics, so a division by zero or a bad cast would fail the job."""

from __future__ import annotations

import inspect
import os

import pandas as pd
import pytest

from kulima.plans import (
    cleaning, codebook, describe, handoff, indicators, linking, patches, pipelines, quality, reports, rollups, sampling,
)

MODULES = (cleaning, codebook, describe, handoff, indicators, linking, patches, pipelines, quality, reports, rollups,
           sampling)


def _jobs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            returns = inspect.signature(fn).return_annotation
            if returns == "DataFrame" and [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out.append(fn)
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def extreme_dir(small_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("extreme")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            pd.read_parquet(os.path.join(small_dir, f), dtype_backend="pyarrow").to_parquet(os.path.join(root, f), index=False)

    def edit(name, fn):
        path = os.path.join(root, f"{name}.parquet")
        df = pd.read_parquet(path, dtype_backend="pyarrow")
        fn(df)
        df.to_parquet(path, index=False)

    def cases(df):
        df.loc[0, ["ref_equiv", "usd_rate", "benchmark_month"]] = [0.0, 0.0, 1e12]

    def book(df):
        df.loc[0, "label"] = ""
        df.loc[1, "label"] = None

    def interviews(df):
        # made-up extreme answers for the test
        df.loc[0, ["crop_area", "livestock_income", "hh_size", "birth_year"]] = [1e300, -1e300, -5.0, 1e18]
        df.loc[1, ["farm_size_raw", "land_unit", "consent", "phone", "latitude"]] = ["0", "hectares", " YES ", "", 1e-7]
        df.loc[2, ["crop_income_share", "loan1_rate", "interview_date"]] = [0.0, 1e308, "31/02/2020"]

    def harvest(df):
        df.loc[0, ["price", "qty_sold", "unit_sold", "price_unit"]] = [1e300, 1e300, "0 kg", "0kg"]
        df.loc[1, ["price", "qty_produced", "season"]] = [-3.0, 0.0, ""]

    edit("survey_cases", cases)
    edit("codebook", book)
    edit("interviews", interviews)
    edit("harvest_rows", harvest)
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in JOBS])
def test_job_survives_extremes(spark, extreme_dir, job):
    job(spark, extreme_dir).write.format("noop").mode("overwrite").save()
