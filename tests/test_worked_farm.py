"""Every income of one made-up coffee farm, worked out by hand, and a farm without answers."""

from __future__ import annotations

import datetime

import pytest

from kulima.plans import indicators as ind
from kulima.plans import pipelines
from kulima.sources.tables import SCHEMAS

DAY = datetime.datetime(2024, 5, 6, 12)
TABLES = {
    "survey_cases": [
        dict(case_id="c1", country="Kenya", crop="coffee", company="X", currency="KES", usd_rate=100.0, benchmark_month=1000.0,
             ref_equiv=2.5, potential_yield=1000.0)
    ],
    "interviews": [
        dict(submission_id=1, case_id="c1", uuid="a", submitted_at=DAY, row_no=1, consent="yes", enumerator=" Ann ", gender="F",
             land_unit="hectares", crop_area=2.0, hh_size=5.0, hh_children=2.0, labour_group_cost=100.0,
             labour_permanent_cost=9999.0, cost_transport=100.0, cost_energy=50.0, other1_sales=1000.0, other1_labour=200.0,
             other1_inputs=100.0, other1_transport=50.0, other_crops_income=350.0, livestock_income=2000.0,
             livestock_labourers=1.0, livestock_days=10.0, livestock_wage=20.0, livestock_other_costs=300.0,
             equipment_cost=400.0, loan1_size=1000.0, loan1_rate=10.0, nonfarm_month=100.0, crop_income_share=5.0),
        dict(submission_id=2, case_id="c1", uuid="b", submitted_at=DAY, row_no=2),
    ],
    "harvest_rows": [
        # 10 bags of 50 kg grown, 8 of them sold at 20 a kilogram: 8,000.
        dict(row_index=1, submission_id=1, case_id="c1", repeat_no=1, submission_uuid="a", season="season 1", qty_produced=10.0,
             unit_produced="50 kg bag", qty_sold=8.0, unit_sold="50 kg bag", price=20.0, price_unit="kg", sold_to_company="yes", recorded_at=DAY),
        # 300 kg grown, 100 of them sold at 1,000 a bag of 50 kg: 2,000.
        dict(row_index=2, submission_id=1, case_id="c1", repeat_no=2, submission_uuid="a", season="season 2", qty_produced=300.0,
             unit_produced="kg", qty_sold=100.0, unit_sold="kg", price=1000.0, price_unit="50 kg bag", recorded_at=DAY),
    ],
    "labour_rows": [  # 4 days x 2 workers x 50 = 400, and 1 x 1 x 30
        dict(row_index=1, submission_id=1, case_id="c1", repeat_no=1, activity="weeding", days=4.0, temp_workers=2.0, wage_per_day=50.0),
        dict(row_index=2, submission_id=1, case_id="c1", repeat_no=2, activity="pruning", days=1.0, temp_workers=1.0, wage_per_day=30.0),
    ],
    "input_rows": [dict(row_index=1, submission_id=1, case_id="c1", repeat_no=1, seeds_cost=200.0, fertilizer_cost=300.0, chemicals_cost=9998.0)],
    "corrections": [],
}


@pytest.fixture(scope="module")
def farm(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("farm"))
    for name, rows in TABLES.items():
        full = [tuple(r.get(f.name) for f in SCHEMAS[name]) for r in rows]
        copies = [*full, *full[:1]] if name.endswith("_rows") else full  # a copied row counts once
        spark.createDataFrame(copies, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def first(df):
    return {k: pytest.approx(v) if isinstance(v, float) else v for k, v in df.where("submission_id = 1").first().asDict().items()}


def test_incomes(spark, farm):
    # Costs: labour 400 + 30 + 100, inputs 500, other 150: 1,180.
    assert first(ind.household_income(spark, farm)) == {
        "submission_id": 1, "case_id": "c1", "crop_income": 10_000 - 1180, "other_crop_income": 1000 - 350 + 350,
        "livestock_net": 2000 - 200 - 300, "general": 400 + 100, "off_farm": 1200, "farm_income": 10_820, "household_income": 12_020,
    }
    assert ind.household_income(spark, farm).where("submission_id = 2").first()["household_income"] is None


def test_living_income_gap(spark, farm):
    # 3 adults and 2 children are 1 + 2 x 0.5 + 2 x 0.3 = 2.6 adults: 1,000 / 2.5 x 2.6 x 12 = 12,480 a year.
    assert first(ind.living_income_gap(spark, farm)) == {
        "submission_id": 1, "case_id": "c1", "household_income": 12_020, "benchmark_year": 12_480, "gap": 460, "gap_usd": 4.6,
        "gap_pct": 46_000 / 12_480, "above_benchmark": False,
    }


def test_income_from_shares_and_overheads(spark, farm):
    assert first(ind.income_from_shares(spark, farm))["income_estimate"] == 17_640  # 8,820 are 5 tenths
    got = first(ind.allocated_overheads(spark, farm))
    ratio = 10_000 / 14_200  # of crop sales in 10,000 + 1,000 + 2,000 + 1,200
    assert (got["crop_ratio"], got["general_crop"], got["general_other"]) == (ratio, 500 * ratio, 500 - 500 * ratio)
    assert (got["crop_income_allocated"], got["diversified_income"]) == (8820 - 500 * ratio, 3700 - 500 + 500 * ratio)


def test_monitoring_row(spark, farm):
    got = first(pipelines.field_monitoring_table(spark, farm))
    want = dict(
        enumerator="Ann", gender_group="female", consent_ok=True, crop_ha=2, n_harvest_rows=2, qty_produced_sum=310, qty_sold_sum=108,
        qty_sold_company=8, price_mean=510, produced_kg=800, sold_kg=500, revenue=10_000, first_unit_sold="50 kg bag", labour_cost=530,
        inputs_cost=500, activity_1="weeding", cost_1=400, activity_2="pruning", cost_2=30, labour_cost_per_kg=530 / 800,
        inputs_cost_per_kg=500 / 800, cost_per_kg=1030 / 800, yield_kg_ha=400,
    )
    assert {k: got[k] for k in want} == want
