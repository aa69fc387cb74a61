"""Unit, cost and income indicators against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kulima.plans import dairy, impact, inline_exports
from kulima.plans import indicators as i
from kulima.plans.linking import keyed_phones
from tests.compare import compare, duck_tables

CASES = [
    (i.parsed_unit_numbers, i.PARSED_UNIT_NUMBERS_SQL),
    (i.normalized_buyer_text, i.NORMALIZED_BUYER_TEXT_SQL),
    (i.normalized_phones, i.NORMALIZED_PHONES_SQL),
    (i.interview_dates, i.INTERVIEW_DATES_SQL),
    (i.gps_text, i.GPS_TEXT_SQL),
    (i.demographics, i.DEMOGRAPHICS_SQL),
    (i.months_hired_count, i.MONTHS_HIRED_COUNT_SQL),
    (i.practice_scores, i.PRACTICE_SCORES_SQL),
    (i.area_conversion, i.AREA_CONVERSION_SQL),
    (i.crop_area_share, i.CROP_AREA_SHARE_SQL),
    (i.unit_factors, i.UNIT_FACTORS_SQL),
    (i.quantities_kg, i.QUANTITIES_KG_SQL),
    (i.price_per_kg, i.PRICE_PER_KG_SQL),
    (i.crop_revenue, i.CROP_REVENUE_SQL),
    (i.harvest_loss_ratios, i.HARVEST_LOSS_RATIOS_SQL),
    (i.crop_productivity, i.CROP_PRODUCTIVITY_SQL),
    (i.yield_gap, i.YIELD_GAP_SQL),
    (i.labour_cost_activities, i.LABOUR_COST_ACTIVITIES_SQL),
    (i.labour_cost_rates, i.LABOUR_COST_RATES_SQL),
    (i.annualized_input_costs, i.ANNUALIZED_INPUT_COSTS_SQL),
    (i.crop_cost, i.CROP_COST_SQL),
    (i.cost_per_area, i.COST_PER_AREA_SQL),
    (i.other_crop_income, i.OTHER_CROP_INCOME_SQL),
    (i.livestock_income, i.LIVESTOCK_INCOME_SQL),
    (i.general_costs, i.GENERAL_COSTS_SQL),
    (i.off_farm_income, i.OFF_FARM_INCOME_SQL),
    (i.living_income_benchmark, i.LIVING_INCOME_BENCHMARK_SQL),
    (i.palm_bunch_quantities, i.PALM_BUNCH_QUANTITIES_SQL),
    (i.piece_sales, i.PIECE_SALES_SQL),
    (i.season_margins, i.SEASON_MARGINS_SQL),
    (dairy.dairy_income, dairy.DAIRY_INCOME_SQL),
    (inline_exports.inline_export_intake, inline_exports.INLINE_EXPORT_INTAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), duck_tables(root), sql)


def test_bunches_weigh_by_the_age_of_their_trees(spark):
    ages = [None, -0.1, 0.0, 9.9, 10.0, 14.9, 15.0, 19.9, 20.0, 24.9, 25.0, 80.0]
    df = spark.createDataFrame([(a,) for a in ages], "age double").select(i.weight_by_age(F.col("age")))
    assert [r[0] for r in df.collect()] == [0, 0, 12.84, 12.84, 15.37, 15.37, 16.79, 16.79, 16.54, 16.54, 15.28, 15.28]


def test_change_since_baseline_matches_sql(spark, odd_dir, scratch_dir):
    """Phone keys, yields and incomes come from their own jobs; matching and statistics are done again in SQL."""
    con = duck_tables(odd_dir)
    keys = {n: keyed_phones(spark, odd_dir, spark.read.parquet(f"{odd_dir}/{n}.parquet").select(i, "case_id", "phone"))
            for n, i in (("baseline_farmers", "baseline_id"), ("interviews", "submission_id"))}
    for name, df in {"bk": keys["baseline_farmers"], "ik": keys["interviews"], "y": i.crop_productivity(spark, odd_dir),
                     "c": i.crop_income(spark, odd_dir)}.items():
        con.register(name, df.toPandas())
    sql = """
    WITH b AS (SELECT b.*, phone_key FROM baseline_farmers b JOIN bk USING (baseline_id) WHERE phone_key IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY b.case_id, phone_key ORDER BY baseline_id) = 1),
    n AS (SELECT i.*, phone_key FROM interviews i JOIN ik USING (submission_id) WHERE phone_key IS NOT NULL AND lower(trim(consent)) = 'yes'
          QUALIFY row_number() OVER (PARTITION BY i.case_id, phone_key ORDER BY submitted_at, submission_id) = 1),
    f AS (SELECT n.case_id, n.gender, yield_kg_ha - CASE WHEN b.crop_ha > 0 THEN b.produced_kg / b.crop_ha END AS dy,
                 c.crop_income - b.crop_income AS di
          FROM n JOIN b USING (case_id, phone_key) JOIN y USING (submission_id) JOIN c USING (submission_id)),
    g AS (SELECT *, 'all farmers' AS "group" FROM f UNION ALL SELECT *, CASE WHEN lower(trim(gender)) IN ('m', 'male') THEN 'male'
          WHEN lower(trim(gender)) IN ('f', 'female') THEN 'female' ELSE 'unknown' END FROM f)
    SELECT case_id, "group", count(*) AS n_recurring, median(dy) AS yield_change_median, median(di) AS income_change_median,
           count(*) FILTER (WHERE di > 0) / nullif(count(di), 0) AS share_better FROM g GROUP BY ALL"""
    compare(impact.change_since_baseline(spark, odd_dir, scratch_dir), con, sql)
    assert not {"phone", "farmer_name", "phone_key"} & set(spark.read.parquet(f"{scratch_dir}/farmers").columns)
