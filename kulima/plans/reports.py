"""Summary reports over the per-farmer indicators.

Group statistics are aggregates per (case, group); medians are exact and
distributed (operators.ranking), so a case holding a large share of the
farmers is not gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import ALL_FARMERS, consent_given, gender_group, lower_trim
from kulima.operators.ranking import exact_median
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.plans import indicators as ind
from kulima.session import stored


def income_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per case, for all consenting farmers and for men and women apart: the
    number of farmers, median crop and household income, and the share of
    farmers with a known household income below the living-income benchmark."""
    farmers = ind.living_income_benchmark_columns(spark, root, ind.farm_incomes(spark, root))
    farmers = farmers.filter(consent_given("consent")).select(
        "case_id", "crop_income", "household_income", "benchmark_year",
        F.explode(F.array(F.lit(ALL_FARMERS), gender_group("gender"))).alias("group"),
    )
    farmers = stored(farmers, "incomes")  # read by the counts and both medians
    keys = ["case_id", "group"]
    counts = farmers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_farmers"),
        F.count("household_income").alias("n_with_income"),
        F.count(F.when(F.col("household_income") < F.col("benchmark_year"), 1)).alias("_below"),
        F.count(F.when(F.col("household_income").isNotNull() & F.col("benchmark_year").isNotNull(), 1)).alias("_known"),
    )
    crop = exact_median(farmers, keys, "crop_income", out="median_crop_income").drop("n")
    household = exact_median(farmers, keys, "household_income", out="median_household_income").drop("n")
    out = counts.join(crop, keys, "left").join(household, keys, "left")
    return out.select(
        *keys, "n_farmers", "n_with_income", "median_crop_income", "median_household_income",
        F.when(F.col("_known") > 0, F.col("_below") / F.col("_known")).alias("share_below_benchmark"),
    )


def side_selling(spark: SparkSession, root: str) -> DataFrame:
    """How much of the crop sold goes to the buying company, per case, for
    all consenting farmers and for men and women apart: farmers who sold,
    kilograms sold, kilograms sold to the company and the company's share."""
    h = t.linked_harvest(spark, root, ("qty_sold", "unit_sold", "sold_to_company"))
    sold = ind.kg_of("qty_sold", "unit_sold")
    per_sub = h.groupBy("submission_id").agg(
        F.sum(sold).alias("_sold"),
        F.sum(F.when(lower_trim("sold_to_company") == "yes", sold).otherwise(F.lit(0.0))).alias("_company"),
    )
    farmers = t.consenting(spark, root).select("submission_id", "case_id", "gender").join(per_sub, "submission_id")
    grouped = farmers.select(
        "case_id", "_sold", "_company",
        F.explode(F.array(F.lit(ALL_FARMERS), gender_group("gender"))).alias("group"),
    )
    out = grouped.groupBy("case_id", "group").agg(
        F.count(F.when(F.col("_sold") > 0, 1)).alias("n_sellers"),
        F.sum("_sold").alias("kg_sold"),
        F.sum("_company").alias("kg_to_company"),
    )
    return out.withColumn("company_share", F.when(F.col("kg_sold") > 0, F.col("kg_to_company") / F.col("kg_sold")))


SIDE_SELLING_SQL = f"""
WITH h AS (SELECT submission_id, coalesce({s.nc("qty_sold")} * {s.kg_factor("unit_sold")}, 0) AS kg,
                  lower(trim(sold_to_company)) = 'yes' AS to_company
           FROM (SELECT DISTINCT * FROM harvest_rows) WHERE submission_id IS NOT NULL),
p AS (SELECT submission_id, sum(kg) AS sold, sum(CASE WHEN to_company THEN kg ELSE 0 END) AS company FROM h GROUP BY 1),
f AS (SELECT i.case_id, i.gender, p.sold, p.company FROM interviews i JOIN p USING (submission_id)
      WHERE {s.consent_ok("i.consent")}),
g AS (SELECT case_id, 'all farmers' AS "group", sold, company FROM f
      UNION ALL SELECT case_id, {s.gender_grp()}, sold, company FROM f)
SELECT case_id, "group", count(*) FILTER (WHERE sold > 0) AS n_sellers, sum(sold) AS kg_sold,
       sum(company) AS kg_to_company, CASE WHEN sum(sold) > 0 THEN sum(company) / sum(sold) END AS company_share
FROM g GROUP BY ALL
"""
