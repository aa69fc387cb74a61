"""Quality checks: plausibility rules, cost reconciliation and review lists.

Each check is one scan of its table: rules become an array of rule names
per row that is exploded, so adding a rule adds an expression, not a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import guarded_positive_ratio, no_codes, parse_decimal, sum_zero, to_hectares, zero_if_null
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.plans import indicators as ind


def harvest_rules():
    """(name, condition) of the plausibility rules for one harvest row."""
    sold, prod, price = no_codes("qty_sold"), no_codes("qty_produced"), no_codes("price")
    no_price = price.isNull() | (price == 0)
    no_sales = sold.isNull() | (sold == 0)
    return (
        ("sold_no_price", (sold > 0) & no_price),
        ("sold_over_produced", sold > prod),
        ("no_output", prod.isNull() | (prod == 0)),
        ("price_no_sales", (price > 0) & no_sales),
    )


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    h = t.harvest(spark, root)
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in harvest_rules()])
    return h.select("row_index", "submission_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"))


ITEMISED_COSTS = ("cost_irrigation", "cost_energy", "cost_storage", "cost_marketing", "cost_transport", "cost_land",
                  "equipment_cost")


def cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported total cost beside the sum of the itemised costs; differs when
    they are more than 10% of the reported total apart."""
    reported = no_codes("reported_total_cost")
    computed = sum_zero(*[no_codes(c) for c in ITEMISED_COSTS])
    df = t.interviews(spark, root).select("submission_id", reported.alias("reported"), computed.alias("computed"))
    df = df.filter(F.col("reported").isNotNull())
    return df.withColumn("differs", F.abs(F.col("reported") - F.col("computed")) > 0.1 * F.col("reported"))


def productivity_review_extract(spark: SparkSession, root: str) -> DataFrame:
    """Consenting interviews with production and sales in their own units, for
    enumerators to check produced against sold."""
    sums = t.harvest(spark, root).groupBy("submission_id").agg(
        F.sum(zero_if_null(no_codes("qty_produced"))).alias("produced"),
        F.sum(zero_if_null(no_codes("qty_sold"))).alias("sold"),
    )
    iv = t.consenting(spark, root).select("submission_id", "case_id", F.trim("enumerator").alias("enumerator"))
    j = iv.join(sums, "submission_id", "left")
    p, so = zero_if_null("produced"), zero_if_null("sold")
    return j.select("submission_id", "case_id", "enumerator", p.alias("produced"), so.alias("sold"),
                    (p - so).alias("produced_minus_sold"))


OTHER_COSTS = ("cost_irrigation", "cost_energy", "cost_storage", "cost_marketing", "cost_transport", "cost_land")


def cost_review_extract(spark: SparkSession, root: str) -> DataFrame:
    """Consenting interviews with labour, input and other costs in all and per kilogram produced, for
    enumerators to check; zero and negative costs stay in the list."""
    produced = t.linked_harvest(spark, root, ("qty_produced", "unit_produced")).groupBy("submission_id").agg(
        F.sum(ind.kg_of("qty_produced", "unit_produced")).alias("produced_kg"))
    totals = produced.join(ind.labour_totals(spark, root), "submission_id", "full").join(
        ind.input_totals(spark, root).withColumnRenamed("inputs", "_inputs"), "submission_id", "full")
    j = t.consenting(spark, root).join(totals, "submission_id", "left")
    costs = j.select(
        "submission_id", "case_id", F.trim("enumerator").alias("enumerator"),
        sum_zero("hired", no_codes("labour_group_cost"), no_codes("labour_permanent_cost")).alias("labour"),
        zero_if_null("_inputs").alias("inputs"), sum_zero(*[no_codes(c) for c in OTHER_COSTS]).alias("other"),
        zero_if_null("produced_kg").alias("produced_kg"))
    total = F.col("labour") + F.col("inputs") + F.col("other")
    return costs.select(
        "submission_id", "case_id", "enumerator", "labour", "inputs", "other", total.alias("total"), "produced_kg",
        guarded_positive_ratio("inputs", "produced_kg").alias("inputs_per_kg"),
        guarded_positive_ratio(total, "produced_kg").alias("total_per_kg"))


def area_review_extract(spark: SparkSession, root: str) -> DataFrame:
    """Consenting interviews with farm and crop areas in hectares, for enumerators to
    check; the difference is negative where the crops need more land than the farm has."""
    areas = t.consenting(spark, root).select(
        "submission_id", "case_id", F.trim("enumerator").alias("enumerator"),
        to_hectares(no_codes(parse_decimal("farm_size_raw"))).alias("farm_ha"),
        to_hectares(no_codes("crop_area")).alias("crop_ha"), to_hectares(no_codes("other_crop_area")).alias("other_ha"))
    return areas.withColumn("farm_minus_crops", F.col("farm_ha") - F.col("crop_ha") - zero_if_null("other_ha"))


# ---------------------------------------------------------------- reference SQL

RULE_VIOLATIONS_SQL = f"""
WITH h AS (SELECT row_index, submission_id, {s.nc("qty_sold")} AS sold, {s.nc("qty_produced")} AS prod,
                  {s.nc("price")} AS price FROM (SELECT DISTINCT * FROM harvest_rows))
SELECT row_index, submission_id, 'sold_no_price' AS rule FROM h WHERE sold > 0 AND (price IS NULL OR price = 0)
UNION ALL SELECT row_index, submission_id, 'sold_over_produced' FROM h WHERE sold > prod
UNION ALL SELECT row_index, submission_id, 'no_output' FROM h WHERE prod IS NULL OR prod = 0
UNION ALL SELECT row_index, submission_id, 'price_no_sales' FROM h WHERE price > 0 AND (sold IS NULL OR sold = 0)
"""

COST_RECONCILIATION_SQL = f"""
WITH v AS (SELECT submission_id, {s.nc("reported_total_cost")} AS reported,
                  {" + ".join(s.z(s.nc(c)) for c in ITEMISED_COSTS)} AS computed FROM interviews)
SELECT submission_id, reported, computed, abs(reported - computed) > 0.1 * reported AS differs
FROM v WHERE reported IS NOT NULL
"""

PRODUCTIVITY_REVIEW_EXTRACT_SQL = f"""
WITH h AS (SELECT submission_id, sum(coalesce({s.nc("qty_produced")}, 0)) AS produced,
                  sum(coalesce({s.nc("qty_sold")}, 0)) AS sold FROM (SELECT DISTINCT * FROM harvest_rows) GROUP BY 1)
SELECT i.submission_id, i.case_id, trim(i.enumerator) AS enumerator, coalesce(h.produced, 0) AS produced,
       coalesce(h.sold, 0) AS sold, coalesce(h.produced, 0) - coalesce(h.sold, 0) AS produced_minus_sold
FROM interviews i LEFT JOIN h USING (submission_id) WHERE {s.consent_ok("i.consent")}
"""


def enumerator_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per case and enumerator: interviews, the share of their harvest rows
    that break a plausibility rule, the share of interviews whose reported
    total cost disagrees with the itemised costs, and the share without
    consent.  A field supervisor's list of whom to retrain first."""
    iv = t.interviews(spark, root).select(
        "submission_id", "case_id", F.trim("enumerator").alias("enumerator"), "consent")
    h = t.linked_harvest(spark, root, ("qty_sold", "qty_produced", "price"))
    broken = None
    for _, cond in harvest_rules():
        c = F.coalesce(cond, F.lit(False))
        broken = c if broken is None else broken | c
    rows = h.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(broken, 1)).alias("_broken"))
    costs = cost_reconciliation(spark, root).select("submission_id", "differs")
    j = iv.join(rows, "submission_id", "left").join(costs, "submission_id", "left")
    g = j.groupBy("case_id", "enumerator").agg(
        F.count(F.lit(1)).alias("n_interviews"),
        F.sum(F.coalesce("_rows", F.lit(0))).alias("_rows"),
        F.sum(F.coalesce("_broken", F.lit(0))).alias("_broken"),
        F.count(F.when(F.col("differs"), 1)).alias("_differs"),
        F.count("differs").alias("_reported"),
        F.count(F.when(~F.coalesce(F.lower(F.trim("consent")) == "yes", F.lit(False)), 1)).alias("_no_consent"),
    )
    return g.select(
        "case_id", "enumerator", "n_interviews",
        F.when(F.col("_rows") > 0, F.col("_broken") / F.col("_rows")).alias("rule_break_share"),
        F.when(F.col("_reported") > 0, F.col("_differs") / F.col("_reported")).alias("cost_mismatch_share"),
        (F.col("_no_consent") / F.col("n_interviews")).alias("no_consent_share"),
    )


ENUMERATOR_QUALITY_SQL = f"""
WITH h AS (SELECT submission_id, {s.nc("qty_sold")} AS sold, {s.nc("qty_produced")} AS prod, {s.nc("price")} AS price
           FROM (SELECT DISTINCT * FROM harvest_rows) WHERE submission_id IS NOT NULL),
r AS (SELECT submission_id, count(*) AS rows_, count(*) FILTER (WHERE
        coalesce(sold > 0 AND (price IS NULL OR price = 0), false) OR coalesce(sold > prod, false)
        OR prod IS NULL OR prod = 0 OR coalesce(price > 0 AND (sold IS NULL OR sold = 0), false)) AS broken
      FROM h GROUP BY 1),
c AS (SELECT submission_id, differs FROM ({COST_RECONCILIATION_SQL})),
j AS (SELECT i.case_id, trim(i.enumerator) AS enumerator, i.consent, r.rows_, r.broken, c.differs
      FROM interviews i LEFT JOIN r USING (submission_id) LEFT JOIN c USING (submission_id))
SELECT case_id, enumerator, count(*) AS n_interviews,
  CASE WHEN sum(coalesce(rows_, 0)) > 0 THEN sum(coalesce(broken, 0)) / sum(coalesce(rows_, 0)) END AS rule_break_share,
  CASE WHEN count(differs) > 0 THEN count(*) FILTER (WHERE differs) / count(differs) END AS cost_mismatch_share,
  count(*) FILTER (WHERE NOT coalesce(lower(trim(consent)) = 'yes', false)) / count(*) AS no_consent_share
FROM j GROUP BY ALL
"""

COST_REVIEW_EXTRACT_SQL = f"""
WITH h AS (SELECT submission_id, sum(coalesce({s.nc("qty_produced")} * {s.kg_factor("unit_produced")}, 0)) AS kg
           FROM {s.distinct_rows("harvest_rows")} GROUP BY 1),
l AS (SELECT submission_id, sum({s.z(s.nc("days"))} * {s.z(s.nc("temp_workers"))} * {s.z(s.nc("wage_per_day"))}) AS hired
      FROM {s.distinct_rows("labour_rows")} GROUP BY 1),
n AS (SELECT submission_id, sum({" + ".join(s.z(s.nc(c)) for c in ind.INPUT_PARTS)}) AS inputs
      FROM {s.distinct_rows("input_rows")} GROUP BY 1),
c AS (SELECT submission_id, case_id, trim(enumerator) AS enumerator,
        coalesce(hired, 0) + {s.z(s.nc("labour_group_cost"))} + {s.z(s.nc("labour_permanent_cost"))} AS labour,
        coalesce(inputs, 0) AS inputs, {" + ".join(s.z(s.nc(c)) for c in OTHER_COSTS)} AS other, coalesce(kg, 0) AS produced_kg
      FROM interviews LEFT JOIN h USING (submission_id) LEFT JOIN l USING (submission_id) LEFT JOIN n USING (submission_id)
      WHERE {s.consent_ok()})
SELECT submission_id, case_id, enumerator, labour, inputs, other, labour + inputs + other AS total, produced_kg,
  CASE WHEN produced_kg > 0 THEN inputs / produced_kg END AS inputs_per_kg,
  CASE WHEN produced_kg > 0 THEN (labour + inputs + other) / produced_kg END AS total_per_kg
FROM c
"""


def _hectares_sql(value: str) -> str:
    u = "lower(trim(land_unit))"
    return (f"(CASE WHEN {u} IN ('acres', 'acre') THEN {value} / 2.471 WHEN {u} = 'hectares' THEN {value} "
            f"WHEN {u} = 'm2' THEN {value} / 4047.0 / 2.471 WHEN {u} = 'decimals' THEN {value} / 100.0 / 2.471 END)")


AREA_REVIEW_EXTRACT_SQL = f"""
WITH a AS (SELECT submission_id, case_id, trim(enumerator) AS enumerator, {_hectares_sql(s.farm_size())} AS farm_ha,
             {_hectares_sql(s.nc("crop_area"))} AS crop_ha, {_hectares_sql(s.nc("other_crop_area"))} AS other_ha
           FROM interviews WHERE {s.consent_ok()})
SELECT *, farm_ha - crop_ha - coalesce(other_ha, 0) AS farm_minus_crops FROM a
"""
