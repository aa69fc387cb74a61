"""Dairy farms: milk yield, revenue, costs and net income from the seasons they report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import first_number, guarded_positive_ratio, lower_trim, no_codes, product_zero, sum_zero, zero_if_null
from kulima.plans import _sql as s
from kulima.plans import _tables as t

COSTS = ("feed_cost", "veterinary_cost", "bedding_cost", "water_cost", "labour_cost")
AMOUNTS = ("milk_per_cow", "cows_milked", "qty_sold", "price", "other_income_month", "animals_sold", "animal_price", *COSTS)


def litres(unit: str) -> Column:
    """Litres of a unit label: the first number in it, else 1 for plain litres, else 0."""
    return F.coalesce(first_number(unit), F.when(lower_trim(unit).isin("litre", "litres"), 1.0), F.lit(0.0))


def dairy_season(season: str = "season") -> Column:
    text = lower_trim(season)
    return F.when(text.startswith("season 1"), "season 1").when(text.startswith("season 2"), "season 2").otherwise(text)


def dairy_income(spark: SparkSession, root: str) -> DataFrame:
    """Litres per cow and day, revenue, cost and net income of each dairy farm.

    A season entered twice counts by its first row; rows without a season all count."""
    rows = t.table(spark, root, "dairy_rows").distinct()
    clean = rows.select("submission_id", "row_index", "repeat_no", dairy_season().alias("season"), "unit_milk", "unit_sold",
                        *[no_codes(c).alias(c) for c in AMOUNTS])
    # A row without a season is a season of its own.
    own = F.when(F.col("season").isNull(), F.col("row_index"))
    first = clean.groupBy("submission_id", "season", own.alias("own")).agg(
        F.min_by(F.struct(*clean.columns), F.struct("repeat_no", "row_index")).alias("row")).select("row.*")
    milk, cows = F.col("milk_per_cow") * litres("unit_milk"), F.col("cows_milked")
    milked = (milk > 0) & (cows > 0)
    sold = F.when(litres("unit_sold") > 0, product_zero("qty_sold", "price")).otherwise(0.0)
    earned = sold + 12 * zero_if_null("other_income_month") + product_zero("animals_sold", "animal_price")
    sums = first.groupBy("submission_id").agg(
        F.sum(F.when(milked, milk * cows)).alias("_milk"), F.sum(F.when(milked, cows)).alias("_cows"),
        F.sum(earned).alias("revenue"), F.sum(sum_zero(*COSTS)).alias("cost"))
    return sums.select("submission_id", guarded_positive_ratio("_milk", "_cows").alias("litres_per_cow"), "revenue", "cost",
                       (F.col("revenue") - F.col("cost")).alias("dairy_income"))


def _litres_sql(unit: str) -> str:
    number = f"regexp_extract({unit}, '(\\d+(?:\\.\\d+)?)', 1)"
    return (f"(CASE WHEN {number} <> '' THEN CAST({number} AS DOUBLE) "
            f"WHEN lower(trim({unit})) IN ('litre', 'litres') THEN 1.0 ELSE 0.0 END)")


DAIRY_INCOME_SQL = f"""
WITH d AS (SELECT *, CASE WHEN lower(trim(season)) LIKE 'season 1%' THEN 'season 1' WHEN lower(trim(season)) LIKE 'season 2%'
             THEN 'season 2' ELSE lower(trim(season)) END AS std FROM {s.distinct_rows("dairy_rows")}),
f AS (SELECT * FROM d WHERE std IS NULL UNION ALL (SELECT * FROM d WHERE std IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY submission_id, std ORDER BY repeat_no, row_index) = 1)),
v AS (SELECT submission_id, {s.nc("milk_per_cow")} * {_litres_sql("unit_milk")} AS milk, {s.nc("cows_milked")} AS cows,
        CASE WHEN {_litres_sql("unit_sold")} > 0 THEN {s.z(s.nc("qty_sold"))} * {s.z(s.nc("price"))} ELSE 0 END
        + 12 * {s.z(s.nc("other_income_month"))} + {s.z(s.nc("animals_sold"))} * {s.z(s.nc("animal_price"))} AS revenue,
        {" + ".join(s.z(s.nc(c)) for c in COSTS)} AS cost FROM f)
SELECT submission_id, sum(milk * cows) FILTER (WHERE milk > 0 AND cows > 0) / sum(cows) FILTER (WHERE milk > 0 AND cows > 0)
  AS litres_per_cow, sum(revenue) AS revenue, sum(cost) AS cost, sum(revenue) - sum(cost) AS dairy_income
FROM v GROUP BY submission_id
"""
