"""Exports of the older survey tool, whose repeat groups lie in the form's own rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import blank_to_null, lower_trim, parse_dmy
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.plans.indicators import kg_of, product_of
from kulima.session import run_dir

ACCEPTED = "accepted to participate"
HARVEST, LABOUR = ("season", "qty_produced", "unit_produced"), ("activity", "days", "workers", "wage_per_day")


def any_filled(rows: DataFrame, columns) -> Column:
    """Whether any of `columns` holds a number or text that isn't blank."""
    kinds = dict(rows.dtypes)
    return reduce(or_, [(blank_to_null(c) if kinds[c] == "string" else F.col(c)).isNotNull() for c in columns])


def split_forms(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(forms, harvest rows, labour rows) of the consenting forms of an export.

    The form's own answers are on its first row with repeat_no 1 and hold for all its rows."""
    rows = rows.distinct().withColumn("form", F.lower(F.replace("identifier", F.lit("-"), F.lit(""))))
    own = F.struct("consent", "submission_date", "gender", "region")
    forms = rows.where("repeat_no = 1").groupBy("case_id", "form").agg(F.min_by(own, "row_index").alias("own"))
    forms = forms.where(lower_trim("own.consent") == ACCEPTED).select(
        "case_id", "form", parse_dmy("own.submission_date").alias("submitted"), lower_trim("own.gender").alias("gender"), "own.region")
    kept = rows.join(forms, ["case_id", "form"], "left_semi")
    harvest, labour = (
        kept.where(any_filled(rows, part)).select("row_index", "case_id", "form", "repeat_no", *part) for part in (HARVEST, LABOUR))
    return forms, harvest, labour


def inline_export_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the forms, harvest rows and labour rows of an inline export as three tables under `out`
    (a new folder of the work folder by default) and return the forms with their totals."""
    out = out or run_dir(spark, "inline_export")
    for name, part in zip(("forms", "harvest_rows", "labour_rows"), split_forms(t.table(spark, root, "inline_export"))):
        part.write.mode("overwrite").parquet(f"{out}/{name}")
    forms, harvest, labour = (spark.read.parquet(f"{out}/{name}") for name in ("forms", "harvest_rows", "labour_rows"))
    form = ["case_id", "form"]
    grown = harvest.groupBy(*form).agg(F.count(F.lit(1)).alias("n_harvest"), F.sum(kg_of("qty_produced", "unit_produced")).alias("produced_kg"))
    worked = labour.groupBy(*form).agg(F.count(F.lit(1)).alias("n_labour"), F.sum(product_of("days", "workers", "wage_per_day")).alias("labour_cost"))
    j = forms.join(grown, form, "left").join(worked, form, "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_harvest", "n_labour")]
    sums = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("produced_kg", "labour_cost")]
    return j.select(*form, "submitted", "gender", "region", *counts, *sums)


INLINE_EXPORT_INTAKE_SQL = f"""
WITH r AS (SELECT DISTINCT *, lower(replace(identifier, '-', '')) AS form FROM inline_export),
f AS (SELECT case_id, form, consent, submission_date, gender, region FROM r WHERE repeat_no = 1
      QUALIFY row_number() OVER (PARTITION BY case_id, form ORDER BY row_index) = 1),
v AS (SELECT case_id, form, trim(coalesce(season, '')) <> '' OR qty_produced IS NOT NULL OR trim(coalesce(unit_produced, '')) <> '' AS h,
        trim(coalesce(activity, '')) <> '' OR days IS NOT NULL OR workers IS NOT NULL OR wage_per_day IS NOT NULL AS l,
        coalesce({s.nc("qty_produced")} * {s.kg_factor("unit_produced")}, 0) AS kg,
        coalesce({s.nc("days")} * {s.nc("workers")} * {s.nc("wage_per_day")}, 0) AS cost FROM r)
SELECT f.case_id, f.form, CAST(try_strptime(any_value(submission_date), '%d-%m-%Y') AS DATE) AS submitted,
  lower(trim(any_value(gender))) AS gender, any_value(region) AS region, count(*) FILTER (WHERE h) AS n_harvest,
  count(*) FILTER (WHERE l) AS n_labour, sum(kg) AS produced_kg, sum(cost) AS labour_cost
FROM f JOIN v USING (case_id, form) WHERE lower(trim(consent)) = '{ACCEPTED}' GROUP BY ALL
"""
