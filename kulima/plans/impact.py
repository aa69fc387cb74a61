"""Change between survey rounds for the farmers interviewed in both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import guarded_positive_ratio
from kulima.operators.ranking import exact_median
from kulima.operators.relational import keep_first
from kulima.plans import _tables as t
from kulima.plans import indicators as ind
from kulima.plans.describe import with_groups
from kulima.plans.linking import keyed_phones
from kulima.session import run_dir


def both_rounds(spark: SparkSession, root: str) -> DataFrame:
    """One row per farmer of both rounds, found by phone within the case, without names and phones.

    Of several baseline rows the smallest id counts, of several interviews the earliest."""
    key = ["case_id", "phone_key"]
    before = keyed_phones(spark, root, t.table(spark, root, "baseline_farmers")).where("phone_key is not null")
    before = keep_first(before, key, ["baseline_id"]).select(
        *key, "baseline_id", guarded_positive_ratio("produced_kg", "crop_ha").alias("yield_before"), F.col("crop_income").alias("income_before"))
    now = keyed_phones(spark, root, t.consenting(spark, root).select("submission_id", "case_id", "phone", "gender", "submitted_at"))
    now = keep_first(now.where("phone_key is not null"), key, ["submitted_at", "submission_id"])
    # Farmers are matched first: only theirs of all yields and incomes are joined.
    pairs = now.join(before, key).select("case_id", "submission_id", "baseline_id", "gender", "yield_before", "income_before")
    grown = ind.crop_productivity(spark, root).select("submission_id", F.col("yield_kg_ha").alias("yield_now"))
    earned = ind.crop_income(spark, root).select("submission_id", F.col("crop_income").alias("income_now"))
    return pairs.join(grown, "submission_id", "left").join(earned, "submission_id", "left")


def change_since_baseline(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How yield and crop income of recurring farmers changed, per case for all and by gender.

    Both rounds of each farmer are written side by side under `out` (a new folder of the work folder by default)."""
    out = out or run_dir(spark, "change_since_baseline")
    both_rounds(spark, root).write.mode("overwrite").parquet(f"{out}/farmers")
    farmers = with_groups(spark.read.parquet(f"{out}/farmers")).select(
        "case_id", "group", (F.col("yield_now") - F.col("yield_before")).alias("yield_change"),
        (F.col("income_now") - F.col("income_before")).alias("income_change"))
    keys = ["case_id", "group"]
    known = F.count("income_change")
    counts = farmers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_recurring"), F.when(known > 0, F.count(F.when(F.col("income_change") > 0, 1)) / known).alias("share_better"))
    for change in ("yield_change", "income_change"):
        counts = counts.join(exact_median(farmers, keys, change, out=f"{change}_median").drop("n"), keys, "left")
    return counts.select(*keys, "n_recurring", "yield_change_median", "income_change_median", "share_better")
