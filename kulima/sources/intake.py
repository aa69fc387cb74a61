"""Intake of raw interview exports: typed read, validation and quarantine.

Rows are read with the declared schema (no inference).  A row is valid when
its case exists in the case table and its form instance id is not blank;
invalid rows go to a quarantine table with the reason, valid rows to a stored
table with a folder per case, so a rerun replaces its cases, also those without
valid rows now, and never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import consent_given, utc_date
from kulima.sources import versions
from kulima.sources.delivery import write_by_case
from kulima.sources.tables import read_table


def validated(interviews: DataFrame, cases: DataFrame) -> DataFrame:
    """Interviews with `reason` (NULL when valid), `consent_ok` and `late`."""
    known = cases.select("case_id", F.col("field_end"), F.lit(True).alias("_known"))
    j = interviews.join(known, "case_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown case"))
        .when(F.coalesce(F.trim("uuid"), F.lit("")) == "", F.lit("blank uuid"))
    )
    return j.withColumn("reason", reason).withColumn("consent_ok", consent_given("consent")).withColumn(
        "late", F.coalesce(utc_date("submitted_at") > F.col("field_end"), F.lit(False))
    ).drop("_known")


def intake(spark: SparkSession, source_root: str, out: str) -> DataFrame:
    """Read, validate and write one export; returns the valid rows as written."""
    checked = validated(read_table(spark, source_root, "interviews"), read_table(spark, source_root, "survey_cases"))
    checked = checked.persist()
    try:
        checked.filter(F.col("reason").isNotNull()).drop("field_end").write.mode("overwrite").parquet(f"{out}/quarantine")
        valid = checked.filter(F.col("reason").isNull()).drop("reason", "field_end")
        write_by_case(valid, f"{out}/valid", checked)
    finally:
        checked.unpersist()
    return versions.read(spark, f"{out}/valid")
