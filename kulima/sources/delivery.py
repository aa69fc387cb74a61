"""Deliveries: raw, anonymised and personal-data tables per survey case.

Each table is a stored table with versions, in folders by case_id: a rerun
after a stop replaces exactly the cases it writes, all at once, and never
duplicates rows.  Personal columns are dropped
from the anonymised table and written only to the restricted personal-data
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import consent_given
from kulima.operators.relational import with_each
from kulima.sources import versions
from kulima.sources.tables import PERSONAL_COLUMNS

# Columns of the personal-data table, besides the case partition.
PII_COLUMNS = ("submission_id", "farmer_name", "phone", "village", "latitude", "longitude")

DELIVERY_TABLES = ("raw", "anonymised", "pii")


def write_by_case(df: DataFrame, path: str, cases: DataFrame | None = None) -> None:
    """Replace the cases of `df` and of `cases` (case_id) in the stored table at `path` (one folder per case).

    Nothing stays of a case of `cases` without rows in `df`.  All cases change
    at once, when the table's new version is written."""
    versions.put(df, path, "case_id", gone=cases, by="case_id")


def delivery_tables(interviews: DataFrame) -> dict[str, DataFrame]:
    consenting = interviews.filter(consent_given("consent"))
    return {
        "raw": interviews,
        "anonymised": consenting.drop(*PERSONAL_COLUMNS),
        "pii": consenting.select("case_id", *PII_COLUMNS),
    }


def write_delivery(spark: SparkSession, interviews: DataFrame, root: str, restricted_root: str | None = None) -> DataFrame:
    """Write the three tables of every case and return the manifest:
    (case_id, table_name, rows_written), 0 for a table a case has no rows in.

    `restricted_root` is the separate location for personal data (by default
    a 'restricted' folder beside the delivery)."""
    restricted_root = restricted_root or f"{root.rstrip('/')}_restricted"
    paths = {"raw": f"{root}/raw", "anonymised": f"{root}/anonymised", "pii": f"{restricted_root}/pii"}
    tables = delivery_tables(interviews)
    for name, df in tables.items():
        write_by_case(df, paths[name], interviews)
        if name != "raw":
            versions.purge(spark, paths[name], "case_id")  # nobody who withdrew stays in the files
    counts = None
    for name in DELIVERY_TABLES:
        c = versions.read(spark, paths[name]).groupBy("case_id").agg(F.count(F.lit(1)).alias("rows_written"))
        c = c.withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    cases = interviews.select("case_id").distinct()
    grid = with_each(cases, "table_name", DELIVERY_TABLES)
    manifest = grid.join(counts, ["case_id", "table_name"], "left")
    return manifest.select("case_id", "table_name", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))
