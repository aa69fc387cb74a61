"""Table access shared by the jobs: every job reads a bundle folder `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import consent_given
from kulima.operators.relational import distinct_copies
from kulima.sources import read_table


def interviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interviews")


def consenting(spark: SparkSession, root: str) -> DataFrame:
    """Interviews whose respondent said 'yes' to the consent question."""
    return interviews(spark, root).filter(consent_given("consent"))


def repeat_rows(spark: SparkSession, root: str, name: str, cols=None) -> DataFrame:
    """A repeat-group table with exact duplicate rows counted once.  With
    `cols` only those columns (and row_index) are read and copies are dropped
    by a hash-based distinct over them."""
    rows = read_table(spark, root, name)
    if cols is None:
        return distinct_copies(rows, "row_index")
    return rows.select("row_index", *[c for c in cols if c != "row_index"]).distinct()


def harvest(spark: SparkSession, root: str) -> DataFrame:
    return repeat_rows(spark, root, "harvest_rows")


def linked_harvest(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """Distinct harvest rows that carry their parent submission_id.  The
    filter runs before copies are dropped (copies agree on every column), so
    it reaches the Parquet scan.

    With `cols` only those columns are read (with row_index and
    submission_id), and copies are dropped by a hash-based distinct over
    them, which needs no sort."""
    rows = read_table(spark, root, "harvest_rows").filter(F.col("submission_id").isNotNull())
    if cols is None:
        return distinct_copies(rows, "row_index")
    keep = ["row_index", "submission_id", *[c for c in cols if c not in ("row_index", "submission_id")]]
    return rows.select(*keep).distinct()


def labour(spark: SparkSession, root: str, cols=None) -> DataFrame:
    return repeat_rows(spark, root, "labour_rows", cols)


def inputs(spark: SparkSession, root: str, cols=None) -> DataFrame:
    return repeat_rows(spark, root, "input_rows", cols)


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_cases")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
