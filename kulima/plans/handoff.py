"""Jobs that move interview data between steps: intake, staged text handoff
and per-case deliveries.  Outputs go to a new folder of the session's work
folder unless a target is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kulima.plans import _tables as t
from kulima.session import run_dir
from kulima.sources.delivery import write_delivery as write_case_delivery
from kulima.sources.intake import intake
from kulima.sources.staged import read_staged, write_staged

STAGED_COLUMNS = ("submission_id", "phone", "farmer_name", "farm_size_raw", "buyer_text", "interview_date")
STAGED_SCHEMA = StructType(
    [StructField("submission_id", LongType())] + [StructField(c, StringType()) for c in STAGED_COLUMNS[1:]]
)


def staged_handoff(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stage the interview answers as delimited text and read them back."""
    folder = folder or f"{run_dir(spark, 'staged_handoff')}/interviews_csv"
    write_staged(t.interviews(spark, root).select(*STAGED_COLUMNS), folder)
    return read_staged(spark, folder, STAGED_SCHEMA)


def intake_interviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated interviews as written by the intake (invalid rows quarantined)."""
    out = out or run_dir(spark, "intake")
    valid = intake(spark, root, out)
    return valid.select("submission_id", "case_id", "uuid", "submitted_at", "consent_ok", "late")


def write_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw, anonymised and personal-data tables of every case, and the manifest."""
    out = out or run_dir(spark, "delivery")
    return write_case_delivery(spark, t.interviews(spark, root), f"{out}/delivery", f"{out}/restricted")
