"""Erase farmers who withdrew consent, or whose interview was dropped, from all stored tables.

The log of what is erased is stored first, so a run that stops midway is
completed by the next one: it erases everything that the log names and finds nothing
new where all is done.  The log holds no personal data, only ids, the reason
and a digest of the form instance, by which later resubmissions are recognised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import consent_given
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.session import run_dir
from kulima.sources import versions
from kulima.sources.delivery import DELIVERY_TABLES, delivery_tables, write_by_case

CHILD_TABLES = ("harvest_rows", "labour_rows", "input_rows", "members")


def withdrawn_interviews(interviews: DataFrame, corrections: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """(submission_id, case_id, form, reason) of the interviews to erase: 'dropped' by
    the field team, 'withdrawn' by the last word on consent, or a 'resubmission' of such a form, also of
    one that `log` (form) names."""
    dropped = F.max(F.col("op") == "drop")
    on_consent = (F.col("column_name") == "consent") & F.col("op").isin("set", "null")
    when = F.when(on_consent, F.struct("entered_at", "correction_id"))
    answer = F.max_by(F.struct(F.when(F.col("op") == "set", F.col("value")).alias("value")), when)
    said = corrections.groupBy("submission_id").agg(dropped.alias("dropped"), answer.alias("answer"))
    own = F.when(F.col("dropped"), "dropped").when(F.col("answer").isNotNull() & ~consent_given(F.col("answer.value")), "withdrawn")
    reasons = said.select("submission_id", own.alias("own")).where(F.col("own").isNotNull())
    form = F.sha2(F.col("uuid"), 256).alias("form")
    all_forms = interviews.select("submission_id", "case_id", form).join(reasons, "submission_id", "left")
    forms = all_forms.where(F.col("own").isNotNull()).select("form")
    if log is not None:
        forms = forms.unionByName(log.select("form"))
    hit = all_forms.join(forms.distinct(), "form", "left_semi")
    return hit.select("submission_id", "case_id", "form", F.coalesce("own", F.lit("resubmission")).alias("reason"))


def erase_withdrawn(spark: SparkSession, tables: dict[str, str], corrections: DataFrame, log: str) -> DataFrame:
    """Erase withdrawn and dropped interviews from the stored `tables` (name to path; 'raw'
    holds the interviews, CHILD_TABLES their repeat groups) and return the stored `log`.

    Each table that holds such rows is written anew without them, since files can't give up
    single rows: gather withdrawals and erase them together.  Old files that
    an earlier process wrote stay until their owner deletes them (see `versions.drop_old_parts`)."""
    known = versions.read(spark, log) if versions.exists(spark, log) else None
    found = withdrawn_interviews(versions.read(spark, tables["raw"]), corrections, known)
    if known is not None:
        found = found.join(known, "submission_id", "left_anti")
    children = reduce(DataFrame.unionByName, [
        versions.read(spark, tables[name]).select("submission_id", "row_index", F.lit(name).alias("of"))
        for name in CHILD_TABLES if name in tables])
    rows = children.join(found, "submission_id", "left_semi").distinct().groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("child_rows"))
    entries = found.join(rows, "submission_id", "left").withColumn("child_rows", F.coalesce("child_rows", F.lit(0)))
    if known is None or not found.isEmpty():
        versions.put(entries, log, "submission_id")
    erased = versions.read(spark, log)
    for path in tables.values():
        rows = versions.read(spark, path)
        if not rows.join(erased, "submission_id", "left_semi").isEmpty():
            versions.replace(rows.join(erased, "submission_id", "left_anti").select(*rows.columns), path, by="case_id")
        versions.drop_old_parts(spark, path)
    return erased


def consent_withdrawals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the interviews, their deliveries and repeat groups under `out` (a new folder of the work
    folder by default), where they aren't stored yet, erase whoever withdrew and return the log."""
    out = out or run_dir(spark, "consent_withdrawals")
    contents = delivery_tables(t.interviews(spark, root)) | {n: t.table(spark, root, n) for n in CHILD_TABLES}
    tables = {name: f"{out}/{'delivery' if name in DELIVERY_TABLES else 'repeats'}/{name}" for name in contents}
    for name, rows in contents.items():
        if not versions.exists(spark, tables[name]):
            write_by_case(rows, tables[name])
    log = erase_withdrawn(spark, tables, t.table(spark, root, "corrections"), f"{out}/erased")
    return log.select("submission_id", "case_id", "reason", "child_rows")


CONSENT_WITHDRAWALS_SQL = f"""
WITH d AS (SELECT DISTINCT submission_id FROM corrections WHERE op = 'drop'),
w AS (SELECT submission_id, CASE WHEN op = 'set' THEN value END AS answer FROM corrections
      WHERE column_name = 'consent' AND op IN ('set', 'null')
      QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY entered_at DESC, correction_id DESC) = 1),
o AS (SELECT i.submission_id, i.case_id, i.uuid, CASE WHEN d.submission_id IS NOT NULL THEN 'dropped'
             WHEN w.submission_id IS NOT NULL AND NOT {s.consent_ok("w.answer")} THEN 'withdrawn' END AS own
      FROM interviews i LEFT JOIN d USING (submission_id) LEFT JOIN w USING (submission_id)),
c AS (SELECT submission_id, count(*) AS n FROM (
        {" UNION ".join(f"SELECT '{n}' AS t, submission_id, row_index FROM {n}" for n in CHILD_TABLES)}) GROUP BY 1)
SELECT o.submission_id, o.case_id, coalesce(own, 'resubmission') AS reason, coalesce(n, 0) AS child_rows
FROM o LEFT JOIN c USING (submission_id) WHERE uuid IN (SELECT uuid FROM o WHERE own IS NOT NULL)
"""
