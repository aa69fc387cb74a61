"""Linking people across tables: roster to interviews, orphan repeat rows to
their parent, by phone and name keys.

Every match is an equi-join on (case, key) against a table reduced to one row
per key first, so a key shared by many rows cannot multiply the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import name_key, phone_key
from kulima.operators.groups import linked_groups
from kulima.plans import _tables as t


def with_case_calling_code(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """`df` with `_cc`, the digits of the calling code of its case's country."""
    countries = t.table(spark, root, "calling_codes").select(
        "country", F.regexp_replace("calling_code", "[^0-9]", "").alias("_cc"))
    codes = t.cases(spark, root).select("case_id", "country").join(countries, "country", "left").drop("country")
    return df.join(codes, "case_id", "left")


def keyed_phones(spark: SparkSession, root: str, df: DataFrame, phone: str = "phone") -> DataFrame:
    return with_case_calling_code(spark, root, df).withColumn("phone_key", phone_key(phone, "_cc")).drop("_cc")


def recurring_flag(spark: SparkSession, root: str) -> DataFrame:
    """Interviews whose phone is on the case's roster, with the roster id."""
    roster = keyed_phones(spark, root, t.table(spark, root, "farmer_roster").select("case_id", "roster_id", "phone"))
    first = (
        roster.filter(F.col("phone_key").isNotNull())
        .groupBy("case_id", "phone_key")
        .agg(F.min("roster_id").alias("roster_id"))
    )
    iv = keyed_phones(spark, root, t.interviews(spark, root).select("submission_id", "case_id", "phone"))
    j = iv.join(first, ["case_id", "phone_key"], "left")
    return j.select("submission_id", "roster_id", F.col("roster_id").isNotNull().alias("recurring"))


def roster_cascade_match(spark: SparkSession, root: str) -> DataFrame:
    """Each roster farmer's interview: by phone key first, else by name key."""
    iv = keyed_phones(
        spark, root, t.interviews(spark, root).select("submission_id", "case_id", "phone", "farmer_name")
    ).withColumn("name_key", name_key("farmer_name"))
    by_phone = (
        iv.filter(F.col("phone_key").isNotNull())
        .groupBy("case_id", "phone_key")
        .agg(F.min("submission_id").alias("match_phone"))
    )
    by_name = (
        iv.filter(F.col("name_key").isNotNull())
        .groupBy("case_id", "name_key")
        .agg(F.min("submission_id").alias("match_name"))
    )
    roster = keyed_phones(
        spark, root, t.table(spark, root, "farmer_roster").select("roster_id", "case_id", "phone", "farmer_name")
    ).withColumn("name_key", name_key("farmer_name"))
    j = roster.join(by_phone, ["case_id", "phone_key"], "left").join(by_name, ["case_id", "name_key"], "left")
    return j.select("roster_id", "match_phone", "match_name", F.coalesce("match_phone", "match_name").alias("match"))


def recovered_submission_ids(spark: SparkSession, root: str) -> DataFrame:
    """Harvest rows that lost their parent id, with the id recovered from the uuid
    when exactly one interview has it."""
    orphans = t.harvest(spark, root).filter(F.col("submission_id").isNull()).select("row_index", "submission_uuid")
    by_uuid = t.interviews(spark, root).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("submission_id").alias("_id")
    )
    j = orphans.join(by_uuid, orphans["submission_uuid"] == by_uuid["uuid"], "left")
    n = F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    return j.select(
        "row_index", n.alias("candidates"), F.when(n == 1, F.col("_id")).alias("recovered_id"), (n > 1).alias("ambiguous")
    )


def reattached_harvest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Harvest rows without a parent id whose form was submitted several times, with the interview they fit.

    An interview fits when its case agrees, it was submitted before the row was
    recorded and it has no row of that repeat number yet; the latest one gets the row,
    unless several are equally late."""
    harvest = t.table(spark, root, "harvest_rows")
    lost = harvest.where(F.col("submission_id").isNull()).select(
        "row_index", "case_id", "repeat_no", "recorded_at", F.col("submission_uuid").alias("uuid")).distinct()
    taken = harvest.where(F.col("submission_id").isNotNull()).select("submission_id", "repeat_no").distinct().withColumn("taken", F.lit(True))
    forms = t.interviews(spark, root).select("uuid", "submission_id", F.col("case_id").alias("of_case"), "submitted_at")
    pairs = lost.join(forms, "uuid").join(taken, ["submission_id", "repeat_no"], "left")
    fits = (F.col("case_id") == F.col("of_case")) & (F.col("submitted_at") <= F.col("recorded_at")) & F.col("taken").isNull()
    # One row per time of submission first, so that equally late interviews are seen.
    at_once = pairs.groupBy("row_index", "submitted_at").agg(
        F.count(F.lit(1)).alias("forms"), F.count(F.when(fits, 1)).alias("fit"), F.min(F.when(fits, F.col("submission_id"))).alias("id"))
    latest = F.max(F.when(F.col("fit") > 0, F.struct("submitted_at", "fit", "id"))).alias("latest")
    rows = at_once.groupBy("row_index").agg(F.sum("forms").alias("forms"), F.sum("fit").alias("n_fit"), latest).where("forms > 1")
    attached = F.when(F.col("latest.fit") == 1, F.col("latest.id"))
    status = F.when(attached.isNotNull(), "attached").when(F.col("n_fit") == 0, "none fits").otherwise("ambiguous")
    return rows.select("row_index", "n_fit", attached.alias("attached_id"), status.alias("status"))


def roster_people(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows of one case that are the same person: they share a phone or a
    name, or are chained through rows that do.  person_id is the person's smallest roster_id."""
    roster = keyed_phones(spark, root, t.table(spark, root, "farmer_roster").select("roster_id", "case_id", "phone", "farmer_name"))
    keyed = roster.select(
        "roster_id", "case_id",
        F.when(F.col("phone_key").isNotNull(), F.struct("case_id", "phone_key")).cast("string").alias("_phone"),
        F.when(name_key("farmer_name").isNotNull(), F.struct("case_id", name_key("farmer_name"))).cast("string").alias("_name"),
    )
    person = linked_groups(keyed, "roster_id", ["_phone", "_name"], out="person_id").withColumnRenamed("id", "roster_id")
    rows = person.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cases = roster.select("roster_id", "case_id")
    return cases.join(person, "roster_id").join(rows, "person_id").select("roster_id", "case_id", "person_id", "n_rows")


# Reference SQL: the same results stated independently, for the tests.

_CODES = "(SELECT country, regexp_replace(calling_code, '[^0-9]', '', 'g') AS code FROM calling_codes)"


def _phone_digits_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '\\.0$', ''), '[^0-9]', '', 'g')"


def _national_sql(col: str) -> str:
    d = _phone_digits_sql(col)
    return f"(CASE WHEN length({d}) = 12 AND starts_with({d}, k.code) THEN substr({d}, length(k.code) + 1) ELSE {d} END)"


def _phone_key_sql(col: str) -> str:
    n = _national_sql(col)
    return f"(CASE WHEN length({n}) >= 9 THEN right({n}, 9) END)"


_CASE_CODES = f"(SELECT case_id, code FROM survey_cases LEFT JOIN {_CODES} USING (country)) k"

RECURRING_FLAG_SQL = f"""
WITH r AS (SELECT r.case_id, min(roster_id) AS roster_id, {_phone_key_sql("phone")} AS pk
           FROM farmer_roster r LEFT JOIN {_CASE_CODES} USING (case_id) GROUP BY ALL HAVING pk IS NOT NULL),
i AS (SELECT submission_id, i.case_id, {_phone_key_sql("phone")} AS pk FROM interviews i LEFT JOIN {_CASE_CODES} USING (case_id))
SELECT submission_id, roster_id, roster_id IS NOT NULL AS recurring
FROM i LEFT JOIN r ON i.case_id = r.case_id AND i.pk = r.pk
"""

ROSTER_CASCADE_MATCH_SQL = f"""
WITH i AS (SELECT submission_id, i.case_id, {_phone_key_sql("phone")} AS pk,
                  nullif(regexp_replace(lower(trim(farmer_name)), '\\s+', ' ', 'g'), '') AS nk
           FROM interviews i LEFT JOIN {_CASE_CODES} USING (case_id)),
r AS (SELECT roster_id, r.case_id, {_phone_key_sql("phone")} AS pk,
             nullif(regexp_replace(lower(trim(farmer_name)), '\\s+', ' ', 'g'), '') AS nk
      FROM farmer_roster r LEFT JOIN {_CASE_CODES} USING (case_id)),
bp AS (SELECT case_id, pk, min(submission_id) AS match_phone FROM i WHERE pk IS NOT NULL GROUP BY ALL),
bn AS (SELECT case_id, nk, min(submission_id) AS match_name FROM i WHERE nk IS NOT NULL GROUP BY ALL)
SELECT roster_id, match_phone, match_name, coalesce(match_phone, match_name) AS match
FROM r LEFT JOIN bp ON r.case_id = bp.case_id AND r.pk = bp.pk LEFT JOIN bn ON r.case_id = bn.case_id AND r.nk = bn.nk
"""

RECOVERED_SUBMISSION_IDS_SQL = """
WITH o AS (SELECT DISTINCT row_index, submission_uuid FROM harvest_rows WHERE submission_id IS NULL),
c AS (SELECT uuid, count(*) AS n, min(submission_id) AS id FROM interviews GROUP BY uuid)
SELECT row_index, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN id END AS recovered_id,
       coalesce(n, 0) > 1 AS ambiguous
FROM o LEFT JOIN c ON o.submission_uuid = c.uuid
"""

ROSTER_PEOPLE_SQL = f"""
WITH RECURSIVE r AS (SELECT roster_id, r.case_id, {_phone_key_sql("phone")} AS pk,
             nullif(regexp_replace(lower(trim(farmer_name)), '\\s+', ' ', 'g'), '') AS nk
      FROM farmer_roster r LEFT JOIN {_CASE_CODES} USING (case_id)),
link AS (SELECT a.roster_id AS a, b.roster_id AS b FROM r a JOIN r b ON a.case_id = b.case_id AND (a.pk = b.pk OR a.nk = b.nk)),
reach(a, b) AS (SELECT roster_id, roster_id FROM r UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
p AS (SELECT a AS roster_id, min(b) AS person_id, count(*) AS n_rows FROM reach GROUP BY a)
SELECT roster_id, case_id, person_id, n_rows FROM r JOIN p USING (roster_id)
"""

REATTACHED_HARVEST_ROWS_SQL = """
WITH o AS (SELECT DISTINCT * FROM harvest_rows WHERE submission_id IS NULL
           AND submission_uuid IN (SELECT uuid FROM interviews GROUP BY uuid HAVING count(*) > 1)),
f AS (SELECT o.row_index, i.submission_id, i.submitted_at,
        rank() OVER (PARTITION BY o.row_index ORDER BY i.submitted_at DESC) AS place
      FROM o JOIN interviews i ON i.uuid = o.submission_uuid AND i.case_id = o.case_id AND i.submitted_at <= o.recorded_at
      WHERE NOT EXISTS (FROM harvest_rows h WHERE h.submission_id = i.submission_id AND h.repeat_no = o.repeat_no)),
g AS (SELECT row_index, count(*) AS n_fit, count(*) FILTER (WHERE place = 1) AS last, min(submission_id) FILTER (WHERE place = 1) AS id
      FROM f GROUP BY 1)
SELECT row_index, coalesce(n_fit, 0) AS n_fit, CASE WHEN last = 1 THEN id END AS attached_id,
  CASE WHEN last = 1 THEN 'attached' WHEN n_fit IS NULL THEN 'none fits' ELSE 'ambiguous' END AS status
FROM (SELECT row_index FROM o) LEFT JOIN g USING (row_index)
"""
