"""Repeat-group rollups and reshapes: one row per submission, wide and long forms.

Per-submission results are grouped aggregates (partial aggregation combines a
hot submission before the shuffle).  "k-th row of a group" uses either
min_by aggregates (for k <= 2) or the distributed group_positions operator,
so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.functions import consent_given, no_codes, season_std, zero_if_null
from kulima.operators.ranking import group_positions
from kulima.operators.relational import keep_first
from kulima.plans import _sql as s
from kulima.plans import _tables as t

SEASON_COLUMNS = (("season 1", "season_1"), ("season 2", "season_2"), ("full year", "full_year"))


def linked_harvest(spark: SparkSession, root: str, cols=None) -> DataFrame:
    """Distinct harvest rows that still carry their parent submission_id
    (only `cols` of them when given)."""
    return t.linked_harvest(spark, root, cols)


def harvest_rollup(spark: SparkSession, root: str) -> DataFrame:
    h = linked_harvest(spark, root, ("repeat_no", "qty_produced", "qty_sold", "sold_to_company", "price", "unit_sold"))
    sold = no_codes("qty_sold")
    to_company = F.lower(F.regexp_replace(F.col("sold_to_company"), r"\s", "")) == "yes"
    return h.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        zero_if_null(F.sum(no_codes("qty_produced"))).alias("qty_produced_sum"),
        zero_if_null(F.sum(sold)).alias("qty_sold_sum"),
        zero_if_null(F.sum(F.when(to_company, sold))).alias("qty_sold_company"),
        F.avg(no_codes("price")).alias("price_mean"),
        F.max(no_codes("price")).alias("price_max"),
        F.min_by("unit_sold", F.struct("repeat_no", "row_index")).alias("first_unit_sold"),
    )


def first_row_per_season(h: DataFrame, value: str = "qty") -> DataFrame:
    """(submission_id, season, value): for each submission and standard season
    the row with the smallest repeat_no (ties: row_index); rows without a
    standard season are each kept."""
    seasoned = (
        h.filter(F.col("season").isNotNull())
        .groupBy("submission_id", "season")
        .agg(F.min_by(value, F.struct("repeat_no", "row_index")).alias(value))
    )
    unseasoned = h.filter(F.col("season").isNull()).select("submission_id", "season", value)
    return seasoned.unionByName(unseasoned)


def annual_harvest(spark: SparkSession, root: str) -> DataFrame:
    h = linked_harvest(spark, root, ("repeat_no", "season", "qty_produced")).select(
        "submission_id", "repeat_no", "row_index", season_std("season").alias("season"),
        no_codes("qty_produced").alias("qty"),
    )
    kept = first_row_per_season(h)
    return kept.groupBy("submission_id").agg(
        F.sum(zero_if_null("qty")).alias("qty_produced_year"),
        F.count("season").alias("n_seasons"),
    )


def period_overlap(spark: SparkSession, root: str) -> DataFrame:
    h = linked_harvest(spark, root, ("season", "qty_produced")).select(
        "row_index", "submission_id", season_std("season").alias("season"), no_codes("qty_produced").alias("qty")
    )
    periods = h.groupBy("submission_id").agg(F.count("season").alias("n_periods"))
    j = h.join(periods, "submission_id")
    kept = F.when((F.col("n_periods") >= 3) & (F.col("season") == "full year"), F.lit(0.0)).otherwise(F.col("qty"))
    return j.select("row_index", "submission_id", "n_periods", kept.alias("qty_produced_kept"))


def season_pivot(spark: SparkSession, root: str) -> DataFrame:
    h = linked_harvest(spark, root, ("season", "qty_produced")).select(
        "submission_id", season_std("season").alias("season"), no_codes("qty_produced").alias("qty")
    )
    return h.groupBy("submission_id").agg(
        *[
            zero_if_null(F.sum(F.when(F.col("season") == s, F.col("qty")))).alias(f"qty_produced_{name}")
            for s, name in SEASON_COLUMNS
        ]
    )


MAX_WIDE_MEMBERS = 15


def spread_positions(df: DataFrame, key: str, position: str, cols, k: int) -> DataFrame:
    """Columns `{c}_{i}` for i in 1..k holding `c` of the row at position i."""
    return df.groupBy(key).agg(
        *[
            F.max(F.when(F.col(position) == i, F.col(c))).alias(f"{c}_{i}")
            for i in range(1, k + 1)
            for c in cols
        ]
    )


def wide_members(spark: SparkSession, root: str) -> DataFrame:
    m = t.table(spark, root, "members").select("submission_id", "member_no", "row_index", "gender")
    ranked = group_positions(m, ["submission_id"], ["member_no", "row_index"], F.col("member_no"), out="pos")
    counts = m.groupBy("submission_id").agg(F.count(F.lit(1)).alias("n_members"))
    wide = spread_positions(
        ranked.filter(F.col("pos") <= MAX_WIDE_MEMBERS), "submission_id", "pos", ["gender"], MAX_WIDE_MEMBERS
    )
    return counts.join(wide, "submission_id", "left").select(
        "submission_id", "n_members", *[f"gender_{i}" for i in range(1, MAX_WIDE_MEMBERS + 1)]
    )


LONG_MONEY_COLUMNS = (
    "cost_irrigation", "cost_energy", "cost_storage", "cost_marketing", "cost_transport", "cost_land",
    "equipment_cost",
)


def interview_long(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root).select("submission_id", *LONG_MONEY_COLUMNS)
    return df.unpivot("submission_id", list(LONG_MONEY_COLUMNS), "variable", "value").filter(
        F.col("value").isNotNull()
    )


def participant_counts(spark: SparkSession, root: str) -> DataFrame:
    iv = t.interviews(spark, root).select("case_id", "submission_id", "uuid", consent_given("consent").alias("ok"))
    counts = iv.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.countDistinct("uuid").alias("n_respondents"),
        F.countDistinct(F.when(F.col("ok"), F.col("uuid"))).alias("n_consenting"),
    )
    per_sub = linked_harvest(spark, root, ()).groupBy("submission_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_case = (
        iv.select("case_id", "submission_id")
        .join(per_sub, "submission_id")
        .groupBy("case_id")
        .agg(F.max("_rows").alias("max_repeats"))
    )
    return counts.join(per_case, "case_id", "left").select(
        "case_id", "n_submissions", "n_respondents", "n_consenting",
        F.coalesce(F.col("max_repeats"), F.lit(0)).cast("long").alias("max_repeats"),
    )


def duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    iv = t.interviews(spark, root).select("submission_id", "uuid", "submitted_at")
    day = F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000))
    ranked = group_positions(iv, ["uuid"], ["submitted_at", "submission_id"], day, out="position")
    sizes = iv.groupBy("uuid").agg(F.count(F.lit(1)).alias("group_size"))
    return ranked.join(sizes, "uuid").select(
        "submission_id", "uuid", "group_size", "position", (F.col("position") > 1).alias("repeated")
    )


def first_submission_per_uuid(spark: SparkSession, root: str) -> DataFrame:
    iv = t.interviews(spark, root).select("uuid", "submission_id", "submitted_at")
    return keep_first(iv, ["uuid"], ["submitted_at", "submission_id"])


def hired_day_cost() -> F.Column:
    """days x temp workers x wage per day, codes and NULL factors read as 0."""
    return zero_if_null(no_codes("days")) * zero_if_null(no_codes("temp_workers")) * zero_if_null(
        no_codes("wage_per_day")
    )


def labour_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    rows = t.labour(spark, root).select("row_index", "submission_id", hired_day_cost().alias("cost"))
    totals = rows.groupBy("submission_id").agg(F.sum("cost").alias("total"))
    j = rows.join(totals, rows["submission_id"].eqNullSafe(totals["submission_id"])).drop(totals["submission_id"])
    return j.select(
        "row_index", "submission_id", "cost", "total", F.when(F.col("total") != 0, F.col("cost") / F.col("total")).alias("share")
    )


def top_k_wide(df: DataFrame, key: str, order, cols, k: int = 2) -> DataFrame:
    """The first k rows per key in `order` (a total order, ascending), as
    `{c}_1` ... `{c}_k` columns.  `row_number() <= k` runs with a partial
    group limit in every map task, so a key with many rows sends at most k
    per task through the shuffle; the spread into columns is an aggregate on
    the same key, which reuses that partitioning."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= k)
    return ranked.groupBy(key).agg(*[
        F.max(F.when(F.col("_k") == i, F.col(c))).alias(f"{c}_{i}") for i in range(1, k + 1) for c in cols
    ])


def top_two(df: DataFrame, key: str, order, cols) -> DataFrame:
    return top_k_wide(df, key, order, cols, 2)


def top_activities_wide(spark: SparkSession, root: str) -> DataFrame:
    rows = t.labour(spark, root).select(
        "row_index", "submission_id", "activity", hired_day_cost().alias("cost")
    ).filter(F.col("submission_id").isNotNull())
    rows = rows.withColumn("_neg", -F.col("cost"))
    top = top_two(rows, "submission_id", ["_neg", "row_index"], ["activity", "cost"])
    return top.select("submission_id", "activity_1", "cost_1", "activity_2", "cost_2")



# Reference SQL: the same results stated independently, for the tests.

_LINKED_HARVEST = "(SELECT DISTINCT * FROM harvest_rows WHERE submission_id IS NOT NULL)"

HARVEST_ROLLUP_SQL = f"""
SELECT submission_id, count(*) AS n_rows,
  coalesce(sum({s.nc("qty_produced")}), 0) AS qty_produced_sum,
  coalesce(sum({s.nc("qty_sold")}), 0) AS qty_sold_sum,
  coalesce(sum(CASE WHEN lower(regexp_replace(sold_to_company, '\\s', '', 'g')) = 'yes' THEN {s.nc("qty_sold")} END), 0)
    AS qty_sold_company,
  avg({s.nc("price")}) AS price_mean, max({s.nc("price")}) AS price_max,
  arg_min_null(unit_sold, (repeat_no, row_index)) AS first_unit_sold
FROM {_LINKED_HARVEST} GROUP BY submission_id
"""

ANNUAL_HARVEST_SQL = f"""
WITH h AS (SELECT submission_id, repeat_no, row_index, {s.season()} AS season, {s.nc("qty_produced")} AS qty
           FROM {_LINKED_HARVEST}),
kept AS (
  SELECT * FROM h WHERE season IS NULL
  UNION ALL
  SELECT * FROM h WHERE season IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY submission_id, season ORDER BY repeat_no, row_index) = 1
)
SELECT submission_id, sum(coalesce(qty, 0)) AS qty_produced_year, count(DISTINCT season) AS n_seasons
FROM kept GROUP BY submission_id
"""

PERIOD_OVERLAP_SQL = f"""
WITH h AS (SELECT row_index, submission_id, {s.season()} AS season, {s.nc("qty_produced")} AS qty
           FROM {_LINKED_HARVEST}),
p AS (SELECT *, count(season) OVER (PARTITION BY submission_id) AS n_periods FROM h)
SELECT row_index, submission_id, n_periods,
  CASE WHEN n_periods >= 3 AND season = 'full year' THEN 0.0 ELSE qty END AS qty_produced_kept
FROM p
"""

SEASON_PIVOT_SQL = f"""
WITH h AS (SELECT submission_id, {s.season()} AS season, {s.nc("qty_produced")} AS qty FROM {_LINKED_HARVEST})
SELECT submission_id,
  coalesce(sum(CASE WHEN season = 'season 1' THEN qty END), 0) AS qty_produced_season_1,
  coalesce(sum(CASE WHEN season = 'season 2' THEN qty END), 0) AS qty_produced_season_2,
  coalesce(sum(CASE WHEN season = 'full year' THEN qty END), 0) AS qty_produced_full_year
FROM h GROUP BY submission_id
"""

WIDE_MEMBERS_SQL = f"""
WITH r AS (SELECT submission_id, gender,
                  row_number() OVER (PARTITION BY submission_id ORDER BY member_no, row_index) AS k,
                  count(*) OVER (PARTITION BY submission_id) AS n_members
           FROM members)
SELECT submission_id, max(n_members) AS n_members,
  {", ".join(f"max(CASE WHEN k = {i} THEN gender END) AS gender_{i}" for i in range(1, MAX_WIDE_MEMBERS + 1))}
FROM r GROUP BY submission_id
"""

INTERVIEW_LONG_SQL = f"""
SELECT submission_id, variable, value FROM (
  SELECT submission_id, {", ".join(LONG_MONEY_COLUMNS)} FROM interviews
) UNPIVOT (value FOR variable IN ({", ".join(LONG_MONEY_COLUMNS)}))
WHERE value IS NOT NULL
"""

PARTICIPANT_COUNTS_SQL = f"""
WITH c AS (
  SELECT case_id, count(*) AS n_submissions, count(DISTINCT uuid) AS n_respondents,
         count(DISTINCT CASE WHEN {s.consent_ok()} THEN uuid END) AS n_consenting
  FROM interviews GROUP BY case_id
), per_sub AS (
  SELECT submission_id, count(DISTINCT row_index) AS n FROM harvest_rows
  WHERE submission_id IS NOT NULL GROUP BY submission_id
), m AS (
  SELECT i.case_id, max(p.n) AS max_repeats FROM interviews i JOIN per_sub p USING (submission_id) GROUP BY i.case_id
)
SELECT c.case_id, n_submissions, n_respondents, n_consenting, coalesce(max_repeats, 0) AS max_repeats
FROM c LEFT JOIN m USING (case_id)
"""

DUPLICATE_SUBMISSIONS_SQL = """
SELECT submission_id, uuid, count(*) OVER (PARTITION BY uuid) AS group_size,
       row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) AS position,
       row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) > 1 AS repeated
FROM interviews
"""

FIRST_SUBMISSION_PER_UUID_SQL = """
SELECT uuid, submission_id, submitted_at FROM interviews
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) = 1
"""

_DAY_COST = f"{s.z(s.nc('days'))} * {s.z(s.nc('temp_workers'))} * {s.z(s.nc('wage_per_day'))}"

LABOUR_SHARE_OF_TOTAL_SQL = f"""
WITH r AS (SELECT row_index, submission_id, {_DAY_COST} AS cost FROM (SELECT DISTINCT * FROM labour_rows)),
t AS (SELECT *, sum(cost) OVER (PARTITION BY submission_id) AS total FROM r)
SELECT row_index, submission_id, cost, total, CASE WHEN total <> 0 THEN cost / total END AS share FROM t
"""

TOP_ACTIVITIES_WIDE_SQL = f"""
WITH r AS (SELECT submission_id, activity, {_DAY_COST} AS cost, row_index
           FROM (SELECT DISTINCT * FROM labour_rows) WHERE submission_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY cost DESC, row_index) AS k FROM r)
SELECT submission_id,
  max(CASE WHEN k = 1 THEN activity END) AS activity_1, max(CASE WHEN k = 1 THEN cost END) AS cost_1,
  max(CASE WHEN k = 2 THEN activity END) AS activity_2, max(CASE WHEN k = 2 THEN cost END) AS cost_2
FROM k GROUP BY submission_id
"""
