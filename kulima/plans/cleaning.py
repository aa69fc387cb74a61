"""Cleaning jobs: consent, personal data, codes, casts, repairs and recodes.

Each function takes a SparkSession and the folder of a survey bundle and
returns a DataFrame; nothing is collected.  Per-case statistics (means,
medians) are computed with aggregates and joined back as a small table, never
with a window over a whole case, because one case can hold a large share of
all interviews.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import (
    blank_to_null,
    lower_trim,
    no_codes,
    parse_decimal,
    season_std,
    split_options,
    to_acres,
)
from kulima.functions.values import is_code
from kulima.operators.ranking import exact_median
from kulima.operators.relational import exclude_keys, keep_first, keep_keys, safe_left_join
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.session import run_dir, stored
from kulima.sources.tables import PERSONAL_COLUMNS, SCHEMAS


def consenting_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Interviews whose respondent consented; resubmissions are all kept."""
    return t.consenting(spark, root).select("submission_id", "case_id", "uuid")


def empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per case, the interview columns that are NULL in every interview.

    One aggregate pass counts non-NULL cells of every column per case (partial
    aggregation keeps one row per case and task), then the counts are turned
    into rows."""
    df = t.interviews(spark, root)
    cols = [c for c in df.columns if c != "case_id"]
    counts = df.groupBy("case_id").agg(*[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot("case_id", cols, "column_name", "n_values")
    return long.filter(F.col("n_values") == 0).select("case_id", "column_name")


def anonymised_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Consenting interviews with every personal column dropped, region kept."""
    df = t.consenting(spark, root).drop(*PERSONAL_COLUMNS)
    return df.select("submission_id", "case_id", "region", "gender", "hh_size", "crop_area", "recommend")


def pii_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The personal fields of consenting respondents, written to the restricted
    folder `out` (a new one of the work folder by default) and read from there."""
    out = out or f"{run_dir(spark, 'restricted')}/pii"
    personal = t.consenting(spark, root).select(
        "submission_id", "case_id", "farmer_name", "phone", "enumerator", "village", "latitude", "longitude"
    )
    personal.write.mode("overwrite").parquet(out)
    return spark.read.schema(personal.schema).parquet(out)


def clean_variable_name(c) -> F.Column:
    """Export-header form of a form variable name.

    Trimmed and lower-cased; '--other--' becomes '_other2'; a trailing '/'
    goes; any other '--' marks an option dummy and gives NULL."""
    v = F.regexp_replace(lower_trim(c), "--other--", "_other2")
    v = F.regexp_replace(v, "/$", "")
    return F.when(~v.contains("--"), v)


def codebook_variable_names(spark: SparkSession, root: str) -> DataFrame:
    """Codebook variables in cleaned form, flagging names that collide in a case."""
    cb = t.table(spark, root, "codebook").select(
        "entry_id", "case_id", "variable", clean_variable_name("variable").alias("clean_name")
    )
    dup = (
        cb.filter(F.col("clean_name").isNotNull())
        .groupBy("case_id", "clean_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("case_id", "clean_name", F.lit(True).alias("collision"))
    )
    return cb.join(dup, ["case_id", "clean_name"], "left").select(
        "entry_id", "case_id", "variable", "clean_name", F.coalesce("collision", F.lit(False)).alias("collision")
    )


def farm_size(c="farm_size_raw") -> F.Column:
    """Typed farm size as a non-negative number; codes and non-numbers give NULL."""
    v = no_codes(parse_decimal(c))
    return F.when(v >= 0, v)


def farm_size_cast(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", "farm_size_raw", farm_size().alias("farm_size"))


NULL_SENTINEL_COLUMNS = ("equipment_cost", "livestock_income", "loan1_size", "nonfarm_month", "hh_size", "birth_year")


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Amounts with don't-know, refused and outlier codes set to NULL, and the
    number of codes found per interview."""
    df = t.interviews(spark, root)
    n_codes = sum(is_code(c).cast("int") for c in NULL_SENTINEL_COLUMNS)
    return df.select(
        "submission_id",
        *[no_codes(c).alias(c) for c in NULL_SENTINEL_COLUMNS],
        n_codes.cast("int").alias("n_codes"),
    )


_POSITIONAL_NAME = re.compile(r"_\d+$")
_NOT_AMOUNTS = ("latitude", "longitude", "birth_year")


def outlier_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Numeric interview columns with more than two distinct values per case.

    Columns are turned into (case, column, value) rows, and two grouped
    aggregates count the distinct values; NULL (codes included) is one value."""
    df = t.interviews(spark, root)
    cols = [
        f.name
        for f in df.schema.fields
        if f.dataType.typeName() == "double" and f.name not in _NOT_AMOUNTS and not _POSITIONAL_NAME.search(f.name)
    ]
    long = df.select("case_id", *[no_codes(c).alias(c) for c in cols]).unpivot(
        "case_id", cols, "column_name", "value"
    )
    distinct = long.groupBy("case_id", "column_name", "value").agg(F.lit(1).alias("_one"))
    counts = distinct.groupBy("case_id", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.filter(F.col("n_distinct") > 2)


MASKED_OUTLIER_COLUMNS = ("equipment_cost", "livestock_income", "cost_transport")


def mask_outliers(df: DataFrame, group: str, cols, k: float = 3.0) -> DataFrame:
    """NULL out values more than `k` sample standard deviations from their
    group mean.  Group statistics are stored, so that Spark knows their size
    and need not shuffle the rows to join them."""
    stats = stored(df.groupBy(group).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols]
    ), "group-statistics")
    j = df.join(stats, group, "left")
    out = j.select(
        *[
            F.when(
                F.col(f"_s_{c}").isNotNull()
                & (F.col(f"_s_{c}") > 0)
                & (F.abs(F.col(c) - F.col(f"_m_{c}")) > k * F.col(f"_s_{c}")),
                F.lit(None).cast("double"),
            )
            .otherwise(F.col(c))
            .alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )
    return out


def masked_outliers(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root).select(
        "submission_id", "case_id", *[no_codes(c).alias(c) for c in MASKED_OUTLIER_COLUMNS]
    )
    return mask_outliers(df, "case_id", MASKED_OUTLIER_COLUMNS)


def merge_other_labour(spark: SparkSession, root: str) -> DataFrame:
    """labour_types and its free-text companion joined with '|'."""
    df = t.interviews(spark, root)
    parts = F.concat_ws(
        "|",
        F.when(F.col("labour_types") != "", F.col("labour_types")),
        F.when(F.col("labour_types_other") != "", F.col("labour_types_other")),
    )
    return df.select("submission_id", F.when(parts != "", parts).alias("labour_types_all"))


def recode_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Harvest and input rows with their season in standard form."""
    h = t.harvest(spark, root).select(F.lit("harvest").alias("source"), "row_index", "season")
    i = t.inputs(spark, root).select(F.lit("input").alias("source"), "row_index", "season")
    return h.unionByName(i).withColumn("season_std", season_std("season"))


def choice_labels(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """(case_id, code, label) of one choice list, one row per code."""
    ch = t.table(spark, root, "choice_lists").filter(F.col("list_name") == list_name)
    return keep_first(ch.select("case_id", "code", "label", "choice_id"), ["case_id", "code"], ["choice_id"]).drop(
        "choice_id"
    )


def practice_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per practice ticked in an interview, with its label."""
    df = t.interviews(spark, root).select(
        "submission_id", "case_id", F.explode(split_options("practices", r"[|\s]+")).alias("option")
    )
    labels = choice_labels(spark, root, "practice").withColumnRenamed("code", "option")
    return df.join(labels, ["case_id", "option"], "left").select("submission_id", "option", "label")


def adjusted_sold(qty="qty_sold", adjustment="adjustment", bag_weight="bag_weight") -> F.Column:
    """Quantity sold after its reading code (x1000, bag weight, constant 50)."""
    q, a = no_codes(qty), F.col(adjustment)
    return (
        F.when(a == "x1000", q * 1000)
        .when(a == "bag_weight", q * F.col(bag_weight))
        .when(a == "constant_50", F.when(q.isNotNull(), F.lit(50.0)))
        .when(a.isNull() | (a == "none"), q)
    )


def adjusted_quantities(spark: SparkSession, root: str) -> DataFrame:
    return t.harvest(spark, root).select("row_index", "adjustment", adjusted_sold().alias("qty_sold_adj"))


def imputed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices outside a tenfold band around the median of their case and price
    unit (or missing, or 0) replaced by that median."""
    h = t.harvest(spark, root).select(
        "row_index", "case_id", "price", lower_trim("price_unit").alias("_unit")
    )
    med = exact_median(h.filter(F.col("price") > 0), ["case_id", "_unit"], "price", out="_median").drop("n")
    med = stored(med.select(F.col("case_id").alias("_c"), F.col("_unit").alias("_u"), "_median"), "medians")
    j = h.join(med, (h["case_id"] == med["_c"]) & h["_unit"].eqNullSafe(med["_u"]), "left")
    p, m = F.col("price"), F.col("_median")
    usable = F.coalesce(p.isNotNull() & (p > 0) & (p >= m / 10) & (p <= m * 10), F.lit(False))
    return j.select(
        "row_index",
        "case_id",
        "price",
        F.when(usable, p).otherwise(m).alias("price_filled"),
        (~usable).alias("imputed"),
    )


def rescaled_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices slipped by a factor 100 moved back, judged against the case median."""
    h = t.harvest(spark, root).select("row_index", "case_id", "price")
    med = stored(exact_median(h.filter(F.col("price") > 0), ["case_id"], "price", out="_m").drop("n"), "medians")
    j = h.join(med, "case_id", "left")
    p, m = F.col("price"), F.col("_m")
    fixed = F.when(p > 50 * m, p / 100).when((p < m / 50) & (p > 0), p * 100).otherwise(p)
    return j.select("row_index", "price", fixed.alias("price_fixed"))


def sold_capped_by_produced(spark: SparkSession, root: str) -> DataFrame:
    h = t.harvest(spark, root)
    sold, prod = no_codes("qty_sold"), no_codes("qty_produced")
    cap = F.coalesce(
        (lower_trim("unit_sold") == lower_trim("unit_produced")) & (sold > prod), F.lit(False)
    )
    return h.select("row_index", F.when(cap, prod).otherwise(sold).alias("qty_sold_fixed"), cap.alias("capped"))


def masked_other_crop_costs(spark: SparkSession, root: str) -> DataFrame:
    """Other-crop costs kept only where that crop reported sales."""
    df = t.interviews(spark, root)
    out = []
    for k in (1, 2):
        sold = no_codes(f"other{k}_sales").isNotNull()
        for part in ("labour", "inputs", "transport"):
            c = f"other{k}_{part}"
            out.append(F.when(sold, no_codes(c)).alias(c))
    return df.select("submission_id", *out)


def filled_unit_sold() -> F.Column:
    return F.coalesce(blank_to_null("unit_sold"), blank_to_null("unit_produced"), F.lit("kg"))


def filled_units(spark: SparkSession, root: str) -> DataFrame:
    return t.harvest(spark, root).select("row_index", filled_unit_sold().alias("unit_sold_filled"))


def rescaled_areas(spark: SparkSession, root: str) -> DataFrame:
    """Crop areas shrunk in proportion when together they exceed the farm size."""
    df = t.interviews(spark, root)
    size = no_codes(parse_decimal("farm_size_raw"))
    total = F.coalesce(F.col("crop_area"), F.lit(0.0)) + F.coalesce(F.col("other_crop_area"), F.lit(0.0))
    over = F.coalesce((size > 0) & (total > size), F.lit(False))

    def part(c: str) -> F.Column:
        return F.when(over, F.coalesce(F.col(c), F.lit(0.0)) * size / total).otherwise(F.col(c)).alias(f"{c}_fixed")

    return df.select("submission_id", part("crop_area"), part("other_crop_area"))


# Buyer categories and the keywords that select them, tried in this order.
BUYER_RULES = (
    ("cooperative", ("coop", "kooperative")),
    ("company", ("company", "exporter", "processor")),
    ("trader", ("middleman", "broker", "haendler", "mchuuzi", "comprador")),
    ("market", ("market", "marche")),
    ("none", ("no sale",)),
)


def buyer_category(c="buyer_text") -> F.Column:
    text = F.lower(F.col(c))
    expr = None
    for category, words in BUYER_RULES:
        hit = None
        for w in words:
            h = text.contains(w)
            hit = h if hit is None else hit | h
        expr = F.when(hit, category) if expr is None else expr.when(hit, category)
    return F.when(F.trim(F.col(c)) != "", expr.otherwise("other"))


def buyer_categories(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", buyer_category().alias("buyer_category"))


# Farm size bands in acres, closed on the left.
SIZE_BANDS = ((0.0, 1.0, "<1 acre"), (1.0, 2.0, "1-2 acres"), (2.0, 5.0, "2-5 acres"), (5.0, None, "5+ acres"))


def size_band(acres: F.Column) -> F.Column:
    expr = None
    for lo, hi, name in SIZE_BANDS:
        cond = (acres >= lo) if hi is None else (acres >= lo) & (acres < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def farm_size_bands(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root)
    acres = to_acres(no_codes(parse_decimal("farm_size_raw")), "land_unit")
    return df.select("submission_id", acres.alias("size_acres")).withColumn("size_band", size_band(F.col("size_acres")))


def safe_enrich_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Harvest rows with region and gender of their interview, one interview per uuid."""
    iv = t.interviews(spark, root).select("uuid", "submitted_at", "submission_id", "region", "gender")
    h = t.harvest(spark, root).select("row_index", "submission_uuid")
    j = safe_left_join(h, iv, "submission_uuid", "uuid", ["submitted_at", "submission_id"])
    return j.select("row_index", "submission_uuid", F.col("submission_id").alias("interview_id"), "region", "gender")


def blacklist_removed(spark: SparkSession, root: str) -> DataFrame:
    drops = t.table(spark, root, "corrections").filter(F.col("op") == "drop").select("submission_id")
    return exclude_keys(t.interviews(spark, root).select("submission_id", "case_id"), drops, "submission_id")


def rows_with_consenting_parent(spark: SparkSession, root: str) -> DataFrame:
    parents = t.consenting(spark, root).select("submission_id")
    rows = t.table(spark, root, "labour_rows").select("row_index", "submission_id", "activity")
    return keep_keys(rows, parents, "submission_id").select("row_index", "submission_id", "activity")



# Reference SQL: the same results stated independently, for the tests.

CONSENTING_INTERVIEWS_SQL = f"""
SELECT submission_id, case_id, uuid FROM interviews WHERE {s.consent_ok()}
"""

_EMPTY_COLUMNS = [c.name for c in SCHEMAS["interviews"].fields if c.name != "case_id"]

EMPTY_COLUMNS_SQL = f"""
WITH counts AS (
  SELECT case_id, {", ".join(f'count("{c}") AS "{c}"' for c in _EMPTY_COLUMNS)}
  FROM interviews GROUP BY case_id
)
SELECT case_id, column_name FROM counts
UNPIVOT (n FOR column_name IN ({", ".join(f'"{c}"' for c in _EMPTY_COLUMNS)}))
WHERE n = 0
"""

ANONYMISED_INTERVIEWS_SQL = f"""
SELECT submission_id, case_id, region, gender, hh_size, crop_area, recommend
FROM interviews WHERE {s.consent_ok()}
"""

PII_EXTRACT_SQL = f"""
SELECT submission_id, case_id, farmer_name, phone, enumerator, village, latitude, longitude
FROM interviews WHERE {s.consent_ok()}
"""

CODEBOOK_VARIABLE_NAMES_SQL = """
WITH c AS (
  SELECT entry_id, case_id, variable,
         regexp_replace(replace(lower(trim(variable)), '--other--', '_other2'), '/$', '') AS v
  FROM codebook
), n AS (
  SELECT entry_id, case_id, variable, CASE WHEN v LIKE '%--%' THEN NULL ELSE v END AS clean_name FROM c
)
SELECT entry_id, case_id, variable, clean_name,
       clean_name IS NOT NULL AND count(*) OVER (PARTITION BY case_id, clean_name) > 1 AS collision
FROM n
"""

FARM_SIZE_CAST_SQL = f"""
SELECT submission_id, farm_size_raw,
       CASE WHEN {s.farm_size()} >= 0 THEN {s.farm_size()} END AS farm_size
FROM interviews
"""

NULL_SENTINELS_SQL = f"""
SELECT submission_id,
       {", ".join(f"{s.nc(c)} AS {c}" for c in NULL_SENTINEL_COLUMNS)},
       CAST({" + ".join(f"CASE WHEN {c} IN (9999, 9998, 9997) THEN 1 ELSE 0 END" for c in NULL_SENTINEL_COLUMNS)} AS INTEGER)
         AS n_codes
FROM interviews
"""

_OUTLIER_COLUMNS = [
    f.name
    for f in SCHEMAS["interviews"].fields
    if f.dataType.typeName() == "double" and f.name not in _NOT_AMOUNTS and not _POSITIONAL_NAME.search(f.name)
]

OUTLIER_CANDIDATES_SQL = " UNION ALL ".join(
    f"""SELECT case_id, '{c}' AS column_name,
       count(DISTINCT {s.nc(c)}) + max(CASE WHEN {s.nc(c)} IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM interviews GROUP BY case_id
HAVING count(DISTINCT {s.nc(c)}) + max(CASE WHEN {s.nc(c)} IS NULL THEN 1 ELSE 0 END) > 2"""
    for c in _OUTLIER_COLUMNS
)

MASKED_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT submission_id, case_id, {", ".join(f"{s.nc(c)} AS {c}" for c in MASKED_OUTLIER_COLUMNS)} FROM interviews
), st AS (
  SELECT case_id, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MASKED_OUTLIER_COLUMNS)}
  FROM v GROUP BY case_id
)
SELECT submission_id, v.case_id,
  {", ".join(f"CASE WHEN s_{c} > 0 AND abs({c} - m_{c}) > 3 * s_{c} THEN NULL ELSE {c} END AS {c}"
             for c in MASKED_OUTLIER_COLUMNS)}
FROM v JOIN st USING (case_id)
"""

MERGE_OTHER_LABOUR_SQL = """
SELECT submission_id,
       nullif(concat_ws('|', nullif(labour_types, ''), nullif(labour_types_other, '')), '') AS labour_types_all
FROM interviews
"""

RECODE_SEASONS_SQL = f"""
SELECT 'harvest' AS source, row_index, season, {s.season()} AS season_std FROM {s.distinct_rows("harvest_rows")}
UNION ALL
SELECT 'input' AS source, row_index, season, {s.season()} AS season_std FROM {s.distinct_rows("input_rows")}
"""

PRACTICE_LABELS_SQL = """
WITH o AS (
  SELECT DISTINCT submission_id, case_id, trim(unnest(regexp_split_to_array(practices, '[|\\s]+'))) AS option
  FROM interviews WHERE practices IS NOT NULL
), ch AS (
  SELECT case_id, code, min_by(label, choice_id) AS label FROM choice_lists
  WHERE list_name = 'practice' GROUP BY case_id, code
)
SELECT submission_id, option, label FROM o LEFT JOIN ch ON o.case_id = ch.case_id AND o.option = ch.code
WHERE option <> ''
"""

ADJUSTED_QUANTITIES_SQL = f"""
SELECT row_index, adjustment,
  CASE WHEN adjustment = 'x1000' THEN {s.nc("qty_sold")} * 1000
       WHEN adjustment = 'bag_weight' THEN {s.nc("qty_sold")} * bag_weight
       WHEN adjustment = 'constant_50' THEN CASE WHEN {s.nc("qty_sold")} IS NOT NULL THEN 50.0 END
       WHEN adjustment IS NULL OR adjustment = 'none' THEN {s.nc("qty_sold")} END AS qty_sold_adj
FROM {s.distinct_rows("harvest_rows")}
"""

IMPUTED_PRICES_SQL = """
WITH h AS (SELECT row_index, case_id, price, coalesce(lower(trim(price_unit)), '') AS u,
                  price_unit IS NULL AS u_null
           FROM (SELECT DISTINCT * FROM harvest_rows)),
m AS (SELECT case_id, u, u_null, median(price) AS med FROM h WHERE price > 0 GROUP BY ALL)
SELECT row_index, h.case_id, price,
  CASE WHEN price > 0 AND price >= med / 10 AND price <= med * 10 THEN price ELSE med END AS price_filled,
  NOT coalesce(price > 0 AND price >= med / 10 AND price <= med * 10, false) AS imputed
FROM h LEFT JOIN m ON h.case_id = m.case_id AND h.u = m.u AND h.u_null = m.u_null
"""

RESCALED_PRICES_SQL = """
WITH h AS (SELECT DISTINCT row_index, case_id, price FROM harvest_rows),
m AS (SELECT case_id, median(price) AS m FROM h WHERE price > 0 GROUP BY case_id)
SELECT row_index, price,
  CASE WHEN price > 50 * m THEN price / 100 WHEN price < m / 50 AND price > 0 THEN price * 100 ELSE price END
    AS price_fixed
FROM h LEFT JOIN m USING (case_id)
"""

SOLD_CAPPED_BY_PRODUCED_SQL = f"""
SELECT row_index,
  CASE WHEN coalesce(lower(trim(unit_sold)) = lower(trim(unit_produced)) AND {s.nc("qty_sold")} > {s.nc("qty_produced")}, false)
       THEN {s.nc("qty_produced")} ELSE {s.nc("qty_sold")} END AS qty_sold_fixed,
  coalesce(lower(trim(unit_sold)) = lower(trim(unit_produced)) AND {s.nc("qty_sold")} > {s.nc("qty_produced")}, false)
    AS capped
FROM {s.distinct_rows("harvest_rows")}
"""

MASKED_OTHER_CROP_COSTS_SQL = f"""
SELECT submission_id, {", ".join(
    f"CASE WHEN {s.nc(f'other{k}_sales')} IS NOT NULL THEN {s.nc(f'other{k}_{p}')} END AS other{k}_{p}"
    for k in (1, 2) for p in ("labour", "inputs", "transport"))}
FROM interviews
"""

FILLED_UNITS_SQL = f"""
SELECT row_index,
  CASE WHEN trim(unit_sold) <> '' THEN unit_sold WHEN trim(unit_produced) <> '' THEN unit_produced ELSE 'kg' END
    AS unit_sold_filled
FROM {s.distinct_rows("harvest_rows")}
"""

RESCALED_AREAS_SQL = f"""
WITH v AS (SELECT submission_id, crop_area, other_crop_area, {s.farm_size()} AS size,
                  coalesce(crop_area, 0) + coalesce(other_crop_area, 0) AS total FROM interviews)
SELECT submission_id,
  CASE WHEN size > 0 AND total > size THEN coalesce(crop_area, 0) * size / total ELSE crop_area END AS crop_area_fixed,
  CASE WHEN size > 0 AND total > size THEN coalesce(other_crop_area, 0) * size / total ELSE other_crop_area END
    AS other_crop_area_fixed
FROM v
"""

BUYER_CATEGORIES_SQL = """
SELECT submission_id,
  CASE WHEN buyer_text IS NULL OR trim(buyer_text) = '' THEN NULL
       WHEN regexp_matches(lower(buyer_text), 'coop|kooperative') THEN 'cooperative'
       WHEN regexp_matches(lower(buyer_text), 'company|exporter|processor') THEN 'company'
       WHEN regexp_matches(lower(buyer_text), 'middleman|broker|haendler|mchuuzi|comprador') THEN 'trader'
       WHEN regexp_matches(lower(buyer_text), 'market|marche') THEN 'market'
       WHEN contains(lower(buyer_text), 'no sale') THEN 'none'
       ELSE 'other' END AS buyer_category
FROM interviews
"""

FARM_SIZE_BANDS_SQL = f"""
WITH v AS (SELECT submission_id, {s.acres(s.farm_size())} AS size_acres FROM interviews)
SELECT submission_id, size_acres,
  CASE WHEN size_acres >= 0 AND size_acres < 1 THEN '<1 acre' WHEN size_acres >= 1 AND size_acres < 2 THEN '1-2 acres'
       WHEN size_acres >= 2 AND size_acres < 5 THEN '2-5 acres' WHEN size_acres >= 5 THEN '5+ acres' END AS size_band
FROM v
"""

SAFE_ENRICH_HARVEST_SQL = """
WITH first AS (
  SELECT uuid, submission_id AS interview_id, region, gender FROM interviews
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) = 1
)
SELECT row_index, submission_uuid, interview_id, region, gender
FROM (SELECT DISTINCT row_index, submission_uuid FROM harvest_rows) h LEFT JOIN first ON h.submission_uuid = first.uuid
"""

BLACKLIST_REMOVED_SQL = """
SELECT submission_id, case_id FROM interviews
WHERE submission_id NOT IN (SELECT submission_id FROM corrections WHERE op = 'drop' AND submission_id IS NOT NULL)
"""

ROWS_WITH_CONSENTING_PARENT_SQL = f"""
SELECT row_index, submission_id, activity FROM labour_rows
WHERE submission_id IN (SELECT submission_id FROM interviews WHERE {s.consent_ok()})
"""
