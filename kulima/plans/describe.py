"""Descriptive statistics per case, for all farmers and by gender.

Every table here is a grouped aggregate.  Rows are first tagged with the
groups they belong to ('all farmers' and their gender group), so one
aggregation pass produces all groups.  Medians and quartiles are exact and
distributed (operators.ranking); deciles for monitoring use Spark's bounded
quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.functions import (
    ALL_FARMERS,
    gender_group,
    lower_trim,
    no_codes,
    promoter_answer,
    split_options,
    utc_date,
)
from kulima.functions.text import NPS_DETRACTOR, NPS_PASSIVE, NPS_PROMOTER
from kulima.operators.ranking import exact_median, exact_quantiles
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.session import stored


def with_groups(df: DataFrame, gender: str = "gender") -> DataFrame:
    """Each row twice: once in 'all farmers' and once in its gender group."""
    return df.withColumn("group", F.explode(F.array(F.lit(ALL_FARMERS), gender_group(gender))))


def group_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("case_id", "group").agg(F.count(F.lit(1)).alias("_n"))


DESCRIBED_NUMBERS = ("crop_area", "hh_size", "livestock_income")


def mean_half_even(total: F.Column, count: F.Column, digits: int = 2) -> F.Column:
    """total / count rounded half to even, on exact integers.

    `total` is an exact decimal sum with 6 places.  Rounding a binary double
    mean would turn a true half (the mean of 2.26 and 1.69 is 1.975) into
    1.9749999... and round it the wrong way, depending on the order in which
    partial sums arrive; integer division with a remainder does not."""
    a = (total * F.lit(10**6)).cast("decimal(38,0)")
    b = (count * F.lit(10 ** (6 - digits))).cast("decimal(38,0)")
    r = F.abs(a) % b
    q = ((F.abs(a) - r) / b).cast("decimal(38,0)")
    bump = F.when((2 * r > b) | ((2 * r == b) & (q % 2 == 1)), 1).otherwise(0)
    return F.when(count > 0, (F.signum(a) * (q + bump) / F.lit(10.0**digits)).cast("double"))


def describe_numbers(df: DataFrame, keys, cols) -> DataFrame:
    """n, count, mean, sd, min and max per group and variable (long form)."""
    long = df.select(*keys, *[no_codes(c).alias(c) for c in cols]).unpivot(keys, list(cols), "variable", "value")
    v = F.col("value")
    stats = long.groupBy(*keys, "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("count"),
        F.sum(v.try_cast("decimal(38,6)")).alias("_total"),
        F.count(v.try_cast("decimal(38,6)")).alias("_exact"),
        F.avg(v).alias("_avg"),
        F.bround(F.stddev_samp(v), 2).alias("sd"),
        F.min(v).alias("min"),
        F.bround(F.max(v), 2).alias("max"),
    )
    # Values beyond the decimal's range have no exact sum; their group gets the mean of the doubles.
    exact = (F.col("_exact") == F.col("count")) & F.col("_total").isNotNull()
    mean = F.when(exact, mean_half_even(F.col("_total"), F.col("count"))).otherwise(F.bround("_avg", 2))
    return stats.select(
        *keys, "variable", "n", "count", F.when(F.col("count") > 0, mean).alias("mean"),
        "sd", "min", "max",
    )


def numeric_descriptives(spark: SparkSession, root: str) -> DataFrame:
    return numeric_table(t.consenting(spark, root))


def numeric_table(respondents: DataFrame, cols=DESCRIBED_NUMBERS) -> DataFrame:
    """n, count, mean, sd, min and max of numeric answers per case and group."""
    return describe_numbers(with_groups(respondents), ["case_id", "group"], cols)


def frequencies(tagged: DataFrame, category: F.Column, name: str) -> DataFrame:
    """freq and percent of each observed category per case and group; the
    percent base is every row of the group."""
    sizes = group_sizes(tagged)
    freq = (
        tagged.select("case_id", "group", category.alias(name))
        .filter(F.col(name).isNotNull())
        .groupBy("case_id", "group", name)
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    j = freq.join(sizes, ["case_id", "group"])
    return j.select(
        "case_id", "group", name, "freq", F.bround(100.0 * F.col("freq") / F.col("_n"), 0).alias("percent")
    )


def single_choice_table(respondents: DataFrame, col: str = "land_unit") -> DataFrame:
    """Frequencies of one single-choice answer (lower-cased, trimmed)."""
    return frequencies(with_groups(respondents), lower_trim(col), "category")


def single_choice_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return single_choice_table(t.consenting(spark, root))


def multi_choice_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return multi_choice_table(t.consenting(spark, root))


def multi_choice_table(respondents: DataFrame, col: str = "labour_types") -> DataFrame:
    """Frequencies of the options of a pipe-delimited multi-select answer."""
    tagged = with_groups(respondents).withColumn("_opts", split_options(col))
    sizes = group_sizes(tagged)
    freq = (
        tagged.select("case_id", "group", F.explode("_opts").alias("option"))
        .groupBy("case_id", "group", "option")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    j = freq.join(sizes, ["case_id", "group"])
    return j.select(
        "case_id", "group", "option", "freq", F.bround(100.0 * F.col("freq") / F.col("_n"), 0).alias("percent")
    )


def net_promoter_score(spark: SparkSession, root: str) -> DataFrame:
    return promoter_table(t.consenting(spark, root))


def promoter_table(respondents: DataFrame) -> DataFrame:
    """Net promoter score of the buying company per case and group."""
    tagged = with_groups(respondents).withColumn("_a", promoter_answer("recommend"))
    a = F.col("_a")

    def n_of(cond):
        return F.count(F.when(cond, F.lit(1)))

    agg = tagged.groupBy("case_id", "group").agg(
        F.count(F.col("recommend")).alias("nr_farmers"),
        n_of(a.isin(*NPS_PROMOTER)).alias("nr_promoters"),
        n_of(a.isin(*NPS_PASSIVE)).alias("nr_passive"),
        n_of(a.isin(*NPS_DETRACTOR)).alias("nr_detractors"),
    )
    nps = F.when(
        F.col("nr_farmers") > 0,
        F.bround((F.col("nr_promoters") - F.col("nr_detractors")) / F.col("nr_farmers"), 2),
    )
    return agg.withColumn("nps", nps)


def certification(c: str = "certified") -> F.Column:
    v = lower_trim(c)
    return F.when(v.isin("yes", "no"), v)


def roster_crosstab(spark: SparkSession, root: str) -> DataFrame:
    r = t.table(spark, root, "farmer_roster")
    return (
        r.select("case_id", lower_trim("list_name").alias("list_name"), certification().alias("certified"))
        .groupBy("case_id", "list_name", "certified")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def group_centers(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root).select("case_id", no_codes("crop_area").alias("crop_area"))
    stats = df.groupBy("case_id").agg(F.count("crop_area").alias("n"), F.avg("crop_area").alias("mean"))
    med = exact_median(df, ["case_id"], "crop_area").drop("n")
    return stats.join(med, "case_id", "left").select("case_id", "n", "mean", "median")


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and the outlier count per group."""
    q = exact_quantiles(df, [key], value, [0.25, 0.5, 0.75])
    quart = q.groupBy(key).agg(
        *[F.max(F.when(F.col("p") == p, F.col(value))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # Stored: one row per group, which Spark then sends to the values instead of shuffling them by a skewed key.
    quart = stored(quart, "quartiles")
    fences = quart.withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    j = df.join(fences.select(key, "_lo", "_hi"), key)
    v = F.col(value)
    ends = j.groupBy(key).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(1))).alias("n_outliers"),
    )
    return quart.join(ends, key).select(key, "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def positive_prices(spark: SparkSession, root: str) -> DataFrame:
    return t.harvest(spark, root).select("case_id", "price").filter(F.col("price") > 0)


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(positive_prices(spark, root), "case_id", "price")


HISTOGRAM_WIDTH = 0.5


def area_histogram(spark: SparkSession, root: str) -> DataFrame:
    x = no_codes("crop_area")
    b = F.ceil(x / HISTOGRAM_WIDTH - 0.5)
    df = t.interviews(spark, root).select("case_id", (b * HISTOGRAM_WIDTH).cast("double").alias("center")).filter(
        F.col("center").isNotNull()
    )
    return df.groupBy("case_id", "center").agg(F.count(F.lit(1)).alias("n"))


def _form_order() -> Window:
    # The codebook is one fixed form per case (hundreds of rows), so a window
    # per case is bounded by the form size, not by the survey size.
    return Window.partitionBy("case_id").orderBy("row_no", "entry_id")


def section_fill_down(spark: SparkSession, root: str) -> DataFrame:
    cb = t.table(spark, root, "codebook")
    w = _form_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cb.select("entry_id", "case_id", "row_no", F.last("section", ignorenulls=True).over(w).alias("section_filled"))


def repeated_labels(spark: SparkSession, root: str) -> DataFrame:
    cb = t.table(spark, root, "codebook")
    prev = F.lag("label").over(_form_order())
    return cb.select("entry_id", F.coalesce(F.col("label") == prev, F.lit(False)).alias("same_as_previous"))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles per case from a mergeable quantile sketch (rank error 1/accuracy)."""
    df = positive_prices(spark, root)
    q = df.groupBy("case_id").agg(F.percentile_approx("price", DECILES, accuracy).alias("_q"))
    return q.select("case_id", F.posexplode("_q").alias("_i", "value")).select(
        "case_id", F.element_at(F.array(*[F.lit(p) for p in DECILES]), F.col("_i") + 1).alias("p"), "value"
    )


def late_submissions(spark: SparkSession, root: str) -> DataFrame:
    iv = t.interviews(spark, root).select("case_id", utc_date("submitted_at").alias("_day"))
    window_end = t.cases(spark, root).select("case_id", "field_end")
    late = iv.join(window_end, "case_id").filter(F.col("_day") > F.col("field_end"))
    return late.groupBy("case_id", F.trunc("_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.datediff("_day", "field_end")).cast("int").alias("max_delay_days"),
    )


# Reference SQL: the same results stated independently, for the tests.

_GROUPED_CONSENTING = f"""(
  SELECT *, 'all farmers' AS "group" FROM interviews WHERE {s.consent_ok()}
  UNION ALL
  SELECT *, {s.gender_grp()} AS "group" FROM interviews WHERE {s.consent_ok()}
)"""

NUMERIC_DESCRIPTIVES_SQL = " UNION ALL ".join(
    f"""SELECT case_id, "group", '{c}' AS variable, count(*) AS n, count({s.nc(c)}) AS count,
  {s.mean_half_even(s.nc(c))} AS mean, round_even(stddev_samp({s.nc(c)}), 2) AS sd,
  min({s.nc(c)}) AS min, round_even(max({s.nc(c)}), 2) AS max
FROM {_GROUPED_CONSENTING} GROUP BY case_id, "group\""""
    for c in DESCRIBED_NUMBERS
)

SINGLE_CHOICE_FREQUENCIES_SQL = f"""
WITH g AS {_GROUPED_CONSENTING},
n AS (SELECT case_id, "group", count(*) AS n FROM g GROUP BY ALL),
f AS (SELECT case_id, "group", lower(trim(land_unit)) AS category, count(*) AS freq FROM g
      WHERE land_unit IS NOT NULL GROUP BY ALL)
SELECT case_id, "group", category, freq, round_even(100.0 * freq / n, 0) AS percent FROM f JOIN n USING (case_id, "group")
"""

MULTI_CHOICE_FREQUENCIES_SQL = f"""
WITH g AS (SELECT row_number() OVER () AS rid, * FROM {_GROUPED_CONSENTING}),
n AS (SELECT case_id, "group", count(*) AS n FROM g GROUP BY ALL),
o AS (SELECT DISTINCT rid, case_id, "group", trim(unnest(string_split(labour_types, '|'))) AS option FROM g
      WHERE labour_types IS NOT NULL),
f AS (SELECT case_id, "group", option, count(*) AS freq FROM o WHERE option <> '' GROUP BY ALL)
SELECT case_id, "group", option, freq, round_even(100.0 * freq / n, 0) AS percent FROM f JOIN n USING (case_id, "group")
"""

NET_PROMOTER_SCORE_SQL = f"""
WITH g AS (SELECT *, regexp_replace(lower(trim(recommend)), '\\s+', ' ', 'g') AS a FROM {_GROUPED_CONSENTING}),
c AS (SELECT case_id, "group", count(recommend) AS nr_farmers,
        count(CASE WHEN a IN ('very likely') THEN 1 END) AS nr_promoters,
        count(CASE WHEN a IN ('most likely', 'i dont know') THEN 1 END) AS nr_passive,
        count(CASE WHEN a IN ('likely', 'somewhat likely', 'not likely') THEN 1 END) AS nr_detractors
      FROM g GROUP BY ALL)
SELECT *, CASE WHEN nr_farmers > 0 THEN round_even((nr_promoters - nr_detractors) / nr_farmers, 2) END AS nps FROM c
"""

ROSTER_CROSSTAB_SQL = """
SELECT case_id, lower(trim(list_name)) AS list_name,
  CASE WHEN lower(trim(certified)) IN ('yes', 'no') THEN lower(trim(certified)) END AS certified, count(*) AS n
FROM farmer_roster GROUP BY ALL
"""

GROUP_CENTERS_SQL = f"""
SELECT case_id, count({s.nc("crop_area")}) AS n, avg({s.nc("crop_area")}) AS mean,
       median({s.nc("crop_area")}) AS median
FROM interviews GROUP BY case_id
"""

PRICE_BOX_STATS_SQL = """
WITH p AS (SELECT case_id, price FROM (SELECT DISTINCT * FROM harvest_rows) WHERE price > 0),
q AS (SELECT case_id, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM p GROUP BY case_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT case_id, q1, median, q3, min(CASE WHEN price >= lo THEN price END) AS lower_whisker,
       max(CASE WHEN price <= hi THEN price END) AS upper_whisker,
       count(CASE WHEN price < lo OR price > hi THEN 1 END) AS n_outliers
FROM p JOIN f USING (case_id) GROUP BY case_id, q1, median, q3
"""

AREA_HISTOGRAM_SQL = f"""
SELECT case_id, CAST(ceil({s.nc("crop_area")} / 0.5 - 0.5) * 0.5 AS DOUBLE) AS center, count(*) AS n
FROM interviews WHERE {s.nc("crop_area")} IS NOT NULL GROUP BY ALL
"""

SECTION_FILL_DOWN_SQL = """
SELECT entry_id, case_id, row_no,
  last_value(section IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY row_no, entry_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section_filled
FROM codebook
"""

REPEATED_LABELS_SQL = """
SELECT entry_id,
  coalesce(label = lag(label) OVER (PARTITION BY case_id ORDER BY row_no, entry_id), false) AS same_as_previous
FROM codebook
"""

LATE_SUBMISSIONS_SQL = """
WITH l AS (SELECT i.case_id, CAST(timezone('UTC', i.submitted_at) AS DATE) AS d, c.field_end FROM interviews i
           JOIN survey_cases c USING (case_id) WHERE CAST(timezone('UTC', i.submitted_at) AS DATE) > c.field_end)
SELECT case_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_late,
       CAST(max(d - field_end) AS INTEGER) AS max_delay_days
FROM l GROUP BY ALL
"""
