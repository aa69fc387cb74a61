"""Reproducible sampling of roster farmers: shuffles, stratified and
constrained draws, village thinning and the panel top-up.

Randomness is a 64-bit hash of (seed, draw number, roster_id): a row's rank
depends only on the seed and its id, never on partitioning or task order, so
the same seed draws the same rows on any cluster layout.  "First n per
stratum" is a row_number filter, which Spark executes with a partial group
limit in every map task, so a stratum holding a large share of the roster
sends at most n rows per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.functions import gender_group, lower_trim, name_key
from kulima.operators.ranking import group_positions, hash_bucket
from kulima.plans import _tables as t
from kulima.plans.linking import keyed_phones, roster_cascade_match
from kulima.session import run_dir, stored

DEFAULT_SEED = 20240601


def draw_key(seed: int, *parts: Column | str) -> Column:
    """Pseudo-random 64-bit rank of a row for a seed (and optional draw id)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(F.lit(seed).cast("long"), *cols)


def first_n_per_group(df: DataFrame, keys, order, n: int | Column, out: str = "_k") -> DataFrame:
    """Rows ranked 1..n in `order` within each `keys` group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def seeded_shuffle(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible random order of the roster within each case."""
    r = t.table(spark, root, "farmer_roster").select("roster_id", "case_id").withColumn("_h", draw_key(seed, "roster_id"))
    ranked = group_positions(r, ["case_id"], ["_h", "roster_id"], hash_bucket("_h"), out="position")
    return ranked.select("roster_id", "case_id", "position")


def certification_stratum(c: str = "certified") -> Column:
    v = lower_trim(c)
    return F.when(v.isin("yes", "no"), v).otherwise("unknown")


def stratified_sample(spark: SparkSession, root: str, n: int = 30, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, stratum size) roster rows per case and certification."""
    r = t.table(spark, root, "farmer_roster").select(
        "roster_id", "case_id", certification_stratum().alias("stratum"), draw_key(seed, "roster_id").alias("_h")
    )
    return first_n_per_group(r, ["case_id", "stratum"], ["_h", "roster_id"], n).select("roster_id", "case_id", "stratum")


def thinned_villages(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Villages listed by one list keep all farmers; a village listed by
    several lists keeps one farmer chosen by the seed."""
    r = t.table(spark, root, "farmer_roster").select(
        "roster_id", "case_id", lower_trim("village").alias("village"), lower_trim("list_name").alias("_list"),
        draw_key(seed, "roster_id").alias("_h"),
    )
    per_list = r.groupBy("case_id", "village", "_list").agg(
        F.min_by(F.struct("_h", "roster_id"), F.struct("_h", "roster_id")).alias("_best")
    )
    villages = per_list.groupBy("case_id", "village").agg(
        F.count(F.lit(1)).alias("_lists"), F.min("_best").alias("_best")
    ).select(F.col("case_id").alias("_case"), F.col("village").alias("_village"), "_lists",
             F.col("_best.roster_id").alias("_keep"))
    j = r.join(villages, (F.col("case_id") == F.col("_case")) & F.col("village").eqNullSafe(F.col("_village")))
    kept = j.filter((F.col("_lists") == 1) | (F.col("roster_id") == F.col("_keep")))
    return kept.select("roster_id", "case_id", "village")


FEMALE_MIN, CERTIFIED_MIN = 0.30, 0.47
SAMPLE_SIZE, MAX_ATTEMPTS = 120, 1000
ATTEMPT_BATCHES = ((1, 10), (11, 100), (101, 1000))
# Steps between drawn positions: primes above a million, of which no case size has three as factors below 10**18.
STEPS = [p for p in range(1_000_001, 1_001_400, 2) if all(p % d for d in range(3, 1001, 2))]


def drawn_positions(sizes: DataFrame, lo: int, hi: int, n: int, seed: int) -> DataFrame:
    """(case_id, attempt, position): min(n, _size) distinct positions from 1 to _size for each case and attempt.

    The rows of a case are numbered in random order, so positions in even steps from a random start are a
    random sample, and an attempt costs n rows however large its case is.  A step that shares no factor
    with the size meets no position twice."""
    tries = sizes.select("case_id", "_size", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("attempt"))
    h, size = draw_key(seed, "case_id", "attempt"), F.col("_size")
    steps = F.array(*[F.lit(p) for p in STEPS])
    at = F.pmod(F.shiftright(h, 32), F.lit(len(STEPS) - 2)).cast("int")
    step = F.element_at(F.filter(F.slice(steps, at + 1, F.lit(3)), lambda p: size % p != 0), 1)
    places = tries.select("case_id", "attempt", "_size", F.pmod(h, size).alias("_start"), step.alias("_step"),
                          F.explode(F.sequence(F.lit(0), F.least(size, F.lit(n)) - 1)).alias("_i"))
    return places.select("case_id", "attempt", (F.pmod(F.col("_start") + F.col("_i") * F.col("_step"), size) + 1).alias("position"))


def constrained_sample(
    spark: SparkSession,
    root: str,
    n: int = SAMPLE_SIZE,
    min_female: float = FEMALE_MIN,
    min_certified: float = CERTIFIED_MIN,
    max_attempts: int = MAX_ATTEMPTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per case, the first of up to `max_attempts` seeded draws of n farmers
    whose shares of women and certified farmers reach the minimums.

    The rows of each case are numbered once, in the seed's order; an attempt
    is a set of positions (see `drawn_positions`).  Attempts run in growing batches
    (1-10, 11-100, 101-1000, then 900 at a time).  A small per-case table
    of passing attempts decides whether another batch is needed.  A case with
    no passing attempt gives one row with NULL ids."""
    r = t.table(spark, root, "farmer_roster").select(
        "roster_id", "case_id",
        F.coalesce(lower_trim("gender").isin("female", "f"), F.lit(False)).cast("int").alias("_f"),
        F.coalesce(lower_trim("certified") == "yes", F.lit(False)).cast("int").alias("_c"),
    )
    sizes = r.groupBy("case_id").agg(F.count(F.lit(1)).alias("_size"))
    numbered = stored(group_positions(r.withColumn("_h", draw_key(seed, "roster_id")), ["case_id"], ["_h", "roster_id"],
                                      hash_bucket("_h")).drop("_h"), "numbered-roster")
    sizes = stored(sizes, "case-sizes")
    open_cases = sizes.select("case_id")
    chosen = []
    batches = [(lo, min(hi, max_attempts)) for lo, hi in ATTEMPT_BATCHES if lo <= max_attempts]
    while batches and batches[-1][1] < max_attempts:
        last = batches[-1][1]
        batches.append((last + 1, min(last + 900, max_attempts)))
    for lo, hi in batches:
        places = drawn_positions(sizes.join(open_cases, "case_id", "left_semi"), lo, hi, n, seed)
        drawn = stored(numbered.join(places, ["case_id", "position"]), "draws")
        shares = drawn.groupBy("case_id", "attempt").agg(
            (F.sum("_f") / F.count(F.lit(1))).alias("_fs"), (F.sum("_c") / F.count(F.lit(1))).alias("_cs")
        )
        first_pass = (
            shares.filter((F.col("_fs") >= min_female) & (F.col("_cs") >= min_certified))
            .groupBy("case_id")
            .agg(F.min("attempt").alias("attempt"))
        )
        winners = first_pass.collect()  # at most one row per case
        if winners:
            won = spark.createDataFrame([(w["case_id"], int(w["attempt"])) for w in winners], "case_id string, attempt int")
            chosen.append(drawn.join(F.broadcast(won), ["case_id", "attempt"]).select("case_id", "roster_id", "attempt"))
            open_cases = open_cases.join(F.broadcast(won.select("case_id")), "case_id", "left_anti")
        if not open_cases.limit(1).collect():
            break
    failed = open_cases.select("case_id", F.lit(None).cast("long").alias("roster_id"), F.lit(None).cast("int").alias("attempt"))
    out = failed
    for c in chosen:
        out = out.unionByName(c)
    return out.select("case_id", "roster_id", F.col("attempt").cast("int").alias("attempt"))


TOP_UP_PER_STRATUM = 20


def recurring_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with `recurring`: an interview of the same case shares
    their phone key or their name key (NULL keys never match)."""
    roster = keyed_phones(spark, root, t.table(spark, root, "farmer_roster").select(
        "roster_id", "case_id", "phone", "farmer_name", "gender")).withColumn("name_key", name_key("farmer_name"))
    iv = keyed_phones(spark, root, t.interviews(spark, root).select("case_id", "phone", "farmer_name")).withColumn(
        "name_key", name_key("farmer_name"))
    phones = iv.filter(F.col("phone_key").isNotNull()).select("case_id", "phone_key").distinct().withColumn("_p", F.lit(True))
    names = iv.filter(F.col("name_key").isNotNull()).select("case_id", "name_key").distinct().withColumn("_n", F.lit(True))
    j = roster.join(phones, ["case_id", "phone_key"], "left").join(names, ["case_id", "name_key"], "left")
    return j.select(
        "roster_id", "case_id", gender_group("gender").alias("stratum_gender"),
        (F.coalesce(F.col("_p"), F.lit(False)) | F.coalesce(F.col("_n"), F.lit(False))).alias("recurring"),
    )


def panel_lists(spark: SparkSession, root: str, per_stratum: int = TOP_UP_PER_STRATUM,
                seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(recurring farmers, seeded top-up of min(per_stratum, available)
    non-recurring farmers per case and gender)."""
    flagged = recurring_roster(spark, root)
    recurring = flagged.filter(F.col("recurring"))
    pool = flagged.filter(~F.col("recurring")).withColumn("_h", draw_key(seed, "roster_id"))
    top_up = first_n_per_group(pool, ["case_id", "stratum_gender"], ["_h", "roster_id"], per_stratum).drop("_h", "_k")
    return recurring, top_up


def panel_link_and_top_up(spark: SparkSession, root: str, out: str | None = None,
                          per_stratum: int = TOP_UP_PER_STRATUM, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the recurring list and the top-up list as two tables under `out`
    (a new folder of the session's work folder by default) and return both."""
    out = out or run_dir(spark, "panel_lists")
    recurring, top_up = panel_lists(spark, root, per_stratum, seed)
    recurring.write.mode("overwrite").parquet(f"{out}/recurring")
    top_up.write.mode("overwrite").parquet(f"{out}/top_up")
    return spark.read.parquet(f"{out}/recurring").unionByName(spark.read.parquet(f"{out}/top_up")).select(
        "roster_id", "case_id", "stratum_gender", "recurring"
    )


def stratum_of(region="region", gender="gender") -> Column:
    """Region and gender without case, outer white space and short forms; NULL when either is."""
    g = lower_trim(gender)
    g = F.when(g == "m", "male").when(g == "f", "female").otherwise(g)
    both = lower_trim(region).isNotNull() & g.isNotNull()
    return F.when(both, F.struct(lower_trim(region).alias("region"), g.alias("gender")))


def quotas_by_stratum(spark: SparkSession, root: str) -> DataFrame:
    """(case_id, stratum, quota): the summed quotas of each stratum, NULL as 0."""
    quotas = t.table(spark, root, "sample_quotas").select("case_id", stratum_of().alias("stratum"), "quota")
    return quotas.where(F.col("stratum").isNotNull()).groupBy("case_id", "stratum").agg(
        F.coalesce(F.sum("quota"), F.lit(0)).alias("quota"))


def draw_quotas(pool: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Exactly min(quota, rows) rows of each (case_id, stratum) of `pool` (with roster_id), without replacement.

    Rows are numbered in the seed's order within ordered parts of a stratum, so no task holds a whole one."""
    open_strata = pool.join(quotas.where("quota > 0"), ["case_id", "stratum"])
    ranked = group_positions(open_strata.withColumn("_h", draw_key(seed, "roster_id")), ["case_id", "stratum"],
                             ["_h", "roster_id"], hash_bucket("_h"), out="_place")
    return ranked.where(F.col("_place") <= F.col("quota")).drop("_h", "_place", "quota")


def next_round_sample(spark: SparkSession, root: str, out: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Farmers for the next survey round: all that were interviewed before, and new
    ones drawn up to the quota of their region and gender.

    Writes under `out` (a new folder of the work folder by default) the sample,
    the whole roster with its matches, and the strata that have fewer new farmers than their quota."""
    out = out or run_dir(spark, "next_round_sample")
    roster = t.table(spark, root, "farmer_roster").join(roster_cascade_match(spark, root), "roster_id")
    roster.write.mode("overwrite").parquet(f"{out}/roster")
    rows = spark.read.parquet(f"{out}/roster").select(
        "roster_id", "case_id", "region", "gender", stratum_of().alias("stratum"), F.col("match").isNotNull().alias("recurring"))
    quotas, pool = quotas_by_stratum(spark, root), rows.where("not recurring")
    sample = rows.where("recurring").unionByName(draw_quotas(pool, quotas, seed)).drop("stratum")
    sample.write.mode("overwrite").parquet(f"{out}/sample")
    there = pool.groupBy("case_id", "stratum").agg(F.count(F.lit(1)).alias("available"))
    short = quotas.join(there, ["case_id", "stratum"], "left").withColumn("available", F.coalesce("available", F.lit(0)))
    short.where("available < quota").select("case_id", "stratum.*", "quota", "available").write.mode("overwrite").parquet(
        f"{out}/short_strata")
    return spark.read.parquet(f"{out}/sample").select("roster_id", "case_id", "region", "gender", "recurring")
