"""The three whole jobs: clean and deliver, field monitoring, cross-case
alignment.  Each composes the operators of the other modules into one plan
per output table.

Scale notes.  Every per-submission summary is an aggregate keyed by
submission_id and every join to the interview table is on that key, so the
summaries are joined without fan-out and without re-shuffling a side that is
already partitioned by the key.  Per-case statistics are aggregates joined
back (never a window over a whole case).  The clean table is written once
and the descriptive tables are computed from the written copy, so the
cleaning plan runs once however many tables fan out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import (
    consent_given,
    gender_group,
    lower_trim,
    no_codes,
    parse_decimal,
    season_std,
    split_options,
    to_acres,
    to_hectares_metric,
    zero_if_null,
)
from kulima.operators.relational import exclude_keys, keep_first, with_each
from kulima.plans import _tables as t
from kulima.plans import codebook as cb
from kulima.plans import describe as d
from kulima.plans import indicators as ind
from kulima.plans.cleaning import farm_size, mask_outliers, practice_labels
from kulima.plans.linking import keyed_phones
from kulima.plans.patches import apply_patches, copy_sources_of
from kulima.plans.rollups import SEASON_COLUMNS, hired_day_cost, top_two
from kulima.session import run_dir, work_dir
from kulima.sources import versions
from kulima.sources.delivery import PII_COLUMNS, write_by_case
from kulima.sources.tables import PERSONAL_COLUMNS

# Yearly money answers checked for outliers per case before incomes are
# computed (values beyond 3 sample standard deviations become NULL).
OUTLIER_CHECKED = ("equipment_cost", "livestock_income", "cost_transport", "cost_irrigation", "cost_energy",
                   "cost_storage", "cost_marketing", "cost_land", "labour_group_cost", "labour_permanent_cost")

# Numeric answers and indicators described per case and group in a delivery.
DELIVERY_NUMBERS = ("crop_area", "hh_size", "livestock_income", "produced_kg", "revenue", "total", "crop_income",
                    "household_income")


def _amount_columns(df: DataFrame) -> list[str]:
    skip = {"latitude", "longitude", "submission_id", "row_no"}
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "double" and f.name not in skip]


def respondents(spark: SparkSession, root: str) -> DataFrame:
    """Interviews after the field team's patches, without dropped ones, that
    consented, one per form instance (the earliest submission), with answer
    codes set to NULL and per-case outliers masked."""
    iv = t.interviews(spark, root)
    corrections = t.table(spark, root, "corrections")
    patched = apply_patches(iv, corrections, copy_sources_of(corrections, iv.columns))
    kept = patched.filter(~F.col("_dropped")).drop("_dropped").filter(consent_given("consent"))
    first = keep_first(kept, ["uuid"], ["submitted_at", "submission_id"])
    amounts = _amount_columns(first)
    clean = first.select(*[no_codes(c).alias(c) if c in amounts else F.col(c) for c in first.columns])
    # The outlier statistics and the rows they mask both read this table:
    # write it once instead of running the patches and the de-duplication twice.
    work_dir(spark)
    return mask_outliers(clean.checkpoint(eager=True), "case_id", OUTLIER_CHECKED)


def recurring_by_phone(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """`df` with roster_id and recurring: the farmer's phone is on the case's
    roster (roster reduced to its first row per phone key)."""
    roster = keyed_phones(spark, root, t.table(spark, root, "farmer_roster").select("case_id", "roster_id", "phone"))
    first = roster.filter(F.col("phone_key").isNotNull()).groupBy("case_id", "phone_key").agg(
        F.min("roster_id").alias("roster_id"))
    keyed = keyed_phones(spark, root, df)
    return keyed.join(first, ["case_id", "phone_key"], "left").drop("phone_key").withColumn(
        "recurring", F.col("roster_id").isNotNull())


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per farmer with every indicator, the size of the household's
    roster and the labels of the practices ticked."""
    resp = respondents(spark, root)
    incomes = ind.farm_incomes(spark, root, iv=resp, once_per_season=True)
    incomes = ind.living_income_benchmark_columns(spark, root, incomes)
    opts = split_options("practices", r"[|\s]+", lower=True)
    size = farm_size()
    income, bench = F.col("household_income"), F.col("benchmark_year")
    gap = F.when(income.isNotNull() & bench.isNotNull(), bench - income)
    enriched = incomes.select(
        "*",
        size.alias("farm_size"),
        to_acres(size).alias("farm_acres"),
        to_acres("crop_area").alias("crop_acres"),
        to_hectares_metric("crop_area").alias("crop_ha"),
        F.when(to_hectares_metric("crop_area") > 0, F.col("produced_kg") / to_hectares_metric("crop_area"))
        .alias("yield_kg_ha"),
        F.nullif(F.concat_ws("|", F.when(F.col("labour_types") != "", F.col("labour_types")),
                             F.when(F.col("labour_types_other") != "", F.col("labour_types_other"))), F.lit(""))
        .alias("labour_types_all"),
        F.size(F.filter(opts, lambda x: ~x.isin(*ind.NOT_PRACTICES))).alias("n_practices"),
        gap.alias("gap"),
        F.try_divide(gap, F.col("usd_rate")).alias("gap_usd"),
    ).drop("benchmark_month", "ref_equiv", "usd_rate", "labour_types_other")
    members = t.repeat_rows(spark, root, "members", ("submission_id",)).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_members"))
    labels = practice_labels(spark, root).groupBy("submission_id").agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce("label", "option"))), "|").alias("practice_labels"))
    enriched = enriched.join(members, "submission_id", "left").join(labels, "submission_id", "left")
    return recurring_by_phone(spark, root, enriched)


def clean_and_deliver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole cleaning job.  Writes under `out` (a new folder of the work
    folder by default): the anonymised clean table per case, the four
    descriptive tables and the completed codebook.  Everything that names a
    farmer (the raw interviews, the full clean table and the personal data)
    goes to a separate restricted folder.  Returns the clean table
    as delivered."""
    out = out or run_dir(spark, "clean_and_deliver")
    clean = clean_table(spark, root)
    # A case whose last farmer withdrew has no rows now and must lose its old ones.
    every = t.interviews(spark, root).select("case_id").distinct()
    write_by_case(clean, f"{out}/restricted/clean", every)
    stored = versions.read(spark, f"{out}/restricted/clean")
    # The roster leads from its id back to a name.
    released = stored.drop(*PERSONAL_COLUMNS, "roster_id")
    write_by_case(released, f"{out}/delivery/clean", every)
    write_by_case(stored.select("case_id", *PII_COLUMNS), f"{out}/restricted/pii", every)
    for table in ("delivery/clean", "restricted/pii"):
        versions.purge(spark, f"{out}/{table}", "case_id")  # nobody who withdrew stays in the files
    write_by_case(t.interviews(spark, root), f"{out}/restricted/raw")
    tables = {
        "numeric": d.numeric_table(stored, DELIVERY_NUMBERS),
        "single_choice": d.single_choice_table(stored),
        "multi_choice": d.multi_choice_table(stored),
        "promoter_score": d.promoter_table(stored),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/delivery/descriptives/{name}")
    cases = stored.select("case_id").distinct()
    described = with_each(cases, "name", [n for n in released.columns if n != "case_id"])
    cb.completed_codebook(spark, root, described).write.mode("overwrite").parquet(
        f"{out}/delivery/codebook")
    return versions.read(spark, f"{out}/delivery/clean")


def field_monitoring_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide quality-check row per submission.

    Harvest, labour and input repeat rows are each rolled up to one row per
    submission (sums, means, first sold unit, one column per season, the two
    costliest activities), joined to the interviews on submission_id, and
    completed with per-kilogram costs, hectares, revenue and readable labels.
    Interviews the field team marked for dropping are removed."""
    drops = t.table(spark, root, "corrections").filter(F.col("op") == "drop").select("submission_id")
    iv = exclude_keys(t.interviews(spark, root), drops, "submission_id")
    h = t.linked_harvest(spark, root, (*ind.HARVEST_VALUE_COLUMNS, "season", "sold_to_company"))
    sold = no_codes("qty_sold")
    harvest = h.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_harvest_rows"),
        zero_if_null(F.sum(no_codes("qty_produced"))).alias("qty_produced_sum"),
        zero_if_null(F.sum(sold)).alias("qty_sold_sum"),
        zero_if_null(F.sum(F.when(lower_trim("sold_to_company") == "yes", sold))).alias("qty_sold_company"),
        F.avg(no_codes("price")).alias("price_mean"),
        *[F.sum(ind.kg_of(q, u)).alias(f"{name}_kg") for name, q, u in ind.QUANTITIES],
        F.sum(ind.row_value("qty_sold", "unit_sold")).alias("revenue"),
        *[zero_if_null(F.sum(F.when(season_std("season") == s, no_codes("qty_produced")))).alias(f"qty_{n}")
          for s, n in SEASON_COLUMNS],
        F.min_by("unit_sold", F.struct("repeat_no", "row_index")).alias("first_unit_sold"),
    )
    lab_rows = t.labour(spark, root).select("submission_id", "row_index", "activity", hired_day_cost().alias("cost"))
    labour = lab_rows.groupBy("submission_id").agg(F.sum("cost").alias("hired_labour_cost"))
    top = top_two(lab_rows.withColumn("_neg", -F.col("cost")), "submission_id", ["_neg", "row_index"],
                  ["activity", "cost"])
    inputs = ind.input_totals(spark, root)
    df = (
        iv.join(harvest, "submission_id", "left")
        .join(labour, "submission_id", "left")
        .join(top, "submission_id", "left")
        .join(inputs, "submission_id", "left")
    )
    area = to_hectares_metric(no_codes("crop_area"))
    produced = zero_if_null("produced_kg")
    labour_cost = zero_if_null("hired_labour_cost") + zero_if_null(no_codes("labour_group_cost")) + zero_if_null(
        no_codes("labour_permanent_cost"))
    inputs_cost = zero_if_null("inputs")

    def per_kg(c):
        return F.when(produced > 0, c / produced)

    return df.select(
        "submission_id", "case_id", "uuid", "submitted_at", F.trim("enumerator").alias("enumerator"), "region",
        gender_group("gender").alias("gender_group"), lower_trim("land_unit").alias("land_unit"),
        consent_given("consent").alias("consent_ok"),
        area.alias("crop_ha"),
        zero_if_null("n_harvest_rows").alias("n_harvest_rows"),
        zero_if_null("qty_produced_sum").alias("qty_produced_sum"),
        zero_if_null("qty_sold_sum").alias("qty_sold_sum"),
        zero_if_null("qty_sold_company").alias("qty_sold_company"),
        "price_mean", produced.alias("produced_kg"), zero_if_null("sold_kg").alias("sold_kg"),
        zero_if_null("revenue").alias("revenue"),
        *[zero_if_null(f"qty_{n}").alias(f"qty_produced_{n}") for _, n in SEASON_COLUMNS],
        "first_unit_sold",
        labour_cost.alias("labour_cost"), inputs_cost.alias("inputs_cost"),
        "activity_1", "cost_1", "activity_2", "cost_2",
        per_kg(labour_cost).alias("labour_cost_per_kg"), per_kg(inputs_cost).alias("inputs_cost_per_kg"),
        per_kg(labour_cost + inputs_cost).alias("cost_per_kg"),
        F.when(area > 0, produced / area).alias("yield_kg_ha"),
    )


# Interview answers stacked by the alignment job, with their unit family.
ALIGNED_ANSWERS = (
    ("crop_area", "area"), ("other_crop_area", "area"), ("hh_size", "count"), ("hh_children", "count"),
    ("harvest_num", "count"), ("livestock_income", "money"), ("equipment_cost", "money"),
    ("cost_transport", "money"), ("cost_irrigation", "money"), ("loan1_size", "money"), ("nonfarm_month", "money"),
)


def cross_case_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All cases in one long table of library variables.

    Each case's answers are stacked as (case_id, submission_id, variable,
    value), `variable` being the shared (library) name and `case_variable`
    the name the case's own codebook uses for it, found by the English half
    of the question text where the case renamed it.  Areas are converted to
    hectares by the interview's land unit, money is also given in USD by the
    case's exchange rate, and each row carries the case's question text (its
    own codebook entry, else the completed codebook's description)."""
    iv = t.interviews(spark, root)
    farm = parse_decimal("farm_size_raw")
    wide = iv.select(
        "case_id", "submission_id", "land_unit",
        *[no_codes(c).alias(c) for c, _ in ALIGNED_ANSWERS],
        no_codes(farm).alias("farm_size"),
    )
    names = [c for c, _ in ALIGNED_ANSWERS] + ["farm_size"]
    long = wide.unpivot(["case_id", "submission_id", "land_unit"], names, "case_variable", "raw_value")
    families = spark.createDataFrame(list(ALIGNED_ANSWERS) + [("farm_size", "area")], "case_variable string, family string")
    long = long.join(F.broadcast(families), "case_variable").filter(F.col("raw_value").isNotNull())
    # Harvest quantities per submission, converted to kilograms.
    harvest = t.linked_harvest(spark, root, ("case_id", "qty_produced", "unit_produced", "qty_sold", "unit_sold")).groupBy("case_id", "submission_id").agg(
        F.sum(ind.kg_of("qty_produced", "unit_produced")).alias("qty_produced"),
        F.sum(ind.kg_of("qty_sold", "unit_sold")).alias("qty_sold"),
    ).withColumn("land_unit", F.lit(None).cast("string"))
    harvest = harvest.unpivot(["case_id", "submission_id", "land_unit"], ["qty_produced", "qty_sold"], "case_variable",
                              "raw_value").withColumn("family", F.lit("mass"))
    long = long.unionByName(harvest)
    # Case codebook names renamed to the library's, found by the English half
    # of the question text; they give a label to answers whose column name the
    # case's own codebook spells differently.
    renames = cb.inferred_renames(spark, root)
    book = t.table(spark, root, "codebook").filter(F.col("qtype") != "begin_group").select(
        "case_id", lower_trim("variable").alias("old_name"), "label", "entry_id")
    renamed_labels = renames.join(book, ["case_id", "old_name"]).groupBy("case_id", "new_name").agg(
        F.min_by("label", "entry_id").alias("_renamed_label"), F.min("old_name").alias("_case_name"))
    long = long.join(renamed_labels.withColumnRenamed("new_name", "case_variable"), ["case_id", "case_variable"], "left")
    cases = t.cases(spark, root).select("case_id", "usd_rate")
    long = long.join(cases, "case_id", "left")
    ha = to_hectares_metric(F.col("raw_value"), "land_unit")
    value = F.when(F.col("family") == "area", ha).otherwise(F.col("raw_value"))
    unit = (F.when(F.col("family") == "area", F.lit("hectares")).when(F.col("family") == "money", F.lit("local"))
            .when(F.col("family") == "mass", F.lit("kg")))
    labels = cb.completed_codebook(
        spark, root,
        with_each(iv.select("case_id").distinct(), "name", names + ["qty_produced", "qty_sold"]),
    ).select("case_id", F.col("name").alias("case_variable"), "label", "source")
    out = long.join(labels, ["case_id", "case_variable"], "left")
    label = F.when(F.col("source") == "codebook", F.col("label")).otherwise(
        F.coalesce(F.col("_renamed_label"), F.col("label")))
    return out.select(
        "case_id", "submission_id", F.col("case_variable").alias("variable"),
        F.coalesce("_case_name", "case_variable").alias("case_variable"),
        value.alias("value"), unit.alias("unit"),
        F.when(F.col("family") == "money", F.try_divide(F.col("raw_value"), F.col("usd_rate"))).alias("value_usd"),
        label.alias("label"),
    )
