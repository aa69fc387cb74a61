"""Unit conversion and income indicators per harvest row and per farmer.

Quantities are converted to kilograms with the unit label's factor, areas to
acres and hectares, and costs and incomes are combined per submission.  Every
per-submission total is a grouped aggregate on submission_id; the interview
table is then joined on the same key, so the aggregates, which are already
hash-partitioned by submission_id, are not shuffled again.  No step collects
data to the driver and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import (
    first_number,
    all_digits,
    kg_factor,
    lower_trim,
    no_codes,
    normalize_text,
    parse_decimal,
    parse_dmy,
    phone_national,
    season_std,
    split_options,
    sum_or_null,
    sum_zero,
    to_acres,
    to_hectares_metric,
    utc_date,
    zero_if_null,
)
from kulima.functions.text import gps_text as gps_column
from kulima.functions.units import ACRES_PER_HECTARE
from kulima.operators.relational import keep_first
from kulima.plans import _sql as s
from kulima.plans import _tables as t
from kulima.plans.linking import with_case_calling_code
from kulima.plans.rollups import first_row_per_season

# ---------------------------------------------------------------- text and keys


def parsed_unit_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sold-unit label with the first number and all digits in it."""
    labels = t.harvest(spark, root).select("unit_sold").filter(F.col("unit_sold").isNotNull()).distinct()
    return labels.select("unit_sold", first_number("unit_sold").alias("first"), all_digits("unit_sold").alias("digits"))


def normalized_buyer_text(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", normalize_text("buyer_text").alias("buyer_norm"))


def normalized_phones(spark: SparkSession, root: str) -> DataFrame:
    """Interview and roster phones in national form (leading 0, ten digits)."""
    iv = t.interviews(spark, root).select(F.lit("interview").alias("source"), F.col("submission_id").alias("id"),
                                          "case_id", "phone")
    ro = t.table(spark, root, "farmer_roster").select(F.lit("roster").alias("source"), F.col("roster_id").alias("id"),
                                                      "case_id", "phone")
    both = with_case_calling_code(spark, root, iv.unionByName(ro))
    return both.select("source", "id", "phone", phone_national("phone", "_cc").alias("phone_norm"))


def interview_dates(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root).select("submission_id", "submitted_at", parse_dmy("interview_date").alias("interview_day"))
    return df.select(
        "submission_id", "interview_day",
        F.datediff(utc_date("submitted_at"), F.col("interview_day")).cast("int").alias("gap_days"),
    )


def gps_text(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", gps_column("latitude", "longitude").alias("gps"))


# ---------------------------------------------------------------- household


def household_members(hh_size="hh_size", hh_children="hh_children") -> tuple[Column, Column]:
    """(adults, children) of a household: children as answered, adults the rest
    of the household when that is not negative."""
    children = no_codes(hh_children)
    adults = no_codes(hh_size) - children
    return F.when(adults >= 0, adults), children


def demographics(spark: SparkSession, root: str) -> DataFrame:
    """Age and birth year from a birth-year answer that may hold an age, and
    the household's adults and children."""
    df = t.interviews(spark, root)
    year = F.year(utc_date("submitted_at")).cast("double")
    by = no_codes("birth_year")
    is_year, is_age = by > 1900, (by >= 0) & (by <= 119)
    age = F.when(is_year, year - by).when(is_age, by)
    fixed = F.when(is_year, by).when(is_age, year - by)
    adults, children = household_members()
    return df.select("submission_id", age.alias("age"), fixed.alias("birth_year_fixed"), adults.alias("adults"),
                     children.alias("children"))


def months_hired_count(spark: SparkSession, root: str) -> DataFrame:
    opts = split_options("months_hired", r"\|", lower=True)
    n = F.when(F.array_contains(opts, "all months"), F.lit(12)).otherwise(F.size(opts))
    return t.interviews(spark, root).select("submission_id", n.cast("int").alias("n_months"))


# Multi-select answers that are not practices.
NOT_PRACTICES = ("dont_know", "refused", "other")


def practice_scores(spark: SparkSession, root: str) -> DataFrame:
    opts = split_options("practices", r"[|\s]+", lower=True)
    kept = F.filter(opts, lambda x: ~x.isin(*NOT_PRACTICES))
    n = F.size(kept)
    return t.interviews(spark, root).select("submission_id", n.cast("int").alias("n_practices"),
                                            (n > 0).alias("any_practice"))


# ---------------------------------------------------------------- areas


def area_conversion(spark: SparkSession, root: str) -> DataFrame:
    df = t.interviews(spark, root)
    size = no_codes(farm_size_number())
    crop = no_codes("crop_area")
    fa, ca = to_acres(size), to_acres(crop)
    return df.select(
        "submission_id", fa.alias("farm_acres"), (fa / ACRES_PER_HECTARE).alias("farm_ha"),
        ca.alias("crop_acres"), (ca / ACRES_PER_HECTARE).alias("crop_ha"),
    )


def farm_size_number() -> Column:
    """Typed farm size read as a number (codes still in)."""
    return parse_decimal("farm_size_raw")


def crop_area_share(spark: SparkSession, root: str) -> DataFrame:
    size = no_codes(farm_size_number())
    share = F.when(size != 0, no_codes("crop_area") / size)
    return t.interviews(spark, root).select("submission_id", share.alias("crop_share"))


def crop_hectares(area="crop_area", unit="land_unit") -> Column:
    """Crop area in hectares for acre and hectare answers only."""
    u = lower_trim(unit)
    a = no_codes(area)
    return F.when(u.isin("acres", "acre"), a / ACRES_PER_HECTARE).when(u == "hectares", a)


def crop_acres(area="crop_area", unit="land_unit") -> Column:
    u = lower_trim(unit)
    a = no_codes(area)
    return F.when(u.isin("acres", "acre"), a).when(u == "hectares", a * ACRES_PER_HECTARE)


# ---------------------------------------------------------------- harvest in kilograms

QUANTITIES = (("produced", "qty_produced", "unit_produced"), ("sold", "qty_sold", "unit_sold"),
              ("lost", "qty_lost", "unit_lost"), ("own_use", "qty_own_use", "unit_own_use"))


def unit_factors(spark: SparkSession, root: str) -> DataFrame:
    h = t.table(spark, root, "harvest_rows")
    labels = F.explode(F.array("unit_produced", "unit_sold", "unit_lost", "unit_own_use", "price_unit"))
    distinct = h.select(labels.alias("label")).filter(F.col("label").isNotNull()).distinct()
    return distinct.select("label", kg_factor("label").alias("kg_factor"))


def kg_of(qty: str, unit: str) -> Column:
    """Quantity in kilograms, 0 when the quantity or its unit's factor is missing."""
    return zero_if_null(no_codes(qty) * kg_factor(unit))


def quantities_kg(spark: SparkSession, root: str) -> DataFrame:
    h = t.harvest(spark, root)
    return h.select("row_index", *[kg_of(q, u).alias(f"{name}_kg") for name, q, u in QUANTITIES])


BUNCH_UNITS = ("bunches", "bunch", "number of bunches")
# Kilograms of a bunch of palm fruit: (tree age in years from which it holds, weight).
BUNCH_WEIGHTS = ((0, 12.84), (10, 15.37), (15, 16.79), (20, 16.54), (25, 15.28))


def weight_by_age(age: Column, weights=BUNCH_WEIGHTS) -> Column:
    """The weight of the last band that `age` reaches; 0 without an age or below the first band."""
    bands = F.array(*[F.struct(F.lit(float(start)).alias("start"), F.lit(w).alias("weight")) for start, w in weights])
    return F.aggregate(bands, F.lit(0.0), lambda found, band: F.when(age >= band["start"], band["weight"]).otherwise(found))


def palm_bunch_quantities(spark: SparkSession, root: str, weights=BUNCH_WEIGHTS) -> DataFrame:
    """Kilograms produced and sold of palm-oil harvests, counted in bunches or weighed."""
    palm = t.cases(spark, root).where(F.col("crop") == "palm oil").select("case_id")
    rows = t.harvest(spark, root).join(palm, "case_id", "left_semi")
    bunch = weight_by_age(no_codes("tree_age"), weights)

    def kilograms(qty: str, unit: str) -> Column:
        factor = F.when(lower_trim(unit).isin(*BUNCH_UNITS), bunch).otherwise(kg_factor(unit))
        return zero_if_null(no_codes(qty) * factor)

    return rows.select("row_index", "submission_id", kilograms("qty_produced", "unit_produced").alias("produced_kg"),
                       kilograms("qty_sold", "unit_sold").alias("sold_kg"))


PIECE_UNITS = ("piece", "pieces", "per piece", "per net")


def piece_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per submission, what was produced, sold and earned by the piece and by weight.

    A row sold in pieces and priced by weight, or the other way round, brings no revenue."""
    def in_pieces(unit: str) -> Column:
        return F.coalesce(lower_trim(unit).isin(*PIECE_UNITS), F.lit(False))

    def pieces(qty: str, unit: str) -> Column:
        return F.when(in_pieces(unit), zero_if_null(no_codes(qty))).otherwise(0.0)

    by_piece = in_pieces("price_unit") | (F.trim(F.coalesce("price_unit", F.lit(""))) == "")
    earned = F.when(in_pieces("unit_sold") & by_piece, zero_if_null(no_codes("qty_sold") * no_codes("price"))).otherwise(0.0)
    sums = t.linked_harvest(spark, root, HARVEST_VALUE_COLUMNS).groupBy("submission_id").agg(
        F.sum(pieces("qty_produced", "unit_produced")).alias("produced_pieces"),
        F.sum(kg_of("qty_produced", "unit_produced")).alias("produced_kg"),
        F.sum(pieces("qty_sold", "unit_sold")).alias("sold_pieces"),
        F.sum(kg_of("qty_sold", "unit_sold")).alias("sold_kg"),
        F.sum(earned).alias("revenue_pieces"),
        F.sum(row_value("qty_sold", "unit_sold")).alias("revenue_kg"),
    )
    return sums.withColumn("revenue", F.col("revenue_pieces") + F.col("revenue_kg"))


def season_margins(spark: SparkSession, root: str) -> DataFrame:
    """Per submission and season, sales less input costs; a season entered twice counts by its first row."""
    def once(rows: DataFrame) -> DataFrame:
        seasons = rows.withColumn("season", season_std("season")).where(F.col("season").isNotNull() & F.col("submission_id").isNotNull())
        return keep_first(seasons, ["submission_id", "season"], ["repeat_no", "row_index"])

    harvest = once(t.linked_harvest(spark, root, (*HARVEST_VALUE_COLUMNS, "season"))).select(
        "submission_id", "season", kg_of("qty_produced", "unit_produced").alias("produced_kg"),
        kg_of("qty_sold", "unit_sold").alias("sold_kg"), row_value("qty_sold", "unit_sold").alias("revenue"))
    spent = once(t.inputs(spark, root, ("submission_id", "repeat_no", "season", *INPUT_PARTS))).select(
        "submission_id", "season", sum_zero(*[no_codes(c) for c in INPUT_PARTS]).alias("inputs"))
    both = harvest.join(spent, ["submission_id", "season"], "full")
    parts = [zero_if_null(c).alias(c) for c in ("produced_kg", "sold_kg", "revenue", "inputs")]
    return both.select("submission_id", "season", *parts).withColumn("margin", F.col("revenue") - F.col("inputs"))


def price_kg() -> Column:
    """Price per kilogram; undefined without sales or with an unknown price unit."""
    f = kg_factor("price_unit")
    sold = no_codes("qty_sold")
    return F.when((f != 0) & (sold != 0), no_codes("price") / f)


def price_per_kg(spark: SparkSession, root: str) -> DataFrame:
    return t.harvest(spark, root).select("row_index", price_kg().alias("price_kg"))


def row_value(qty: str, unit: str) -> Column:
    """qty x factor(unit) x price / factor(price unit); 0 when any part is
    missing or a factor is 0."""
    f_q, f_p = kg_factor(unit), kg_factor("price_unit")
    v = F.when((f_q != 0) & (f_p != 0), no_codes(qty) * f_q * no_codes("price") / f_p)
    return zero_if_null(v)


# Harvest columns the per-submission totals read.
HARVEST_VALUE_COLUMNS = ("repeat_no", "qty_produced", "unit_produced", "qty_sold", "unit_sold", "qty_lost", "unit_lost",
                         "qty_own_use", "unit_own_use", "price", "price_unit")


def harvest_totals(spark: SparkSession, root: str, once_per_season: bool = False) -> DataFrame:
    """Per submission: kilograms produced, sold, lost and kept, revenue and the
    value of the whole harvest, and the first sold unit (one aggregate).  With
    `once_per_season` a season entered twice counts by its first row alone."""
    if once_per_season:
        h = t.linked_harvest(spark, root, (*HARVEST_VALUE_COLUMNS, "season"))
        rows = h.select("submission_id", "repeat_no", "row_index", season_std("season").alias("season"),
                        F.struct(*h.columns).alias("row"))
        h = first_row_per_season(rows, "row").select("row.*")
    else:
        h = t.linked_harvest(spark, root, HARVEST_VALUE_COLUMNS)
    return h.groupBy("submission_id").agg(
        *[F.sum(kg_of(q, u)).alias(f"{name}_kg") for name, q, u in QUANTITIES],
        F.sum(zero_if_null(no_codes("qty_sold"))).alias("qty_sold"),
        F.sum(row_value("qty_sold", "unit_sold")).alias("revenue"),
        F.sum(row_value("qty_produced", "unit_produced")).alias("value_produced"),
        F.min_by("unit_sold", F.struct("repeat_no", "row_index")).alias("first_unit_sold"),
    )


def crop_revenue(spark: SparkSession, root: str) -> DataFrame:
    return harvest_totals(spark, root).select("submission_id", "revenue", "value_produced")


def harvest_loss_ratios(spark: SparkSession, root: str) -> DataFrame:
    h = harvest_totals(spark, root)
    p, lo, own = F.col("produced_kg"), F.col("lost_kg"), F.col("own_use_kg")
    return h.select(
        "submission_id",
        F.when(p + lo != 0, 100.0 * lo / (p + lo)).alias("loss_pct"),
        F.when(p != 0, own / p).alias("own_use_share"),
    )


def interviews_with(spark: SparkSession, root: str, totals: DataFrame, cols, fill=0.0,
                    iv: DataFrame | None = None) -> DataFrame:
    """Interviews (`iv`, by default the bundle's) left-joined to
    per-submission totals, missing totals as `fill`."""
    iv = t.interviews(spark, root) if iv is None else iv
    j = iv.join(totals, "submission_id", "left")
    return j.select(*iv.columns, *[F.coalesce(F.col(c), F.lit(fill)).alias(c) for c in cols])


def yields(spark: SparkSession, root: str) -> DataFrame:
    totals = harvest_totals(spark, root).select("submission_id", "produced_kg")
    df = interviews_with(spark, root, totals, ["produced_kg"])
    area = to_hectares_metric(no_codes("crop_area"))
    return df.select("submission_id", "case_id", "produced_kg", area.alias("area_ha")).withColumn(
        "yield_kg_ha", F.when(F.col("area_ha") > 0, F.col("produced_kg") / F.col("area_ha"))
    )


def crop_productivity(spark: SparkSession, root: str) -> DataFrame:
    return yields(spark, root).select("submission_id", "produced_kg", "area_ha", "yield_kg_ha")


def yield_gap(spark: SparkSession, root: str) -> DataFrame:
    potential = t.cases(spark, root).select("case_id", "potential_yield")
    y = yields(spark, root).join(potential, "case_id", "left")
    gap = F.col("potential_yield") - F.col("yield_kg_ha")
    return y.select(
        "submission_id", "yield_kg_ha", gap.alias("gap_kg_ha"),
        F.when(F.col("yield_kg_ha") != 0, 100.0 * gap / F.col("yield_kg_ha")).alias("gap_pct"),
    )


# ---------------------------------------------------------------- costs


def day_labour(workers: str) -> Column:
    return product_of("days", workers, "wage_per_day")


def product_of(*cols: str) -> Column:
    """Product of coded amounts where a code or NULL factor counts 0."""
    out = None
    for c in cols:
        v = zero_if_null(no_codes(c))
        out = v if out is None else out * v
    return out


def labour_totals(spark: SparkSession, root: str) -> DataFrame:
    rows = t.labour(spark, root, ("submission_id", "days", "temp_workers", "family_workers", "wage_per_day"))
    return rows.groupBy("submission_id").agg(
        F.sum(day_labour("temp_workers")).alias("hired"),
        F.sum(day_labour("family_workers")).alias("family"),
    )


INPUT_PARTS = ("seeds_cost", "fertilizer_cost", "chemicals_cost", "hired_equipment_cost")


def input_totals(spark: SparkSession, root: str) -> DataFrame:
    rows = t.inputs(spark, root, ("submission_id", *INPUT_PARTS))
    return rows.groupBy("submission_id").agg(F.sum(sum_zero(*[no_codes(c) for c in INPUT_PARTS])).alias("inputs"))


def labour_cost_activities(spark: SparkSession, root: str) -> DataFrame:
    df = interviews_with(spark, root, labour_totals(spark, root), ["hired", "family"])
    labour = F.col("hired") + sum_zero(no_codes("labour_group_cost"), no_codes("labour_permanent_cost"))
    return df.select(
        "submission_id", "hired", labour.alias("labour_cost"), (labour + F.col("family")).alias("labour_cost_family")
    )


def labour_cost_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each activity row priced by whichever pay rate it reports."""
    def nc(c):
        return no_codes(c)

    pay = F.coalesce(
        nc("pay_hour") * nc("hours") * nc("days"),
        nc("wage_per_day") * nc("days"),
        nc("pay_month") * nc("months"),
        nc("pay_task"),
    )
    workers = zero_if_null(nc("temp_workers"))
    cost = workers * zero_if_null(pay) + workers * zero_if_null(nc("other_cost"))
    return t.labour(spark, root).select("row_index", cost.alias("cost"))


def annualized_input_costs(spark: SparkSession, root: str) -> DataFrame:
    rows = t.inputs(spark, root).select("row_index", "submission_id", "cost_basis", *INPUT_PARTS)
    iv = t.interviews(spark, root).select("submission_id", "harvest_num", "crop_area", "land_unit")
    j = rows.join(iv, "submission_id", "left")
    amount = sum_zero(*[no_codes(c) for c in INPUT_PARTS])
    basis = lower_trim("cost_basis")
    yearly = (
        F.when(basis == "year", amount)
        .when(basis == "season", amount * no_codes("harvest_num"))
        .when(basis == "month", amount * 12)
        .when(basis == "per_hectare", amount * crop_hectares())
        .when(basis == "per_acre", amount * crop_acres())
    )
    return j.select("row_index", "submission_id", yearly.alias("yearly_cost"))


OTHER_COSTS = ("cost_irrigation", "cost_energy", "cost_land", "cost_storage", "cost_marketing", "cost_transport")


def crop_costs(spark: SparkSession, root: str, iv: DataFrame | None = None) -> DataFrame:
    """Interviews with labour, inputs, other and total crop cost columns."""
    totals = labour_totals(spark, root).join(input_totals(spark, root), "submission_id", "full")
    df = interviews_with(spark, root, totals, ["hired", "family", "inputs"], iv=iv)
    labour = F.col("hired") + sum_zero(no_codes("labour_group_cost"), no_codes("labour_permanent_cost"))
    other = sum_zero(*[no_codes(c) for c in OTHER_COSTS])
    return df.withColumns({"labour": labour, "other": other}).withColumn(
        "total", F.col("labour") + F.col("inputs") + F.col("other"))


def crop_cost(spark: SparkSession, root: str) -> DataFrame:
    return crop_costs(spark, root).select("submission_id", "labour", "inputs", "other", "total")


def cost_per_area(spark: SparkSession, root: str) -> DataFrame:
    area = crop_hectares()
    df = t.interviews(spark, root)

    def per_ha(c):
        return F.when(area != 0, no_codes(c) / area).alias(f"{c}_ha")

    return df.select("submission_id", per_ha("cost_transport"), per_ha("cost_irrigation"), per_ha("equipment_cost"))


# ---------------------------------------------------------------- incomes


def other_crop_net(k: int) -> Column:
    sales = no_codes(f"other{k}_sales")
    costs = sum_zero(*[no_codes(f"other{k}_{p}") for p in ("labour", "inputs", "transport")])
    return F.when(sales.isNotNull(), sales - costs).otherwise(F.lit(0.0))


def other_crop_income(spark: SparkSession, root: str) -> DataFrame:
    n1, n2 = other_crop_net(1), other_crop_net(2)
    total = n1 + n2 + zero_if_null(no_codes("other_crops_income"))
    return t.interviews(spark, root).select("submission_id", n1.alias("net_1"), n2.alias("net_2"),
                                            total.alias("other_crop_income"))


def livestock_labour() -> Column:
    return product_of("livestock_labourers", "livestock_days", "livestock_wage")


def livestock_net() -> Column:
    income = no_codes("livestock_income")
    return F.when(income.isNotNull(), income - livestock_labour() - zero_if_null(no_codes("livestock_other_costs")))


def livestock_income(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", livestock_labour().alias("livestock_labour"),
                                            livestock_net().alias("livestock_net"))


def loan_interest() -> Column:
    return sum_zero(*[no_codes(f"loan{k}_size") * no_codes(f"loan{k}_rate") / 100 for k in (1, 2)])


def general_cost() -> Column:
    return zero_if_null(no_codes("equipment_cost")) + loan_interest()


def general_costs(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", loan_interest().alias("interest"),
                                            general_cost().alias("general"))


OFF_FARM_MONTHLY = ("nonfarm_month", "offfarm_labour_month", "other_income_month")


def off_farm() -> Column:
    return 12 * sum_or_null(*[no_codes(c) for c in OFF_FARM_MONTHLY])


def off_farm_income(spark: SparkSession, root: str) -> DataFrame:
    return t.interviews(spark, root).select("submission_id", off_farm().alias("off_farm"))


def living_income_benchmark_columns(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """`df` (interview rows) with adult equivalents and the yearly benchmark."""
    cases = t.cases(spark, root).select("case_id", "benchmark_month", "ref_equiv", "usd_rate")
    adults, children = household_members()
    eq = 1 + F.greatest(F.lit(0.0), (adults - 1) * 0.5) + 0.3 * children
    # greatest() skips NULL, so keep a missing household size NULL.
    eq = F.when(adults.isNotNull() & children.isNotNull(), eq)
    j = df.join(cases, "case_id", "left").withColumn("equivalents", eq)
    year = F.try_divide(F.col("benchmark_month"), F.col("ref_equiv")) * F.col("equivalents") * 12
    return j.withColumn("benchmark_year", year).withColumn("benchmark_usd",
                                                           F.try_divide(F.col("benchmark_year"), F.col("usd_rate")))


def living_income_benchmark(spark: SparkSession, root: str) -> DataFrame:
    df = living_income_benchmark_columns(spark, root, t.interviews(spark, root))
    return df.select("submission_id", "equivalents", "benchmark_year", "benchmark_usd")


def farm_incomes(spark: SparkSession, root: str, iv: DataFrame | None = None,
                 once_per_season: bool = False) -> DataFrame:
    """One row per interview with every income indicator.

    revenue and value_produced come from the harvest rows; labour, inputs and
    other costs from crop_costs; then crop income (and its variant that is 0
    when nothing was sold), other-crop, livestock and off-farm income, general
    costs, farm income and actual household income.  Household income is
    NULL when crop income or the quantity sold is 0 or missing, or the sold
    unit is blank, because such interviews cannot carry a crop income."""
    harvest = harvest_totals(spark, root, once_per_season).select(
        "submission_id", "revenue", "value_produced", "qty_sold", "produced_kg", "sold_kg", "first_unit_sold")
    costs = crop_costs(spark, root, iv)
    df = costs.join(harvest, "submission_id", "left")
    revenue = zero_if_null("revenue")
    crop_income = revenue - F.col("total")
    sold = F.col("qty_sold")
    valid = (
        crop_income.isNotNull() & (crop_income != 0) & sold.isNotNull() & (sold != 0)
        & (F.trim(F.coalesce(F.col("first_unit_sold"), F.lit(""))) != "")
    )
    parts = df.withColumns({
        "revenue": revenue,
        "crop_income": crop_income,
        "crop_income_sold_only": F.when(revenue == 0, F.lit(0.0)).otherwise(crop_income),
        "other_crop_income": other_crop_net(1) + other_crop_net(2) + zero_if_null(no_codes("other_crops_income")),
        "livestock_net": livestock_net(),
        "general": general_cost(),
        "off_farm": off_farm(),
        "_valid": valid,
    })
    farm = F.col("crop_income") + F.col("other_crop_income") + zero_if_null("livestock_net") - F.col("general")
    household = farm + zero_if_null("off_farm")
    return parts.withColumns({
        "farm_income": farm,
        "household_income_all": household,
        "household_income": F.when(F.col("_valid"), household),
    }).drop("_valid")


def crop_income(spark: SparkSession, root: str) -> DataFrame:
    """Focus-crop revenue, total cost and net income per interview; the
    second income is forced to 0 for farmers who sold nothing."""
    return farm_incomes(spark, root).select(
        "submission_id", "case_id", "revenue", "total", "crop_income", "crop_income_sold_only"
    ).withColumnRenamed("total", "crop_cost")


def household_income(spark: SparkSession, root: str) -> DataFrame:
    return farm_incomes(spark, root).select(
        "submission_id", "case_id", "crop_income", "other_crop_income", "livestock_net", "general", "off_farm",
        "farm_income", "household_income",
    )


def income_from_shares(spark: SparkSession, root: str) -> DataFrame:
    """Total income implied by focus-crop income and its share in tenths:
    crop income x 10 / share; NULL for a missing or zero share."""
    df = farm_incomes(spark, root)
    share = no_codes("crop_income_share")
    est = F.when((share > 0) & (share <= 10), F.col("crop_income") * 10 / share)
    return df.select("submission_id", "case_id", "crop_income", share.alias("crop_income_share"),
                     est.alias("income_estimate"))


def allocated_overheads(spark: SparkSession, root: str) -> DataFrame:
    """General costs split by the focus crop's share of gross income.

    ratio = crop revenue / (crop revenue + other-crop income + livestock
    income + off-farm income), and 0 without any gross income; the crop's
    part of general costs is general x ratio.  Crop income is recomputed
    after its part, and diversified income carries the rest."""
    df = farm_incomes(spark, root)
    others = F.col("other_crop_income") + zero_if_null(no_codes("livestock_income")) + zero_if_null("off_farm")
    gross = zero_if_null("revenue") + others
    ratio = F.when(gross == 0, 0.0).otherwise(F.try_divide(zero_if_null("revenue"), gross))
    crop_part = F.col("general") * ratio
    return df.select(
        "submission_id", "case_id", ratio.alias("crop_ratio"), crop_part.alias("general_crop"),
        (F.col("general") - crop_part).alias("general_other"),
        (F.col("crop_income") - crop_part).alias("crop_income_allocated"),
        (F.col("other_crop_income") + zero_if_null("livestock_net") + zero_if_null("off_farm")
         - (F.col("general") - crop_part)).alias("diversified_income"),
    )


def living_income_gap(spark: SparkSession, root: str) -> DataFrame:
    """Living-income benchmark less actual household income (negative for
    households above it), in local money, USD and percent."""
    df = living_income_benchmark_columns(spark, root, farm_incomes(spark, root))
    income, bench = F.col("household_income"), F.col("benchmark_year")
    gap = F.when(income.isNotNull() & bench.isNotNull(), bench - income)
    return df.select(
        "submission_id", "case_id", income.alias("household_income"), bench.alias("benchmark_year"),
        gap.alias("gap"), F.try_divide(gap, F.col("usd_rate")).alias("gap_usd"),
        F.when(bench > 0, 100.0 * gap / bench).alias("gap_pct"),
        F.when(income.isNotNull() & bench.isNotNull(), income >= bench).alias("above_benchmark"),
    )


# ---------------------------------------------------------------- reference SQL

_H = "(SELECT DISTINCT * FROM harvest_rows)"
_HL = "(SELECT DISTINCT * FROM harvest_rows WHERE submission_id IS NOT NULL)"

PARSED_UNIT_NUMBERS_SQL = """
SELECT unit_sold,
  CASE WHEN regexp_extract(unit_sold, '(\\d+(?:\\.\\d+)?)', 1) <> ''
       THEN CAST(regexp_extract(unit_sold, '(\\d+(?:\\.\\d+)?)', 1) AS DOUBLE) END AS first,
  CASE WHEN regexp_replace(unit_sold, '[^0-9]', '', 'g') <> ''
       THEN CAST(regexp_replace(unit_sold, '[^0-9]', '', 'g') AS BIGINT) END AS digits
FROM (SELECT DISTINCT unit_sold FROM harvest_rows WHERE unit_sold IS NOT NULL)
"""

NORMALIZED_BUYER_TEXT_SQL = """
WITH c AS (SELECT submission_id, buyer_text,
  trim(regexp_replace(regexp_replace(regexp_replace(lower(trim(buyer_text)), '\\|$', ''),
                 '[!-/:-@\\[-`{}~\\p{P}]', '', 'g'), '\\s+', ' ', 'g')) AS t FROM interviews)
SELECT submission_id,
  CASE WHEN contains(lower(buyer_text), 'other, please specify') THEN NULL WHEN t <> '' THEN t END AS buyer_norm
FROM c
"""

NORMALIZED_PHONES_SQL = f"""
WITH p AS (
  SELECT 'interview' AS source, submission_id AS id, case_id, phone FROM interviews
  UNION ALL SELECT 'roster', roster_id, case_id, phone FROM farmer_roster
), d AS (
  SELECT source, id, phone, regexp_replace(regexp_replace(phone, '\\.0$', ''), '[^0-9]', '', 'g') AS d, k.code
  FROM p LEFT JOIN (SELECT case_id, code FROM survey_cases LEFT JOIN (SELECT country, regexp_replace(calling_code, '[^0-9]', '', 'g') AS code FROM calling_codes) USING (country)) k USING (case_id)
), n AS (
  SELECT source, id, phone, CASE WHEN length(d) = 12 AND starts_with(d, code) THEN substr(d, length(code) + 1) ELSE d END AS n FROM d
)
SELECT source, id, phone,
  CASE WHEN length(n) = 9 THEN '0' || n WHEN length(n) = 10 AND starts_with(n, '0') THEN n END AS phone_norm
FROM n
"""

INTERVIEW_DATES_SQL = """
WITH d AS (SELECT submission_id, submitted_at,
  CASE WHEN regexp_full_match(substr(interview_date, 1, 10), '\\d{2}[/.\\-]\\d{2}[/.\\-]\\d{4}')
       THEN TRY_CAST(substr(interview_date, 7, 4) || '-' || substr(interview_date, 4, 2) || '-' || substr(interview_date, 1, 2)
                     AS DATE) END AS interview_day FROM interviews)
SELECT submission_id, interview_day, CAST(CAST(timezone('UTC', submitted_at) AS DATE) - interview_day AS INTEGER) AS gap_days FROM d
"""

GPS_TEXT_SQL = """
SELECT submission_id,
  nullif(concat_ws(',', CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR)), '') AS gps FROM interviews
"""

DEMOGRAPHICS_SQL = f"""
WITH v AS (SELECT submission_id, CAST(year(timezone('UTC', submitted_at)) AS DOUBLE) AS y, {s.nc("birth_year")} AS b,
                  {s.nc("hh_size")} AS hs, {s.nc("hh_children")} AS hc FROM interviews)
SELECT submission_id,
  CASE WHEN b > 1900 THEN y - b WHEN b >= 0 AND b <= 119 THEN b END AS age,
  CASE WHEN b > 1900 THEN b WHEN b >= 0 AND b <= 119 THEN y - b END AS birth_year_fixed,
  CASE WHEN hs - hc >= 0 THEN hs - hc END AS adults, hc AS children
FROM v
"""

MONTHS_HIRED_COUNT_SQL = """
WITH o AS (SELECT submission_id, list_distinct(list_filter(list_transform(string_split(lower(months_hired), '|'),
                  lambda x: trim(x)), lambda x: x <> '')) AS l FROM interviews)
SELECT submission_id,
  CAST(CASE WHEN l IS NULL THEN 0 WHEN list_contains(l, 'all months') THEN 12 ELSE len(l) END AS INTEGER) AS n_months
FROM o
"""

PRACTICE_SCORES_SQL = """
WITH o AS (SELECT submission_id, list_distinct(list_filter(list_transform(regexp_split_to_array(lower(practices), '[|\\s]+'),
                  lambda x: trim(x)), lambda x: x <> '' AND x NOT IN ('dont_know', 'refused', 'other'))) AS l FROM interviews)
SELECT submission_id, CAST(coalesce(len(l), 0) AS INTEGER) AS n_practices, coalesce(len(l), 0) > 0 AS any_practice
FROM o
"""

AREA_CONVERSION_SQL = f"""
WITH v AS (SELECT submission_id, {s.acres(s.farm_size())} AS fa, {s.acres(s.nc("crop_area"))} AS ca FROM interviews)
SELECT submission_id, fa AS farm_acres, fa / 2.471 AS farm_ha, ca AS crop_acres, ca / 2.471 AS crop_ha FROM v
"""

CROP_AREA_SHARE_SQL = f"""
SELECT submission_id, CASE WHEN {s.farm_size()} <> 0 THEN {s.nc("crop_area")} / {s.farm_size()} END AS crop_share
FROM interviews
"""

UNIT_FACTORS_SQL = f"""
WITH l AS (SELECT unit_produced AS label FROM harvest_rows UNION SELECT unit_sold FROM harvest_rows
           UNION SELECT unit_lost FROM harvest_rows UNION SELECT unit_own_use FROM harvest_rows
           UNION SELECT price_unit FROM harvest_rows)
SELECT label, {s.kg_factor("label")} AS kg_factor FROM l WHERE label IS NOT NULL
"""

QUANTITIES_KG_SQL = f"""
SELECT row_index, {", ".join(f"coalesce({s.nc(q)} * {s.kg_factor(u)}, 0) AS {n}_kg" for n, q, u in QUANTITIES)}
FROM {_H}
"""

PRICE_PER_KG_SQL = f"""
SELECT row_index,
  CASE WHEN {s.kg_factor("price_unit")} <> 0 AND {s.nc("qty_sold")} <> 0 THEN {s.nc("price")} / {s.kg_factor("price_unit")} END
    AS price_kg
FROM {_H}
"""


def _row_value_sql(qty: str, unit: str) -> str:
    return (f"coalesce(CASE WHEN {s.kg_factor(unit)} <> 0 AND {s.kg_factor('price_unit')} <> 0 THEN "
            f"{s.nc(qty)} * {s.kg_factor(unit)} * {s.nc('price')} / {s.kg_factor('price_unit')} END, 0)")


CROP_REVENUE_SQL = f"""
SELECT submission_id, sum({_row_value_sql("qty_sold", "unit_sold")}) AS revenue,
       sum({_row_value_sql("qty_produced", "unit_produced")}) AS value_produced
FROM {_HL} GROUP BY submission_id
"""

HARVEST_LOSS_RATIOS_SQL = f"""
WITH t AS (SELECT submission_id, {", ".join(f"sum(coalesce({s.nc(q)} * {s.kg_factor(u)}, 0)) AS {n}" for n, q, u in QUANTITIES)}
           FROM {_HL} GROUP BY submission_id)
SELECT submission_id, CASE WHEN produced + lost <> 0 THEN 100.0 * lost / (produced + lost) END AS loss_pct,
       CASE WHEN produced <> 0 THEN own_use / produced END AS own_use_share
FROM t
"""

_PRODUCED_KG = f"(SELECT submission_id, sum(coalesce({s.nc('qty_produced')} * {s.kg_factor('unit_produced')}, 0)) AS kg FROM {_HL} GROUP BY submission_id)"

CROP_PRODUCTIVITY_SQL = f"""
WITH v AS (SELECT i.submission_id, coalesce(p.kg, 0) AS produced_kg, {s.ha_metric(s.nc("crop_area"))} AS area_ha
           FROM interviews i LEFT JOIN {_PRODUCED_KG} p USING (submission_id))
SELECT submission_id, produced_kg, area_ha, CASE WHEN area_ha > 0 THEN produced_kg / area_ha END AS yield_kg_ha FROM v
"""

YIELD_GAP_SQL = f"""
WITH v AS (SELECT i.submission_id, i.case_id, coalesce(p.kg, 0) AS kg, {s.ha_metric(s.nc("crop_area"))} AS area
           FROM interviews i LEFT JOIN {_PRODUCED_KG} p USING (submission_id)),
y AS (SELECT submission_id, case_id, CASE WHEN area > 0 THEN kg / area END AS yld FROM v)
SELECT submission_id, yld AS yield_kg_ha, c.potential_yield - yld AS gap_kg_ha,
  CASE WHEN yld <> 0 THEN 100.0 * (c.potential_yield - yld) / yld END AS gap_pct
FROM y LEFT JOIN survey_cases c USING (case_id)
"""

def _day_sql(workers: str) -> str:
    return f"coalesce({s.nc('days')}, 0) * coalesce({s.nc(workers)}, 0) * coalesce({s.nc('wage_per_day')}, 0)"


_LABOUR_TOTALS = (f"(SELECT submission_id, sum({_day_sql('temp_workers')}) AS hired, sum({_day_sql('family_workers')}) AS family "
                  "FROM (SELECT DISTINCT * FROM labour_rows) GROUP BY submission_id)")
_INPUT_TOTALS = (f"(SELECT submission_id, sum({' + '.join(s.z(s.nc(c)) for c in INPUT_PARTS)}) AS inputs "
                 "FROM (SELECT DISTINCT * FROM input_rows) GROUP BY submission_id)")

LABOUR_COST_ACTIVITIES_SQL = f"""
WITH v AS (SELECT i.submission_id, coalesce(l.hired, 0) AS hired, coalesce(l.family, 0) AS family,
                  coalesce(l.hired, 0) + {s.z(s.nc("labour_group_cost"))} + {s.z(s.nc("labour_permanent_cost"))} AS labour_cost
           FROM interviews i LEFT JOIN {_LABOUR_TOTALS} l USING (submission_id))
SELECT submission_id, hired, labour_cost, labour_cost + family AS labour_cost_family FROM v
"""

LABOUR_COST_RATES_SQL = f"""
WITH v AS (SELECT row_index, coalesce({s.nc("temp_workers")}, 0) AS w,
  coalesce({s.nc("pay_hour")} * {s.nc("hours")} * {s.nc("days")}, {s.nc("wage_per_day")} * {s.nc("days")},
           {s.nc("pay_month")} * {s.nc("months")}, {s.nc("pay_task")}) AS pay, {s.nc("other_cost")} AS oc
  FROM (SELECT DISTINCT * FROM labour_rows))
SELECT row_index, w * coalesce(pay, 0) + w * coalesce(oc, 0) AS cost FROM v
"""

ANNUALIZED_INPUT_COSTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM input_rows),
v AS (SELECT r.row_index, r.submission_id, lower(trim(r.cost_basis)) AS b,
             {" + ".join(s.z(s.nc("r." + c)) for c in INPUT_PARTS)} AS amount, {s.nc("i.harvest_num")} AS hn,
             CASE WHEN lower(trim(i.land_unit)) IN ('acres', 'acre') THEN {s.nc("i.crop_area")} / 2.471
                  WHEN lower(trim(i.land_unit)) = 'hectares' THEN {s.nc("i.crop_area")} END AS ha,
             CASE WHEN lower(trim(i.land_unit)) IN ('acres', 'acre') THEN {s.nc("i.crop_area")}
                  WHEN lower(trim(i.land_unit)) = 'hectares' THEN {s.nc("i.crop_area")} * 2.471 END AS ac
      FROM r LEFT JOIN interviews i ON r.submission_id = i.submission_id)
SELECT row_index, submission_id,
  CASE WHEN b = 'year' THEN amount WHEN b = 'season' THEN amount * hn WHEN b = 'month' THEN amount * 12
       WHEN b = 'per_hectare' THEN amount * ha WHEN b = 'per_acre' THEN amount * ac END AS yearly_cost
FROM v
"""

CROP_COST_SQL = f"""
WITH v AS (SELECT i.submission_id,
  coalesce(l.hired, 0) + {s.z(s.nc("labour_group_cost"))} + {s.z(s.nc("labour_permanent_cost"))} AS labour,
  coalesce(n.inputs, 0) AS inputs, {" + ".join(s.z(s.nc(c)) for c in OTHER_COSTS)} AS other
  FROM interviews i LEFT JOIN {_LABOUR_TOTALS} l USING (submission_id) LEFT JOIN {_INPUT_TOTALS} n USING (submission_id))
SELECT submission_id, labour, inputs, other, labour + inputs + other AS total FROM v
"""

COST_PER_AREA_SQL = f"""
WITH v AS (SELECT *, CASE WHEN lower(trim(land_unit)) IN ('acres', 'acre') THEN {s.nc("crop_area")} / 2.471
                          WHEN lower(trim(land_unit)) = 'hectares' THEN {s.nc("crop_area")} END AS ha FROM interviews)
SELECT submission_id, {", ".join(f"CASE WHEN ha <> 0 THEN {s.nc(c)} / ha END AS {c}_ha"
                                 for c in ("cost_transport", "cost_irrigation", "equipment_cost"))}
FROM v
"""


def _net_sql(k: int) -> str:
    costs = " + ".join(s.z(s.nc(f"other{k}_{p}")) for p in ("labour", "inputs", "transport"))
    return f"(CASE WHEN {s.nc(f'other{k}_sales')} IS NOT NULL THEN {s.nc(f'other{k}_sales')} - ({costs}) ELSE 0.0 END)"


OTHER_CROP_INCOME_SQL = f"""
SELECT submission_id, {_net_sql(1)} AS net_1, {_net_sql(2)} AS net_2,
       {_net_sql(1)} + {_net_sql(2)} + {s.z(s.nc("other_crops_income"))} AS other_crop_income
FROM interviews
"""

_LIVESTOCK_LABOUR = " * ".join(s.z(s.nc(c)) for c in ("livestock_labourers", "livestock_days", "livestock_wage"))

LIVESTOCK_INCOME_SQL = f"""
SELECT submission_id, {_LIVESTOCK_LABOUR} AS livestock_labour,
  CASE WHEN {s.nc("livestock_income")} IS NOT NULL
       THEN {s.nc("livestock_income")} - {_LIVESTOCK_LABOUR} - {s.z(s.nc("livestock_other_costs"))} END AS livestock_net
FROM interviews
"""

_INTEREST = " + ".join(f"coalesce({s.nc(f'loan{k}_size')} * {s.nc(f'loan{k}_rate')} / 100, 0)" for k in (1, 2))

GENERAL_COSTS_SQL = f"""
SELECT submission_id, {_INTEREST} AS interest, {s.z(s.nc("equipment_cost"))} + {_INTEREST} AS general FROM interviews
"""

OFF_FARM_INCOME_SQL = f"""
SELECT submission_id,
  CASE WHEN {" OR ".join(f"{s.nc(c)} IS NOT NULL" for c in OFF_FARM_MONTHLY)}
       THEN 12 * ({" + ".join(s.z(s.nc(c)) for c in OFF_FARM_MONTHLY)}) END AS off_farm
FROM interviews
"""

LIVING_INCOME_BENCHMARK_SQL = f"""
WITH v AS (SELECT submission_id, case_id, {s.nc("hh_children")} AS ch,
                  CASE WHEN {s.nc("hh_size")} - {s.nc("hh_children")} >= 0 THEN {s.nc("hh_size")} - {s.nc("hh_children")} END AS ad
           FROM interviews),
e AS (SELECT submission_id, case_id,
             CASE WHEN ad IS NOT NULL AND ch IS NOT NULL THEN 1 + greatest(0, (ad - 1) * 0.5) + 0.3 * ch END AS equivalents
      FROM v)
SELECT submission_id, equivalents, benchmark_month / ref_equiv * equivalents * 12 AS benchmark_year,
       benchmark_month / ref_equiv * equivalents * 12 / usd_rate AS benchmark_usd
FROM e LEFT JOIN survey_cases USING (case_id)
"""


def dairy_output(qty: str = "milk_qty", unit: str = "milk_unit", days: str = "milk_day_nr",
                 side_income_month: str | None = None, animals_sold: str | None = None,
                 animal_price: str | None = None, milk_price: str | None = None) -> dict[str, Column]:
    """Dairy indicators as column expressions for exports with a milk block:
    daily output in kilograms (quantity x unit factor x the number of milking
    days it covers, as the export reports it), and yearly revenue from milk
    sold at `milk_price` per kilogram, plus 12 x monthly side income and
    animals sold x their price when those columns are given."""
    daily = no_codes(qty) * kg_factor(unit) * no_codes(days)
    out = {"milk_kg_day": daily}
    if milk_price is not None:
        revenue = zero_if_null(daily * 365 * no_codes(milk_price))
        if side_income_month is not None:
            revenue = revenue + 12 * zero_if_null(no_codes(side_income_month))
        if animals_sold is not None and animal_price is not None:
            revenue = revenue + zero_if_null(no_codes(animals_sold) * no_codes(animal_price))
        out["dairy_revenue"] = revenue
    return out


def _member_of(options: tuple[str, ...]):
    return lambda x: x.isin(*options)


def practice_theme_scores(themes: dict[str, tuple[str, ...]], col: str = "practices") -> dict[str, Column]:
    """Per theme (a name and its option codes): the number of its options a
    farmer ticked and whether any was ticked, plus the total over all themes.
    Options are split on '|' or white space, lower-cased, counted once;
    don't-know, refused and other are never counted."""
    opts = F.filter(split_options(col, r"[|\s]+", lower=True), lambda x: ~x.isin(*NOT_PRACTICES))
    out: dict[str, Column] = {}
    total = None
    for theme, options in themes.items():
        n = F.size(F.filter(opts, _member_of(tuple(v.lower() for v in options))))
        out[f"{theme}_n"] = n
        out[f"{theme}_any"] = n > 0
        total = n if total is None else total + n
    out["practices_total"] = total if total is not None else F.lit(0)
    return out


PALM_BUNCH_QUANTITIES_SQL = f"""
WITH h AS (SELECT *, CASE WHEN {s.nc("tree_age")} < 0 THEN 0 WHEN tree_age < 10 THEN 12.84 WHEN tree_age < 15 THEN 15.37
             WHEN tree_age < 20 THEN 16.79 WHEN tree_age < 25 THEN 16.54 WHEN {s.nc("tree_age")} >= 25 THEN 15.28 ELSE 0 END AS bunch
           FROM {s.distinct_rows("harvest_rows")} WHERE case_id IN (SELECT case_id FROM survey_cases WHERE crop = 'palm oil'))
SELECT row_index, submission_id, {", ".join(
    f"coalesce({s.nc(f'qty_{k}')} * CASE WHEN lower(trim(unit_{k})) IN ('bunches', 'bunch', 'number of bunches') "
    f"THEN bunch ELSE {s.kg_factor(f'unit_{k}')} END, 0) AS {k}_kg" for k in ("produced", "sold"))}
FROM h
"""

_PIECES = "('piece', 'pieces', 'per piece', 'per net')"
_ROW_REVENUE = (
    f"coalesce(CASE WHEN {s.kg_factor('unit_sold')} <> 0 AND {s.kg_factor('price_unit')} <> 0 THEN {s.nc('qty_sold')} * "
    f"{s.kg_factor('unit_sold')} * {s.nc('price')} / {s.kg_factor('price_unit')} END, 0)"
)

PIECE_SALES_SQL = f"""
WITH h AS (SELECT submission_id, {", ".join(
    f"CASE WHEN lower(trim(unit_{k})) IN {_PIECES} THEN coalesce({s.nc(f'qty_{k}')}, 0) ELSE 0 END AS {k}_pieces, "
    f"coalesce({s.nc(f'qty_{k}')} * {s.kg_factor(f'unit_{k}')}, 0) AS {k}_kg" for k in ("produced", "sold"))},
    CASE WHEN lower(trim(unit_sold)) IN {_PIECES} AND (lower(trim(price_unit)) IN {_PIECES} OR coalesce(trim(price_unit), '') = '')
         THEN coalesce({s.nc("qty_sold")} * {s.nc("price")}, 0) ELSE 0 END AS revenue_pieces, {_ROW_REVENUE} AS revenue_kg
  FROM {s.distinct_rows("harvest_rows")} WHERE submission_id IS NOT NULL)
SELECT submission_id, sum(produced_pieces) AS produced_pieces, sum(produced_kg) AS produced_kg, sum(sold_pieces) AS sold_pieces,
  sum(sold_kg) AS sold_kg, sum(revenue_pieces) AS revenue_pieces, sum(revenue_kg) AS revenue_kg,
  sum(revenue_pieces) + sum(revenue_kg) AS revenue
FROM h GROUP BY submission_id
"""

_FIRST_OF_SEASON = "QUALIFY row_number() OVER (PARTITION BY submission_id, {season} ORDER BY repeat_no, row_index) = 1"

SEASON_MARGINS_SQL = f"""
WITH h AS (SELECT submission_id, {s.season()} AS std, coalesce({s.nc("qty_produced")} * {s.kg_factor("unit_produced")}, 0) AS produced_kg,
             coalesce({s.nc("qty_sold")} * {s.kg_factor("unit_sold")}, 0) AS sold_kg, {_ROW_REVENUE} AS revenue
           FROM {s.distinct_rows("harvest_rows")} WHERE submission_id IS NOT NULL AND {s.season()} IS NOT NULL
           {_FIRST_OF_SEASON.format(season=s.season())}),
i AS (SELECT submission_id, {s.season()} AS std, {" + ".join(s.z(s.nc(c)) for c in INPUT_PARTS)} AS inputs
      FROM {s.distinct_rows("input_rows")} WHERE submission_id IS NOT NULL AND {s.season()} IS NOT NULL
      {_FIRST_OF_SEASON.format(season=s.season())})
SELECT submission_id, std AS season, coalesce(produced_kg, 0) AS produced_kg, coalesce(sold_kg, 0) AS sold_kg,
  coalesce(revenue, 0) AS revenue, coalesce(inputs, 0) AS inputs, coalesce(revenue, 0) - coalesce(inputs, 0) AS margin
FROM h FULL JOIN i USING (submission_id, std)
"""
