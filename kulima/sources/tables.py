"""Survey table schemas and the reader that loads a survey bundle by name.

Every table is read with its declared schema, never inferred, so phone numbers
and ids keep their text form and a changed export fails loudly instead of
silently changing types.  Spark prunes the columns a job does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, L, I, T, DT = StringType(), DoubleType(), LongType(), IntegerType(), TimestampType(), DateType()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INTERVIEW_MONEY = [
    "labour_group_cost", "labour_permanent_cost",
    "cost_irrigation", "cost_energy", "cost_storage", "cost_marketing", "cost_transport", "cost_land",
    "other1_sales", "other1_labour", "other1_inputs", "other1_transport",
    "other2_sales", "other2_labour", "other2_inputs", "other2_transport",
    "other_crops_income", "livestock_income", "livestock_wage", "livestock_other_costs",
    "equipment_cost", "loan1_size", "loan2_size", "nonfarm_month", "offfarm_labour_month",
    "other_income_month", "livestock_labourers", "livestock_days", "loan1_rate", "loan2_rate",
    "crop_income_share", "reported_total_cost",
]

SCHEMAS: dict[str, StructType] = {
    "interviews": _schema(
        ("submission_id", L), ("case_id", S), ("uuid", S), ("submitted_at", T), ("interview_date", S),
        ("consent", S), ("enumerator", S), ("farmer_name", S), ("phone", S), ("region", S),
        ("district", S), ("village", S), ("latitude", D), ("longitude", D), ("gender", S),
        ("birth_year", D), ("hh_size", D), ("hh_children", D), ("land_unit", S), ("land_unit_other", S),
        ("farm_size_raw", S), ("crop_area", D), ("other_crop_area", D), ("harvest_num", D),
        ("labour_types", S), ("labour_types_other", S), ("practices", S), ("months_hired", S),
        *[(c, D) for c in INTERVIEW_MONEY],
        ("recommend", S), ("buyer_text", S), ("row_no", L),
    ),
    "harvest_rows": _schema(
        ("row_index", L), ("submission_id", L), ("case_id", S), ("repeat_no", I), ("submission_uuid", S),
        ("season", S), ("qty_produced", D), ("unit_produced", S), ("qty_sold", D), ("unit_sold", S),
        ("qty_lost", D), ("unit_lost", S), ("qty_own_use", D), ("unit_own_use", S), ("price", D),
        ("price_unit", S), ("sold_to_company", S), ("adjustment", S), ("bag_weight", D),
        ("tree_age", D), ("recorded_at", T),
    ),
    "labour_rows": _schema(
        ("row_index", L), ("submission_id", L), ("case_id", S), ("repeat_no", I), ("activity", S),
        ("days", D), ("temp_workers", D), ("family_workers", D), ("wage_per_day", D), ("hours", D),
        ("months", D), ("pay_hour", D), ("pay_month", D), ("pay_task", D), ("other_cost", D),
        ("payment_basis", S),
    ),
    "input_rows": _schema(
        ("row_index", L), ("submission_id", L), ("case_id", S), ("repeat_no", I), ("season", S),
        ("cost_basis", S), ("seeds_cost", D), ("fertilizer_cost", D), ("chemicals_cost", D),
        ("hired_equipment_cost", D),
    ),
    "members": _schema(
        ("row_index", L), ("submission_id", L), ("case_id", S), ("member_no", I), ("birth_year", D),
        ("gender", S), ("education", S), ("relation", S),
    ),
    "farmer_roster": _schema(
        ("roster_id", L), ("case_id", S), ("list_name", S), ("farmer_name", S), ("phone", S),
        ("gender", S), ("region", S), ("village", S), ("organisation", S), ("certified", S),
        ("row_no", L),
    ),
    "corrections": _schema(
        ("correction_id", L), ("submission_id", L), ("case_id", S), ("repeat_no", I),
        ("column_name", S), ("op", S), ("value", S), ("entered_at", T),
    ),
    "codebook": _schema(
        ("entry_id", L), ("case_id", S), ("row_no", L), ("section", S), ("variable", S), ("label", S),
        ("qtype", S), ("relevant", S),
    ),
    "choice_lists": _schema(
        ("choice_id", L), ("case_id", S), ("list_name", S), ("code", S), ("label", S),
    ),
    "survey_cases": _schema(
        ("case_id", S), ("country", S), ("crop", S), ("company", S), ("survey_round", S),
        ("currency", S), ("local_language", S), ("default_unit", S), ("usd_rate", D),
        ("benchmark_month", D), ("ref_equiv", D), ("potential_yield", D), ("field_start", DT),
        ("field_end", DT),
    ),
    "calling_codes": _schema(("country", S), ("calling_code", S)),
    "variable_registry": _schema(
        ("registry_id", L), ("variable", S), ("source", S), ("label", S), ("qtype", S), ("required", BooleanType()),
    ),
    "dairy_rows": _schema(
        ("row_index", L), ("submission_id", L), ("case_id", S), ("repeat_no", I), ("season", S), ("milk_per_cow", D),
        ("unit_milk", S), ("cows_milked", D), ("qty_sold", D), ("unit_sold", S), ("price", D), ("other_income_month", D),
        ("animals_sold", D), ("animal_price", D), ("feed_cost", D), ("veterinary_cost", D), ("bedding_cost", D),
        ("water_cost", D), ("labour_cost", D),
    ),
    "inline_export": _schema(
        ("row_index", L), ("identifier", S), ("repeat_no", I), ("case_id", S), ("submission_date", S), ("consent", S),
        ("gender", S), ("region", S), ("season", S), ("qty_produced", D), ("unit_produced", S), ("activity", S),
        ("days", D), ("workers", D), ("wage_per_day", D),
    ),
    "baseline_farmers": _schema(
        ("baseline_id", L), ("case_id", S), ("farmer_name", S), ("phone", S), ("gender", S), ("crop_ha", D),
        ("produced_kg", D), ("crop_income", D),
    ),
    "sample_quotas": _schema(("quota_id", L), ("case_id", S), ("region", S), ("gender", S), ("quota", L)),
}

# Tables that do not grow with the number of interviews: one form, one choice
# list set and one row per survey case.  Spark broadcasts them in joins from
# their file size.
FIXED_TABLES = ("codebook", "choice_lists", "survey_cases", "calling_codes", "variable_registry", "sample_quotas")

# Columns of the interview table that identify a person or a place precisely.
PERSONAL_COLUMNS = ("farmer_name", "phone", "enumerator", "village", "district", "latitude", "longitude", "uuid")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table of a survey bundle, read with its declared schema.

    `fmt` is 'parquet' (the default) or 'csv' for a bundle staged as
    delimited text (`<name>.csv` folders with a header, as write_staged
    writes them); nothing is inferred in either case."""
    if fmt == "csv":
        from kulima.sources.staged import read_staged

        return read_staged(spark, table_path(root, name, "csv"), SCHEMAS[name])
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def load_bundle(spark: SparkSession, root: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The named tables of a survey bundle (all survey tables by default)."""
    return {n: read_table(spark, root, n, fmt) for n in (names or SCHEMAS)}


def load_many(spark: SparkSession, paths: dict[str, str], name: str, tag: str = "source") -> DataFrame:
    """One table stacked from several bundles (cases, roster parts), each row
    tagged with the key of the bundle it came from.

    All files are read in one scan.  The bundle folder of each row is cut
    from the file it was read from (`_metadata.file_path`) and joined to the
    small (folder, key) table, so the read stays one parallel job however
    many bundles there are."""
    def folder(p: str) -> str:
        return re.sub(r"^file:", "", p).rstrip("/")

    tags = spark.createDataFrame([(folder(root), key) for key, root in paths.items()], f"_root string, {tag} string")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(*[table_path(root, name) for root in paths.values()])
    pattern = "^(?:file:)?(.*)/" + re.escape(name) + r"\.parquet(?:/.*)?$"
    df = df.withColumn("_root", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
    return df.join(F.broadcast(tags), "_root").drop("_root")
