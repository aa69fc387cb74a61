"""Local units: kilograms per quantity label, land areas and season labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kulima.functions.values import col_of, quoted

# Kilograms per unit for unit names that carry no number.
KG_PER_NAMED_UNIT = {
    "kg": 1.0,
    "kgs": 1.0,
    "kilogram": 1.0,
    "tonne": 1000.0,
    "tonnes": 1000.0,
    "ton": 1000.0,
    "quintal": 100.0,
}

# Land-unit conversions: 1 hectare = 2.471 acres, 4,047 m2 = 1 acre, 100 decimals = 1 acre.
ACRES_PER_HECTARE = 2.471
M2_PER_ACRE = 4047.0
DECIMALS_PER_ACRE = 100.0

# Season spellings and the standard season each one means (after lower-casing,
# trimming and reading '_' as a space).
SEASON_SYNONYMS = {
    "season 1": "season 1",
    "main season": "season 1",
    "season 2": "season 2",
    "short rains": "season 2",
    "full year": "full year",
    "12 months": "full year",
}

_NUM = r"(\d+(?:\.\d+)?)"


def _literal_map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def kg_factor(label: Column | str) -> Column:
    """Kilograms per unit read from a free unit label.

    A named unit (kg, tonne, quintal ...) gives its weight; otherwise a number
    written directly before 'kg' gives that weight, multiplied by a leading
    count when the label starts with another number ('2 bags of 50kg' is 100).
    Anything else is NULL."""
    if isinstance(label, str):
        return F.expr(_kg_factor_sql(quoted(label)))
    s = F.trim(F.lower(col_of(label)))
    named = F.try_element_at(_literal_map(KG_PER_NAMED_UNIT), s)
    kg_num = F.regexp_extract(s, _NUM + r"\s*kg", 1)
    starts_with_kg_num = s.rlike("^" + _NUM + r"\s*kg")
    lead = F.regexp_extract(s, "^" + _NUM, 1)
    weight = kg_num.try_cast("double")
    with_count = F.when(
        (lead != "") & ~starts_with_kg_num, lead.try_cast("double") * weight
    ).otherwise(weight)
    return F.coalesce(named, F.when(kg_num != "", with_count))


def _kg_factor_sql(label: str) -> str:
    """kg_factor as Spark SQL text (the same rule, built in one parse)."""
    s = f"trim(lower({label}))"
    named = " ".join(f"WHEN {s} = '{k}' THEN {v}D" for k, v in KG_PER_NAMED_UNIT.items())
    # Backslashes are doubled for the SQL string literal.
    num = r"(\\d+(?:\\.\\d+)?)"
    kg_num = f"regexp_extract({s}, '{num}" + r"\\s*kg" + "', 1)"
    lead = f"regexp_extract({s}, '^{num}', 1)"
    starts = f"{s} RLIKE '^{num}" + r"\\s*kg" + "'"
    return (
        f"CASE {named} WHEN {kg_num} = '' THEN NULL "
        f"WHEN {lead} != '' AND NOT ({starts}) THEN try_cast({lead} AS DOUBLE) * try_cast({kg_num} AS DOUBLE) "
        f"ELSE try_cast({kg_num} AS DOUBLE) END"
    )


def to_kg(qty: Column | str, label: Column | str) -> Column:
    """Quantity in kilograms; NULL when the quantity or the factor is NULL."""
    return col_of(qty) * kg_factor(label)


def land_unit(c: Column | str = "land_unit") -> Column:
    return F.trim(F.lower(col_of(c)))


def to_acres(value: Column | str, unit: Column | str = "land_unit") -> Column:
    v, u = col_of(value), land_unit(unit)
    return (
        F.when(u.isin("acres", "acre"), v)
        .when(u == "hectares", v * ACRES_PER_HECTARE)
        .when(u == "m2", v / M2_PER_ACRE)
        .when(u == "decimals", v / DECIMALS_PER_ACRE)
    )


def to_hectares(value: Column | str, unit: Column | str = "land_unit") -> Column:
    v, u = col_of(value), land_unit(unit)
    return F.when(u == "hectares", v).otherwise(to_acres(v, unit) / ACRES_PER_HECTARE)


def to_hectares_metric(value: Column | str, unit: Column | str = "land_unit") -> Column:
    """Hectares with square metres read as 1/10,000 ha (metric definition)."""
    v, u = col_of(value), land_unit(unit)
    return (
        F.when(u.isin("acres", "acre"), v / ACRES_PER_HECTARE)
        .when(u == "hectares", v)
        .when(u == "m2", v / 10000.0)
        .when(u == "decimals", v / 247.1)
    )


def season_std(c: Column | str = "season") -> Column:
    """Standard season ('season 1', 'season 2', 'full year') or NULL."""
    s = F.trim(F.regexp_replace(F.lower(col_of(c)), "_", " "))
    return F.try_element_at(_literal_map(SEASON_SYNONYMS), s)
