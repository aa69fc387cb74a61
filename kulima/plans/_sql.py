"""Building blocks of the reference SQL kept beside each job.

Each job that has an exactly stated result also carries a plain SQL text
(ANSI SQL in the DuckDB dialect, over views named like the bundle tables) that
computes the same rows independently of the Spark code.  The tests run both
and compare.  These helpers spell the shared rules once.
"""

from __future__ import annotations


def nc(col: str) -> str:
    """The value, NULL when it is a don't-know, refused or outlier code."""
    return f"(CASE WHEN {col} IN (9999, 9998, 9997) THEN NULL ELSE {col} END)"


def z(expr: str) -> str:
    return f"coalesce({expr}, 0)"


def consent_ok(col: str = "consent") -> str:
    return f"coalesce(lower(trim({col})) = 'yes', false)"


def gender_grp(col: str = "gender") -> str:
    return (
        f"(CASE WHEN lower(trim({col})) IN ('male', 'm') THEN 'male' "
        f"WHEN lower(trim({col})) IN ('female', 'f') THEN 'female' ELSE 'unknown' END)"
    )


def season(col: str = "season") -> str:
    s = f"trim(replace(lower({col}), '_', ' '))"
    return (
        f"(CASE WHEN {s} IN ('season 1', 'main season') THEN 'season 1' "
        f"WHEN {s} IN ('season 2', 'short rains') THEN 'season 2' "
        f"WHEN {s} IN ('full year', '12 months') THEN 'full year' END)"
    )


def kg_factor(label: str) -> str:
    s = f"lower(trim({label}))"
    kg_num = f"regexp_extract({s}, '(\\d+(?:\\.\\d+)?)\\s*kg', 1)"
    lead = f"regexp_extract({s}, '^(\\d+(?:\\.\\d+)?)', 1)"
    starts_kg = f"regexp_matches({s}, '^(\\d+(?:\\.\\d+)?)\\s*kg')"
    return (
        f"(CASE WHEN {s} IN ('kg', 'kgs', 'kilogram') THEN 1.0 "
        f"WHEN {s} IN ('tonne', 'tonnes', 'ton') THEN 1000.0 "
        f"WHEN {s} = 'quintal' THEN 100.0 "
        f"WHEN {kg_num} = '' THEN NULL "
        f"WHEN {lead} <> '' AND NOT {starts_kg} THEN CAST({lead} AS DOUBLE) * CAST({kg_num} AS DOUBLE) "
        f"ELSE CAST({kg_num} AS DOUBLE) END)"
    )


def plain_number(col: str) -> str:
    """Typed number: trimmed, one comma as the decimal point, plain digits only."""
    t = f"trim({col})"
    u = f"(CASE WHEN length({t}) - length(replace({t}, ',', '')) = 1 THEN replace({t}, ',', '.') ELSE {t} END)"
    return f"(CASE WHEN regexp_full_match({u}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({u} AS DOUBLE) END)"


def farm_size(col: str = "farm_size_raw") -> str:
    return nc(plain_number(col))


def ha_metric(value: str, unit: str = "land_unit") -> str:
    u = f"lower(trim({unit}))"
    return (
        f"(CASE WHEN {u} IN ('acres', 'acre') THEN {value} / 2.471 WHEN {u} = 'hectares' THEN {value} "
        f"WHEN {u} = 'm2' THEN {value} / 10000.0 WHEN {u} = 'decimals' THEN {value} / 247.1 END)"
    )


def acres(value: str, unit: str = "land_unit") -> str:
    u = f"lower(trim({unit}))"
    return (
        f"(CASE WHEN {u} IN ('acres', 'acre') THEN {value} WHEN {u} = 'hectares' THEN {value} * 2.471 "
        f"WHEN {u} = 'm2' THEN {value} / 4047.0 WHEN {u} = 'decimals' THEN {value} / 100.0 END)"
    )


def distinct_rows(table: str) -> str:
    """A repeat table with copies (equal row_index) counted once."""
    return f"(SELECT DISTINCT * FROM {table})"


def mean_half_even(col: str, digits: int = 2) -> str:
    """Mean of a column rounded half to even, computed on exact integers so a
    true half is recognised (the mean of 2.26 and 1.69 is exactly 1.975)."""
    a = f"CAST(sum(CAST({col} AS DECIMAL(38,6))) * 1000000 AS HUGEINT)"
    b = f"(count({col}) * {10 ** (6 - digits)})"
    q = f"(abs({a}) // {b})"
    r = f"(abs({a}) % {b})"
    bump = f"(CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN count({col}) > 0 THEN sign({a}) * ({q} + {bump}) / {10.0 ** digits} END)"
