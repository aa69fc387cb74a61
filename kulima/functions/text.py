"""Text, key, date and multi-select expressions for survey answers.

All functions return Spark Columns built from built-in JVM expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kulima.functions.values import col_of

# Answers of the consent question that count as consent, after lower/trim.
CONSENT_YES = "yes"

# Promoter score answer classes, after lower-casing, trimming and collapsing spaces.
NPS_PROMOTER = ("very likely",)
NPS_PASSIVE = ("most likely", "i dont know")
NPS_DETRACTOR = ("likely", "somewhat likely", "not likely")

ALL_FARMERS = "all farmers"


def lower_trim(c: Column | str) -> Column:
    return F.trim(F.lower(col_of(c)))


def trim_blanks(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is NULL or empty after trimming, else the text as typed."""
    c = col_of(c)
    return F.when(F.trim(c) != "", c)


def consent_given(c: Column | str = "consent") -> Column:
    """True only for a 'yes' consent (any case, surrounding white space); NULL is false."""
    return F.coalesce(trim_blanks(F.lower(col_of(c))) == CONSENT_YES, F.lit(False))


def gender_group(c: Column | str = "gender") -> Column:
    """'male', 'female' or 'unknown' from free gender answers."""
    g = lower_trim(c)
    return (
        F.when(g.isin("male", "m"), "male")
        .when(g.isin("female", "f"), "female")
        .otherwise("unknown")
    )


def is_female(c: Column | str = "gender") -> Column:
    return F.coalesce(lower_trim(c).isin("female", "f"), F.lit(False))


def collapse_spaces(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"\s+", " ")


def name_key(c: Column | str) -> Column:
    """Matching key for person names: lower-cased, trimmed, inner spaces collapsed."""
    k = F.trim(collapse_spaces(F.lower(col_of(c))))
    return F.when(k != "", k)


def promoter_answer(c: Column | str = "recommend") -> Column:
    return collapse_spaces(lower_trim(c))


def normalize_text(c: Column | str) -> Column:
    """Free text for grouping: lower-case, trim, drop a trailing pipe, strip
    punctuation except the pipe, collapse white space.  Placeholder answers
    ('other, please specify') and text empty after cleaning become NULL."""
    c = col_of(c)
    t = trim_blanks(F.lower(c))
    t = F.regexp_replace(t, r"\|$", "")
    t = F.regexp_replace(t, r"[\p{Punct}\p{IsPunctuation}&&[^|]]", "")
    t = F.trim(collapse_spaces(t))
    placeholder = F.lower(c).contains("other, please specify")
    return F.when(placeholder, None).when(t != "", t)


def split_options(c: Column | str, sep_regex: str = r"\|", lower: bool = False) -> Column:
    """Multi-select text to an array of distinct, trimmed, non-empty options.

    NULL input gives an empty array."""
    c = col_of(c)
    if lower:
        c = F.lower(c)
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), sep_regex), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def first_number(c: Column | str) -> Column:
    """The first number written in a text (digits with optional decimals)."""
    s = F.regexp_extract(col_of(c), r"(\d+(?:\.\d+)?)", 1)
    return F.when(s != "", s.try_cast("double"))


def all_digits(c: Column | str) -> Column:
    """All digits of a text joined and read as an integer."""
    s = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(s != "", s.try_cast("long"))


def parse_decimal(c: Column | str) -> Column:
    """Typed number: trimmed, a single comma read as the decimal point, and
    only plain numbers (optional sign, digits, optional decimals) accepted."""
    s = F.trim(col_of(c))
    s = F.when(F.length(s) - F.length(F.regexp_replace(s, ",", "")) == 1,
               F.regexp_replace(s, ",", ".")).otherwise(s)
    plain = s.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    return F.when(plain, s.try_cast("double"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def parse_dmy(c: Column | str) -> Column:
    """Day-month-year text ('/', '-' or '.') to a date; a trailing time is ignored
    and impossible calendar dates give NULL."""
    s = F.substring(col_of(c), 1, 10)
    pattern = r"^(\d{1,2})[/.\-](\d{1,2})[/.\-](\d{4})(?:\D.*)?$"
    day, month, year = (F.regexp_extract(s, pattern, i) for i in (1, 2, 3))
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(year != "", F.try_to_date(iso, "yyyy-MM-dd"))


def _phone_digits(c: Column | str) -> Column:
    s = F.regexp_replace(col_of(c), r"\.0$", "")
    return F.regexp_replace(s, r"[^0-9]", "")


def _without_country_code(d: Column, cc: Column) -> Column:
    has_cc = (F.length(d) == 12) & F.coalesce(d.startswith(cc), F.lit(False))
    return F.when(has_cc, F.substr(d, F.length(cc) + 1)).otherwise(d)


def phone_key(c: Column | str, cc: Column | str) -> Column:
    """Phone matching key: last nine national digits, NULL under nine digits."""
    d = _without_country_code(_phone_digits(c), col_of(cc))
    return F.when(F.length(d) >= 9, F.substring(d, -9, 9))


def phone_national(c: Column | str, cc: Column | str) -> Column:
    """Phone in national form with its leading 0, NULL when it cannot be read."""
    d = _without_country_code(_phone_digits(c), col_of(cc))
    return (
        F.when(F.length(d) == 9, F.concat(F.lit("0"), d))
        .when((F.length(d) == 10) & d.startswith("0"), d)
    )


def decimal_text(c: Column | str) -> Column:
    """A double as plain decimal text with the shortest digits that read back
    as the same value.  Spark prints very small and very large doubles in
    exponent form ('1.0E-4'); those go through a decimal where one holds them
    and keep the exponent otherwise."""
    c = col_of(c)
    s = c.cast("string")
    exact = F.when(F.abs(c) < 1, c.try_cast("decimal(38,30)").cast("string")).otherwise(
        c.try_cast("decimal(38,6)").cast("string")
    )
    plain = F.regexp_replace(F.regexp_replace(exact, "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


def gps_text(lat: Column | str, lon: Column | str) -> Column:
    """'lat,lon' text, skipping a NULL part; NULL when both are NULL."""
    t = F.concat_ws(",", decimal_text(lat), decimal_text(lon))
    return F.when(t != "", t)
