"""Null rules and NULL-safe arithmetic for survey amounts.

Survey exports mark missing answers with numeric codes and mix NULL with
zero.  These helpers make each choice explicit so every formula states how a
missing part is treated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric answer codes used by the survey forms: don't know, refused, outlier.
SENTINEL_CODES = (9999.0, 9998.0, 9997.0)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def no_codes(c: Column | str, codes=SENTINEL_CODES) -> Column:
    """The value, or NULL when it is exactly one of the sentinel codes.

    For a column name the expression is given as SQL text: it is called for
    every amount of a wide table, and one parsed expression costs far less to
    build than a chain of Column calls."""
    if isinstance(c, str):
        q = quoted(c)
        listed = ", ".join(f"{float(v)}D" for v in codes)
        return F.expr(f"CASE WHEN {q} IN ({listed}) THEN NULL ELSE {q} END")
    hit = None
    for v in codes:
        h = c == F.lit(float(v))
        hit = h if hit is None else hit | h
    return F.when(hit, F.lit(None)).otherwise(c)


def is_code(c: Column | str, codes=SENTINEL_CODES) -> Column:
    """True when the value is a sentinel code, false otherwise (NULL is false)."""
    return F.coalesce(col_of(c).isin(*codes), F.lit(False))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0.0))


def sum_zero(*cols: Column | str) -> Column:
    """Row sum where NULL parts count as 0 (never NULL)."""
    return reduce(lambda a, b: a + b, [zero_if_null(c) for c in cols])


def sum_or_null(*cols: Column | str) -> Column:
    """Row sum where NULL parts count as 0, but NULL when every part is NULL."""
    any_set = reduce(lambda a, b: a | b, [col_of(c).isNotNull() for c in cols])
    return F.when(any_set, sum_zero(*cols))


def product_zero(*cols: Column | str) -> Column:
    """Row product where a NULL factor makes the product 0."""
    return reduce(lambda a, b: a * b, [zero_if_null(c) for c in cols])


def safe_ratio(a: Column | str, b: Column | str, default=None) -> Column:
    """a / b, NULL (or the default) when b is NULL or 0."""
    a, b = col_of(a), col_of(b)
    r = F.when(b != 0, a / b)
    return r if default is None else F.coalesce(r, F.lit(default))


def guarded_positive_ratio(a: Column | str, b: Column | str) -> Column:
    """a / b only when b > 0."""
    a, b = col_of(a), col_of(b)
    return F.when(b > 0, a / b)
