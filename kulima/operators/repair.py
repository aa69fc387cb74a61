"""Row-level repairs of answers that contradict each other, as column
expressions over one row (no shuffle)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kulima.functions.values import quoted


def enforce_order(df: DataFrame, lo: str, hi: str, action: str = "cap") -> DataFrame:
    """Repair rows where `lo` exceeds `hi` (sold over produced, crop area over
    farm area).  'cap' lowers `lo` to `hi`, 'raise' lifts `hi` to `lo`, 'swap'
    exchanges the two within the row, 'null' blanks `lo`.  Rows with a NULL
    on either side are left alone (greatest/least would skip the NULL)."""
    a, b = F.col(quoted(lo)), F.col(quoted(hi))
    bad = F.coalesce(a > b, F.lit(False))
    if action == "cap":
        new = {lo: F.when(bad, b).otherwise(a)}
    elif action == "raise":
        new = {hi: F.when(bad, a).otherwise(b)}
    elif action == "swap":
        new = {lo: F.when(bad, b).otherwise(a), hi: F.when(bad, a).otherwise(b)}
    elif action == "null":
        new = {lo: F.when(bad, F.lit(None)).otherwise(a)}
    else:
        raise ValueError(f"unknown action {action!r}")
    return df.withColumn(f"{lo}_repaired", bad).withColumns(new)


def mask_dependents(df: DataFrame, gate: Column, cols: Sequence[str]) -> DataFrame:
    """Blank the answers in `cols` where the gate question does not allow
    them (`gate` false or NULL)."""
    ok = F.coalesce(gate, F.lit(False))
    return df.withColumns({c: F.when(ok, F.col(quoted(c))) for c in cols})


def rescale_parts(df: DataFrame, parts: Sequence[str], total: Column, when: Column | None = None) -> DataFrame:
    """Scale the parts (NULL read as 0) so they add up to `total` where their
    sum exceeds it (or where `when` holds); other rows keep their values."""
    s = None
    for p in parts:
        v = F.coalesce(F.col(quoted(p)), F.lit(0.0))
        s = v if s is None else s + v
    cond = (total > 0) & (s > total) if when is None else when & (s != 0)
    cond = F.coalesce(cond, F.lit(False))
    return df.withColumns({p: F.when(cond, F.coalesce(F.col(quoted(p)), F.lit(0.0)) * total / s)
                           .otherwise(F.col(quoted(p))) for p in parts})


def bucketize(col: Column | str, breaks: Sequence[float], labels: Sequence[str], closed: str = "left") -> Column:
    """Band a number: len(labels) == len(breaks) - 1 intervals between the
    breaks (use float('inf') for an open end), closed on the left ([a, b)) or
    on the right ((a, b]).  Values outside every band give NULL."""
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per interval")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for (a, b), name in zip(zip(breaks[:-1], breaks[1:]), labels):
        if closed == "left":
            cond = (c >= a) & (c < b) if b != float("inf") else c >= a
        else:
            cond = (c > a) & (c <= b) if b != float("inf") else c > a
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
