"""Order-dependent operators within groups: numbering, fill-down, comparison
with the previous row, group totals and duplicate flags.

Survey tables have no natural order, so every operator takes an explicit,
total `order`.  Like operators.ranking, none of them puts a whole group into
one task: work runs per (group, bucket), where the caller's bucket column
never decreases along the order, and what crosses a bucket boundary (counts,
the last value seen) comes from a small table with one row per bucket.
Group totals are aggregates joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.functions.values import quoted
from kulima.operators.ranking import group_positions


def _join_on(keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(quoted(k)).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                out: str = "row_no") -> DataFrame:
    """Position of each row within its group (1, 2, ...)."""
    return group_positions(df, by, order, bucket, out=out)


def group_total(df: DataFrame, by: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """The group's sum of `col` on every row (an aggregate joined back)."""
    out = out or f"{col}_total"
    totals = df.groupBy(*by).agg(F.sum(col).alias(out))
    renamed = totals.select(*[F.col(k).alias(f"_g_{k}") for k in by], out)
    return df.join(renamed, _join_on(by, "_g_"), "left").drop(*[f"_g_{k}" for k in by])


def find_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    """Adds group_size, position and repeated (position > 1) per key."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
    ranked = group_positions(df, keys, order, bucket, out="position")
    renamed = sizes.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "group_size")
    j = ranked.join(renamed, _join_on(keys, "_g_"), "left").drop(*[f"_g_{k}" for k in keys])
    return j.withColumn("repeated", F.col("position") > 1)


def fill_down(df: DataFrame, cols: Sequence[str], by: Sequence[str], order: Sequence[str], bucket: Column,
              direction: str = "down") -> DataFrame:
    """Replace NULLs by the last non-NULL value above ('down'), the next one
    below ('up'), or down then up ('both'), within each group."""
    if direction == "both":
        return fill_down(fill_down(df, cols, by, order, bucket, "down"), cols, by, order, bucket, "up")
    down = direction == "down"
    b = df.withColumn("_bucket", bucket)
    keys = [*by, "_bucket"]
    o = [F.col(quoted(c)) if down else F.col(quoted(c)).desc() for c in order]
    inside = Window.partitionBy(*keys).orderBy(*o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordering = F.struct(*[F.col(quoted(c)) for c in order])
    # The last (first, going up) non-NULL value of each bucket, one row per bucket.
    edge = b.groupBy(*keys).agg(*[
        (F.max_by(F.col(quoted(c)), F.when(F.col(quoted(c)).isNotNull(), ordering)) if down
         else F.min_by(F.col(quoted(c)), F.when(F.col(quoted(c)).isNotNull(), ordering))).alias(f"_e_{c}")
        for c in cols
    ])
    across = Window.partitionBy(*by).orderBy(F.col("_bucket") if down else F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = edge.select(
        *[F.col(quoted(k)).alias(f"_c_{k}") for k in keys],
        *[F.last(f"_e_{c}", ignorenulls=True).over(across).alias(f"_carry_{c}") for c in cols],
    )
    filled = b.select(*[F.col(quoted(c)) for c in b.columns],
                      *[F.last(F.col(quoted(c)), ignorenulls=True).over(inside).alias(f"_in_{c}") for c in cols])
    j = filled.join(carried, _join_on(keys, "_c_"), "left")
    return j.select(*[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c) if c in cols else F.col(quoted(c))
                      for c in df.columns])


def same_as_previous(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str], bucket: Column,
                     out: str = "same_as_previous") -> DataFrame:
    """True when `col` equals the previous row's value in the group order;
    false for the first row of a group or when different (NULLs never equal)."""
    b = df.withColumn("_bucket", bucket)
    keys = [*by, "_bucket"]
    o = [F.col(quoted(c)) for c in order]
    w = Window.partitionBy(*keys).orderBy(*o)
    ordering = F.struct(*o)
    last_of_bucket = b.groupBy(*keys).agg(F.max_by(F.col(quoted(col)), ordering).alias("_last"))
    prev_bucket = Window.partitionBy(*by).orderBy("_bucket")
    carried = last_of_bucket.select(*[F.col(quoted(k)).alias(f"_c_{k}") for k in keys],
                                    F.lag("_last").over(prev_bucket).alias("_carry"),
                                    F.lag(F.lit(True)).over(prev_bucket).alias("_has_prev"))
    ranked = b.withColumn("_prev", F.lag(F.col(quoted(col))).over(w)).withColumn("_k", F.row_number().over(w))
    j = ranked.join(carried, _join_on(keys, "_c_"), "left")
    prev = F.when(F.col("_k") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return j.select(*[F.col(quoted(c)) for c in df.columns],
                    F.coalesce(F.col(quoted(col)) == prev, F.lit(False)).alias(out))
