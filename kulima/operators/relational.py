"""Joins, de-duplication and set operations that stay correct under skew.

Identity keys never match NULL to NULL, and one-row-per-key operators use
aggregates (which combine map-side, so a hot key does not overload one task).
No join is forced to broadcast here: Spark broadcasts a fixed table from its
file size and, with adaptive execution, a derived side from its measured
size after the shuffle, both under spark.sql.adaptive.autoBroadcastJoinThreshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def distinct_copies(df: DataFrame, key: str | Sequence[str] = "row_index") -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the first in `order` (which must be total).

    Written as a min_by aggregate so partial aggregation keeps at most one row
    per key and map task; a key holding a large share of the rows is reduced
    before the shuffle."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def with_each(df: DataFrame, name: str, values) -> DataFrame:
    """`df` with one row per input row and value of a short literal list
    (column `name`), e.g. every case with every column name."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))


def keep_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key occurs in `keys` (left semi join; NULL keys never match)."""
    return df.join(keys, on=on, how="left_semi")


def exclude_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key does not occur in `keys` (left anti join)."""
    return df.join(keys, on=on, how="left_anti")


def safe_left_join(
    df: DataFrame,
    other: DataFrame,
    left_on: str,
    right_on: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Left join that cannot fan out: `other` is first reduced to its first row
    per key in `order`, and NULL keys never match."""
    first = keep_first(other.filter(F.col(right_on).isNotNull()), [right_on], order)
    return df.join(first, df[left_on] == first[right_on], "left")


def update_join(df: DataFrame, updates: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values of `updates` overwrite the same columns of `df`; of several for one key the largest counts."""
    u = updates.groupBy(on).agg(*[F.max(c).alias(f"_new_{c}") for c in cols])
    j = df.join(u, on=on, how="left")
    return j.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of `a` that are not in `b`."""
    return a.subtract(b)
