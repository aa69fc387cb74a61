"""Exact positions and order statistics within groups, without one task per group.

A window `row_number().over(partitionBy(g).orderBy(o))` sends a whole group to
one task.  Survey data has groups (a case, a stratum) that can hold a large
share of all rows, so these operators split every group into ordered
buckets: the caller gives a bucket column that never decreases along the
order within a group (a day for a timestamp, the high bits of a hash, the
binary order of magnitude of a number).  Then

1. rows are numbered inside each (group, bucket) with a window, so a task
   holds one bucket of one group, not the whole group;
2. an aggregate counts the rows of every (group, bucket), and a running sum
   over the buckets of a group (one row per bucket, a small table) gives the
   rows in earlier buckets;
3. position = rows in earlier buckets + position inside the bucket.

Everything is built-in Spark: no Python, and the result does not depend on
partitioning.  Quantiles first collapse equal values into (value, count)
pairs, so the ranking moves one row per distinct value and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kulima.operators.relational import with_each
from kulima.session import work_dir

# Buckets per doubling of a value's magnitude in value_bucket.
BUCKETS_PER_OCTAVE = 256
_SIGN_SHIFT = 1 << 40


def value_bucket(v: Column | str, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bucket number that never decreases as the double `v` grows: zero for
    0, and floor(log2(|v|) x per_octave) moved above 0 for positive values and
    mirrored below 0 for negative ones."""
    v = F.col(v) if isinstance(v, str) else v
    a = F.abs(v)
    # Finite doubles give |floor(log2|v| x 256)| < 2^20; infinities go past them.
    lb = F.when(a == float("inf"), F.lit(1 << 20)).otherwise(F.floor(F.log2(a) * per_octave)) + F.lit(_SIGN_SHIFT)
    return F.when(v > 0, lb).when(v < 0, -lb).otherwise(F.lit(0)).cast("long")


def hash_bucket(h: Column | str, bits: int = 12) -> Column:
    """The top `bits` bits of a 64-bit hash: ordered like the hash itself."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 64 - bits)


def _same(keys: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}"))
        cond = c if cond is None else cond & c
    return cond


def group_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "position",
    weight: str | None = None,
) -> DataFrame:
    """Add `out`: the 1-based position of each row within its `keys` group in
    `order` (ascending, which the caller makes total), or with `weight` the
    running sum of weights up to and including the row.  `bucket` must not
    decrease along `order` within a group."""
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if weight is None:
        local = F.row_number().over(inner)
        size = F.count(F.lit(1))
    else:
        local = F.sum(weight).over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        size = F.sum(weight)
    ranked = b.withColumn(out, local.cast("long"))
    totals = b.groupBy(*keys, "_bucket").agg(size.cast("long").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col("_bucket").alias("_o__bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    j = ranked.join(offsets, _same(keys + ["_bucket"], "", "_o_"), "left")
    return j.withColumn(out, F.col(out) + F.col("_offset")).select(*df.columns, out)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order
    statistics (position 1 + (n - 1) p).  NULL values are ignored.

    Returns keys..., p, `value`, n (the number of non-NULL values).

    The (group, value, count) table is written once (a reliable checkpoint in
    the work folder): the ranking, the group sizes and the lookup all read it,
    and it holds one row per distinct value, far fewer than the input rows."""
    keys = list(keys)
    v = df.select(*keys, value).filter(F.col(value).isNotNull() & ~F.isnan(value))
    work_dir(df.sparkSession)
    counted = v.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")).checkpoint(eager=True)
    ranked = group_positions(counted, keys, [value], value_bucket(value), out="_cum", weight="_w")
    ranked = ranked.withColumn("_start", F.col("_cum") - F.col("_w") + 1)
    totals = counted.groupBy(*keys).agg(F.sum("_w").cast("long").alias("n"))
    pos = F.lit(1.0) + (F.col("n") - 1) * F.col("p")
    targets = with_each(totals, "p", [float(p) for p in probs]).select(
        *[F.col(k).alias(f"_t_{k}") for k in keys], "p", "n",
        F.floor(pos).cast("long").alias("_lo"), F.ceil(pos).cast("long").alias("_hi"),
        (pos - F.floor(pos)).alias("_frac"),
    )

    def covers(rank: str) -> Column:
        return (F.col(rank) >= F.col("_start")) & (F.col(rank) <= F.col("_cum"))

    # Joined on the group keys: each distinct value meets len(probs) target
    # rows and keeps those whose lower or upper order statistic it holds.
    j = ranked.join(targets, _same(keys, "", "_t_") & (covers("_lo") | covers("_hi")))
    picked = j.groupBy(*[f"_t_{k}" for k in keys], "p").agg(
        F.max(F.when(covers("_lo"), F.col(value))).alias("_v_lo"),
        F.max(F.when(covers("_hi"), F.col(value))).alias("_v_hi"),
        F.first("_frac").alias("_frac"),
        F.first("n").alias("n"),
    )
    return picked.select(
        *[F.col(f"_t_{k}").alias(k) for k in keys],
        "p",
        (F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias(value),
        "n",
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    q = exact_quantiles(df, keys, value, [0.5])
    return q.select(*keys, F.col(value).alias(out), "n")
