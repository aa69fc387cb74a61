"""Groups of rows that share keys, directly or through other rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kulima.session import stored


def linked_groups(df: DataFrame, id_col: str, key_cols: Sequence[str], out: str = "group_id") -> DataFrame:
    """Rows (id, `out`): the smallest id that a row reaches through rows with an equal key.

    Rows are linked when any of `key_cols` agrees; a NULL key links nothing.
    Each pass hangs every group on the smallest group that shares a key with it, and that
    one's own new group, so a chain of n links takes about log(n) passes.  A key
    that very many rows share is reduced to its smallest group by partial aggregation."""
    keys = F.explode(F.array(*[F.when(F.col(k).isNotNull(), F.struct(F.lit(i).alias("kind"), F.col(k).cast("string").alias("value")))
                               for i, k in enumerate(key_cols)]))
    links = df.select(F.col(id_col).alias("node"), keys.alias("key")).where(F.col("key").isNotNull()).distinct()
    member = df.select(F.col(id_col).alias("id"), F.col(id_col).alias(out)).distinct()
    while True:
        # Keys of a single group can't join it to another one.
        low = links.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        links = stored(links.join(low, "key").select("key", "node", "low"), "groups")
        hung = links.groupBy("node").agg(F.min("low").alias("to"))
        up = hung.select(F.col("node").alias("to"), F.col("to").alias("further"))
        hung = stored(hung.join(up, "to").select("node", F.col("further").alias("to")), "groups")
        if hung.isEmpty():
            return member
        moved = hung.select(F.col("node").alias(out), "to")
        member = stored(member.join(moved, out, "left").select("id", F.coalesce("to", out).alias(out)), "groups")
        links = links.select("key", "node").join(hung, "node").select("key", F.col("to").alias("node")).distinct()
