"""Connected components of a link table, by alternating star contractions.

Every pass hangs the larger neighbours of a row, then its smaller ones, on the
smallest neighbour.  Each pass is a grouped minimum and a join, so no
component is ever gathered in one task; the number of passes grows with the
logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kulima.session import stored


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each row's larger (or smaller) neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    hung = both.join(low, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = low.select("a", F.col("low").alias("b"))
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (columns a, b): the
    smallest node reachable.  Self-links and repeated links change nothing."""
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    while True:
        after = stored(_hang(_hang(edges, larger=True), larger=False), "links")
        # Both tables hold distinct links, so equal counts and no new link mean a fixed point.
        moved = after.join(edges, ["a", "b"], "left_anti").limit(1).count() or after.count() != edges.count()
        edges = after
        if not moved:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
