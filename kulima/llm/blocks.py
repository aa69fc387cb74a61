"""Compare all probes of a cell with all rows of the same cell, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 8192  # rows of either side in one block, on average


def compare_in_blocks(
    probes: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `compare` to blocks of `probes` and `rows` that agree in `cell`; both also have an `id`.

    A cell of any size is split by a hash of the ids, so each task holds one
    block of either side; every probe meets every row of its cell once."""

    def chunks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    sizes = chunks(probes, "probe_chunks").join(chunks(rows, "row_chunks"), "cell")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_chunks")).cast("int").alias(f"{own}_chunk")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_chunks") - 1)).alias(f"{other}_chunk")
        return df.join(sizes, "cell").select(*df.columns, mine, every)

    keys = ["cell", "probe_chunk", "row_chunk"]
    left = dealt(probes, "probe", "row").groupBy(*keys)
    return left.cogroup(dealt(rows, "row", "probe").groupBy(*keys)).applyInPandas(compare, schema)
