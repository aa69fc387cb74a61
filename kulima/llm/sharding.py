"""Shards of nearly equal bytes through fixed virtual slots.

Records hash into VIRTUAL_SLOTS slots that never change.  A small table maps
each slot to its shard; it is built from the bytes per slot and kept as a version.
Rebalancing edits the map, so only the records of moved slots move."""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kulima.session import run_dir

VIRTUAL_SLOTS = 8192
ROW_BYTES = 16  # counted for every record besides its text


def fill_shards(weights: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard: the heaviest slot left goes to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + weight, shard))
    return placed


def rebalance(placed: dict[int, int], weights: dict[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """An edited map for new weights or another shard count.

    Slots leave shards that are gone or more than `slack` above the mean, the
    lightest slots first, and go to the lightest shards; all others stay."""
    mean = sum(weights.values()) / shards
    kept, moved, loads = {}, {}, dict.fromkeys(range(shards), 0)
    for slot, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        shard = placed.get(slot)
        if shard in loads and (loads[shard] + weight <= mean * (1 + slack) or loads[shard] == 0):
            loads[shard] += weight
            kept[slot] = shard
        else:
            moved[slot] = weight
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for slot, weight in moved.items():
        load, shard = heapq.heappop(heap)
        kept[slot] = shard
        heapq.heappush(heap, (load + weight, shard))
    return kept


def write_map(spark: SparkSession, path: str, version: int, placed: dict[int, int], rows: dict[int, int]) -> None:
    """Store one version of a map: virtual_slot, shard and the number of the slot's first row in its shard."""
    first, used = {}, {}
    for slot in sorted(placed):
        first[slot] = used.get(placed[slot], 0)
        used[placed[slot]] = first[slot] + rows.get(slot, 0)

    def listed(x: dict[int, int]):
        return F.split(F.lit(",".join(str(x.get(i, 0)) for i in range(VIRTUAL_SLOTS))), ",")

    spark.range(VIRTUAL_SLOTS, numPartitions=1).select(
        F.col("id").alias("virtual_slot"),
        listed(placed)[F.col("id").cast("int")].cast("int").alias("shard"),
        listed(first)[F.col("id").cast("int")].cast("long").alias("first"),
    ).write.parquet(f"{path}/version={version}")


def _shard(documents: DataFrame, map_path: str, version: int, place: Callable[[dict[int, int]], dict[int, int]]) -> DataFrame:
    """Shard `documents` by the map that `place` makes from the bytes per slot, stored as `version`."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(VIRTUAL_SLOTS)).alias("virtual_slot"),
    )
    # One row per virtual slot: VIRTUAL_SLOTS at most.
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    placed = place({r["virtual_slot"]: r["bytes"] for r in found})
    write_map(documents.sparkSession, map_path, version, placed, {r["virtual_slot"]: r["rows"] for r in found})
    slots = documents.sparkSession.read.parquet(f"{map_path}/version={version}")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("nth", F.row_number().over(order) - 1)
        .join(slots, "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("nth"))
        .drop("first", "nth")
    )


def shard_documents(documents: DataFrame, shards: int, map_path: str) -> DataFrame:
    """One row (doc_id, size, text_crc32, virtual_slot, shard, slot) per row of `documents` (doc_id, text).

    size is the UTF-8 length of the text (NULL: 0) plus ROW_BYTES; slot numbers
    the rows of a shard from 0 without gaps.  The map is stored as version 1 under `map_path`.
    Repeated rows get their own slots, rows without a doc_id share one virtual slot, other columns
    are ignored, and an empty table gives no rows."""
    return _shard(documents, map_path, 1, lambda weights: fill_shards(weights, shards))


def reshard_documents(documents: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Like `shard_documents`, by an edited copy of the latest map under `map_path`.

    Use it when documents came or went, or for another number of shards: only virtual slots that
    the new bytes or shards make move change their shard.  The edited map becomes the next version."""
    maps = documents.sparkSession.read.parquet(map_path)
    version = maps.agg(F.max("version")).first()[0]
    before = {r["virtual_slot"]: r["shard"] for r in maps.where(F.col("version") == version).collect()}  # VIRTUAL_SLOTS rows
    return _shard(documents, map_path, version + 1, lambda weights: rebalance(before, weights, shards))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table in 40 shards of nearly equal bytes."""
    rows = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 40, run_dir(spark, "shard-map"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
