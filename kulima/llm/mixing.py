"""Mix sources to target weights by capped water-filling.

Every source gets a share of all words by its weight, but at most MAX_EPOCHS
times its own words; the excess of capped sources is shared among the others
by weight until no source is above its cap.  A source with 2.4 epochs gives each
document twice and a seeded selection of documents, 0.4 of its words, a third time.

The selection has two parts.  The few large documents of a source are decided
from the largest to the smallest, each taken if that brings the words taken
closer to the wanted share.  The others lie in BUCKETS by a seeded hash, and
whole buckets are taken until the source's target is met."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kulima.llm.words import word_count
from kulima.session import stored

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BUCKETS = 4096
LARGE = 200  # a document is large if it holds more than 1/LARGE of its source's words


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Rows (source, source_size, target) from the rows (source, size) of single documents.

    Sources in code-point order, NULL last, take the weights in turn."""
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = total.withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.array(*map(F.lit, map(float, weights)))[F.col("turn") % len(weights)]
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_EPOCHS))
    # In the order of cap per weight, a source is capped if its share of what is left reaches its cap.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - (F.sum("cap").over(by_level) - F.col("cap"))
    weights_left = F.sum("weight").over(whole) - (F.sum("weight").over(by_level) - F.col("weight"))
    level = capped.withColumn("level", left / weights_left)
    is_capped = F.col("level") * F.col("weight") >= F.col("cap")
    final = F.min(F.when(~is_capped, F.struct("turn_level", "level"))).over(whole)["level"]
    level = level.withColumn("turn_level", F.row_number().over(by_level))
    target = F.when(is_capped, F.col("cap")).otherwise(final * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 11) -> DataFrame:
    """One row (doc_id, source, size, source_size, target, repeats, taken) per row of `documents`
    (doc_id, text, source).

    size counts words (0 for NULL texts) and taken = size * repeats.  The same
    seed gives the same mix on any cluster.  Rows that repeat a doc_id share their repeats,
    NULL sources form one source, other columns are ignored and an empty table gives no rows."""
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sized, weights), "targets").withColumnRenamed("source", "of")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.floor(epochs))
    same = F.col("source").eqNullSafe(F.col("of"))
    is_large = F.col("size") * LARGE > F.col("source_size")
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    rows = sized.join(targets, same).withColumn("drawn", drawn)

    # At most LARGE documents a source are large.
    large = rows.where(is_large).groupBy("of").agg(
        F.first("part").alias("part"),
        F.sort_array(F.collect_list(F.struct("size", "drawn", "doc_id")), asc=False).alias("docs"),
    )
    start = F.struct(
        F.lit(0.0).alias("seen"), F.lit(0).cast("long").alias("taken"), F.array().cast("array<bigint>").alias("ids")
    )

    def decide(acc, doc):
        seen = acc["seen"] + doc["size"]
        take = acc["taken"] + doc["size"] / 2 <= F.col("part") * seen
        return F.struct(
            seen.alias("seen"),
            F.when(take, acc["taken"] + doc["size"]).otherwise(acc["taken"]).alias("taken"),
            F.when(take, F.array_append(acc["ids"], doc["doc_id"])).otherwise(acc["ids"]).alias("ids"),
        )

    large = large.select("of", F.aggregate("docs", start, decide).alias("large"))

    bucket = F.pmod(F.col("drawn"), F.lit(BUCKETS))
    words_in = rows.where(~is_large).groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    large_of = large.withColumnRenamed("of", "large_of")
    plan = targets.join(large_of, F.col("of").eqNullSafe(F.col("large_of")), "left").select(
        "of", "source_size", "target", "whole",
        (F.col("part") * F.col("source_size") - F.coalesce("large.taken", F.lit(0))).alias("wanted"),
        F.coalesce("large.ids", F.array().cast("array<bigint>")).alias("ids"),
    )
    filled = words_in.withColumn("sum", F.sum("words").over(Window.partitionBy("of").orderBy("bucket")))
    filled = filled.withColumnRenamed("of", "bucket_of").join(plan, F.col("of").eqNullSafe(F.col("bucket_of")))
    ends = filled.where(F.col("sum") - F.col("words") / 2 <= F.col("wanted")).groupBy("bucket_of").agg(
        F.max("bucket").alias("last")
    )
    plan = stored(plan.join(ends, F.col("of").eqNullSafe(F.col("bucket_of")), "left").drop("bucket_of", "wanted"), "mix")

    extra = F.when(is_large, F.array_contains("ids", F.col("doc_id"))).otherwise(bucket <= F.col("last"))
    repeats = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")
    return (
        sized.withColumn("drawn", drawn).join(plan, same)
        .select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"))
        .withColumn("taken", F.col("size") * F.col("repeats"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each row of the `documents` table."""
    rows = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")
