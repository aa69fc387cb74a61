"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, folder) and returns the rows that go on; `run`
writes every stage's result as a table in the work folder and reads it back, so
a lost executor never repeats an earlier stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.llm import byte_pairs, lines, mixing, near_copies, toxicity
from kulima.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the folder's `labels`."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = toxicity.score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those that lose all their words go."""
    rows = lines.without_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(lines.WORD))
    length = F.when(F.col("n_removed") == 0, F.col("document.n_chars")).otherwise(F.char_length("text"))
    new = {"text": F.col("text"), "n_chars": length.cast("long")}
    return rows.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, compared by runs of five words."""
    copies = near_copies.near_copies(docs, length=5).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    repeats = mixing.mix(docs).where("repeats > 0").select(F.col("doc_id").alias("of"), "repeats").distinct()
    rows = docs.join(repeats, F.col("doc_id") == F.col("of"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return rows.select(*columns, F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("_turn")).select(*columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return byte_pairs.token_digests(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
