"""Find licence notices in documents.

Texts and notices are sequences of five-word shingles.  Overlapping windows of
two shingles get two bands of one minwise hash each: the least shingle by an order
of their hashes, and the least by the reverse order.  Windows that hold the same two
shingles meet in both bands.  The one shingle of a five-word notice comes first by one of the
orders in every window that holds it, so it is always met too.  A match counts
if the text around it contains 80 % of the notice's shingles; so few can differ
that two neighbours among them are left."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.llm.words import plain_words

SHINGLE = 5
CONTAINED = 0.8

# Usual wordings of licence notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL header": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License",
    "MIT notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
}


def _shingles(w: Column) -> Column:
    def of_array(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[w[i + k] for k in range(1, SHINGLE)]))

    # As a lambda's argument the words are made once a text, wherever Spark moves the expression.
    return F.transform(F.array(w), of_array)[0]


def _bands(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b), F.greatest(a, b)]


def find_notices(documents: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Rows (doc_id, license, containment, word): the notices in each row of `documents` (doc_id, text).

    One row per document and notice with the best containment and the number of the word, from 0,
    where it was first met.  Texts of less than five words, NULL and empty texts hold no notice;
    notices must have five words or more.  Repeated rows count once and other columns are ignored."""
    spark = documents.sparkSession
    listed = F.explode(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, v in notices.items()]))
    named = spark.range(1).select(listed.alias("x")).select("x.license", plain_words(F.col("x.text")).alias("w"))
    shingled = named.select("license", _shingles(F.col("w")).alias("notice"))

    def windows(shingles: Column) -> Column:
        """Neighbouring shingles as pairs; the last one stands beside itself."""
        following = F.concat(F.slice(shingles, 2, F.greatest(F.size(shingles), F.lit(1))), F.slice(shingles, -1, 1))
        return F.arrays_zip(shingles.alias("a"), following.alias("b"))

    bands = _bands(F.col("pair.a"), F.col("pair.b"))
    of_notices = shingled.select("license", "notice", F.explode(windows(F.col("notice"))).alias("pair")).select(
        "license", "notice", F.posexplode(F.array(*bands)).alias("band", "value")
    ).distinct()
    # A few rows per notice: the values that a window must hold to be looked at.
    wanted: list[set[int]] = [set() for _ in bands]
    for row in of_notices.select("band", "value").collect():
        wanted[row["band"]].add(row["value"])

    shingles = F.col("shingles")
    texts = documents.select("doc_id", plain_words(F.col("text")).alias("w")).select("doc_id", _shingles(F.col("w")).alias("shingles"))
    # The least and greatest values of all windows are shingles of a notice: most texts hold none of them.
    texts = texts.where(F.arrays_overlap(shingles, F.lit(sorted(set().union(*wanted)))))

    def wanted_at(x: Column, i: Column) -> Column:
        following = shingles[F.least(i + 1, F.size(shingles) - 1)]
        return F.when(reduce(Column.__or__, [b.isin(sorted(v)) for b, v in zip(_bands(x, following), wanted)]), i)

    # Only windows that some notice shares become rows.
    met = texts.select("doc_id", "shingles", F.explode(F.array_compact(F.transform(shingles, wanted_at))).alias("word"))
    pair = F.struct(shingles[F.col("word")].alias("a"), shingles[F.least(F.col("word") + 1, F.size(shingles) - 1)].alias("b"))
    met = met.withColumn("pair", pair).select("doc_id", "shingles", "word", F.posexplode(F.array(*bands)).alias("band", "value"))
    n = F.size("notice")
    around = F.slice("shingles", F.greatest(F.col("word") + 2 - n, F.lit(1)), 2 * n)
    containment = F.size(F.array_intersect("notice", around)) / F.size(F.array_distinct("notice"))
    return (
        met.join(F.broadcast(of_notices), ["band", "value"])  # a few rows per notice
        .select("doc_id", "license", "word", containment.alias("containment"))
        .where(F.col("containment") >= CONTAINED)
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
    )


def notices_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the `documents` table."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
