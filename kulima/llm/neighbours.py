"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample of vectors is linked to its nearest neighbours.  That graph is halved again
and again, along the slowest direction of a walk over it, so that each half has equally many
vectors and few links cross.  A softmax classifier learns the part of a vector.  It places every row in its most
probable part, and sends a query to its most probable parts, whose rows are ranked exactly.  The
number of parts asked is the smallest that finds TARGET of the true neighbours of held-out sample queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kulima.llm.blocks import compare_in_blocks
from kulima.llm.near_vectors import usable

SAMPLE = 10_000  # vectors that the parts are learned from, at most
HALVINGS = 5  # 32 parts
GRAPH = 10  # neighbours of a sampled vector
TARGET = 0.97
NEAREST = 20


def _nearest(x: np.ndarray, k: int) -> np.ndarray:
    out, x = [], x.astype(np.float32)
    for at in range(0, len(x), 200):  # a few rows at a time: this runs in the driver
        score = x[at : at + 200] @ x.T
        score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        out.append(np.argpartition(-score, min(k, len(x) - 1) - 1, axis=1)[:, :k].copy())  # a view would keep the whole block
    return np.concatenate(out)


def _halved(rows: np.ndarray, near: np.ndarray, depth: int) -> list[np.ndarray]:
    if depth == 0 or len(rows) < 4:
        return [rows]
    place = np.full(len(near), -1)
    place[rows] = np.arange(len(rows))
    a = np.repeat(np.arange(len(rows)), near.shape[1])
    b = place[near[rows].ravel()]
    a, b = a[b >= 0], b[b >= 0]
    degree = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows)) + 1.0
    walk = np.random.default_rng(depth).normal(size=len(rows))
    for _ in range(60):
        walk -= (walk * degree).sum() / degree.sum()
        walk = (walk + np.bincount(a, walk[b], len(rows)) + np.bincount(b, walk[a], len(rows))) / degree
        walk /= np.abs(walk).max() + 1e-300
    order = np.argsort(walk, kind="stable")
    half = len(rows) // 2
    return _halved(rows[order[:half]], near, depth - 1) + _halved(rows[order[half:]], near, depth - 1)


class Partitioner:
    """Learned parts: `place` gives each vector's parts, the most probable first."""

    def __init__(self, sample: np.ndarray) -> None:
        self.scale = np.sqrt((sample**2).mean()) or 1.0
        near = _nearest(sample, GRAPH) if len(sample) > GRAPH else np.zeros((len(sample), 0), int)
        parts = _halved(np.arange(len(sample)), near, HALVINGS)
        label = np.empty(len(sample), int)
        for part, rows in enumerate(parts):
            label[rows] = part
        x, wanted = self._input(sample), np.eye(len(parts))[label]
        self.weight, speed = np.zeros((x.shape[1], len(parts))), 0.0
        for _ in range(200):
            score = x @ self.weight
            score = np.exp(score - score.max(axis=1, keepdims=True))
            speed = 0.9 * speed + x.T @ (wanted - score / score.sum(axis=1, keepdims=True)) / len(x)
            self.weight += 0.3 * speed
        self.asked = self._asked(sample, len(parts))

    def _input(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x / self.scale, np.ones((len(x), 1))])

    def place(self, x: np.ndarray) -> np.ndarray:
        return np.argsort(-(self._input(x) @ self.weight), axis=1, kind="stable")

    def _asked(self, sample: np.ndarray, parts: int) -> int:
        if len(sample) <= NEAREST:
            return parts
        order = self.place(sample)
        # How far down a query's list of parts its true neighbours lie.
        depth = np.argsort(order, axis=1)
        true = _nearest(sample, NEAREST)
        found = np.sort(np.take_along_axis(depth, order[true, 0], axis=1).ravel())
        return int(found[int(np.ceil(TARGET * len(found))) - 1]) + 1


def _ranked(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The NEAREST rows of a block for each query, scores in double precision, ties to the smaller id."""
    out = []
    if len(queries) and len(rows):
        b, ids = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        b, ids = b[order], ids[order]
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            a = np.stack(part["vector"].to_numpy())
            rough = a @ b.T
            k = min(NEAREST + 1, len(ids))  # the query itself may be among them
            least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
            for i, query in enumerate(part["id"]):
                close = np.flatnonzero(rough[i] >= least[i] - 1e-9 * (1 + abs(least[i])))
                close = close[ids[close] != query]
                score = (a[i] * b[close]).sum(axis=1)
                best = np.argsort(-score, kind="stable")[:NEAREST]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close[best]], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the NEAREST rows found for every query, nearest first.

    Both tables have (vec_id, embedding) with vectors of one length; a query
    never finds its own vec_id.  Vectors that are NULL, zero or hold a NULL or a
    number that is not finite take no part.  An empty table gives no rows."""

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").alias("id"), vector.alias("vector")).where(usable(F.col("vector")))

    queries, rows = clean(queries), clean(rows)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    schema = "query_id long, vec_id long, score double"
    if not len(drawn):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = drawn.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(drawn), -1)
    model = rows.sparkSession.sparkContext.broadcast(Partitioner(sample))

    def placed(df: DataFrame, query: bool) -> DataFrame:
        def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    parts = model.value.place(np.stack(batch["vector"].to_numpy()))
                    for rank in range(model.value.asked if query else 1):
                        yield batch.assign(cell=parts[:, rank])[["cell", "id", "vector"]]

        return df.mapInPandas(cells, "cell long, id long, vector array<double>")

    found = compare_in_blocks(placed(queries, True), placed(rows, False), _ranked, schema).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= NEAREST)


def neighbours_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth vector among all rows of `embeddings`."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows.where(F.col("vec_id") % 20 == 0), rows)
