"""Near-duplicate embedding vectors: a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c.  After a rotation
that spreads the distance, the vectors are cut into SUBSPACES blocks of
coordinates; in at least one of them a near pair uses no more than its proportional share of
the squared distance.  Each block is a range join: a vector lies in every grid cell that half
the range around it touches, and a pair counts in the cell of its midpoint, in the first
block whose share it meets.  So the union of the blocks holds it once.

Vectors travel as 16-bit whole numbers with a known rounding error.  These decide all pairs but
those within that error of the limit, which are compared again in double precision."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.llm.components import components
from kulima.session import stored

COSINE = 0.95
SUBSPACES = 8
SCALE = 32767  # whole numbers from -SCALE to SCALE stand for coordinates from -1 to 1
BLOCK_NUMBERS = 2**21  # coordinates of either side that one task compares, on average
SLAB = 256  # vectors compared at a time


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL, not zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _parts(size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(size), min(SUBSPACES, size))


def _limits(size: int) -> tuple[float, float, int, int]:
    """For vectors of `size` numbers: the distance limit, its possible rounding error, and a
    block's share of the squared distance with the range that it allows on one axis."""
    limit, error = SCALE * np.sqrt(2 - 2 * COSINE), np.sqrt(size) + 1
    share = int((limit + error) ** 2 / len(_parts(size))) + 1
    return limit, error, share, int(np.sqrt(share)) + 1


def _codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rotated unit vectors as 16-bit numbers."""
    for whole in batches:
        for at in range(0, len(whole), 2000):
            batch = whole.iloc[at : at + 2000]
            for size, same in batch.groupby(batch["vector"].map(len)):
                codes = np.rint(_unit(same["vector"]) @ _rotation(size) * SCALE).astype(np.int16)
                yield pd.DataFrame({"id": same["id"], "copies": same["copies"], "code": [c.tobytes() for c in codes]})


def _numbers(codes: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.int16).reshape(len(codes), -1)


def _cell(size: int, part: int, twice: np.ndarray) -> np.ndarray:
    """The grid cells of points, given as twice their coordinates on the first axes of a block."""
    width = 8 * _limits(size)[3]  # four ranges, doubled like the points
    cell = np.full(len(twice), size * SUBSPACES + part, np.int64)
    for axis in range(twice.shape[1]):
        cell = cell * 8 + twice[:, axis] // width + 4
    return cell


def _placed(axes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that gives coded vectors once for each cell that half the range around them touches."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for size, same in whole.groupby(whole["code"].map(len) // 2):
                codes, reach = _numbers(same["code"]).astype(np.int64), _limits(size)[3]
                for part, columns in enumerate(_parts(size)):
                    twice = 2 * codes[:, columns[:axes]]
                    corners = [np.array(c) for c in np.ndindex(*[2] * twice.shape[1])]
                    cells = np.stack([_cell(size, part, twice + reach * (2 * c - 1)) for c in corners])
                    for k, cell in enumerate(cells):
                        new = (cells[:k] != cell).all(axis=0)
                        yield same[new].assign(cell=cell[new], part=part)[["cell", "part", "id", "copies", "code"]]

    return placed


def _linked(axes: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that compares the vectors of a cell's chunks `low` and `high`.

    It returns, per vector, the weighted number of links `n` and a vector `to` that it hangs together
    with; pairs too close to the limit come as they are, with an `n` of 0."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids, copies = _numbers(rows["code"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        cell, part, low, high = (int(rows[c].iloc[0]) for c in ("cell", "part", "low", "high"))
        size = codes.shape[1]
        limit, error, share, reach = _limits(size)
        parts = _parts(size)
        block, along = codes[:, parts[part]].astype(np.float32), codes[:, parts[part][-1]].astype(np.int64)
        square = np.einsum("ij,ij->i", block, block)
        order = np.argsort(along, kind="stable")
        chunk = rows["chunk"].to_numpy()[order]
        left, right = order[chunk == low], order[chunk == high]
        ranged = along[right]
        out = [pd.DataFrame({"id": ids[:0], "n": copies[:0], "to": ids[:0]})]
        for at in range(0, len(left), SLAB):
            i = left[at : at + SLAB]
            start, end = np.searchsorted(ranged, [along[i[0]] - reach, along[i[-1]] + reach + 1])
            start = max(start, at) if low == high else start  # one chunk: each pair once
            j = right[start:end]
            near = square[i][:, None] + square[j] - 2 * block[i] @ block[j].T <= share + 4e-6 * SCALE**2
            p, q = np.nonzero(near)
            once = (start + q > at + p) if low == high else np.full(len(p), True)
            u, v = i[p[once]], j[q[once]]
            for cut in range(0, len(u), 50_000):
                a, b = u[cut : cut + 50_000], v[cut : cut + 50_000]
                apart = codes[a].astype(np.int64) - codes[b]
                squares = np.add.reduceat(apart * apart, [p[0] for p in parts], axis=1)
                middle = codes[a][:, parts[part][:axes]].astype(np.int64) + codes[b][:, parts[part][:axes]]
                here = (squares[:, part] <= share) & ~(squares[:, :part] <= share).any(axis=1)
                here &= (_cell(size, part, middle) == cell) & (ids[a] != ids[b])
                distance = np.sqrt(squares.sum(axis=1))
                sure, open_ = here & (distance < limit - error), here & (np.abs(distance - limit) <= error)
                if sure.any():
                    out.append(_summed(ids[a[sure]], ids[b[sure]], copies[a[sure]], copies[b[sure]]))
                out.append(pd.DataFrame({"id": ids[a[open_]], "n": 0, "to": ids[b[open_]]}))
        return pd.concat(out)

    return linked


def _summed(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> pd.DataFrame:
    """Links a-b as one row per vector: how many copies its links reach, and the least vector of its group."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, low = at[: len(a)], at[len(a) :], np.arange(len(ids))
    n = np.bincount(u, of_b, len(ids)) + np.bincount(v, of_a, len(ids))
    while True:
        before = low.copy()
        np.minimum.at(low, u, low[v])
        np.minimum.at(low, v, low[u])
        low = low[low]
        if (low == before).all():
            return pd.DataFrame({"id": ids, "n": n.astype(np.int64), "to": ids[low]})


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _links(distinct: DataFrame) -> DataFrame:
    """Rows (id, n, to) for `distinct` (id, copies, vector): each vector's links, in parts."""
    coded = stored(distinct.select("id", "copies", "vector").mapInPandas(_codes, "id long, copies long, code binary"), "codes")
    numbers = coded.agg(F.sum(F.octet_length("code")) / 2).first()[0] or 0
    axes = min(8, int(np.ceil(np.log2(max(1, numbers / BLOCK_NUMBERS)))))
    placed = coded.mapInPandas(_placed(axes), "cell long, part int, id long, copies long, code binary")
    # A cell of any size is split into chunks by a hash of the ids; each task compares two of them.
    chunks = placed.groupBy("cell").agg(F.ceil(F.sum(F.octet_length("code")) / 2 / BLOCK_NUMBERS).cast("int").alias("chunks"))
    dealt = placed.join(stored(chunks, "cells"), "cell").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
    compared = dealt.drop("chunks", "other").groupBy("cell", "low", "high").applyInPandas(_linked(axes), "id long, n long, to long")
    found = stored(compared, "near-vectors")

    largest = F.array_max(F.transform("vector", F.abs))
    exact = distinct.select("id", "copies", F.transform("vector", lambda x: x.cast("double") / largest).alias("v"))
    left, right = (exact.select([F.col(c).alias(f"{c}_{side}") for c in exact.columns]) for side in "ab")
    close = found.where("n = 0").select(F.col("id").alias("id_a"), F.col("to").alias("id_b")).join(left, "id_a").join(right, "id_b")
    close = stored(close.where(_cosine(F.col("v_a"), F.col("v_b")) >= COSINE).drop("v_a", "v_b"), "close-links")
    return (
        found.where("n > 0")
        .union(close.select("id_a", "copies_b", "id_b"))
        .union(close.select("id_b", "copies_a", "id_a"))
    )


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of `embeddings` (vec_id, embedding).

    Vectors link at a cosine of COSINE or more.  component_id is the smallest vec_id
    that links reach.  Vectors that are NULL, zero or hold a NULL or a number
    that is not finite have no links, nor have rows without a vec_id; vectors of different lengths are never
    linked.  Rows that repeat a vec_id with one vector count as separate vectors; different vectors
    of one vec_id share their links.  Other columns are ignored, and an empty table gives no rows."""
    rows = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    joins = usable(F.col("vector")) & F.col("id").isNotNull()
    good = rows.where(joins).withColumn("k1", F.xxhash64("vector")).withColumn("k2", F.xxhash64(F.lit(1), "vector"))
    # Equal vectors are compared once and count as often as they occur.
    distinct = stored(
        good.groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    found = stored(_links(distinct), "links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    group = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    member = (
        distinct.join(links, "id", "left").join(group.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "k1", "k2",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = good.select("id", "k1", "k2").join(member, ["k1", "k2"]).select("id", "n_links", "component_id")
    alone = rows.where(~joins).select("id", F.lit(0).cast("long"), "id")
    both = linked.union(alone)
    return both.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copies_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the `embeddings` table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
