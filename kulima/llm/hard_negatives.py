"""Hard negatives: rows of another label that lie almost as near to an anchor as its positives.

Anchors meet all rows in blocks of bounded size.  A first pass finds each
anchor's positives, so the second one knows which scores a negative
may have, and each block passes on only the best of them for each positive.  What is left is
shuffled by anchor and sorted within partitions by (anchor, descending
score, id).  One pass over the sorted rows opens a window at each positive and gives out
negatives as they come; no anchor's rows are ever held together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kulima.llm.blocks import compare_in_blocks
from kulima.session import stored

POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # percent of the positive's score that a negative's may be
SCALE = 256  # components are compared as whole numbers of 1 / SCALE
STRIPE = 512  # probes compared with a block at a time


def finite(vector: Column) -> Column:
    """Whether a vector is not NULL and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _scores(probes: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact inner products of stripes of `probes` with all `rows`."""
    a, b = (np.floor(np.stack(x["vector"].to_numpy()).astype(np.float64) * SCALE) for x in (probes, rows))
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= 2.0**53:
        a, b = a.astype(np.int64), b.astype(np.int64)  # beyond what doubles hold exactly
    for at in range(0, len(a), STRIPE):
        stripe = slice(at, at + STRIPE)
        yield stripe, (a[stripe] @ b.T).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the `n` highest scores, ties by smaller id."""
    if len(scores) > 4 * n:
        border = -np.partition(-scores, n - 1)[n - 1]
        near = np.flatnonzero(scores >= border)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:n]]


def _positives(probes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The best rows of a block for each anchor of the same label."""
    out = []
    if len(probes) and len(rows):
        anchors, ids = probes["id"].to_numpy(), rows["id"].to_numpy()
        for stripe, scores in _scores(probes, rows):
            for anchor, line in zip(anchors[stripe], scores):
                other = np.flatnonzero(ids != anchor)
                best = other[_first(line[other], ids[other], POSITIVES)]
                out.append(pd.DataFrame({"anchor_id": anchor, "id": ids[best], "score": line[best]}))
    return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "id", "score")})


def _negatives(probes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The best rows of a block of other labels within the window of any of an anchor's positives."""
    out = []
    if len(probes) and len(rows):
        anchors, labels, windows = (probes[c].to_numpy() for c in ("id", "label", "positives"))
        order = np.argsort(rows["id"].to_numpy(), kind="stable")
        rows = rows.iloc[order]
        ids, other = rows["id"].to_numpy(), rows["label"].to_numpy()
        for stripe, scores in _scores(probes, rows):
            for anchor, label, positives, line in zip(anchors[stripe], labels[stripe], windows[stripe], scores):
                apart = np.flatnonzero(other != label)
                found = [np.zeros(0, np.int64)]
                for score in {int(p) for p in positives}:
                    # The bounds as whole numbers: no product of a score can overflow.
                    low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
                    inside = apart[(line[apart] >= low) & (line[apart] <= high)]
                    found.append(inside[_first(line[inside], ids[inside], NEGATIVES)])
                best = np.unique(np.concatenate(found))
                out.append(pd.DataFrame({"anchor_id": anchor, "id": ids[best], "score": line[best]}))
    return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor_id", "id", "score")})


def _mined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor, descending score, positives first, id: the negatives of each positive's window."""
    anchor, open_windows = None, []  # per positive: its id, its score, and how many negatives it has
    for batch in batches:
        out = []
        for of, negative, identity, score in zip(*(batch[c].tolist() for c in ("anchor_id", "negative", "id", "score"))):
            if of != anchor:
                anchor, open_windows = of, []
            if not negative:
                open_windows.append([identity, score, 0])
                continue
            # Scores only fall, so a window whose lower bound is passed never gets another row.
            open_windows = [w for w in open_windows if w[2] < NEGATIVES and 100 * score >= LOWEST * w[1]]
            for window in open_windows:
                if 100 * score <= HIGHEST * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], identity, window[1], score))
        yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to NEGATIVES hard negatives for each of the first POSITIVES positives of each anchor.

    `rows` has vec_id, embedding and label; `is_anchor` says which of them are
    anchors.  The score of a row is its inner product with the anchor, both in whole
    numbers of 1 / SCALE; higher scores come first, ties by smaller vec_id.  Positives
    have the anchor's label, negatives another one and between LOWEST and HIGHEST
    percent of the positive's score.  Rows: anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score.

    Rows with a NULL label or id, or a vector that is NULL or holds a NULL or a number that is not
    finite, take no part; vectors of different lengths never meet.  Rows that
    repeat a vec_id count once, with the smallest label and vector.  Other columns are ignored, an
    empty table gives no rows."""
    vector = F.col("embedding").cast("array<double>")
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(vector))
    good = good.withColumn("_anchor", is_anchor).select(
        F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("string").alias("label"), vector.alias("vector"), F.col("_anchor").alias("anchor")).alias("row")
    )
    good = stored(good.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    # New names for the columns keep the two sides of a comparison apart.
    anchors = good.where("anchor").select(*[F.col(c).alias(c) for c in good.columns])
    size = F.size("vector").cast("string")

    same = F.concat_ws(" ", size, "label").alias("cell")
    found = compare_in_blocks(
        anchors.select(same, "id", "vector"), good.select(same, "id", "vector"), _positives, "anchor_id long, id long, score long"
    )
    place = F.expr("row_number() over (partition by anchor_id order by score desc, id)")
    positives = stored(found.withColumn("place", place).where(F.col("place") <= POSITIVES).drop("place"), "positives")

    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    probes = anchors.join(windows, "id").select(size.alias("cell"), "id", "vector", "label", "positives")
    negatives = compare_in_blocks(
        probes, good.select(size.alias("cell"), "id", "vector", "label"), _negatives, "anchor_id long, id long, score long"
    )
    keyed = positives.withColumn("negative", F.lit(False)).unionByName(negatives.withColumn("negative", F.lit(True)))
    # Positives go before negatives of the same score, which their windows may hold (scores of 0).
    in_order = keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return in_order.mapInPandas(
        _mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
