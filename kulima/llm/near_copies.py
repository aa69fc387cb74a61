"""Near-duplicate documents: a chosen-path similarity join over word shingles.

A document is the set of its distinct shingles, runs of a given number of words.  Each set gets a
signature of minwise tokens.  A tree starts with all sets in one node; a node
picks one signature position, or with chance 1/4 two, and sends each set to the child named by
its token there.  Two sets of similarity s stay together at a position with
chance s, so on average at least one branch keeps a similar pair together,
while dissimilar sets part quickly.  Independent trees bring the recall to its target:
with 10 trees of 6 levels a pair at the threshold meets with chance 0.998.

Similar pairs are confirmed on the full sets.  First each set is compared with the most similar
one before it, which links most near copies.  Then all sets that meet in a node and are still in different
groups are compared.  The largest group of a node is compared once with all sets that it meets anywhere, not
in every node again.  The other sets of a node are compared with each other; where they are very many, they
branch on, in several ways at once: a pair that parts in one of them meets in another.  A large node or group is
dealt into cells where any two such sets meet.  Equal sets are collapsed before the join."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.llm.components import components
from kulima.llm.words import WORD, lower_ascii, shingle_hashes, words
from kulima.session import stored

PERCENT = 80  # links need 100 * intersection >= PERCENT * union
TOKENS = 128  # minwise tokens of a signature, one byte each
TREES = 10
LEVELS = 6  # levels a node branches before its size is looked at again
SMALL = 2048  # nodes with more sets outside their largest group branch on
WAYS = 4  # independent ways in which they do
BLOCK = 64  # sets of a node that the first comparison takes together, about
CELL = 512  # sets that each side brings to a cell of a large node, about
COLUMNS = 4096  # shingles whose common sets are counted at once
# Pairs whose signatures agree less are no candidates: four standard errors below the threshold.
AGREE = int(TOKENS * (PERCENT / 100 - 4 * (0.8 * 0.2 / TOKENS) ** 0.5))

_MULT = np.random.default_rng(7).integers(1, 2**32, TOKENS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_FLIP = np.random.default_rng(8).integers(1, 2**32, TOKENS, dtype=np.uint64).astype(np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, shingles) to (doc_id, n_shingles, two order-free hashes of the set, signature)."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = batch.column("shingles")
            h = sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            n = np.asarray(sets.value_lengths())
            start = np.concatenate([[0], np.cumsum(n)[:-1]])
            mixed = _mix(h)
            small = (mixed >> np.uint64(32)).astype(np.uint32)
            sig = np.empty((len(n), TOKENS), np.uint8)
            for j in range(TOKENS):
                low = np.minimum.reduceat((small ^ _FLIP[j]) * _MULT[j], start)
                sig[:, j] = (low * np.uint32(0x85EBCA6B)) >> np.uint32(24)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n.astype(np.int64)),
                    pa.array(np.add.reduceat(mixed, start).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(_mix(mixed), start).view(np.int64)),
                    pa.array([r.tobytes() for r in sig], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key1", "key2", "sig"],
            )


def _branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry (node, doc_id, sig) rows down LEVELS levels of their tree."""
    for whole in batches:
        for at in range(0, whole.num_rows, 5000):
            batch = whole.slice(at, 5000)
            node = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            sig = np.frombuffer(b"".join(batch.column("sig").to_pylist()), np.uint8).reshape(-1, TOKENS)
            row = np.arange(len(node))
            for _ in range(LEVELS):
                pick = _mix(node + np.uint64(1))
                first = (pick >> np.uint64(8)) % np.uint64(TOKENS)
                # The second position is another one than the first.
                second = (first + np.uint64(1) + (pick >> np.uint64(24)) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
                two = pick % np.uint64(4) == 0
                row, place, node = (np.concatenate([x, y[two]]) for x, y in ((row, row), (first, second), (node, node)))
                token = sig[row, place.astype(np.int64)].astype(np.uint64)
                node = _mix(node ^ _mix(place * np.uint64(256) + token + np.uint64(1)))
            ids = batch.column("doc_id").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), ids], ["node", "doc_id"])


def _compared(spans: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that compares the signatures of rows (node, doc_id, sig, group) that lie together by node.

    It returns rows (node, a, b, same): the pairs of a strongest forest that spans the similar sets
    of each node, or else each set `a` that has a similar one `b` in another group, once."""

    def alike(rows: list[tuple[int, int, bytes, int]], first: int) -> Iterator[tuple[int, int, int]]:
        """The similar pairs of different groups with one of the `first` rows."""
        sig = np.frombuffer(b"".join(r[2] for r in rows), np.uint8).reshape(-1, TOKENS)
        group = np.array([r[3] for r in rows])
        for start in range(first):
            same = (sig[start + 1 :] == sig[start]).sum(axis=1)
            for k in np.flatnonzero((same >= AGREE) & (group[start + 1 :] != group[start])):
                yield int(same[k]), start, start + 1 + int(k)

    def forest(rows: list[tuple[int, int, bytes, int]]) -> Iterator[tuple[int, int, int]]:
        root = list(range(len(rows)))

        def top(x: int) -> int:
            while root[x] != x:
                x = root[x]
            return x

        for same, i, j in sorted(alike(rows, len(rows) - 1), reverse=True):
            x, y = top(i), top(j)
            if x != y:
                root[max(x, y)] = min(x, y)
                yield same, i, j

    def partners(rows: list[tuple[int, int, bytes, int]]) -> Iterator[tuple[int, int, int]]:
        # The largest group comes last: its sets are compared with the others, not among themselves.
        largest, size = Counter(r[3] for r in rows).most_common(1)[0]
        rows.sort(key=lambda r: r[3] == largest)
        found: dict[int, tuple[int, int]] = {}
        for same, i, j in alike(rows, len(rows) - size):
            found.setdefault(i, (same, j))
            found.setdefault(j, (same, i))
        return ((same, i, j) for i, (same, j) in found.items())

    def packed(nodes: list[list[tuple[int, int, bytes, int]]]) -> pa.RecordBatch:
        pairs = forest if spans else partners
        out = [(rows[0][0], rows[i][1], rows[j][1], same) for rows in nodes for same, i, j in pairs(rows)]
        columns = zip(*out) if out else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "a", "b", "same"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, int]] = []
        for batch in batches:
            whole = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("node", "doc_id", "sig", "group"))):
                if held and held[0][0] != row[0]:
                    whole.append(held)
                    held = []
                held.append(row)
            yield packed(whole)
        yield packed([held] if held else [])

    return compared


def _linked(rows: pa.Table) -> pa.Table:
    """Links (a, b) that span the similar sets of different groups among rows (doc_id, group, shingles)."""
    sets = rows.column("shingles").combine_chunks()
    ids, group = rows.column("doc_id").to_numpy(), rows.column("group").to_numpy()
    n = np.asarray(sets.value_lengths()).astype(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    _, shingle, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = seen[shingle] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[shingle[shared]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    common = np.zeros((len(n), len(n)))
    for low in range(0, int((seen > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((len(n), COLUMNS), np.float32)
        holds[owner[part], column[part] - low] = 1
        common += holds @ holds.T
    similar = (100 * common >= PERCENT * (n[:, None] + n - common)) & (group[:, None] != group)
    found, new = [], np.ones(len(n), bool)
    for start in range(len(n)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            others = np.flatnonzero(similar[at] & new)
            new[others] = False
            found.extend((ids[at], ids[other]) for other in others)
            reached.extend(others)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _met(rows: DataFrame) -> DataFrame:
    """Rows (node, doc_id, size) of the nodes with several sets."""
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(rows.join(sizes, "node").select("node", "doc_id", "size"), "nodes")


def _nodes(sets: DataFrame) -> DataFrame:
    """Rows (node, doc_id, size): the distinct sets (doc_id, sig) that meet in some tree."""
    roots = sets.select(F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree"), "doc_id", "sig").select(
        F.xxhash64("tree").alias("node"), "doc_id", "sig"
    )
    return _met(roots.mapInArrow(_branched, "node long, doc_id long"))


def _outside(nodes: DataFrame) -> DataFrame:
    """Rows (node, doc_id, group, main, size): the sets of the nodes (node, doc_id, group) that are not in their node's largest group `main`."""
    counts = nodes.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("node").agg(F.max(F.struct("n", "group")).alias("most"), F.sum("n").alias("all"))
    largest = largest.select("node", F.col("most.group").alias("main"), (F.col("all") - F.col("most.n")).alias("size"))
    return stored(nodes.join(largest.where("size > 0"), "node").where("group != main"), "outside")


def _meetings(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (node, doc_id, group): where the sets (doc_id, sig, group) of different groups that share a node of `nodes` meet."""
    group = sets.select("doc_id", "group")
    outside = _outside(nodes.select("node", "doc_id").join(group, "doc_id"))
    ways = outside.where(F.col("size") > SMALL).select(
        "doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(WAYS)), lambda way: F.xxhash64("node", way))).alias("node")
    )
    again = ways.join(sets.select("doc_id", "sig"), "doc_id").select("node", "doc_id", "sig")
    further = _outside(_met(again.mapInArrow(_branched, "node long, doc_id long")).select("node", "doc_id").join(group, "doc_id"))
    among = outside.where(F.col("size") <= SMALL).unionByName(further).select("node", "doc_id", "group")
    guests = outside.unionByName(further).select("main", "doc_id", "group").distinct()
    hosts = group.join(guests.select("main").distinct(), F.col("group") == F.col("main")).select("main", "doc_id", "group")
    whole = guests.unionByName(hosts).select(F.xxhash64(F.lit("group"), "main").alias("node"), "doc_id", "group")
    return stored(among.unionByName(whole), "meetings")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows (node, doc_id) with large nodes dealt into blocks of about BLOCK sets and one common member."""
    large = nodes.where(F.col("size") > BLOCK)
    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    dealt = large.withColumn("block", F.pmod(F.xxhash64("doc_id", "node"), blocks).cast("int"))
    hubs = (
        large.groupBy("node")
        .agg(F.min_by("doc_id", F.xxhash64("doc_id", "node")).alias("doc_id"), F.first("size").alias("size"))
        .select("node", "doc_id", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    )
    dealt = dealt.select("node", "doc_id", "block").unionByName(hubs)
    small = nodes.where(F.col("size") <= BLOCK).select("node", "doc_id")
    return small.unionByName(dealt.select(F.xxhash64("node", "block").alias("node"), "doc_id"))


def _cells(nodes: DataFrame) -> DataFrame:
    """Rows (node, doc_id) of the nodes (node, doc_id, group) with several groups, large ones dealt into
    cells: any two sets of a node meet in one of them, unless both are in its largest group."""
    counts = nodes.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("node").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups")
    )
    # Every set stays in one row of cells; those outside the largest group also visit one column.
    down = F.ceil(F.col("size") / F.lit(CELL)).cast("int")
    across = F.ceil((F.col("size") - F.col("main.n")) / F.lit(CELL)).cast("int")
    rows = nodes.join(sizes.where("groups > 1"), "node").select(
        "node", "doc_id", (F.col("group") != F.col("main.group")).alias("visits"), down.alias("down"), across.alias("across")
    )
    row = F.pmod(F.xxhash64("doc_id", "node"), "down").cast("int")
    column = F.pmod(F.xxhash64("node", "doc_id"), "across").cast("int")
    stays = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda x: row * F.col("across") + x)
    visits = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda x: x * F.col("across") + column)
    cells = F.when(F.col("visits"), F.array_union(stays, visits)).otherwise(stays)
    return rows.select("node", "doc_id", F.explode(cells).alias("cell")).select(F.xxhash64("node", "cell").alias("node"), "doc_id")


def _candidates(nodes: DataFrame, sets: DataFrame, spans: bool) -> DataFrame:
    """Candidate pairs (see `_compared`) between different groups of the sets (doc_id, sig, group)."""
    return (
        nodes.join(sets.select("doc_id", "sig", "group"), "doc_id")
        .select("node", "doc_id", "sig", "group")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compared(spans), "node long, a long, b long, same long")
    )


def _shingled(docs: DataFrame, length: int) -> DataFrame:
    w = docs.select(F.col("doc_id").cast("long"), words(lower_ascii(F.col("text"))).alias("w"))
    return w.select("doc_id", shingle_hashes(F.col("w"), length).alias("shingles"))


def _full_sets(ids: DataFrame, docs: DataFrame, length: int, known: DataFrame | None = None) -> DataFrame:
    """Rows (doc_id, shingles) for all documents of `ids` (doc_id); those of `known` are not made again."""
    ids = ids.distinct()
    if known is not None:
        ids = ids.join(known.select("doc_id"), "doc_id", "left_anti")
    # Stored, so that Spark sends few ids to the texts. Repeated rows go before their texts become sets, which are larger.
    texts = docs.join(stored(ids, "candidates"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = stored(_shingled(texts, length), "shingles")
    return full if known is None else known.unionByName(full)


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets (see `_full_sets`) are similar enough."""
    left = full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.select("a", "b")
        .join(left, "a")
        .join(right, "b")
        .where(100 * common >= PERCENT * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )


def near_copies(documents: DataFrame, length: int = 2) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) per row of `documents` (doc_id, text).

    Documents are compared by their shingles of `length` words: the longer, the closer copies must be.
    `component_id` is the smallest doc_id that a chain of links reaches and
    `kept` marks that document.  Documents without words (NULL, empty or blank
    text) are linked with nothing and kept.  Repeated rows get equal results;
    other columns are ignored; an empty table gives an empty result."""
    docs = documents.select("doc_id", "text")
    worded = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    signed = stored(
        _shingled(docs.where(worded), length).mapInArrow(_signatures, "doc_id long, n_shingles long, key1 long, key2 long, sig binary"),
        "signatures",
    )
    sets = stored(
        signed.groupBy("key1", "key2").agg(F.min("doc_id").alias("doc_id"), F.first("sig").alias("sig")), "sets"
    )
    nodes = _nodes(sets)

    def grouped(groups: DataFrame) -> DataFrame:
        found = sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return found.withColumn("group", F.coalesce("component", "doc_id"))

    # Each set with the most similar one before it.
    spans = _candidates(_blocks(nodes), sets.withColumn("group", F.col("doc_id")), spans=True)
    ordered = spans.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "same")
    first = stored(ordered.groupBy("a").agg(F.max(F.struct("same", "b")).alias("best")).select("a", "best.b"), "pairs")
    full = _full_sets(first.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, length)
    groups = stored(components(_confirmed(first, full)), "groups")
    # Then all sets whose groups are still apart, where they meet.
    named = stored(grouped(groups).select("doc_id", "sig", "group"), "named")
    apart = stored(_candidates(_cells(_meetings(nodes, named)), named, spans=False).select("node", F.col("a").alias("doc_id")), "apart")
    full = _full_sets(apart.select("doc_id"), docs, length, full)
    met = apart.join(named.select("doc_id", "group"), "doc_id").join(full, "doc_id")
    found = met.groupBy("node").applyInArrow(_linked, "a long, b long")
    links = found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    member = grouped(components(links)).select("key1", "key2", F.col("group").alias("component_id"))
    linked = signed.join(member, ["key1", "key2"]).select("doc_id", "n_shingles", "component_id")
    blank = docs.where(~worded).select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    return linked.unionByName(blank).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the `documents` table."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), length=2)
