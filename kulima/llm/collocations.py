"""Phrase collocations: phrases whose parts occur together more than apart.

Every word opens one window of WIDTH words within its piece of text, padded
with empty words at the piece's end.  Only these longest windows are counted.
A ROLLUP over their columns sums up the shorter phrases: the count of "a b" is
the sum over all windows that start with "a b".

Most windows of a large corpus occur once, so two first passes count hashes of
phrases and mark the frequent ones in a bitmap of fixed size.
A window ends where the bitmap rules a phrase out, since no longer phrase
could be frequent.  A chance hit in the bitmap keeps a window longer than
needed and never changes a count that is used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.session import stored

WIDTH = 4  # words of the longest phrase
FILTER_BITS = 27  # the bitmap has 2 ** FILTER_BITS places (16 MB)
HASH_BITS = 40  # of a phrase's hash; the fewer, the smaller the shuffle and the more windows are kept in vain
IN_PAIR = np.uint64(0x5851F42D4C957F2D)  # turns a word's hash into that of its second mark
BUFFER = 2_000_000  # bytes of text that a task counts at a time
WORDS = [f"w{i + 1}" for i in range(WIDTH)]
END = b"\xff"  # a byte that no UTF-8 text holds: the border between two pieces
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS, bytes(range(97, 123)) + END * len(SEPARATORS))


class _Numbers(dict):
    """Numbers words in the order of their first look-up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def _buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Stretches of texts of one language: its distinct words and the text as their numbers; 0 is a border."""

    def closed(lang: str) -> tuple[str, list[bytes], np.ndarray]:
        number = _Numbers({END: 0})
        words = END.join([b"", *held.pop(lang), b""]).translate(PLAIN).replace(END, b" \xff ").split()
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        return lang, list(number), ids

    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held.setdefault(lang, []).append(text.as_buffer().to_pybytes())
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
            if size[lang] >= BUFFER:
                size[lang] = 0
                yield closed(lang)
    for lang in list(held):
        yield closed(lang)


class _Marks:
    """The bitmap of phrases that may be frequent; until it is filled for a length, all of that length may be."""

    def __init__(self):
        self.bits, self.upto = np.zeros((1 << FILTER_BITS) // 8, np.uint8), 0

    def may_be_frequent(self, hashes: np.ndarray, size: int) -> np.ndarray:
        if size > self.upto:
            return np.ones(len(hashes), bool)
        place = hashes & np.uint64(len(self.bits) * 8 - 1)
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _starts(lang: str, words: list[bytes], ids: np.ndarray, marks: _Marks, upto: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length from 1: where phrases start whose shorter parts may all be frequent, and their hashes."""
    import xxhash

    seed = xxhash.xxh64_intdigest(lang)
    word = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))[ids]
    pairs = np.zeros(len(ids), bool)
    at = np.flatnonzero(ids)
    hashes = word[at]
    yield 1, at, hashes
    for size in range(2, upto + 1):
        # The text ends with a border, so a phrase never runs out of it.
        on = marks.may_be_frequent(hashes, size - 1) & (ids[np.minimum(at + size - 1, len(ids) - 1)] > 0)
        if size > 2:
            on &= pairs[np.minimum(at + size - 2, len(ids) - 1)]
        at = at[on]
        hashes = (hashes[on] ^ (hashes[on] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[at + size - 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        if size == 2:
            pairs[at[marks.may_be_frequent(hashes, 2)]] = True
        yield size, at, hashes


def _marked(texts: DataFrame, least: int) -> _Marks:
    """The marks of the phrases that occur `least` times: first of words and pairs, then of longer ones."""
    marks = _Marks()
    for upto in (2, WIDTH):
        shared = texts.sparkSession.sparkContext.broadcast(marks)

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, words, ids in _buffers(batches):
                word = np.zeros(len(ids), np.uint64)
                for size, at, hashes in _starts(lang, words, ids, shared.value, upto):
                    weight = 1
                    if size == 1:
                        word[at] = hashes
                    if size <= shared.value.upto:
                        if size != 2:
                            continue
                        # Words of frequent pairs get a mark of their own: no other word's count is ever used.
                        at = at[shared.value.may_be_frequent(hashes, 2)]
                        hashes, weight = np.concatenate([word[at], word[at + 1]]) ^ IN_PAIR, least
                    found, n = np.unique(hashes & np.uint64((1 << HASH_BITS) - 1), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64) * weight)], ["hash", "n"])

        counts = texts.mapInArrow(hashed, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        place = F.pmod("hash", F.lit(1 << FILTER_BITS)) + 1
        parts = (
            counts.where(F.col("n") >= least)
            .groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        )
        for row in parts.toLocalIterator():  # the bitmap's fixed size bounds these rows
            at = (row["part"] - 1) * len(row["bits"])
            marks.bits[at : at + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
        marks.upto = upto
    return marks


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first place and the number of each distinct row of `columns` (numbers below 2 ** 31)."""
    key = columns[0]
    for column in columns[1:]:
        key = np.unique(key << 32 | column, return_inverse=True)[1].ravel()
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return first, n


def windows(texts: DataFrame, least: int) -> DataFrame:
    """Rows (lang, w1 ... w4, n): the counted windows of `texts` (lang, text as binary).

    A window ends where no phrase that occurs `least` times can go on; a
    word that is in no such phrase leaves a window of empty words."""
    shared = texts.sparkSession.sparkContext.broadcast(_marked(texts, least))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _buffers(batches):
            reach = np.zeros(len(ids), np.int8)
            for size, at, hashes in _starts(lang, words, ids, shared.value, WIDTH):
                reach[at[shared.value.may_be_frequent(hashes ^ IN_PAIR if size == 1 else hashes, size)]] = size
            start = np.flatnonzero(ids)
            padded = np.append(ids, np.zeros(WIDTH, np.int64))
            columns = [np.where(reach[start] > i, padded[start + i], 0) for i in range(WIDTH)]
            first, n = _distinct(columns)
            names = pa.array(["", *(w.decode() for w in words[1:])])
            for at in range(0, len(first), 50_000):
                rows = first[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()), *(names.take(pa.array(c[rows])) for c in columns), pa.array(n[at : at + 50_000])],
                    ["lang", *WORDS, "n"],
                )

    found = texts.mapInArrow(counted, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")
    return found.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """Rows (lang, words, f): how often each phrase of 2 to WIDTH words occurs in each language, if
    `least` times, and each word of such phrases; the empty phrase (always there) has the number of all words."""
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    sums = windows(texts, least).rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    # Each column that the ROLLUP left out sets one more of the lowest bits.
    size = WIDTH - F.bit_count("left_out")
    whole = (size == 0) | ((F.element_at(F.array(*WORDS), F.greatest(size, F.lit(1))) != "") & (F.col("f") >= least))
    return sums.where((size >= 0) & whole).select("lang", F.slice(F.array(*WORDS), 1, size).alias("words"), "f")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(documents: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language of `documents` (lang, text) by how firmly they hold together.

    A phrase has 2 to WIDTH words and occurs a >= `least` times.  Cutting it in
    two parts that occur l and r times gives floor(2,000,000 a / (l + r)); its score is that of its weakest
    cut.  A phrase inside a longer one that occurs at least `share` percent as often
    is left out.  Rows: lang, rank, phrase, a, l, r, n (all words of the
    language) and score.  NULL texts are empty, a NULL language is 'und',
    repeated rows count as often as they occur, an empty table gives no rows
    and other columns are ignored.  Texts may be of any length."""
    counts = stored(phrase_counts(documents, least), "phrase-counts")
    size = F.size("words")
    part = counts.where(size > 0).select("lang", _joined(F.col("words")).alias("part"), "f")
    total = counts.where(size == 0).select("lang", F.col("f").alias("n"))
    phrases = counts.where(size > 1).select("lang", "words", _joined(F.col("words")).alias("phrase"), F.col("f").alias("a"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer = (
        phrases.where(size > 2).select("lang", "a", F.explode(F.array_distinct(inner)).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    )
    exact = "decimal(20,0)"  # products of counts may pass 64 bits
    covered = F.col("around").cast(exact) * 100 >= F.col("a").cast(exact) * share
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cut = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        _joined(F.slice("words", F.lit(1), F.col("k"))).alias("head"),
        _joined(F.slice("words", F.col("k") + 1, size)).alias("tail"),
    )
    cut = cut.join(part.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cut = cut.join(part.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr(f"(cast(a as {exact}) * 2000000) div (cast(l as {exact}) + cast(r as {exact}))").cast("long")
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    best = ranked.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language of the `documents` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
