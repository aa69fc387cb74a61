"""Remove lines that repeat an earlier line, exactly or but for one word.

Lines of two documents are near duplicates if one word replaced, added or left
out turns one into the other and at least KEPT_WORDS words stay.  Lines of at most KEPT_WORDS words are
near duplicates too if one letter or sign does so, at least KEPT_LETTERS characters stay and both hold
the same numbers (lines that count pages or steps differ).  Every line emits its variants with one word (or letter) left out, and itself, as hashed keys that
name the gap.  Two lines with an equal key differ at most in that gap, so each group of a key needs
only its earliest line: every other member repeats it.  The distance of the two is verified.

Only lines that share their first or last half with another line can
have such a partner; the variants of all others are never made."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.llm.words import BLANK_RUN, BLANKS, WORD, words
from kulima.session import stored

KEPT_WORDS = 7
KEPT_LETTERS = 12
NOT_DIGITS = r"\P{Nd}+"
PLACES = 1 << 26  # bits that mark keys


def _with_mark(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """`rows` and `marked`: whether `keys`, whose columns `rows` has too, may name the row.

    Every key sets the bit at its hash.  The bits go to the rows, so a join of the marked rows with `keys`
    moves few others.  Their number is fixed: with very many keys more rows are marked by chance."""
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(PLACES))
    bit = place.bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = keys.groupBy(F.shiftright(place, 6).alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marked = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    found = rows.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("_word"), "left")
    return found.withColumn("marked", marked).drop("_word", "_bits")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` is that of another row too.

    Most keys are a row's own, so the keys are counted alone and few whole rows move."""
    found = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), "shared-keys")
    return _with_mark(rows, found).where("marked").drop("marked").join(found, key, "left_semi")


def _half_keys(lines: DataFrame) -> DataFrame:
    """`lines` (with `text`) and `halves`: hashes of a line's first and last half, and of those of a line one word (or letter) shorter.

    Every line passes here, so the halves are cut from the text, without an array of its words.
    They only pick candidates: two hashes of 32 bits share one number."""
    text = F.col("text")
    uneven = reduce(or_, [text.contains(blank) for blank in ("  ", *BLANKS[1:])])
    spaced = lines.withColumn("plain", F.trim(F.when(uneven, F.regexp_replace(text, BLANK_RUN, " ")).otherwise(text)))
    blanks = F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit("")))
    counted = spaced.withColumn("n", blanks + 1).withColumn("letters", F.char_length("plain"))
    plain, n, letters = F.col("plain"), F.col("n"), F.col("letters")

    def by_words(half: Column) -> list[Column]:
        return [F.call_function("substring_index", plain, F.lit(" "), cut) for cut in (half, -half)]

    def by_letters(half: Column) -> list[Column]:
        return [F.left(plain, half), F.right(plain, half)]

    def keys(halves, size: Column) -> Column:
        cuts = [F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int")]
        return F.array_distinct(F.array(*[F.hash(F.lit(side), cut, x) for cut in cuts for side, x in enumerate(halves(cut))]))

    found = F.when(n >= KEPT_WORDS, keys(by_words, n))
    short = F.when((n <= KEPT_WORDS) & (letters >= KEPT_LETTERS), keys(by_letters, letters))
    none = F.array().cast("array<int>")
    either = F.concat(F.coalesce(found, none), F.coalesce(short, none))
    return counted.withColumn("halves", either).drop("plain", "n", "letters")


def _gap_keys(lines: DataFrame, kept: int) -> DataFrame:
    """Rows (first, key) for the lines (first, w, numbers): each line with every element of `w` left out, and whole, for every gap.

    A key hashes what stands before the gap, by its place from the start, and what stands after
    it, by its place from the end, with the line's `numbers`.  `kept` elements have to stay."""
    longest = lines.agg(F.max(F.size("w"))).first()[0] or 0
    # One column at a time: an array used inside a lambda has to be a column, or it is built for every element.
    sums = lines.select(
        "first", "numbers", F.size("w").alias("n"),
        F.transform("w", lambda x, i: F.xxhash64(i, x)).alias("before"),
        F.transform("w", lambda x, i: F.xxhash64(F.size("w") - i, x)).alias("after"),
    )
    step = 1
    while step < longest:  # running XOR: each pass doubles the number of elements that a sum covers
        for side in ("before", "after"):
            x = F.col(side)
            added = F.transform(x, lambda v, i: F.when(i >= step, v.bitwiseXOR(F.get(x, i - step))).otherwise(v))
            sums = sums.withColumn(side, F.when(F.col("n") > step, added).otherwise(x))
        step *= 2
    zero = F.array(F.lit(0).cast("long"))
    sums = sums.select("first", "numbers", "n", F.concat(zero, "before").alias("before"), F.concat(zero, "after").alias("after"))
    n, before, after = F.col("n"), F.col("before"), F.col("after")

    def key(gap: Column, left_out: int) -> Column:
        return F.xxhash64("numbers", gap, n - left_out, before[gap], after[n].bitwiseXOR(after[gap + left_out]))

    shorter = F.when(n > kept, F.transform(F.sequence(F.lit(0), n - 1), lambda i: key(i, 1)))
    same = F.when(n >= kept, F.transform(F.sequence(F.lit(0), n), lambda i: key(i, 0)))
    none = F.array().cast("array<bigint>")
    return sums.select("first", F.explode(F.concat(F.coalesce(shorter, none), F.coalesce(same, none))).alias("key"))


def one_apart(a: Column, b: Column) -> Column:
    """Whether two arrays are equal but for one element replaced, added or left out."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(x), F.size(y)))

    longest = F.greatest(F.size(a), F.size(b))
    return common(a, b) + common(F.reverse(a), F.reverse(b)) >= longest - 1


def _lines(documents: DataFrame) -> DataFrame:
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.where(F.col("text").rlike(WORD))


def _near_repeats(lines: DataFrame, kept: int) -> DataFrame:
    """The places (first) of the lines (first, w, numbers) that are one element of `w` away from an earlier one."""
    # 32 bits of a key are enough to leave out nearly all that no other line has.
    keys = stored(_shared(_gap_keys(lines, kept).withColumn("short", F.hash("key")), "short").drop("short"), "gap-keys")
    earliest = keys.groupBy("key").agg(F.min("first").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = keys.join(earliest, "key").where("first > earliest").select("first", "earliest").distinct()
    earlier = lines.select(F.col("first").alias("earliest"), F.col("w").alias("v"))
    return pairs.join(lines, "first").join(earlier, "earliest").where(one_apart(F.col("w"), F.col("v"))).select("first")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, lines): the numbers, from 0, of the lines of a document that repeat an earlier one.

    Earlier means a smaller doc_id, or a smaller number in the same document."""
    split = _lines(documents)
    place = F.struct("doc_id", "line")
    trimmed = F.btrim("text", F.lit(BLANKS))
    keyed = _half_keys(split).select(
        "doc_id", "line", F.xxhash64(trimmed).alias("k1"), F.xxhash64(F.lit(1), trimmed).alias("k2"), "halves"
    )
    hashed = stored(keyed, "lines")
    distinct = stored(
        hashed.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("n")),
        "distinct-lines",
    )
    halves = distinct.select("first", F.explode("halves").alias("half"))
    partners = stored(_shared(halves, "half").select("first.*").distinct(), "near-places")
    # Few lines have a partner: the texts of the others stay where they are.
    marked = _with_mark(split, partners).where("marked")
    near = marked.join(partners, ["doc_id", "line"], "left_semi").dropDuplicates(["doc_id", "line"])
    near = stored(near.select(place.alias("first"), words(F.col("text")).alias("w")), "near-lines")
    plain = F.array_join("w", " ")
    numbers = F.trim(F.regexp_replace(plain, NOT_DIGITS, " "))
    # Lines of KEPT_WORDS words may gain a word or change a letter, so they are compared both ways.
    by_words = near.where(F.size("w") >= KEPT_WORDS).withColumn("numbers", F.lit(""))
    by_letters = near.where(F.size("w") <= KEPT_WORDS).select("first", F.split(plain, "").alias("w"), numbers.alias("numbers"))
    repeats = _near_repeats(by_words, KEPT_WORDS).union(_near_repeats(by_letters, KEPT_LETTERS))
    repeats = stored(repeats.distinct(), "near-repeats")
    # Only lines that occur again or are near an earlier one can go: the keys of the others stay where they are.
    near_keys = _with_mark(distinct.select("k1", "k2", "first", "first.*"), repeats.select("first.*")).where("marked")
    near_keys = near_keys.join(repeats, "first", "left_semi").select("k1", "k2", F.lit(None).cast(distinct.schema["first"].dataType).alias("first"))
    verdict = stored(distinct.where("n > 1").select("k1", "k2", "first").union(near_keys), "line-verdicts")
    dropped = _with_mark(hashed.select("doc_id", "line", "k1", "k2"), verdict.select("k1", "k2")).where("marked")
    dropped = dropped.join(verdict, ["k1", "k2"]).where(F.col("first").isNull() | (place != F.col("first")))
    return dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` (doc_id, text and any other columns) without repeated lines.

    Returns the rows as `document` beside the new `text` and n_removed.  Lines
    without words always stay, as do NULL texts.  Rows that repeat a doc_id count as one document.
    Texts and lines may have any length, other columns stay as they are, and an empty table gives no rows."""
    # Stored, so that Spark knows its size and moves the texts only where it is large.
    found = stored(repeated_lines(documents.select("doc_id", "text")), "repeated-lines")
    rows = documents.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    rows = _with_mark(rows, found.select("doc_id"))
    # Only texts that may lose lines move to the join.
    joined = rows.where("marked").join(found, "doc_id", "left").select("document", "lines")
    joined = joined.unionByName(rows.where("not marked").select("document"), allowMissingColumns=True)
    kept = F.filter(F.split("document.text", "\n"), lambda x, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select("document", text.alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"))


def unrepeated_lines_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table without repeated lines: (doc_id, text, n_removed)."""
    rows = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("document.doc_id", "text", "n_removed")
