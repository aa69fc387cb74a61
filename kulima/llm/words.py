"""Words and word shingles as column expressions.

A word is a run of characters other than ASCII white space."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
WORD = r"[^\x20\x09-\x0D]+"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts give an array with one empty string."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), BLANK_RUN)


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation at their ends.

    A sign between blanks is an empty word, but for signs at the ends of the text."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS + PUNCTUATION))
    return F.split(trimmed, r"[\x21-\x2F:-@\[-`{-~]*[\x20\x09-\x0D]+[\x21-\x2F:-@\[-`{-~]*")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shingle_hashes(w: Column, length: int) -> Column:
    """Distinct 64-bit hashes of the shingles of `length` words of a word array (see
    `words`); fewer words count as one shingle, no word gives an empty array."""
    starts = F.slice(w, 1, F.size(w) - (length - 1))
    shingles = F.transform(starts, lambda x, i: F.xxhash64(x, *[w[i + k] for k in range(1, length)]))
    return (
        F.when(F.size(w) >= length, F.array_distinct(shingles))
        .when(w[0] != "", F.array(F.xxhash64(w)))
        .otherwise(F.array().cast("array<bigint>"))
    )
