"""Phrase collocations against a brute-force count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kulima.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, rank string, w1 string, f int"


def brute_force(docs, least, share, top):
    count, total = {}, Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for i in range(len(w)):
                for k in range(1, 5):
                    if i + k <= len(w):
                        count.setdefault(lang, Counter())[tuple(w[i : i + k])] += 1
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            if any(
                len(q) > len(p) and 100 * b >= share * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            ):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    made = []
    for i in range(300):
        words = rng.choices(["a", "B", "c", "é", "É", "dd", "new york", "city of\tthe", "x y", "rare%d" % i], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\r", "\x1c"]) for w in words)
        made.append((i, text, rng.choice(["en", "en", "en", "fr", None, ""])))
    made += [(1000, None, "en"), (1001, "", "fr"), (1002, " \n", None), (None, "in a single text " * 20_000, "long"), made[0], made[0]]
    return [(*d, 1, "p", "r", "w", 2) for d in made]


@pytest.mark.parametrize("least, share, top", [(30, 80, 2000), (3, 60, 25), (1, 100, 10_000)])
def test_phrases_match_brute_force(spark, docs, monkeypatch, least, share, top):
    monkeypatch.setattr(collocations, "BUFFER", 2000)
    got = collocations.collocations(spark.createDataFrame(docs, SCHEMA), least, share, top).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, least, share, top)


def test_counts_do_not_depend_on_the_size_of_the_bitmap(spark, docs, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 15)
    got = collocations.collocations(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 30, 80, 2000)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    n = 10**17
    counts = spark.createDataFrame(
        [("en", [], 3 * n), ("en", ["a"], n + 3), ("en", ["b"], n + 1), ("en", ["a", "b"], n)], "lang string, words array<string>, f long"
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda documents, least: counts)
    (row,) = collocations.collocations(None).collect()
    assert row["score"] == 2_000_000 * n // (2 * n + 4) == 999_999
