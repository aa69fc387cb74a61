"""Packed sequences against a quadratic search for the best cuts, and an exact round trip of the ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kulima.llm import packing

SCHEMA = "doc_id long, text string, start string, length int, ids string, sequence_id string"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def least_cost(places, costs, length):
    best = [0.0] + [float("inf")] * (len(places) - 1)
    for j in range(1, len(places)):
        for i in range(j):
            size = places[j] - places[i]
            if size <= length:
                padding = 0 if size & (size - 1) == 0 else length - size
                best[j] = min(best[j], best[i] + padding + costs[j] + packing.ONE_MORE)
    return best[-1]


@pytest.mark.parametrize("length", [16, 64, 100])
def test_cuts_cost_no_more_than_the_best_of_all(length):
    rng = random.Random(length)
    for _ in range(60):
        places = [0]
        for _ in range(rng.randint(1, 80)):
            places.append(places[-1] + rng.randint(1, rng.choice([3, length])))
        costs = [rng.choice([0, 2, 5, 40]) for _ in places]
        cuts = packing.best_cuts(np.array(places), np.array(costs), length)
        assert cuts[-1] == places[-1] and set(cuts) <= set(places)
        total = 0
        for a, b in zip([0, *cuts], cuts):
            assert b - a <= length
            total += (0 if (b - a) & (b - a - 1) == 0 else length - b + a) + costs[places.index(b)] + packing.ONE_MORE
        assert total == least_cost(places, costs, length)


def made_texts():
    rng = random.Random(5)
    words = ["farm", "maize", "Ünder", "don't", "12", "résumé", "\n", "—", "日本語", "x" * 30, "end.", "Why?", "<|endoftext|>", "\xa0", "\x1c"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 300))) for _ in range(400)]
    return [*texts, texts[0], texts[0], None, "", " ", "no end of the sentence " * 40_000]


@pytest.mark.parametrize("buffer", [1_000_000, 50_000])
def test_every_id_lies_in_one_piece(spark, definition, monkeypatch, buffer):
    monkeypatch.setattr(packing, "BUFFER", buffer)
    texts = made_texts()
    rows = [(i if i else None, t, "s", 1, "i", "q") for i, t in enumerate(texts)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(3), definition).collect()
    exact = Tokenizer.from_str(definition)
    exact.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4"), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["length"] * 4 == len(p["ids"]) > 0
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        parts = sorted(documents[i if i else None], key=lambda p: p[0])
        ids = np.concatenate([p[1] for p in parts])
        assert ids.tolist() == [*exact.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert {p[2] for p in parts} == {len(ids)}
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts)])[:-1].tolist()
    padding, total = 0, 0
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
        total += size
    assert padding < 0.01 * total


def test_an_empty_table_has_no_pieces(spark, definition):
    assert packing.pack(spark.createDataFrame([], SCHEMA), definition).collect() == []


def test_both_tokenizers_agree_on_common_characters(definition):
    tokens, rng = packing.Tokens(definition), random.Random(9)
    signs = [chr(c) for c in [9, 10, 13, *range(32, 127), *range(160, 0x250), *range(0x2010, 0x2027)]]
    for _ in range(3000):
        text = "".join(rng.choices(signs + [" "] * 80 + ["'s", "'LL", "\n\n"] * 9, k=rng.randint(1, 60)))
        assert tokens.is_common(text)
        assert tokens.encode(text).tolist() == tokens.exact.encode(text, add_special_tokens=False).ids
