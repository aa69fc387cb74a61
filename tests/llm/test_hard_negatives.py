"""Hard negatives against a brute-force search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from kulima.llm import blocks, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, cell string"


def brute_force(rows, is_anchor):
    good = [
        (i, [math.floor(x * 256) for x in v], label)
        for i, v, label, *_ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, a, label in filter(lambda r: is_anchor(r[0]), good):
        ranked = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, b, other in good if j != i and len(a) == len(b))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(n, j) for n, j, other in ranked if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(i, positive, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = []
    for i in range(600):
        v = [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(5)]
        made.append((i, v, rng.choice([0, 0, 0, 1, 2, None])))
    made += [
        (1000, None, 0), (1010, [1.0, None, 0.0, 0.0, 0.0], 0), (1020, [float("nan")] * 5, 0), (1030, [float("inf")] * 5, 1),
        (1040, [0.0] * 5, 0), (1050, [1.0, 1.0], 0), (1060, [0.5, 0.5], 0), (1070, [0.5, 0.25], 1), (1080, [], 1), (None, [1.0] * 5, 1),
        (1090, [3e38, 3e38, 0.0], 3), (1, made[1][1], made[1][2]),
    ]
    return [(*r, "i", "s", "c") for r in made]


@pytest.mark.parametrize("block", [8192, 40])
def test_negatives_match_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows[:-1], lambda i: i % 10 == 0)
    assert len(got) > 500


def test_large_components_are_exact(spark):
    rows = [(i, [2.0**19 + i, 3.0, -(2.0**18) * (i % 3)], i % 2, "i", "s", "c") for i in range(40)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 5).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i < 5)


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
