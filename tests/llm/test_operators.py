"""Operators on small made-up tables, against brute force, exact round trips or hand-written results.

Every table holds odd rows: NULL and blank texts, repeated rows, and extra columns named like results."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kulima.llm import (
    byte_pairs, licenses, lines, main_text, mixing, near_copies, near_vectors, neighbours, sharding, toxicity,
)
from kulima.session import stored

SCHEMA = "doc_id long, text string, source string, size int, line string, component_id string, license string, ids string"


def table(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, "x", "y", "z", "w") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [" ".join(w if i != 30 + k else "changed" for i, w in enumerate(base[0].split())) for k in range(4)]
    return [*base, *near, base[1], base[2].upper(), None, "", "  \n ", "one", "one", sentence(rng, 30_000)]


def test_near_copies_match_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in near_copies.near_copies(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({*zip(w, w[1:])} or {*w})
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(group))
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def paired(i):
    """Made-up text `i`: just over 80 % of its shingles are in its pair's other text, just under 80 % in all others."""
    return " ".join([*(f"w{k}" for k in range(160)), *(f"p{i // 2}x{k}" for k in range(3)), *(f"d{i}x{k}" for k in range(18))])


def test_near_copies_among_many_like_texts(spark):
    got = near_copies.near_copies(table(spark, [paired(i) for i in range(600)])).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(600)}


@pytest.fixture
def crowded_pairs(spark, monkeypatch):
    """400 texts that share just under 80 % of their shingles; each has one with just over 80 %.  Every node counts as large."""
    for name, value in {"SMALL": 1, "TREES": 30, "CELL": 32}.items():
        monkeypatch.setattr(near_copies, name, value, raising=False)
    common = " ".join(f"w{i}" for i in range(160))
    return table(spark, [" ".join([common, *(f"p{i // 2}x{k}" for k in range(3)), *(f"d{i}x{k}" for k in range(18))]) for i in range(400)])


def test_near_copies_are_found_in_large_nodes(crowded_pairs):
    got = near_copies.near_copies(crowded_pairs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 for i in range(400)}


def test_corpus_drops_near_copies_in_large_nodes(spark, crowded_pairs, scratch_dir):
    kept = corpus_pipeline.drop_near_copies(spark, crowded_pairs, scratch_dir).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 400, 2))


def test_corpus_keeps_texts_that_share_words_but_few_runs_of_five(spark, scratch_dir):
    w = sentence(random.Random(8), 60).split()
    # Three words changed: 53 of 65 pairs of words are common, but only 41 of 71 runs of five.
    changed = [f"new{i}" if i in (15, 30, 45) else x for i, x in enumerate(w)]
    docs = table(spark, [" ".join(w), " ".join(changed), " ".join([*w[:-1], "end"]), "a b c", "A b  c", "a b d", None])
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 5, 6]
    assert {r["doc_id"] for r in near_copies.near_copies(docs, length=2).where("kept").collect()} == {0, 3, 5, 6}


def test_lines_one_word_apart_go(spark):
    line = "a b c d e f g h i"
    texts = [line, f"new\n{line}", "a b c d X f g h i\nshort line", "a b c d e f g h", "short lime\n\nshort line", None, ""]
    got = {r["document"]["doc_id"]: r["text"] for r in lines.without_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: line, 1: "new", 2: "short line", 3: "", 4: "short lime\n", 5: None, 6: ""}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(12)
    seen = ["s p a q p b q e f g h", "s p b q p a q e f g h", "s p a q p b q e f g X", "Short repeated footer line here"]
    seen += ["Short, repeated footer line here", "Step 1 of the guide", "Step 2 of the guide", "Step x of the guide", "Step y of the guide"]
    seen += ["one two three four five six seven", "one two three four five six seven eight", "x " * 3000 + "y", "x " * 3000 + "z"]
    for _ in range(500):  # change, add or leave out a word or a letter of an earlier line
        old = rng.choice(seen[13:][-60:] or seen[:1]) if rng.random() < 0.8 else " ".join(rng.choices(["ab", "c", "dd"], k=rng.randint(6, 12)))
        blank = rng.choice([" ", ""])
        cells = old.split() if blank else list(old)
        i = rng.randrange(len(cells))
        cells[i : i + rng.randint(0, 1)] = [rng.choice("abcd1")] * rng.randint(0, 1)
        seen.append(" ".join(blank.join(cells).split()) or "a")

    def near(a, b, kept):
        short, longest = sorted((len(a), len(b)))
        if longest - short > 1 or short < kept + (short == longest):
            return False
        left = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), short)
        right = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), short)
        return left + right >= longest - 1

    def repeats(a, b):
        v, w = a.split(), b.split()
        by_letters = len(v) <= 7 and len(w) <= 7 and re.findall(r"\d+", a) == re.findall(r"\d+", b)
        return a == b or near(v, w, 7) or (by_letters and near(a, b, 12))

    want = {i for i, x in enumerate(seen) if any(repeats(x, y) for y in seen[:i])}
    got = lines.without_repeated_lines(table(spark, seen)).where("n_removed = 1").collect()
    assert {r["document"]["doc_id"] for r in got} == want and {2, 4, 8, 10, 12} <= want and not {1, 6, 7} & want


def test_gaps_of_lines_without_a_near_line_stay_where_they_are(spark, monkeypatch):
    rows = {}

    def counted(df, job, *parts):
        out = stored(df, job, *parts)
        rows[job] = rows.get(job, 0) + out.count()
        return out

    monkeypatch.setattr(lines, "stored", counted)
    rng = random.Random(5)
    start = sentence(rng, 9)  # all lines share their first half
    texts = [f"{start} {sentence(rng, 9)}" for _ in range(60)]
    texts.append(f"{texts[7]}x")
    got = lines.repeated_lines(table(spark, texts)).collect()
    assert [(r["doc_id"], r["lines"]) for r in got] == [(60, [0])]
    assert rows["near-lines"] == 61 and rows["gap-keys"] == 2


def test_tokens_round_trip(spark, texts):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "it's 12³ ½ 👩‍👧 x\x00\x1cy  \n\n z", "<|endoftext|>"]
    for row in byte_pairs.decode(byte_pairs.encode(table(spark, odd), ranks), ranks).collect():
        text = odd[row["doc_id"]] or ""
        assert row["ids"] == whole.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = [None if i % 50 == 7 else sentence(rng, rng.randint(0, 60)) for i in range(900)]
    sources = [None if i % 9 == 8 else "abc"[0 if i % 3 else 1 + i % 2] for i in range(900)]
    rows = mixing.mix(table(spark, texts, sources)).toPandas()
    assert len(rows) == 900 and (rows["taken"] <= 3 * rows["size"]).all()
    for _, part in rows.groupby("source", dropna=False):
        target = part["target"].iloc[0]
        assert abs(part["taken"].sum() - target) <= 0.02 * target and target <= 3 * part["size"].sum() + 1e-6
    assert abs(rows.groupby("source", dropna=False)["target"].first().sum() - rows["size"].sum()) < 1e-3


def test_shards_are_even_and_gapless(spark, texts, scratch_dir):
    many = (texts * 40)[:800]
    rows = sharding.shard_documents(table(spark, [t if t is None else t[:500] for t in many]), 5, scratch_dir).toPandas()
    assert len(rows) == 800
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= rows["size"].max()
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    slots = {i: 10 for i in range(100)}
    before = sharding.fill_shards(slots, 4)
    after = sharding.rebalance(before, slots, 5)
    moved = [i for i in slots if before[i] != after[i]]
    assert len(moved) == 20 and {after[i] for i in moved} == {4}


def test_stored_map_is_edited(spark, scratch_dir):
    docs = table(spark, [None if i % 90 == 0 else "x" * (i % 50) for i in range(3000)])
    path = f"{scratch_dir}/edited-map"
    before = sharding.shard_documents(docs, 4, path).toPandas().set_index("doc_id")
    after = sharding.reshard_documents(docs, 5, path).toPandas().set_index("doc_id")
    moved = after["size"].where(after["shard"] != before["shard"].reindex(after.index), 0)  # bytes
    loads = after.groupby("shard")["size"].sum()
    assert len(after) == 3000 and len(loads) == 5 and loads.max() <= 1.03 * loads.mean() and moved.sum() <= 0.21 * loads.sum()
    for _, part in after.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    same = sharding.reshard_documents(docs, 5, path).toPandas().set_index("doc_id")
    assert (same["shard"] != after["shard"].reindex(same.index)).mean() < 0.03
    assert {r["version"] for r in spark.read.parquet(path).select("version").distinct().collect()} == {1, 2, 3}


def test_notices(spark):
    texts = ["Words before. Released under the MIT License. And more", "LICENSED under CC BY-NC 4.0.", "the MIT License", None, ""]
    got = {(r["doc_id"], r["license"]) for r in licenses.find_notices(table(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body class='has-sidebar'><nav><a href=x>Menu</a></nav><div class='ad'>Buy now</div>"
        "<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<p>Second<script>var x='</p>'</script> one.</p>"
        "<aside>Aside</aside><div id='comments'><p>Nice post</p></div></article><footer>&copy; me</footer></body></html>"
    )
    assert main_text.main_text(page) == "A & B\nFirst bold text.\nSecond one."
    plain = "<div><a>Home</a></div>" * 4 + "<div>Long text of the page here.</div><div>More.</div>" + "<div><a>Link</a></div>" * 4
    assert main_text.main_text(plain) == "Long text of the page here.\nMore."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""


def test_main_text_keeps_links_of_articles_and_every_stretch():
    link = "<li><a href=x>Link</a></li>"
    article = f"<article><h1><a href=x>Title</a></h1><p>Text.</p><ul><li>Item</li>{link * 4}</ul></article>"
    assert main_text.main_text(f"<ul>{link}</ul>{article}") == "Title\nText.\nItem" + "\nLink" * 4
    parts = f"<ul>{link * 4}</ul><h1><a href=x>Title</a></h1><p>First part.</p><ul>{link * 4}</ul><p>The second, longer part.</p>"
    menu = "<div><a href=x>Home</a> | <a href=x>News</a></div>"
    assert main_text.main_text(menu * 4 + parts + menu) == "Title\nFirst part.\nThe second, longer part."


def test_main_text_keeps_wrappers_and_headlines():
    text = "<h1>Title</h1><p>A text of some length.</p>"
    side = "<div class='sidebar'><p>Aside</p></div><div class='ad'><div>Buy</div> now</div>"
    for name in ("layout has-sidebar", "sidebar", "header"):
        assert main_text.main_text(f"<div class='{name}'>{text}{side}</div>{side}") == "Title\nA text of some length."
    for name in ("entry-header", "header", "banner"):
        page = f"<article class='comments-open'><div class='{name}'><h2>Title</h2></div><p>Text.</p>{side}<p>End.</p></article>"
        assert main_text.main_text(page) == "Title\nText.\nEnd."
    assert main_text.main_text("<p class='ad'>Buy<p>Text of the page.<p>More <span class='share'>Share</span>text.") == (
        "Text of the page.\nMore text."
    )


def vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x[100:140] = x[0] + 0.08 * rng.normal(size=(40, 16))
    x[140:150] = x[1]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] + [1.0] * 15), (303, [None] + [1.0] * 15)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_vectors_match_brute_force(spark):
    x, df = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(10):
        group = np.where(links, group, len(x)).min(axis=1)
    got = near_vectors.near_vectors(df).toPandas().set_index("vec_id").sort_index()
    assert got["n_links"].tolist() == [*(links.sum(axis=1) - 1), 0, 0, 0, 0]
    assert got["component_id"].tolist() == [*group, 300, 301, 302, 303]


def test_near_vectors_across_cells_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_NUMBERS", 900)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(40, 12)).repeat(12, axis=0) + 0.17 * rng.normal(size=(480, 12))
    x[470:] = x[3] * np.arange(1, 11)[:, None] * 1e150
    rows = [(None if i == 5 else i, [float(v) for v in row], "x") for i, row in enumerate(x)]
    x[5] = 0
    df = spark.createDataFrame([*rows, (900, [1.0, 2.0], "y"), (901, [2.0, 4.0], "y")], "vec_id long, embedding array<double>, id string")
    scaled = x / np.maximum(np.abs(x).max(axis=1), 1e-300)[:, None]
    unit = scaled / np.maximum(np.linalg.norm(scaled, axis=1), 1e-300)[:, None]
    want = {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(axis=1)) if i != 5} | {None: 0, 900: 1, 901: 1}
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(df).collect()}
    assert got == want and 100 < sum(n > 0 for n in want.values())


def test_neighbours_are_found(spark):
    x, df = vectors(spark)
    got = neighbours.nearest_neighbours(df.where(F.col("vec_id") % 20 == 0), df).toPandas()
    found = 0
    for query, part in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        found += len(set(np.argsort(-score, kind="stable")[:20]) & set(part["vec_id"]))
        assert sorted(part["rank"]) == list(range(1, 21))
    assert found >= 0.9 * 20 * 15


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)  # made-up texts; 'zzbad' stands for an insult
    texts = [sentence(rng, 20) + (" zzbad" if i % 4 == 0 else "") for i in range(600)] + [None, ""]
    docs = table(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("text").contains("zzbad"), 1).otherwise(0).alias("toxic"))
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).toPandas()
    right = (scores["predicted"] == [int("zzbad" in (texts[i] or "")) for i in scores["doc_id"]]).mean()
    assert len(scores) == 602 and right > 0.97 and scores["score"].between(0, 1).all()


def test_toxicity_inside_runs_and_joined_words(spark):
    # Made-up texts; 'zzbadword' and the signs 坏话 stand for insults.
    rng = random.Random(7)

    def signs(n):
        return "".join(rng.choices("天地人山水火木金土日月星", k=n))

    def insult(i):
        return (f"{sentence(rng, 1)}/zzbadword,{signs(2)}", f"{sentence(rng, 1)}zzbadword{sentence(rng, 1)}", f"{signs(4)}坏话{signs(4)}")[i % 3]

    texts = [f"{sentence(rng, 12)} {signs(8)} {insult(i // 3) if i % 3 == 0 else ''}" for i in range(900)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    new = [f"{sentence(rng, 12)} {x}" for x in ("hhh-zzbadword.", "ddddddzzbadwordeeeeee", "水水坏话天", "天地人山水", "a/b", "")]
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table(spark, new), model).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_nothing_is_toxic_without_toxic_labels(spark):
    docs = table(spark, ["some words here", "other words", None, ""] * 20)
    for labels in (docs.select("doc_id", F.lit(0).alias("toxic")), docs.select("doc_id", F.lit(0).alias("toxic")).where("doc_id < 0")):
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).toPandas()
        assert len(scores) == 80 and (scores["score"] < 0.5).all() and not scores["predicted"].any()
    assert toxicity.score_toxicity(docs.where("doc_id < 0"), toxicity.FactorizationMachine()).count() == 0


def test_empty_tables(spark, scratch_dir):
    none = table(spark, ["x"]).where("doc_id < 0")
    assert near_copies.near_copies(none).count() == lines.without_repeated_lines(none).count() == 0
    assert mixing.mix(none).count() == sharding.shard_documents(none, 3, scratch_dir).count() == 0
    assert licenses.find_notices(none).count() == byte_pairs.encode(none, {bytes([i]): i for i in range(256)}).count() == 0
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.near_vectors(no_vectors).count() == neighbours.nearest_neighbours(no_vectors, no_vectors).count() == 0
