"""Which rows have to move to a join."""

from __future__ import annotations

from kulima.llm import lines


def test_marks_hold_every_key_and_few_other_rows(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "cast(id % 3 as int) as line", "id as n")
    keys = rows.where("n % 100 = 0").select("doc_id", "line")
    found = lines._with_mark(rows, keys.unionByName(keys))
    assert found.columns == ["doc_id", "line", "n", "marked"]
    got = found.collect()
    assert len(got) == 20_000 and all(r["marked"] for r in got if r["n"] % 100 == 0)
    assert sum(r["marked"] for r in got) < 220
    assert not any(r["marked"] for r in lines._with_mark(rows, keys.limit(0)).collect())
