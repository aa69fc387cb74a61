"""People listed more than once, and the sample of the next round."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kulima.operators.groups import linked_groups
from kulima.plans import linking, sampling
from tests.compare import compare, duck_tables


def test_long_chains_and_shared_keys_are_one_group(spark):
    chain = [(i, f"p{i // 2}", f"n{(i + 1) // 2}") for i in range(40)]  # each row shares a key with the next one
    crowd = [(100 + i, None, "shared") for i in range(500)]
    alone = [(900, None, None), (901, "", None), (902, "q", "")]
    df = spark.createDataFrame([*reversed(chain), *crowd, *alone], "id long, phone string, name string")
    got = {r["id"]: r["group_id"] for r in linked_groups(df, "id", ["phone", "name"]).collect()}
    assert got == {**{i: 0 for i, *_ in chain}, **{i: 100 for i, *_ in crowd}, **{i: i for i, *_ in alone}}


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_roster_people_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(linking.roster_people(spark, root), duck_tables(root), linking.ROSTER_PEOPLE_SQL)


def test_next_round_takes_recurring_farmers_and_fills_quotas(spark, odd_dir, scratch_dir):
    got = sampling.next_round_sample(spark, odd_dir, scratch_dir)
    again = sampling.next_round_sample(spark.newSession(), odd_dir, f"{scratch_dir}/again")
    ids = sorted(r["roster_id"] for r in got.collect())
    assert ids == sorted(r["roster_id"] for r in again.collect()) and len(ids) == len(set(ids))
    con = duck_tables(odd_dir)
    con.register("got", got.toPandas())
    con.register("matched", linking.roster_cascade_match(spark, odd_dir).where("match is not null").select("roster_id").toPandas())
    g = "CASE lower(trim(gender)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim(gender)) END"
    assert con.execute("SELECT count(*) FROM matched ANTI JOIN (FROM got WHERE recurring) USING (roster_id)").fetchone() == (0,)
    assert con.execute("SELECT count(*) FROM got WHERE recurring AND roster_id NOT IN (FROM matched)").fetchone() == (0,)
    wrong = con.execute(f"""
        WITH q AS (SELECT case_id, lower(trim(region)) AS r, {g} AS g, sum(coalesce(quota, 0)) AS quota FROM sample_quotas GROUP BY ALL),
        a AS (SELECT case_id, lower(trim(region)) AS r, {g} AS g, count(*) AS n FROM farmer_roster
              WHERE roster_id NOT IN (FROM matched) GROUP BY ALL),
        d AS (SELECT case_id, lower(trim(region)) AS r, {g} AS g, count(*) AS n FROM got WHERE NOT recurring GROUP BY ALL)
        SELECT * FROM a LEFT JOIN q USING (case_id, r, g) LEFT JOIN d USING (case_id, r, g)
        WHERE coalesce(d.n, 0) <> CASE WHEN a.r IS NULL OR a.g IS NULL THEN 0 ELSE least(a.n, coalesce(q.quota, 0)) END""").fetchall()
    assert wrong == []
    short = spark.read.parquet(os.path.join(scratch_dir, "short_strata"))
    assert short.where(F.col("available") >= F.col("quota")).isEmpty()


def test_a_quota_smaller_than_its_stratum_is_met_exactly(spark):
    pool = spark.range(5000).select(F.col("id").alias("roster_id"), F.lit("c").alias("case_id"), (F.col("id") % 3).alias("stratum"))
    quotas = spark.createDataFrame([("c", 0, 700), ("c", 1, 9999), ("c", 2, 0)], "case_id string, stratum long, quota long")
    drawn = sampling.draw_quotas(pool, quotas, seed=1).groupBy("stratum").count().collect()
    assert {r["stratum"]: r["count"] for r in drawn} == {0: 700, 1: 1667}
