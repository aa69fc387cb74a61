"""Bucketed order operators against plain whole-group windows computed by
DuckDB on the same tables; small buckets force many bucket boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kulima.operators import ordering as o
from kulima.sources.tables import read_table
from tests.compare import compare, duck_tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fill_down_up_both(spark, request, folder):
    root = request.getfixturevalue(folder)
    cb = read_table(spark, root, "codebook").select("entry_id", "case_id", "row_no", "section")
    bucket = F.floor(F.col("row_no") / 4)
    con = duck_tables(root)
    for direction, frame in (("down", "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"),
                             ("up", "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING")):
        fn = "last_value" if direction == "down" else "first_value"
        sql = (f"SELECT entry_id, case_id, row_no, {fn}(section IGNORE NULLS) OVER "
               f"(PARTITION BY case_id ORDER BY row_no, entry_id {frame}) AS section FROM codebook")
        compare(o.fill_down(cb, ["section"], ["case_id"], ["row_no", "entry_id"], bucket, direction), con, sql)
    both = o.fill_down(cb, ["section"], ["case_id"], ["row_no", "entry_id"], bucket, "both")
    sql = ("SELECT entry_id, case_id, row_no, coalesce(last_value(section IGNORE NULLS) OVER (PARTITION BY case_id "
           "ORDER BY row_no, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value(section IGNORE NULLS) "
           "OVER (PARTITION BY case_id ORDER BY row_no, entry_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) "
           "AS section FROM codebook")
    compare(both, con, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_as_previous_and_numbering(spark, request, folder):
    root = request.getfixturevalue(folder)
    cb = read_table(spark, root, "codebook").select("entry_id", "case_id", "row_no", "label")
    bucket = F.floor(F.col("row_no") / 3)
    con = duck_tables(root)
    compare(o.same_as_previous(cb, "label", ["case_id"], ["row_no", "entry_id"], bucket), con,
            "SELECT entry_id, case_id, row_no, label, coalesce(label = lag(label) OVER (PARTITION BY case_id "
            "ORDER BY row_no, entry_id), false) AS same_as_previous FROM codebook")
    compare(o.number_rows(cb, ["case_id"], ["row_no", "entry_id"], bucket, out="k"), con,
            "SELECT entry_id, case_id, row_no, label, row_number() OVER (PARTITION BY case_id "
            "ORDER BY row_no, entry_id) AS k FROM codebook")


def test_group_total_and_duplicates(spark, odd_dir):
    iv = read_table(spark, odd_dir, "interviews").select("submission_id", "uuid", "submitted_at", "case_id", "hh_size")
    con = duck_tables(odd_dir)
    compare(o.group_total(iv, ["case_id"], "hh_size"), con,
            "SELECT submission_id, uuid, submitted_at, case_id, hh_size, sum(hh_size) OVER (PARTITION BY case_id) "
            "AS hh_size_total FROM interviews")
    day = F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000))
    compare(o.find_duplicates(iv, ["uuid"], ["submitted_at", "submission_id"], day), con,
            "SELECT submission_id, uuid, submitted_at, case_id, hh_size, "
            "row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) AS position, "
            "count(*) OVER (PARTITION BY uuid) AS group_size, "
            "row_number() OVER (PARTITION BY uuid ORDER BY submitted_at, submission_id) > 1 AS repeated FROM interviews")
