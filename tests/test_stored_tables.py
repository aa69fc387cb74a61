"""Stored tables with versions, and erasure from them, also when a job stops midway."""

from __future__ import annotations

import pytest

from kulima.plans import withdrawals
from kulima.sources import versions
from tests.compare import compare, duck_tables


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_rows_are_replaced_by_key(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    table, want = f"{scratch_dir}/t", {}
    for turn in range(7):
        new = {(turn + i) % 5: (f"c{i % 2}", f"v{turn}") for i in range(2)}
        lost = (turn + 3) % 5
        want = {k: v for k, v in (want | new).items() if k != lost or k in new}
        df = spark.createDataFrame([(k, *v) for k, v in new.items()], "id long, case_id string, v string")
        for _ in range(2):  # a batch that is applied again changes nothing
            versions.put(df, table, "id", gone=spark.createDataFrame([(lost,)], "id long"), by="case_id")
        assert rows(versions.read(spark, table)) == sorted((k, *v) for k, v in want.items())


def test_null_keys_are_replaced_too(spark, scratch_dir):
    for v in ("old", "new"):
        versions.put(spark.createDataFrame([(None, v), (1, v)], "id long, v string"), f"{scratch_dir}/t", "id")
    assert {r["v"] for r in versions.read(spark, f"{scratch_dir}/t").collect()} == {"new"}


def test_a_write_that_stops_before_its_manifest_changes_nothing(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    versions.put(first, table, "id")

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(versions, "_commit", stopped)
        with pytest.raises(InterruptedError):
            versions.put(first.limit(1), table, "id", gone=first)
        with pytest.raises(InterruptedError):
            versions.replace(first.limit(1), table)
    assert rows(versions.read(spark, table)) == [(1, "a"), (2, "b")]
    assert len(versions.drop_old_parts(spark, table)) == 0


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_withdrawals_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    compare(withdrawals.consent_withdrawals(spark, root), duck_tables(root), withdrawals.CONSENT_WITHDRAWALS_SQL)


def test_an_erasure_that_stops_midway_is_completed(spark, odd_dir, scratch_dir, monkeypatch):
    replace, done = versions.replace, []

    def stops_at_the_third(df, table, by=None):
        if len(done) == 2:
            raise InterruptedError
        done.append(table)
        replace(df, table, by)

    with monkeypatch.context() as m:
        m.setattr(versions, "replace", stops_at_the_third)
        with pytest.raises(InterruptedError):
            withdrawals.consent_withdrawals(spark, odd_dir, scratch_dir)
    log = withdrawals.consent_withdrawals(spark, odd_dir, scratch_dir)
    compare(log, duck_tables(odd_dir), withdrawals.CONSENT_WITHDRAWALS_SQL)
    erased = {r["submission_id"] for r in log.collect()}
    tables = [f"delivery/{n}" for n in withdrawals.DELIVERY_TABLES] + [f"repeats/{n}" for n in withdrawals.CHILD_TABLES]
    for name in tables:
        # The files themselves, not only the table as it is read.
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/{name}/parts")
        ids = {r["submission_id"] for r in files.select("submission_id").distinct().collect()}
        assert ids and not ids & erased
    before = versions._manifest(spark, f"{scratch_dir}/delivery/raw")["version"]
    compare(withdrawals.consent_withdrawals(spark, odd_dir, scratch_dir), duck_tables(odd_dir), withdrawals.CONSENT_WITHDRAWALS_SQL)
    assert versions._manifest(spark, f"{scratch_dir}/delivery/raw")["version"] == before
