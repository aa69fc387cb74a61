"""Stored tables that a stopped job leaves whole.

Every write adds new files (a part) and never touches earlier ones.  A small
manifest, written last under the next version number, lists the parts that make up the
table.  A job that stops before that leaves the table as it was; its files are
never read.

A part replaces by a key: rows of earlier parts whose key it names no
longer count.  So a change costs the rows it changes, and readers leave out the old rows by
an anti join with the small later parts.  After MAX_PARTS parts the table is written anew as one."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

MAX_PARTS = 8
GONE = "_gone"  # marks a row that only says that its key has no rows any more

_made: set[str] = set()  # the parts that this process wrote


def _files(spark: SparkSession, path: str):
    """The file system of `path`, and a function that makes its paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), to_path


def _manifest(spark: SparkSession, table: str) -> dict:
    """The newest manifest: version, schema and parts ({folder, key}); version 0 has no parts."""
    fs, to_path = _files(spark, table)
    folder = to_path(f"{table}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return {"version": 0, "parts": []}
    text = spark.read.text(f"{table}/versions/{max(numbers):010d}", wholetext=True).first()[0]
    return json.loads(text)


def _commit(spark: SparkSession, table: str, manifest: dict) -> None:
    """Make `manifest` the newest one; fails if another writer was faster."""
    fs, to_path = _files(spark, table)
    final = to_path(f"{table}/versions/{manifest['version']:010d}")
    draft = to_path(f"{table}/versions/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(manifest).encode())
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another job changed {table} at the same time; run this one again")


def _write_part(df: DataFrame, table: str, by: str | None) -> str:
    """New files for `df`; with `by` one folder per value, a large one split over several tasks."""
    folder = f"parts/{uuid.uuid4().hex}"
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.parquet(f"{table}/{folder}")
    _made.add(f"{table}/{folder}")
    return folder


def _there(df: DataFrame) -> DataFrame:
    return df.withColumn(GONE, F.lit(None).cast("boolean"))


def _rows(spark: SparkSession, table: str, manifest: dict) -> DataFrame:
    stored = StructType.fromJson(manifest["schema"]).add(GONE, "boolean")
    parts = [(p["key"], spark.read.schema(stored).parquet(f"{table}/{p['folder']}")) for p in manifest["parts"]]
    whole = None
    for i, (_, rows) in enumerate(parts):
        for key, later in parts[i + 1 :]:
            named = later.select(F.col(key).alias("_named"))
            rows = rows.join(named, F.col(key).eqNullSafe(F.col("_named")), "left_anti")
        whole = rows if whole is None else whole.unionByName(rows)
    # Columns that name folders come last from the files.
    return whole.where(F.col(GONE).isNull()).select(*stored.names[:-1])


def exists(spark: SparkSession, table: str) -> bool:
    return _manifest(spark, table)["version"] > 0


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as of its newest version, with the types they were written with."""
    manifest = _manifest(spark, table)
    if not manifest["parts"]:
        raise FileNotFoundError(f"no stored table at {table}")
    return _rows(spark, table, manifest)


def put(df: DataFrame, table: str, key: str, gone: DataFrame | None = None, by: str | None = None) -> None:
    """Replace the rows of `table` whose `key` occurs in `df` or `gone` by the rows of `df`.

    `gone` holds keys that may have no rows any more.  Putting the same rows again changes
    nothing.  `by` names a column with few values that gets a folder for each."""
    spark = df.sparkSession
    before = _manifest(spark, table)
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema])
    rows = _there(df)
    if gone is not None:
        keys = [key] if by in (None, key) or by not in gone.columns else [key, by]
        empty = gone.select(*keys).distinct().join(df.select(F.col(key).alias("_there")), F.col(key).eqNullSafe(F.col("_there")), "left_anti")
        rows = rows.unionByName(empty.withColumn(GONE, F.lit(True)), allowMissingColumns=True)
    part = {"folder": _write_part(rows, table, by), "key": key}
    manifest = {"version": before["version"] + 1, "schema": schema.jsonValue(), "parts": [*before["parts"], part]}
    if len(manifest["parts"]) > MAX_PARTS:
        manifest["parts"] = [{"folder": _write_part(_there(_rows(spark, table, manifest)), table, by), "key": key}]
    _commit(spark, table, manifest)


def replace(df: DataFrame, table: str, by: str | None = None) -> None:
    """Make `df` the whole content of `table`."""
    before = _manifest(df.sparkSession, table)
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema])
    part = {"folder": _write_part(_there(df), table, by), "key": df.columns[0]}
    _commit(df.sparkSession, table, {"version": before["version"] + 1, "schema": schema.jsonValue(), "parts": [part]})


def purge(spark: SparkSession, table: str, by: str | None = None) -> list[str]:
    """Write `table` anew without the rows that no longer count, as personal data needs it, and drop the old parts."""
    if len(_manifest(spark, table)["parts"]) > 1:
        replace(read(spark, table), table, by)
    return drop_old_parts(spark, table)


def drop_old_parts(spark: SparkSession, table: str) -> list[str]:
    """Delete the parts that the newest version doesn't use and this process wrote; return the
    others, which earlier jobs left and only their owner may delete.

    Tables read before the newest version can't be used afterwards."""
    fs, to_path = _files(spark, table)
    used = {p["folder"] for p in _manifest(spark, table)["parts"]}
    old = [f"{table}/parts/{f.getPath().getName()}" for f in fs.listStatus(to_path(f"{table}/parts"))]
    old = [p for p in old if p.removeprefix(f"{table}/") not in used]
    for path in [p for p in old if p in _made]:
        fs.delete(to_path(path), True)
        _made.discard(path)
        old.remove(path)
    return sorted(old)
