"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution (small shuffle
# partitions coalesced, skewed join partitions split, broadcasts decided from
# measured sizes), UTC session time, no web UI.  On a large cluster also raise spark.sql.shuffle.partitions (for
# example to a few times the total cores) and let adaptive execution coalesce.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kulima", **conf: str) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint directory named by `spark.checkpoint.dir`.

    On a cluster the setting must point at shared storage.  Only a local-mode
    session without the setting gets a fresh local folder, recorded back into
    the session so every job of the session shares it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="kulima-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    return "/".join([base, *parts]) if parts else base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the work folder."""
    return work_dir(spark, job, uuid.uuid4().hex[:12])


def stored(df: DataFrame, job: str, *parts: str) -> DataFrame:
    """`df` written as a table in the shared work folder and read back.

    Later jobs start from files that every executor can read, so a lost
    executor never repeats the work before them, and Spark plans joins from
    the table's measured size.  `parts` partition the table."""
    path = run_dir(df.sparkSession, job)
    (df.write.partitionBy(*parts) if parts else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
