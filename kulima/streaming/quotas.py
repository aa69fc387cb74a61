"""Quota progress: how many farmers of each region and gender are interviewed, while interviews arrive.

Arriving interviews are read as a stream.  A form instance counts once in its
stratum, however often it is submitted and however late: both the forms seen
and the counts are kept in the checkpoint, without a watermark.  Changed counts
replace the stored ones, so a batch that is replayed after a stop counts nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import consent_given
from kulima.plans.sampling import quotas_by_stratum, stratum_of
from kulima.sources import versions
from kulima.sources.tables import SCHEMAS


def interviewed_by_stratum(interviews: DataFrame) -> DataFrame:
    """Distinct consenting form instances per (case_id, stratum)."""
    rows = interviews.where(consent_given("consent")).select("case_id", stratum_of().alias("stratum"), "uuid")
    once = rows.where(F.col("stratum").isNotNull()).dropDuplicates(["case_id", "stratum", "uuid"])
    return once.groupBy("case_id", "stratum").agg(F.count(F.lit(1)).alias("interviewed"))


def run_quota_progress(spark: SparkSession, bundle: str, arrivals: str, table: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Count every interview file that has arrived in `arrivals` and return each
    stratum's progress towards the quotas of `bundle`."""
    stream = spark.readStream.schema(SCHEMAS["interviews"]).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    counts = interviewed_by_stratum(stream).withColumn("key", F.to_json(F.struct("case_id", "stratum")))
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: versions.put(df, table, "key"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    quotas = quotas_by_stratum(spark, bundle)
    done = versions.read(spark, table).drop("key") if versions.exists(spark, table) else quotas.limit(0).withColumnRenamed(
        "quota", "interviewed")
    both = quotas.join(done, ["case_id", "stratum"], "full")
    quota, interviewed = (F.coalesce(c, F.lit(0)).alias(c) for c in ("quota", "interviewed"))
    return both.select("case_id", "stratum.region", "stratum.gender", quota, interviewed).withColumn(
        "remaining", F.greatest(F.col("quota") - F.col("interviewed"), F.lit(0)))
