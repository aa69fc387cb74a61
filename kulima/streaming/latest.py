"""Latest submission per form instance, upserted as interview batches arrive.

Arriving interview files are read as a stream; a submission seen before (same
submission_id) is dropped, so a batch delivered twice counts once.  A
streaming aggregation per uuid keeps the number of submissions and the
latest one (latest submitted_at, then the larger submission_id).  Changed
form instances are upserted into the clean table by uuid.  A restart resumes
at the first file not yet merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.sources import versions
from kulima.sources.tables import SCHEMAS


def latest_per_uuid(interviews: DataFrame) -> DataFrame:
    unique = interviews.dropDuplicates(["submission_id"])
    order = F.struct("submitted_at", "submission_id")
    return unique.groupBy("uuid").agg(
        F.max_by(F.struct("submission_id", "case_id", "submitted_at"), order).alias("_latest"),
        F.count(F.lit(1)).alias("n_submissions"),
    ).select("uuid", "_latest.submission_id", "_latest.case_id", "_latest.submitted_at", "n_submissions")


def run_latest_submissions(spark: SparkSession, arrivals: str, table: str, checkpoint: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Merge every interview file that has arrived in `arrivals` into the clean
    table and return it."""
    stream = (
        spark.readStream.schema(SCHEMAS["interviews"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals)
    )
    query = (
        latest_per_uuid(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: versions.put(df, table, "uuid"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versions.read(spark, table).select("uuid", "submission_id", "case_id", "submitted_at", "n_submissions")
