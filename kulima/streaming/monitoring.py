"""Harvest totals per submission, kept current while repeat rows arrive.

The repeat rows are read as a stream of Parquet files.  Exact copies are
dropped by row_index (stateful de-duplication), and a streaming aggregation
keeps n_rows, the two quantity sums and the latest recorded_at per
submission in the checkpointed state store.  Each micro-batch emits the
submissions it changed (update mode), which are upserted into the stored
table by submission_id.  There is no watermark: a row that arrives late
still updates its submission.  A restart resumes from the checkpoint: files
already read are not read again and state is not counted twice; replaying a batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kulima.functions import no_codes, zero_if_null
from kulima.sources import versions
from kulima.sources.tables import SCHEMAS


def harvest_totals(rows: DataFrame) -> DataFrame:
    """Streaming (or batch) per-submission totals of harvest repeat rows."""
    linked = rows.dropDuplicates(["row_index"]).filter(F.col("submission_id").isNotNull())
    return linked.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        zero_if_null(F.sum(no_codes("qty_produced"))).alias("qty_produced_sum"),
        zero_if_null(F.sum(no_codes("qty_sold"))).alias("qty_sold_sum"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def run_harvest_totals(spark: SparkSession, arrivals: str, table: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Process every harvest file that has arrived in `arrivals` and return
    the stored totals table."""
    stream = (
        spark.readStream.schema(SCHEMAS["harvest_rows"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals)
    )
    query = (
        harvest_totals(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: versions.put(df, table, "submission_id"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versions.read(spark, table).select("submission_id", "n_rows", "qty_produced_sum", "qty_sold_sum",
                                           "last_recorded_at")
