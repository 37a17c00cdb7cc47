"""Tracking processed-table messages as a stream.

A streaming aggregation keeps, per table GUID, the number of messages and
the first processing time.  Its state lives in the stream checkpoint, so a
restart neither loses nor double-counts messages; no event-time watermark
is set because a late message must still count.  Each micro-batch writes
the complete aggregate to the state table (overwrite), which the final
result joins to the expected tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.session import input_key, shared_dir
from govflow.sources import sinks
from govflow.sources.tables import read_stream


def run_processed_stream(spark: SparkSession, root: str, state_dir: str, checkpoint: str) -> DataFrame:
    stream = read_stream(spark, root, "processed_messages")
    agg = stream.groupBy(F.col("table_guid").alias("guid")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("processed_at").alias("first_processed_at"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.overwrite_parquet(batch, state_dir)

    q = (agg.writeStream.outputMode("complete").foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(state_dir)


def processed_message_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per expected table: processed or not, message count and first processing time."""
    from govflow.plans.harvest import HarvestJob
    out_dir = out_dir or shared_dir(spark, "streams", "processed", input_key(root))
    state = run_processed_stream(spark, root, f"{out_dir}/state", f"{out_dir}/checkpoint")
    expected = HarvestJob(spark, root, "IR").expanded_columns.select("guid").distinct()
    j = expected.join(state, "guid", "left")
    return j.select("guid", (F.coalesce(F.col("n_messages"), F.lit(0)) > 0).alias("processed"),
                    F.coalesce(F.col("n_messages"), F.lit(0)).cast("long").alias("n_messages"),
                    "first_processed_at")
