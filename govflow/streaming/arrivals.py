"""Uploads processed as a stream of arrival records.

Arrival records, not the uploaded files, drive the stream: a zero-byte
object or a second upload under the same name is still one arrival with its
own id.  Each micro-batch is handled with ``foreachBatch``:

* arrivals are handled in (landed_at, feed_id) order;
* the registry a DC arrival is routed against is the registry state
  carried from earlier batches, updated by the valid config uploads of this
  batch that were handled before it;
* the batch's result rows and the registry after the batch are written
  under ``batch_id=<id>`` with partition overwrite, so a batch replayed after
  a failure rewrites the same files instead of adding to them;
* the delivery queue is drained after each valid or empty feed.  Intake and
  drain are one job, that of ``streaming.distribution``, so the lines of an
  upload are read and routed once; its tables lie under ``deliveries``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import feeds, routing
from govflow.plans.delivery import DeliveryJob
from govflow.session import checkpoint_dir, input_key, shared_dir
from govflow.sources import sinks
from govflow.sources.state import StateStore
from govflow.sources.tables import Tables, read_stream
from govflow.streaming import distribution

ROW_COLUMNS = ("feed_id", "level", "project_name", "outcome", "n_rows")


def _previous_registry(spark: SparkSession, state_dir: str, batch_id: int, base: DataFrame) -> DataFrame:
    """The registry as the newest earlier batch left it; ``base`` only if no batch has written any."""
    try:
        states = spark.read.parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return base
    last = states.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return base
    return states.filter(F.col("batch_id") == last).drop("batch_id")


def intake_rows(job: DeliveryJob) -> DataFrame:
    """Outcomes of a batch's DC uploads, each split routed by the registry as it was when its upload landed."""
    feed_rows = job.outcomes.filter((F.col("kind") == feeds.DC) & (F.col("outcome") != "VALID")).select(
        "feed_id", F.lit("FEED").alias("level"), F.lit(None).cast("string").alias("project_name"),
        F.when(F.col("outcome") == "INVALID", F.lit("INVALID_HEADER")).otherwise(F.col("outcome")).alias("outcome"),
        F.col("n_data").alias("n_rows"))
    return feed_rows.unionByName(job.splits.select(
        "feed_id", F.lit("SPLIT").alias("level"), "project_name",
        F.when(F.col("accepted"), F.lit("QUEUED")).otherwise(F.lit("REJECTED_PROJECT")).alias("outcome"),
        F.col("split_rows").alias("n_rows")))


def handle_batch(spark: SparkSession, root: str, arrivals: DataFrame, out_dir: str, batch_id: int) -> None:
    """Route one micro-batch of arrivals, advance the registry state and drain the queue."""
    state_dir = f"{out_dir}/registry"
    base = routing.registry(Tables(spark, root).targets)

    def keep(job: DeliveryJob) -> None:
        batch = F.lit(batch_id).alias("batch_id")
        sinks.overwrite_parquet(intake_rows(job).select("*", batch), f"{out_dir}/rows", ["batch_id"], F.col("feed_id"))
        sinks.overwrite_parquet(job.registry.select("*", batch), state_dir, ["batch_id"])

    distribution.handle_batch(spark, root, arrivals, batch_id, StateStore(spark, f"{out_dir}/deliveries"),
                              _previous_registry(spark, state_dir, batch_id, base), keep)


def run_arrival_stream(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available arrival record, then return all result rows written so far."""
    checkpoint_dir(spark)
    q = (read_stream(spark, root, "feed_arrivals", max_files_per_trigger).writeStream
         .foreachBatch(lambda batch, batch_id: handle_batch(spark, root, batch, out_dir, batch_id))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/rows").select(*ROW_COLUMNS)


def arrival_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the arrival records through DC intake with a registry that evolves arrival by arrival."""
    out_dir = out_dir or shared_dir(spark, "streams", "arrivals", input_key(root))
    return run_arrival_stream(spark, root, f"{out_dir}/output", f"{out_dir}/checkpoint")
