"""Missed incremental harvests, run in order, each from what the one before left."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import reconcile, tables
from govflow.plans.harvest import USER, HarvestJob, default_job_id
from govflow.session import run_dir
from govflow.sources.state import StateStore

RUN_TIMES = tuple(dt.datetime(2026, month, 1) for month in (4, 5, 6, 7))
RESULT = "run_time timestamp_ntz, guid string, source string, status string"


def harvest_catch_up(spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = RUN_TIMES,
                     state_dir: str | None = None) -> DataFrame:
    """Per run and expected table: why it was expected, and whether it was processed by then.

    A run expects the tables that changed since its catalogs' watermarks and
    those of all open errors, as far as they have listed columns.  Tables not
    processed by the run time are dead-lettered with an open error, which brings
    them back in the next run; errors of processed tables are acknowledged.
    Watermarks then move up to the run time.

    ``state_dir`` holds error log, watermarks and run logs; a store that has
    some goes on after its latest run, so a chain that broke off can be called
    again.  By default a new store starts from the landed tables.  Nothing runs
    where the policy terms or the table search behind it fail.
    """
    job = HarvestJob(spark, root, "IR")
    store = StateStore(spark, state_dir or run_dir(spark, root, "harvest", "catch_up"))
    if job.outcome("IR").first()["status"] == "FAIL":
        return spark.createDataFrame([], RESULT)
    if store.state("listed") is None:  # parsed once for all runs
        found = tables.table_rows(job.search_rows, "table_search_incremental")
        store.commit({"listed": found.select("guid", "name", "catalog_id", "created_at", "modified_at"),
                      "with_columns": job.t.catalog_columns.select(F.col("table_guid").alias("guid")).distinct(),
                      "error_log": job.t.error_log, "catalog_watermarks": job.t.catalog_watermarks})
    done = store.log("runs")
    last = done.agg(F.max("run_time")).first()[0] if done is not None else None
    for run_time in sorted(run_times):
        if last is None or run_time > last:
            _run(job, store, run_time)
    rows = store.log("tables")
    if rows is None:
        return spark.createDataFrame([], RESULT)
    return rows.where(F.col("run_time").isin(*[F.lit(t).cast("timestamp_ntz") for t in run_times])).select(
        "run_time", "guid", "source", "status")


def _run(job: HarvestJob, store: StateStore, run_time: dt.datetime) -> None:
    """One harvest as of ``run_time``, from the store's state to its next one."""
    errors, marks = store.state("error_log"), store.state("catalog_watermarks")
    now, today = F.lit(run_time).cast("timestamp_ntz"), F.lit(run_time.date())
    selected = tables.changed_since(store.state("listed"), marks, run_time).select("guid", "name", F.lit(1).alias("chosen"))
    unsettled = tables.open_error_tables(errors).select("error_column.guid", F.col("error_column.displayText").alias("name"), F.lit(0).alias("chosen"))
    expected = selected.unionByName(unsettled).groupBy("guid").agg(
        F.max("name").alias("name"), F.max("chosen").alias("selected"), F.min("chosen").alias("fresh")) \
        .join(store.state("with_columns"), "guid", "left_semi")
    processed = reconcile.processed_tables(job.t.processed_messages.where(F.col("processed_at") <= now)).withColumn("done", F.lit(True))
    rows = expected.join(processed, "guid", "left").select(
        now.alias("run_time"), "guid", "name",
        F.when(F.col("selected") == 0, "REPLAY").when(F.col("fresh") == 1, "SELECTED").otherwise("BOTH").alias("source"),
        F.when(F.col("done"), "PROCESSED").otherwise("DEAD_LETTERED").alias("status")).checkpoint()
    settled = rows.where("status = 'PROCESSED'").select(F.col("guid").alias("table_guid"))
    fresh = rows.where("status = 'DEAD_LETTERED' and source = 'SELECTED'")
    letters = reconcile.dead_letters(fresh, default_job_id(job), today, USER)
    counts = rows.agg(F.count_if(F.col("source") != "REPLAY").alias("n_selected"), F.count_if(F.col("source") != "SELECTED").alias("n_replayed"),
                      F.count_if(F.col("status") == "PROCESSED").alias("n_processed"), F.count_if(F.col("status") != "PROCESSED").alias("n_dead_lettered"))
    store.commit(
        {"error_log": reconcile.acknowledge(errors, settled, today, USER).unionByName(letters),
         "catalog_watermarks": marks.withColumn("last_job_timestamp", F.greatest("last_job_timestamp", now))},
        {"tables": rows, "runs": counts.withColumn("run_time", now)})
