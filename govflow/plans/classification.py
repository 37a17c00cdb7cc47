"""Classification (DC) feed jobs: routing, gating, splits, quarantine, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from govflow.operators import feeds, routing, snapshots
from govflow.operators import registry as reg_ops
from govflow.operators.ordering import blocked_row_number
from govflow.plans.context import FeedJob
from govflow.session import checkpoint_dir, run_dir
from govflow.sources import sinks

SPLIT_FILE_SCHEMA = StructType([
    StructField("PHYSICAL_NM", StringType()), StructField("ELEMENT_NM", StringType()),
    StructField("COLUMN_NM", StringType()), StructField("SECURITY_ELEMENT_ID", StringType()),
    StructField("feed_id", LongType()), StructField("project_name", StringType()),
])


def dc_route_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each clean DC row routed to its project or rejected as INVALID PROJECT ID."""
    return FeedJob(spark, root).routed.select("feed_id", "line_no", "project_name", "route", "module_name")


def dc_split_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """Per DC feed and project value: DELIVERABLE, SENSITIVE, INACTIVE or UNKNOWN, with row counts."""
    return FeedJob(spark, root).dispositions.select("feed_id", "project_name", "disposition", "n_rows")


def sensitive_split_gate(spark: SparkSession, root: str, sensitive_ids=(902,), honor_flag: bool = False) -> DataFrame:
    """Per accepted split: WITHHELD when any row carries a sensitive element id."""
    job = FeedJob(spark, root, sensitive_ids)
    return routing.gate_splits(job.routed, job.registry, job.sensitive_ids, honor_flag) \
        .select("feed_id", "project_name", "n_rows", "has_sensitive", "outcome")


def dc_split_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one headed CSV per accepted split, in source row order, and return what the files hold.

    Files lie under ``feed_id=<id>/project_name=<p>``, without the project
    column.  Rows are numbered from 1 in file order as they are read back.
    """
    job = FeedJob(spark, root)
    out_dir = out_dir or run_dir(spark, root, "splits")
    accepted = job.routed.filter(F.col("route") == routing.ACCEPTED).select(
        "PHYSICAL_NM", "ELEMENT_NM", "COLUMN_NM", "SECURITY_ELEMENT_ID", "feed_id", "project_name", "line_no")
    sinks.write_csv_partitions(accepted, out_dir, ["feed_id", "project_name"], ["line_no"], drop=["line_no"])
    back = read_splits(spark, out_dir)
    modules = job.registry.select("project_name", "module_name")
    splits = back.select("feed_id", "project_name").distinct().join(modules, "project_name")
    names = routing.split_names(splits, job.arrivals).drop("module_name")
    return back.join(names, ["feed_id", "project_name"]).select(
        "feed_id", "project_name", "split_file_name", "row_order",
        "PHYSICAL_NM", "ELEMENT_NM", "COLUMN_NM", "SECURITY_ELEMENT_ID")


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Split files read back, each row numbered from 1 in its file's order.

    Numbering takes several passes.  The files are many, so they are opened
    once and their rows kept in one table for it.
    """
    found, kept = sinks.read_csv_partitions(spark, path, SPLIT_FILE_SCHEMA), run_dir(spark, path, "split_rows")
    found.write.parquet(kept)
    back = spark.read.schema(found.schema).parquet(kept)
    block = F.struct("_file", "_block", F.shiftright(F.col("_pos"), 16))
    return blocked_row_number(back, ["feed_id", "project_name"], block,
                              [F.col("_pos")], "row_order").drop("_file", "_block", "_pos")


def rejected_uploads(job: FeedJob) -> DataFrame:
    """Every line of the uploads that are rejected whole, with the reason."""
    cfg = reg_ops.validate_configs(job.config_entries)
    bad_cfg = cfg.filter(~F.col("valid")).select("feed_id", F.lit("BAD_CONFIG").alias("reason"))
    by_kind = job.classified.filter(F.col("kind").isin(feeds.EXCLUDED, feeds.UNKNOWN)) \
        .select("feed_id", F.col("kind").alias("reason"))
    by_header = job.outcomes.filter(F.col("outcome").isin("INVALID", "SURPLUS")).select(
        "feed_id", F.when(F.col("outcome") == "INVALID", F.lit("INVALID_HEADER")).otherwise(F.lit("SURPLUS"))
        .alias("reason"))
    # Both are small, a row per rejected feed or split: broadcast, so that no line's text is shuffled.
    feed_level = routing.bounded_broadcast(by_kind.unionByName(bad_cfg).unionByName(by_header).checkpoint())
    return job.lines.join(feed_level, "feed_id").select("feed_id", "line_no", "reason", "text")


def quarantine_lines(job: FeedJob) -> DataFrame:
    """Every rejected line of incoming uploads with its first-matching reason."""
    whole = rejected_uploads(job)
    withheld = routing.bounded_broadcast(
        job.gate.filter(F.col("outcome") == "WITHHELD").select("feed_id", "project_name", "outcome").checkpoint())
    routed = routing.route_rows(feeds.clean_dc_rows(job.records, job.surplus, "text"), job.registry)
    reason = (F.when(F.col("route") == routing.INVALID_PROJECT, F.lit("INVALID_PROJECT"))
              .when(F.col("outcome").isNotNull(), F.lit("SENSITIVE")))
    rows = routed.join(withheld, ["feed_id", "project_name"], "left").select("feed_id", "line_no", reason.alias("reason"), "text")
    return whole.unionByName(rows.filter(F.col("reason").isNotNull()))


def quarantine_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected lines partitioned by reason and feed; return them."""
    job = FeedJob(spark, root)
    # Computed once: the files and the returned rows come from this checkpoint.
    checkpoint_dir(spark)
    q = quarantine_lines(job).checkpoint()
    sinks.overwrite_parquet(q, out_dir or run_dir(spark, root, "quarantine"), ["reason", "feed_id"],
                            sinks.line_spread())
    return q


def feed_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Retain a raw, stamped copy of every DC, PTT and config upload, partitioned by kind and feed."""
    job = FeedJob(spark, root)
    rows = feeds.archive_rows(job.classified, job.lines)
    out_dir = out_dir or run_dir(spark, root, "archive")
    sinks.overwrite_parquet(rows, out_dir, ["kind", "feed_id"], sinks.line_spread())
    return rows


def dc_row_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Every data row of every DC feed is deliverable, withheld, rejected or rejected with its feed."""
    job = FeedJob(spark, root)
    dc = job.outcomes.filter(F.col("kind") == feeds.DC)
    by_disp = job.dispositions.groupBy("feed_id").agg(
        F.sum(F.when(F.col("disposition") == "DELIVERABLE", F.col("n_rows")).otherwise(0)).alias("d"),
        F.sum(F.when(F.col("disposition") == "SENSITIVE", F.col("n_rows")).otherwise(0)).alias("w"),
        F.sum(F.when(F.col("disposition").isin("UNKNOWN", "INACTIVE"), F.col("n_rows")).otherwise(0)).alias("r"))
    j = dc.join(by_disp, "feed_id", "left")
    feed_rej = F.col("outcome") != "VALID"
    out = j.select(
        "feed_id", F.col("n_data").alias("n_in"),
        F.when(feed_rej, 0).otherwise(F.coalesce("d", F.lit(0))).cast("long").alias("n_deliverable"),
        F.when(feed_rej, 0).otherwise(F.coalesce("w", F.lit(0))).cast("long").alias("n_withheld"),
        F.when(feed_rej, 0).otherwise(F.coalesce("r", F.lit(0))).cast("long").alias("n_rejected"),
        F.when(feed_rej, F.col("n_data")).otherwise(0).cast("long").alias("n_feed_rejected"))
    return out.withColumn("balanced", F.col("n_in") == F.col("n_deliverable") + F.col("n_withheld")
                          + F.col("n_rejected") + F.col("n_feed_rejected"))


def feed_volume_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Daily DC row volume per project value as written, accepted or not."""
    job = FeedJob(spark, root)
    days = job.arrivals.select("feed_id", F.to_date("received_at").alias("received_date"))
    return (job.routed.join(days, "feed_id")
            .groupBy("received_date", "project_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("route") == routing.ACCEPTED).alias("n_accepted"),
                 F.count_distinct("feed_id").alias("n_feeds")))


def unknown_element_ids(spark: SparkSession, root: str) -> DataFrame:
    """Element ids used in DC feeds that the newest policy snapshot does not define."""
    job = FeedJob(spark, root)
    known = job.newest_records.select(F.col("values")[0].alias("security_element_id")).distinct()
    ids = job.dc_rows.groupBy(F.col("SECURITY_ELEMENT_ID").alias("security_element_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("feed_id").alias("n_feeds"))
    return ids.join(known, ids.security_element_id.eqNullSafe(known.security_element_id), "left_anti")


def element_treatment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted classified column with its treatment from the newest policy snapshot."""
    job = FeedJob(spark, root)
    newest = snapshots.newest_snapshot(job.headers)
    entries = snapshots.snapshot_entries(job.newest_records, newest).select(
        F.col("security_element_id").alias("_id"),
        F.col("treatment")[0].alias("security_class"),
        F.col("treatment")[1].alias("security_class_category"),
        F.col("treatment")[2].alias("data_element"))
    keys = ["project_name", "PHYSICAL_NM", "ELEMENT_NM", "COLUMN_NM", "SECURITY_ELEMENT_ID"]
    # Dealt by the keys before feeds are told apart, so that the rows are shuffled once and not twice.
    combos = job.routed.filter(F.col("route") == routing.ACCEPTED).select(*keys, "feed_id").repartition(*keys).groupBy(*keys) \
        .agg(F.count_distinct("feed_id").alias("n_feeds"))
    return combos.join(entries, combos.SECURITY_ELEMENT_ID == entries._id, "left").select(
        *keys, "security_class", "security_class_category", "data_element", "n_feeds")


def element_reach_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per element id: estimated distinct (project, physical name, column) it tags; exact row count."""
    rows = feeds.conform_dc(FeedJob(spark, root).records)
    column_key = F.to_json(F.array("project_name", "PHYSICAL_NM", "COLUMN_NM"))
    return rows.groupBy(F.col("SECURITY_ELEMENT_ID").alias("security_element_id")).agg(
        F.approx_count_distinct(column_key, rsd).cast("double").alias("est_columns"),
        F.count(F.lit(1)).alias("n_rows"))


def project_skew_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Project values holding at least ``share`` of all DC rows (counted exactly, so within any bound)."""
    rows = feeds.conform_dc(FeedJob(spark, root).records)
    counts = rows.groupBy("project_name").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(share) * total.scalar())
