"""Registry config jobs: validate uploads, log changes, apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import registry as reg_ops
from govflow.operators import routing
from govflow.plans.context import FeedJob
from govflow.session import run_dir
from govflow.sources import sinks


def _configs(job: FeedJob):
    entries = reg_ops.config_entries(job.classified, job.lines, job.flag_key)
    validity = reg_ops.validate_configs(entries)
    applied = reg_ops.applied_entries(entries, validity)
    return entries, validity, applied


def target_config_validate(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each registry config upload as a whole."""
    _, validity, _ = _configs(FeedJob(spark, root))
    return validity.select("feed_id", "n_entries", "valid")


def registry_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Each change made by valid config uploads, with the registry fields it changed."""
    job = FeedJob(spark, root)
    _, _, applied = _configs(job)
    outside = F.lit(routing.flag_column(job.t.targets))
    named = F.transform("changed_fields", lambda field: F.when(field == "gate_flag", outside).otherwise(field))
    return reg_ops.change_log(job.registry, applied).select(
        "feed_id", "project_name", "is_new", named.alias("changed_fields"))


def merged_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry after applying every valid config upload in order."""
    job = FeedJob(spark, root)
    _, _, applied = _configs(job)
    return reg_ops.upsert_registry(job.registry, applied).withColumnRenamed(
        "gate_flag", routing.flag_column(job.t.targets))


def target_config_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply config uploads in order; per upload: validity, entries, new and changed projects.

    The merged registry is written to ``out_dir``, by default a new folder of
    the run (``registry/``); applied files are retained (``applied/``) and
    invalid ones quarantined (``quarantine/``).
    """
    job = FeedJob(spark, root)
    entries, validity, applied = _configs(job)
    log = reg_ops.change_log(job.registry, applied)
    per_file = log.groupBy("feed_id").agg(
        F.count_if("is_new").alias("n_new"),
        F.count_if(F.size("changed_fields") > 0).alias("n_changed"))
    result = validity.join(per_file, "feed_id", "left").select(
        "feed_id", "valid", "n_entries",
        F.when(F.col("valid"), F.coalesce(F.col("n_new"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_new"),
        F.when(F.col("valid"), F.coalesce(F.col("n_changed"), F.lit(0))).otherwise(F.lit(0)).cast("long")
         .alias("n_changed"))
    out_dir = out_dir or run_dir(spark, root, "registry")
    sinks.overwrite_parquet(merged_registry(spark, root), f"{out_dir}/registry")
    texts = reg_ops.config_texts(job.classified, job.lines).join(
        validity.select("feed_id", "valid"), "feed_id")
    sinks.overwrite_parquet(texts.filter("valid").drop("valid"), f"{out_dir}/applied", ["feed_id"])
    sinks.overwrite_parquet(texts.filter("NOT valid").drop("valid").withColumn("reason", F.lit("BAD_CONFIG")),
                            f"{out_dir}/quarantine", ["reason", "feed_id"])
    return result


def target_config_read(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of each parseable registry config upload, in file order."""
    entries, _, _ = _configs(FeedJob(spark, root))
    return entries.filter(F.col("project_name").isNotNull()).select(
        "feed_id", F.col("pos").cast("int").alias("position"), "project_name", "module_name", "delivery_path",
        F.col("flag").alias("gate_flag"), "status", "entry_ok")


def targets_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The registry after applying every valid config upload in (received_at, feed_id) order."""
    return merged_registry(spark, root)
