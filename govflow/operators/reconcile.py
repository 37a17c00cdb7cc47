"""Reconciliation of expected against processed tables, and error/job/watermark bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.operators.routing import bounded_broadcast

DEAD_LETTER_CODE = 1044
SEVERITIES = ("Error", "Critical", "Warning")


def processed_tables(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("table_guid").alias("guid")).distinct()


def expected_tables(expanded: DataFrame) -> DataFrame:
    """Distinct GUIDs of table records that have a column listing."""
    return expanded.filter(F.col("n_columns") > 0).select("guid").distinct()


def find_missing(expanded: DataFrame, messages: DataFrame) -> DataFrame:
    return expected_tables(expanded).join(processed_tables(messages), "guid", "left_anti")


def retry_records(expanded: DataFrame, missing: DataFrame) -> DataFrame:
    return expanded.join(missing, "guid", "left_semi")


def reconcile_rounds(expanded: DataFrame, messages: DataFrame, max_retries: int = 2):
    """Run bounded reprocessing rounds; returns (per-round report, records still missing).

    Round 0 submits every record; each later round submits only the records
    of tables still missing.  Each round's missing set is checkpointed to
    the shared checkpoint folder so the next round starts from a short
    lineage; the loop is bounded by ``max_retries``.
    """
    from govflow.session import checkpoint_dir
    checkpoint_dir(expanded.sparkSession)
    processed = processed_tables(messages)
    submitted = expanded
    reports = []
    leftover = None
    for rnd in range(max_retries + 1):
        missing = expected_tables(submitted).join(processed, "guid", "left_anti").checkpoint()
        n_missing = missing.count()
        reports.append(submitted.agg(F.count(F.lit(1)).alias("n_submitted"))
                       .select(F.lit(rnd).alias("round"), "n_submitted",
                               F.lit(n_missing).cast("long").alias("n_missing_after")))
        leftover = retry_records(expanded, missing)
        if n_missing == 0:
            break
        submitted = leftover
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, leftover


def dead_letters(leftover: DataFrame, job_control_id: Column, run_date: Column, user: str) -> DataFrame:
    """One open 1044 error per table record left unprocessed; ids are hashes, stable on replay."""
    payload = F.struct(F.col("name").alias("displayText"), F.col("guid").alias("guid"))
    ident = F.abs(F.xxhash64(F.lit(DEAD_LETTER_CODE), job_control_id, F.col("guid"), F.col("name"), run_date))
    return leftover.select(
        ident.alias("error_log_id"), payload.alias("error_column"),
        F.lit(DEAD_LETTER_CODE).alias("error_code"), F.lit("E").alias("error_status_cd"),
        job_control_id.cast("long").alias("job_control_id"), run_date.alias("error_date"),
        run_date.alias("create_dt"), F.lit(user).alias("created_by"),
        F.lit(None).cast("date").alias("last_update_dt"), F.lit(None).cast("string").alias("last_update_by"))


def acknowledge(errors: DataFrame, messages: DataFrame, run_date: Column, user: str) -> DataFrame:
    """Open errors whose table has been processed become 'P', by error id."""
    done = processed_tables(messages).withColumn("_done", F.lit(True))
    j = errors.join(done, errors.error_column.guid == done.guid, "left")
    ack = (F.col("error_status_cd") == "E") & F.coalesce(F.col("_done"), F.lit(False))
    return j.select(
        *[c for c in errors.columns if c not in ("error_status_cd", "last_update_dt", "last_update_by")],
        F.when(ack, F.lit("P")).otherwise(F.col("error_status_cd")).alias("error_status_cd"),
        F.when(ack, run_date).otherwise(F.col("last_update_dt")).alias("last_update_dt"),
        F.when(ack, F.lit(user)).otherwise(F.col("last_update_by")).alias("last_update_by"))


def describe_errors(errors: DataFrame, codes: DataFrame) -> DataFrame:
    c = bounded_broadcast(codes.select("error_code", F.col("error_message").alias("_msg"),
                                       F.col("err_category_name").alias("_cat")))
    j = errors.join(c, "error_code", "left")
    msg = F.replace(F.coalesce(F.col("_msg"), F.lit("")), F.lit("{PolicyTerm}"),
                    F.coalesce(F.col("error_column.displayText"), F.lit("")))
    sev = F.when(F.col("_cat").isin(*SEVERITIES), F.col("_cat")).otherwise(F.lit("Info"))
    return j.withColumn("error_message", msg).withColumn("severity", sev).drop("_msg", "_cat")


def close_jobs(jobs: DataFrame, outcomes: DataFrame, run_date: Column, user: str) -> DataFrame:
    """Started jobs take the outcome of their refresh mode; other jobs are unchanged."""
    o = F.broadcast(outcomes.select("refresh_mode", F.col("status").alias("_status")))
    j = jobs.join(o, "refresh_mode", "left")
    started = F.col("job_status_cd") == "STRT"
    return j.select(
        *[c for c in jobs.columns if c not in ("job_status_cd", "last_update_dt", "last_update_by")],
        F.when(started, F.coalesce(F.col("_status"), F.col("job_status_cd"))).otherwise(F.col("job_status_cd"))
        .alias("job_status_cd"),
        F.when(started, run_date).otherwise(F.col("last_update_dt")).alias("last_update_dt"),
        F.when(started, F.lit(user)).otherwise(F.col("last_update_by")).alias("last_update_by"))


def advance_watermarks(watermarks: DataFrame, closed_jobs: DataFrame) -> DataFrame:
    """Move each catalog's watermark to its latest completed FR/IR run; never back, never add."""
    done = closed_jobs.filter((F.col("job_status_cd") == "COMP") & F.col("refresh_mode").isin("FR", "IR"))
    per_cat = done.select(F.explode("catalog_names").alias("catalog_name"), "refresh_mode", "last_run_date") \
        .groupBy("catalog_name").agg(
            F.max(F.date_trunc("second", F.col("last_run_date")).cast("timestamp_ntz")).alias("_latest"),
            F.bool_or(F.col("refresh_mode") == "FR").alias("_fr"))
    j = watermarks.join(per_cat, "catalog_name", "left")
    moved = F.when(F.col("_latest") > F.col("last_job_timestamp"), F.col("_latest")) \
        .otherwise(F.col("last_job_timestamp"))
    return j.select("catalog_name", moved.alias("last_job_timestamp"),
                    F.when(F.coalesce(F.col("_fr"), F.lit(False)), F.lit("1")).otherwise(F.col("is_fr_comp"))
                    .alias("is_fr_comp"))
