"""Catalog harvest jobs: policy terms, table selection per refresh mode, tagging, reconciliation.

``HarvestJob`` names each stage once.  The policy branch (categories ->
terms -> policy terms -> rules) and the table branch (connections -> tables
-> replays -> de-duplication -> columns) share no data until the columns
are tagged, so Spark plans them as two independent sub-plans of one job.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import catalog, policy, reconcile, tables
from govflow.session import run_dir
from govflow.sources import sinks
from govflow.sources.tables import Tables

MODES = ("FR", "IR", "AH")
SELECTION_KIND = {"FR": "table_search_full", "IR": "table_search_incremental", "AH": "table_search_adhoc"}
RUN_DATE = dt.date(2026, 7, 1)
USER = "gov_batch"


class HarvestJob:
    def __init__(self, spark: SparkSession, root: str, mode: str = "IR", run_date: dt.date = RUN_DATE,
                 user: str = USER, max_retries: int = 2):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.mode = mode
        self.run_date = run_date
        self.user = user
        self.max_retries = max_retries

    @property
    def run_date_col(self):
        return F.lit(self.run_date).cast("date")

    @cached_property
    def responses(self) -> DataFrame:
        return self.t.catalog_responses

    @cached_property
    def search_rows(self) -> DataFrame:
        return catalog.search_entities(self.responses)

    @cached_property
    def search_status(self) -> DataFrame:
        return catalog.search_walk(catalog.search_pages(self.responses))

    @cached_property
    def details(self) -> DataFrame:
        return catalog.detail_entities(self.responses)

    @cached_property
    def categories(self) -> DataFrame:
        return policy.select_categories(self.search_rows)

    @cached_property
    def expanded_terms(self) -> DataFrame:
        return policy.expand_terms(self.categories, self.details)

    @cached_property
    def policy_terms(self) -> DataFrame:
        return policy.extract_policy_terms(self.expanded_terms, self.details)

    @cached_property
    def policy_rules(self) -> DataFrame:
        return policy.attach_rules(self.policy_terms, self.details)

    @cached_property
    def connections(self) -> DataFrame:
        return tables.select_connections(self.search_rows)

    def selection(self, mode: str | None = None) -> DataFrame:
        mode = mode or self.mode
        if mode == "FR":
            return tables.select_full(self.search_rows, self.connections)
        if mode == "IR":
            return tables.select_incremental(self.search_rows, self.t.catalog_watermarks)
        return tables.select_adhoc(self.search_rows)

    @cached_property
    def replayed(self) -> DataFrame:
        return tables.with_replays(self.selection(), self.t.error_log)

    @cached_property
    def records(self) -> DataFrame:
        return tables.dedupe_records(self.replayed)

    @cached_property
    def expanded_columns(self) -> DataFrame:
        return tables.expand_columns(self.records, self.t.catalog_columns)

    @cached_property
    def tagged(self) -> DataFrame:
        return tables.tag_columns(self.expanded_columns, self.t.catalog_columns, self.policy_rules)

    @cached_property
    def missing(self) -> DataFrame:
        return reconcile.find_missing(self.expanded_columns, self.t.processed_messages)

    def outcome(self, mode: str) -> DataFrame:
        """Status of one refresh mode run over the landed responses (one row).

        The first failing stage decides: no policy category (FAIL 1031), no
        terms or policy terms (FAIL 1033), no connection for a full refresh,
        an incomplete search behind the table selection, no selected tables
        (COMP for an incremental run, FAIL otherwise).
        """
        def exists(df):
            return df.agg(F.count(F.lit(1)) > 0).scalar()
        has_cat = exists(self.categories.filter("ok"))
        has_terms = exists(self.expanded_terms) & exists(self.policy_terms)
        kinds = [SELECTION_KIND[mode]] + (["connection_search"] if mode == "FR" else [])
        incomplete = exists(self.search_status.filter(F.col("request_kind").isin(*kinds) & ~F.col("complete")))
        has_tables = exists(self.selection(mode))
        empty_status = "COMP" if mode == "IR" else "FAIL"
        conn_fail = (~exists(self.connections)) if mode == "FR" else F.lit(False)
        status = (F.when(~has_cat, F.lit("FAIL")).when(~has_terms, F.lit("FAIL")).when(conn_fail, F.lit("FAIL"))
                  .when(incomplete, F.lit("FAIL")).when(~has_tables, F.lit(empty_status))
                  .otherwise(F.lit("COMP")))
        code = F.when(~has_cat, F.lit(1031)).when(~has_terms, F.lit(1033))
        stage = (F.when(~has_cat, F.lit("categories")).when(~has_terms, F.lit("terms"))
                 .when(conn_fail, F.lit("connections")).when(incomplete, F.lit("table_search"))
                 .when(~has_tables, F.lit("tables")))
        return self.spark.range(1).select(F.lit(mode).alias("refresh_mode"), status.alias("status"),
                                          code.cast("int").alias("error_code"), stage.alias("failed_stage"))

    def outcomes(self) -> DataFrame:
        """Status of each refresh mode (three rows)."""
        rows = self.outcome(MODES[0])
        for mode in MODES[1:]:
            rows = rows.unionByName(self.outcome(mode))
        return rows

    def reached_tagging(self) -> bool:
        """Whether this run's mode selected tables after every stage before that succeeded."""
        return self.outcome(self.mode).first()["failed_stage"] is None


def search_pages_read(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity of every landed paged search, stopping each search at its end."""
    return HarvestJob(spark, root).search_rows.select(
        "request_kind", "request_key", "catalog_name", "position", "guid", "display_text", "entity", "complete")


def entity_details_read(spark: SparkSession, root: str) -> DataFrame:
    """One parsed detail document per kind and GUID; failures flagged with their error."""
    return HarvestJob(spark, root).details


def entity_field_project(spark: SparkSession, root: str) -> DataFrame:
    """Table entities of the three table searches projected onto the field map."""
    rows = HarvestJob(spark, root).search_rows.filter(F.col("request_kind").startswith("table_search"))
    return catalog.project_fields(rows).select(
        "request_kind", "request_key", "position", "guid", "displayText", "name", "catalog_id", "connection_id",
        "createTime", "modificationTime", "owner", "created_at", "modified_at", "missing_fields")


def policy_category_select(spark: SparkSession, root: str) -> DataFrame:
    """Policy-term categories from the category search; incomplete ones flagged."""
    return HarvestJob(spark, root).categories


def connection_select(spark: SparkSession, root: str) -> DataFrame:
    """Connections whose names start with a configured prefix (full refresh)."""
    return HarvestJob(spark, root).connections


def tables_adhoc_select(spark: SparkSession, root: str) -> DataFrame:
    """All data assets of the ad hoc search."""
    return HarvestJob(spark, root, "AH").selection().select(
        "request_key", "position", "guid", "name", "catalog_id", "connection_id", "missing_fields")


def tables_full_select(spark: SparkSession, root: str) -> DataFrame:
    """Tables of the chosen catalogs that belong to a selected connection."""
    return HarvestJob(spark, root, "FR").selection().select(*tables.SELECTION_COLUMNS)


def tables_incremental_select(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog, tables created or modified after its watermark and up to the run time."""
    return HarvestJob(spark, root, "IR").selection().select(*tables.SELECTION_COLUMNS)


def category_terms_expand(spark: SparkSession, root: str) -> DataFrame:
    """Term GUIDs of each selected policy category."""
    return HarvestJob(spark, root).expanded_terms


def policy_term_extract(spark: SparkSession, root: str) -> DataFrame:
    """Policy terms: element id, name, classifications and rule GUIDs."""
    return HarvestJob(spark, root).policy_terms


def term_rules_attach(spark: SparkSession, root: str) -> DataFrame:
    """Policy terms with their resolved protection rules as one ordered string."""
    return HarvestJob(spark, root).policy_rules


def policy_term_harvest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Harvest policy terms into one flat snapshot; stage errors go to an error output."""
    job = HarvestJob(spark, root)
    out_dir = out_dir or run_dir(spark, root, "harvest", "policy")
    errors = policy.category_errors(job.categories) \
        .unionByName(policy.category_fetch_errors(job.categories, job.details)) \
        .unionByName(policy.term_errors(job.expanded_terms, job.details))
    sinks.overwrite_parquet(errors, f"{out_dir}/errors")
    sinks.overwrite_json(job.policy_rules, f"{out_dir}/policy_terms")
    return job.policy_rules


def error_replay_union(spark: SparkSession, root: str) -> DataFrame:
    """Incremental selection plus the tables of all open errors."""
    return HarvestJob(spark, root, "IR").replayed


def table_records_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (guid, name) table records with their first position and copy count."""
    return HarvestJob(spark, root, "IR").records


def table_columns_expand(spark: SparkSession, root: str) -> DataFrame:
    """Each table record with its listed columns."""
    return HarvestJob(spark, root, "IR").expanded_columns


def column_terms_tag(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the selected tables tagged with their policy terms."""
    return HarvestJob(spark, root, "IR").tagged


def missing_tables_find(spark: SparkSession, root: str) -> DataFrame:
    """Selected tables with columns that were never reported processed."""
    return HarvestJob(spark, root, "IR").missing


def retry_records_select(spark: SparkSession, root: str) -> DataFrame:
    """Full records of the missing tables, for another processing pass."""
    job = HarvestJob(spark, root, "IR")
    return reconcile.retry_records(job.expanded_columns, job.missing)


def table_reconcile_rounds(spark: SparkSession, root: str, max_retries: int = 2) -> DataFrame:
    """Bounded reprocessing rounds over the tables still missing; one report row per round."""
    job = HarvestJob(spark, root, "IR", max_retries=max_retries)
    report, _ = reconcile.reconcile_rounds(job.expanded_columns, job.t.processed_messages, max_retries)
    return report


def default_job_id(job: HarvestJob):
    """The latest landed job of the run's mode."""
    newest = job.t.harvest_jobs.filter(F.col("refresh_mode") == job.mode).agg(
        F.max_by("job_control_id", F.struct("last_run_date", "job_control_id")))
    return newest.scalar()


def missing_tables_dead_letter(spark: SparkSession, root: str, job_control_id: int | None = None,
                               run_date: dt.date = RUN_DATE, user: str = USER) -> DataFrame:
    """One open 1044 error per table record still unprocessed after all rounds."""
    job = HarvestJob(spark, root, "IR", run_date, user)
    _, leftover = reconcile.reconcile_rounds(job.expanded_columns, job.t.processed_messages, job.max_retries)
    jid = F.lit(job_control_id) if job_control_id is not None else default_job_id(job)
    return reconcile.dead_letters(leftover, jid, job.run_date_col, user)


def harvest_reconcile_retry(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per expected table: PROCESSED, or DEAD_LETTERED after the bounded rounds.

    The dead letters, one open error per leftover record, are written to
    ``errors`` in ``out_dir``, by default a new folder of the run.
    """
    job = HarvestJob(spark, root, "IR")
    out_dir = out_dir or run_dir(spark, root, "harvest", "reconcile")
    _, leftover = reconcile.reconcile_rounds(job.expanded_columns, job.t.processed_messages, job.max_retries)
    sinks.overwrite_parquet(reconcile.dead_letters(leftover, default_job_id(job), job.run_date_col, job.user), f"{out_dir}/errors")
    expected = reconcile.expected_tables(job.expanded_columns)
    n_records = job.expanded_columns.groupBy("guid").agg(F.count(F.lit(1)).alias("n_records"))
    left = leftover.select("guid").distinct().withColumn("_left", F.lit(True))
    return expected.join(n_records, "guid").join(left, "guid", "left").select(
        "guid", F.when(F.col("_left"), F.lit("DEAD_LETTERED")).otherwise(F.lit("PROCESSED")).alias("status"),
        "n_records")


def errors_acknowledge(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, user: str = USER) -> DataFrame:
    """Open errors whose table was processed become 'P'."""
    t = Tables(spark, root)
    return reconcile.acknowledge(t.error_log, t.processed_messages, F.lit(run_date).cast("date"), user).select(
        "error_log_id", "error_status_cd", "last_update_dt", "last_update_by")


def error_describe(spark: SparkSession, root: str) -> DataFrame:
    """Each logged error with its message and severity."""
    t = Tables(spark, root)
    return reconcile.describe_errors(t.error_log, t.error_codes).select(
        "error_log_id", "error_code", "error_message", "severity")


def harvest_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incremental run counts: catalog tables, distinct replays, processed tables (never summed)."""
    job = HarvestJob(spark, root, "IR")
    return run_counts(job, job.expanded_columns)


def run_counts(job: HarvestJob, expanded: DataFrame) -> DataFrame:
    """Counts of a run whose table records with their columns are ``expanded`` (one row)."""
    n_cat = job.selection().agg(F.count(F.lit(1))).scalar()
    n_rep = tables.open_error_tables(job.t.error_log).agg(F.count(F.lit(1))).scalar()
    processed = reconcile.processed_tables(job.t.processed_messages)
    n_proc = expanded.select("guid").distinct().join(processed, "guid", "left_semi").agg(F.count(F.lit(1))).scalar()
    return job.spark.range(1).select(n_cat.alias("n_catalog_tables"), n_rep.alias("n_replayed"), n_proc.alias("n_processed"))


def harvest_run_outcome(spark: SparkSession, root: str) -> DataFrame:
    """COMP or FAIL, with code and failed stage, for each refresh mode."""
    return HarvestJob(spark, root).outcomes()


def harvest_job_close(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, user: str = USER) -> DataFrame:
    """Started jobs closed with the outcome of their refresh mode."""
    job = HarvestJob(spark, root, run_date=run_date, user=user)
    return reconcile.close_jobs(job.t.harvest_jobs, job.outcomes(), job.run_date_col, user).select(
        "job_control_id", "job_status_cd", "last_update_dt", "last_update_by")


def catalog_watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog's watermark moved to its latest completed FR/IR run."""
    job = HarvestJob(spark, root)
    closed = reconcile.close_jobs(job.t.harvest_jobs, job.outcomes(), job.run_date_col, job.user)
    return reconcile.advance_watermarks(job.t.catalog_watermarks, closed)


def snapshot_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite policy-term, table and column snapshots; read the policy terms back."""
    job = HarvestJob(spark, root, "IR")
    out_dir = out_dir or run_dir(spark, root, "harvest", "snapshots")
    sinks.overwrite_json(job.policy_rules, f"{out_dir}/policy_terms")
    sinks.overwrite_json(job.records, f"{out_dir}/tables")
    sinks.overwrite_json(job.tagged, f"{out_dir}/columns")
    return spark.read.schema(job.policy_rules.schema).json(f"{out_dir}/policy_terms")


def run_refresh(spark: SparkSession, root: str, mode: str, out_dir: str | None = None) -> DataFrame:
    """Run one harvest in ``mode`` and return its tagged column rows (empty when the run failed early).

    Side outputs under ``out_dir``: snapshots, dead letters, acknowledged
    error log, closed jobs and (FR/IR) watermarks.  The run's verdict is
    one driver-side boolean; the table branch is persisted while the
    several outputs that share it are written.
    """
    job = HarvestJob(spark, root, mode)
    out_dir = out_dir or run_dir(spark, root, "harvest", mode.lower())
    ok = job.reached_tagging()
    policy_rules = job.policy_rules.persist()
    expanded = job.expanded_columns.persist()
    try:
        tagged = tables.tag_columns(expanded, job.t.catalog_columns, policy_rules)
        records = job.records if ok else job.records.filter(F.lit(False))
        if not ok:
            tagged = tagged.filter(F.lit(False))
        sinks.overwrite_json(policy_rules, f"{out_dir}/snapshots/policy_terms")
        sinks.overwrite_json(records, f"{out_dir}/snapshots/tables")
        sinks.overwrite_json(tagged, f"{out_dir}/snapshots/columns")
        submitted = expanded if ok else expanded.filter(F.lit(False))
        _, leftover = reconcile.reconcile_rounds(submitted, job.t.processed_messages, job.max_retries)
        letters = reconcile.dead_letters(leftover, default_job_id(job), job.run_date_col, job.user)
        acked = reconcile.acknowledge(job.t.error_log, job.t.processed_messages, job.run_date_col, job.user)
        sinks.overwrite_parquet(acked.unionByName(letters), f"{out_dir}/error_log")
        own = F.col("refresh_mode") == mode
        closed = reconcile.close_jobs(job.t.harvest_jobs.filter(own), job.outcome(mode), job.run_date_col, job.user)
        closed = closed.unionByName(job.t.harvest_jobs.filter(~own))  # jobs of other modes stay as they are
        sinks.overwrite_parquet(closed, f"{out_dir}/harvest_jobs")
        if mode in ("FR", "IR") and job.outcome(mode).first()["status"] == "COMP":
            sinks.overwrite_parquet(reconcile.advance_watermarks(job.t.catalog_watermarks, closed),
                                    f"{out_dir}/catalog_watermarks")
        sinks.overwrite_parquet(run_counts(job, submitted), f"{out_dir}/run_counts")
        result = spark.read.schema(tagged.schema).json(f"{out_dir}/snapshots/columns")
    finally:
        policy_rules.unpersist()
        expanded.unpersist()
    return result


def harvest_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Incremental harvest: tagged columns of tables changed since each catalog's watermark."""
    return run_refresh(spark, root, "IR")


def harvest_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full harvest: tagged columns of the chosen catalogs' tables under selected connections."""
    return run_refresh(spark, root, "FR")


def harvest_adhoc_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ad hoc harvest: tagged columns of the ad hoc search's tables; watermarks untouched."""
    return run_refresh(spark, root, "AH")
