"""Harvest reports: freshness, coverage, error trends, backlogs, job summaries, term usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import catalog, reconcile, tables
from govflow.plans.harvest import SELECTION_KIND, HarvestJob
from govflow.sources.tables import Tables

# Fields of a published table message; "val" marks a field for publication.
PUBLISHED_FIELDS = {
    "guid": "val", "name": "val", "owner": "no", "columns": "val",
    "columns.column_guid": "val", "columns.column_name": "val", "columns.data_type": "val",
    "columns.ordinal": "val", "columns.term_guids": "no",
}


def catalog_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog: its watermark, how many of its tables changed since, and whether its searches completed."""
    job = HarvestJob(spark, root, "FR")
    t = tables.table_rows(job.search_rows, "table_search_full").groupBy("catalog_id", "guid") \
        .agg(F.max("modified_at").alias("modified_at"))
    wm = job.t.catalog_watermarks
    j = wm.join(t, wm.catalog_name == t.catalog_id, "left")
    per = j.groupBy("catalog_name", "last_job_timestamp").agg(
        F.count_distinct("guid").alias("n_tables"),
        F.count_distinct(F.when(F.col("modified_at") > F.col("last_job_timestamp"), F.col("guid")))
        .alias("n_changed_since"),
        F.max("modified_at").alias("latest_modified"))
    status = job.search_status.filter(F.col("request_kind") == "table_search_full") \
        .groupBy(F.col("catalog_name").alias("_c")).agg(F.bool_and("complete").alias("_complete"))
    return per.join(status, per.catalog_name == status._c, "left").select(
        "catalog_name", "last_job_timestamp", "n_tables", "n_changed_since", "latest_modified",
        F.coalesce(F.col("_complete"), F.lit(True)).alias("complete"))


def policy_coverage_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per selected table, the share of its columns tagged with at least one policy term."""
    job = HarvestJob(spark, root, "IR")
    tabs = job.expanded_columns.select("guid").distinct()
    cols = tables.distinct_columns(job.t.catalog_columns).select(F.col("table_guid").alias("guid"), "column_guid")
    tagged = job.tagged.filter(F.col("policy_term_id").isNotNull()).select("column_guid").distinct() \
        .withColumn("_tagged", F.lit(True))
    per = tabs.join(cols, "guid", "left").join(tagged, "column_guid", "left").groupBy("guid").agg(
        F.count("column_guid").alias("n_columns"),
        F.count_if(F.coalesce(F.col("_tagged"), F.lit(False))).alias("n_tagged"))
    return per.withColumn("coverage", F.when(F.col("n_columns") > 0,
                                             F.col("n_tagged").cast("double") / F.col("n_columns")))


def error_trend_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Logged harvest errors per day and code, with severity and how many remain open."""
    t = Tables(spark, root)
    d = reconcile.describe_errors(t.error_log, t.error_codes)
    return d.groupBy("error_date", "error_code").agg(
        F.first("severity").alias("severity"),
        F.count(F.lit(1)).alias("n_errors"),
        F.count_if(F.col("error_status_cd") == "E").alias("n_open"),
        F.count_distinct("error_column.guid").alias("n_tables"))


def open_error_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Tables with open harvest errors: how many, which codes, since when, raised by which jobs."""
    t = Tables(spark, root)
    jobs = t.harvest_jobs.select(F.col("job_control_id").alias("_j")).distinct().withColumn("_known", F.lit(True))
    e = t.error_log.filter(F.col("error_status_cd") == "E")
    j = e.join(jobs, e.job_control_id == jobs._j, "left")
    return j.groupBy(F.col("error_column.guid").alias("guid")).agg(
        F.count(F.lit(1)).alias("n_open"),
        F.array_sort(F.collect_set("error_code")).alias("codes"),
        F.min("error_date").alias("first_error"), F.max("error_date").alias("last_error"),
        F.count_distinct("job_control_id").alias("n_jobs"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("job_control_id"))).alias("n_unknown_jobs"))


def harvest_job_report(spark: SparkSession, root: str) -> DataFrame:
    """Harvest runs per refresh mode and status, with their latest run and error counts."""
    t = Tables(spark, root)
    per_job = t.error_log.groupBy("job_control_id").agg(F.count(F.lit(1)).alias("_n"))
    j = t.harvest_jobs.join(per_job, "job_control_id", "left")
    return j.groupBy("refresh_mode", "job_status_cd").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.max("last_run_date").alias("last_run"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_errors"))


def term_usage_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per term GUID: estimated distinct tables and columns carrying it."""
    c = Tables(spark, root).catalog_columns
    e = c.select("table_guid", "column_guid", F.explode("term_guids").alias("term_guid")) \
        .filter(F.col("term_guid").isNotNull() & (F.col("term_guid") != ""))
    return e.groupBy("term_guid").agg(
        F.approx_count_distinct("table_guid", rsd).cast("double").alias("est_tables"),
        F.approx_count_distinct("column_guid", rsd).cast("double").alias("est_columns"))


def column_message_shape(spark: SparkSession, root: str, published: dict | None = None) -> DataFrame:
    """The published message of each processed table: marked fields only, columns nested in order.

    Top-level fields come from the table record; ``columns.x`` fields go
    into a ``columns`` array (ordered by ordinal, then GUID) when
    ``columns`` itself is marked.
    """
    published = published or PUBLISHED_FIELDS
    job = HarvestJob(spark, root, "IR")
    top = [k for k, v in published.items() if v == "val" and "." not in k and k != "columns"]
    nested = [k.split(".", 1)[1] for k, v in published.items() if v == "val" and k.startswith("columns.")]
    with_columns = published.get("columns") == "val" and nested
    found = tables.project_fields(job.search_rows.filter(F.col("request_kind").isin(*SELECTION_KIND.values())))
    names = found.select("guid", "name").union(job.records.select("guid", "name")).distinct()
    owners = found.groupBy("guid").agg(F.max("owner").alias("owner"))
    processed = reconcile.processed_tables(job.t.processed_messages)
    base = processed.join(names, "guid", "left").join(owners, "guid", "left")
    if with_columns:
        cols = tables.distinct_columns(job.t.catalog_columns)
        per = cols.groupBy(F.col("table_guid").alias("guid")).agg(
            F.sort_array(F.collect_list(F.struct("ordinal", "column_guid", *[c for c in nested
                                                                             if c not in ("ordinal", "column_guid")])))
            .alias("_c"))
        base = base.join(per, "guid", "left")
        col_expr = F.transform(F.coalesce(F.col("_c"), F.array()), lambda x: F.struct(*[x[c].alias(c) for c in nested]))
        msg = F.struct(*[F.col(c) for c in top], col_expr.alias("columns"))
    else:
        msg = F.struct(*[F.col(c) for c in top])
    return base.select(F.col("guid").alias("table_guid"), F.to_json(msg).alias("message"))


def catalog_search_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed search: where its walk stopped and whether it completed."""
    return catalog.search_walk(catalog.search_pages(Tables(spark, root).catalog_responses))


def harvest_term_drift(spark: SparkSession, root: str, older=None, newer=None) -> DataFrame:
    """Columns whose policy terms differ between two harvest snapshots, by default the two latest.

    Repeated rows and members, their order, and null or empty members don't
    count.  A column missing from a snapshot has no terms there.
    """
    snapshots = Tables(spark, root).column_snapshots
    if older is None or newer is None:
        latest = [r[0] for r in snapshots.select("snapshot_at").distinct().orderBy(F.desc_nulls_last("snapshot_at")).limit(2).collect()]
        newer = newer or (latest[0] if latest else None)
        older = older or (latest[1] if len(latest) > 1 else newer)
    at = [F.col("snapshot_at").eqNullSafe(F.lit(when).cast("timestamp_ntz")) for when in (older, newer)]
    terms = F.filter(F.col("policy_term_guids"), lambda term: term != "")

    def held(when):
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.when(when, terms)))))

    columns = snapshots.filter(at[0] | at[1]).groupBy("column_guid").agg(
        held(at[0]).alias("before"), held(at[1]).alias("after"), F.bool_or(at[0]).alias("was"), F.bool_or(at[1]).alias("is"),
        F.max(F.when(at[0], F.col("table_guid"))).alias("old_table"), F.max(F.when(at[1], F.col("table_guid"))).alias("new_table"))
    return columns.filter("before <> after").select(
        "column_guid", F.when(F.col("is"), F.col("new_table")).otherwise(F.col("old_table")).alias("table_guid"),
        F.when(~F.col("was"), "NEW").when(~F.col("is"), "DROPPED").otherwise("BOTH").alias("presence"),
        F.array_except("after", "before").alias("added"), F.array_except("before", "after").alias("removed"))
