"""Delivery jobs: queue order, enqueue, supersede, drain and its audit outputs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.functions.text import backup_name
from govflow.operators import delivery, feeds, routing
from govflow.plans.context import FeedJob
from govflow.session import checkpoint_dir, run_dir
from govflow.sources import sinks
from govflow.sources.state import StateStore
from govflow.sources.tables import Tables

DEFAULT_NOW = dt.datetime(2026, 7, 1)


class DeliveryJob(FeedJob):
    def __init__(self, spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, sensitive_ids=(902,)):
        super().__init__(spark, root, sensitive_ids)
        self.now = now

    @property
    def now_col(self):
        return F.lit(self.now).cast("timestamp_ntz")

    @cached_property
    def queue(self) -> DataFrame:
        return self.t.delivery_queue

    @cached_property
    def items(self) -> DataFrame:
        return delivery.pending_items(self.queue)

    @cached_property
    def queued_headers(self) -> DataFrame:
        """Header status of all feeds that the queue may hold."""
        return self.headers

    def records_of(self, items: DataFrame) -> DataFrame:
        """Records of the feeds of some queued items; other feeds' lines are not parsed."""
        queued = routing.bounded_broadcast(items.select("feed_id").distinct())
        return feeds.feed_records(self.queued_headers, self.t.feed_lines.join(queued, "feed_id", "left_semi"))

    @cached_property
    def queued_rows(self) -> DataFrame:
        """Conformed classification rows of the queued feeds."""
        return feeds.clean_dc_rows(self.records_of(self.queue), feeds.overfull_feeds(self.queued_headers))

    @cached_property
    def states(self) -> DataFrame:
        facts = delivery.split_facts(self.queued_rows, self.sensitive_ids)
        outcomes = delivery.latest_outcomes(self.t.copy_outcomes)
        return delivery.drain_states(self.items, self.registry, facts, outcomes)

    @cached_property
    def fan_out(self) -> DataFrame:
        return delivery.snapshot_fan_out(self.snapshots, self.registry)


def queue_pending_order(spark: SparkSession, root: str) -> DataFrame:
    """The carried-over queue in delivery order, numbered per project."""
    return DeliveryJob(spark, root).items.select("feed_id", "delivery_project_id", "split_file_name", "kind",
                                                  "delivery_seq")


def queue_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pending backlog per kind and project, with its files in delivery order."""
    items = DeliveryJob(spark, root).items
    g = items.groupBy("kind", "delivery_project_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(F.struct("delivery_seq", "split_file_name", "split_file_location",
                                             "delivery_reattempt", "delivery_module"))).alias("_l"),
        F.min("source_file_received_time").alias("oldest_received"))
    return g.select("kind", "delivery_project_id", "n_items",
                    F.col("_l.split_file_name").alias("split_file_names"),
                    F.col("_l.split_file_location").alias("locations"),
                    F.col("_l.delivery_reattempt").alias("reattempt_flags"),
                    F.col("_l.delivery_module").alias("modules"), "oldest_received")


def queue_age_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Size and age of the pending backlog per kind and project."""
    job = DeliveryJob(spark, root, now)
    g = job.items.groupBy("kind", "delivery_project_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("delivery_reattempt") == "YES").alias("n_retried"),
        F.min("source_file_received_time").alias("oldest_received"),
        F.max("last_delivery_attempt_time").alias("last_attempt"))
    hours = F.floor(F.timestamp_diff("SECOND", F.col("oldest_received"), job.now_col) / F.lit(3600))
    return g.select("kind", "delivery_project_id", "n_items", "n_retried", "oldest_received",
                    hours.cast("long").alias("age_hours"), "last_attempt")


def queue_wait_quantiles(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail of pending wait in hours, per kind and project."""
    job = DeliveryJob(spark, root, now)
    wait = F.floor(F.timestamp_diff("SECOND", F.col("source_file_received_time"), job.now_col) / F.lit(3600))
    w = job.items.withColumn("_w", wait.cast("long"))
    q = F.percentile_approx("_w", [0.5, 0.9, 0.99], accuracy)
    g = w.groupBy("kind", "delivery_project_id").agg(
        F.count(F.lit(1)).alias("n_items"), q.alias("_q"), F.max("_w").alias("max_wait"))
    return g.select("kind", "delivery_project_id", "n_items", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_wait")


def delivery_destination_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Destination file of each queued split from the registry's current path and module."""
    job = DeliveryJob(spark, root)
    items = job.queue.select(*delivery.QUEUE_COLUMNS).distinct() \
        .withColumn("kind", delivery.item_kind(F.col("split_file_name")))
    return delivery.destinations(items, job.registry).select(
        "feed_id", "delivery_project_id", "split_file_name", "kind", "registered", "destination", "dest_bucket")


def commit_drain(job: DeliveryJob, store: StateStore, state: dict | None = None, log: dict | None = None) -> None:
    """Keep what a drain leaves: the settled queue, history, attempts, split counts and trace, with the tables given."""
    store.commit(
        {"delivery_queue": delivery.settle(job.states, job.now_col), **(state or {})},
        {"history": delivery.history_rows(job.states), "attempts": delivery.attempt_rows(job.states, job.now_col),
         "stats": split_counts(job), "trace": traced(job), **(log or {})})


def delivery_queue_drain(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Retry the whole queue in order; one state per item.  The drain's outputs are kept in a store."""
    job = DeliveryJob(spark, root)
    checkpoint_dir(spark)
    job.states = job.states.checkpoint()
    commit_drain(job, StateStore(spark, state_dir or run_dir(spark, root, "state")))
    return job.states.select(
        "feed_id", "delivery_project_id", "split_file_name", "kind", "delivery_seq", "state", "attempted_at",
        "error_text")


def dc_block_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """Pending DC items held back by an earlier failure of their project in this drain."""
    s = DeliveryJob(spark, root).states.filter(F.col("kind") == "DC")
    return s.select("feed_id", "delivery_project_id", "split_file_name", "delivery_seq",
                    (F.col("state") == delivery.BLOCKED).alias("blocked"))


def queue_settle(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, state_dir: str | None = None) -> DataFrame:
    """The queue left after a drain, which becomes the current one."""
    job = DeliveryJob(spark, root, now)
    return kept_state(spark, root, "delivery_queue", delivery.settle(job.states, job.now_col), state_dir)


def delivery_history_rows(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """History rows for delivered and permanently withheld items, appended to the history."""
    return kept_log(spark, root, "history", delivery.history_rows(DeliveryJob(spark, root).states), state_dir).select(
        "feed_id", "delivery_project_id", "split_file_name", "delivery_module", "last_delivery_attempt_time",
        "delivery_reattempt", "failed_desc", "status")


def delivery_attempt_rows(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW,
                          state_dir: str | None = None) -> DataFrame:
    """One attempt record per item the drain tried, appended to the log of attempts."""
    job = DeliveryJob(spark, root, now)
    return kept_log(spark, root, "attempts", delivery.attempt_rows(job.states, job.now_col), state_dir)


def current_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per destination file, the delivered split a project currently sees."""
    s = DeliveryJob(spark, root).states.filter(F.col("state") == delivery.DELIVERED)
    g = s.groupBy("destination").agg(
        F.max_by(F.struct("feed_id", "delivery_project_id", "split_file_name", "attempted_at"),
                 F.struct("attempted_at", "feed_id")).alias("d"))
    return g.select("destination", "d.feed_id", "d.delivery_project_id", "d.split_file_name", "d.attempted_at")


def ptt_fan_out_complete(spark: SparkSession, root: str) -> DataFrame:
    """Per queued policy snapshot: has every project received it?"""
    return fan_out_progress(DeliveryJob(spark, root).states)


def fan_out_progress(states: DataFrame) -> DataFrame:
    """Per policy snapshot among drained items: how many there are, how many were delivered, and if that is all."""
    g = states.filter(F.col("kind") == "PTT").groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_items"),
                                 F.count_if(F.col("state") == delivery.DELIVERED).alias("n_delivered"))
    return g.withColumn("complete", F.col("n_items") == F.col("n_delivered"))


def project_delivery_health(spark: SparkSession, root: str) -> DataFrame:
    """Per project: drain outcome counts and where its first DC failure stopped delivery."""
    s = DeliveryJob(spark, root).states
    def n(state):
        return F.count_if(F.col("state") == state)
    return s.groupBy("delivery_project_id").agg(
        n(delivery.DELIVERED).alias("n_delivered"), n(delivery.FAILED).alias("n_failed"),
        n(delivery.BLOCKED).alias("n_blocked"), n(delivery.WITHHELD).alias("n_withheld"),
        n(delivery.UNREGISTERED).alias("n_unregistered"),
        F.min(F.when((F.col("state") == delivery.FAILED) & (F.col("kind") == "DC"), F.col("delivery_seq")))
        .alias("first_failed_seq"))


def ptt_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Each valid, non-empty policy snapshot paired with every active project."""
    return DeliveryJob(spark, root).fan_out.select("feed_id", "project_name", "module_name", "split_file_name",
                                                    "n_rows")


def ptt_supersede(spark: SparkSession, root: str) -> DataFrame:
    """Pending items kept after the newest valid snapshot drops older policy items."""
    job = DeliveryJob(spark, root)
    newest = job.snapshots.agg(F.max("received_at").alias("t"))
    items = job.queue.select(*delivery.ITEM_KEY, "source_file_received_time").distinct() \
        .withColumn("kind", delivery.item_kind(F.col("split_file_name")))
    cutoff = newest.scalar()
    keep = (F.col("kind") == "DC") | cutoff.isNull() | (F.col("source_file_received_time") >= cutoff)
    return items.filter(keep).select(*delivery.ITEM_KEY, "kind").distinct()


def split_stats(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Row counts of delivered and of unroutable splits, appended to the statistics."""
    return kept_log(spark, root, "stats", split_counts(DeliveryJob(spark, root)), state_dir)


def split_counts(job: DeliveryJob) -> DataFrame:
    """Row counts of delivered splits and of unroutable splits, named by each split's own feed."""
    arr = job.t.feed_arrivals.select("feed_id", backup_name(F.col("object_name"), F.col("received_at")).alias("file_name"),
                              F.col("received_at").alias("file_received_date"))
    ptt_rows = job.headers.select(F.col("feed_id").alias("_pf"), F.col("n_data").alias("_pn"))
    delivered = job.states.filter(F.col("state") == delivery.DELIVERED)
    delivered = delivered.join(ptt_rows, delivered.feed_id == ptt_rows._pf, "left").select(
        "feed_id", F.concat(F.col("delivery_project_id"), F.lit(":"), F.col("registry_module")).alias("sub_file_name"),
        F.when(F.col("kind") == "DC", F.col("split_rows")).otherwise(F.col("_pn")).cast("long").alias("total_records"),
        F.lit("VALID-SUCCESSFUL").alias("status"))
    rejected = job.dispositions.filter(F.col("disposition").isin("UNKNOWN", "INACTIVE")).select(
        "feed_id", F.coalesce(F.col("project_name"), F.lit("")).alias("sub_file_name"),
        F.col("n_rows").alias("total_records"), F.lit("REJECTED(INVALID)").alias("status"))
    return delivered.unionByName(rejected).join(arr, "feed_id", "left").select(
        "feed_id", "file_name", "sub_file_name", "total_records", "status", "file_received_date")


def sensitive_exposure_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per project: sensitive rows that arrived, what was withheld, and proof none was delivered."""
    job = DeliveryJob(spark, root)
    reg = job.registry.select(F.col("project_name").alias("_rp"))
    disp = job.dispositions.join(reg, job.dispositions.project_name == reg._rp).groupBy("project_name").agg(
        F.sum("n_sensitive_rows").alias("n_sensitive_rows"),
        F.count_if(F.col("disposition") == "SENSITIVE").alias("n_sensitive_splits"))
    st = job.states.filter(F.col("registered")).groupBy(F.col("delivery_project_id").alias("project_name")).agg(
        F.count_if(F.col("state") == delivery.WITHHELD).alias("n_withheld_items"),
        F.count_if((F.col("state") == delivery.DELIVERED) & F.coalesce(F.col("split_sensitive"), F.lit(False)))
        .alias("n_delivered_sensitive"))
    j = disp.join(st, "project_name", "full")
    out = j.select("project_name",
                   F.coalesce("n_sensitive_rows", F.lit(0)).cast("long").alias("n_sensitive_rows"),
                   F.coalesce("n_sensitive_splits", F.lit(0)).cast("long").alias("n_sensitive_splits"),
                   F.coalesce("n_withheld_items", F.lit(0)).cast("long").alias("n_withheld_items"),
                   F.coalesce("n_delivered_sensitive", F.lit(0)).cast("long").alias("n_delivered_sensitive"))
    return out.filter((F.col("n_sensitive_splits") > 0) | (F.col("n_withheld_items") > 0))


def delivery_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of minutes from upload to successful copy, per project."""
    t = FeedJob(spark, root).t
    ok = t.copy_outcomes.filter(F.col("succeeded"))
    arr = t.feed_arrivals.select("feed_id", "received_at")
    minutes = F.floor(F.timestamp_diff("SECOND", F.col("received_at"), F.col("attempted_at")) / F.lit(60))
    lat = ok.join(arr, "feed_id").withColumn("_m", minutes.cast("long"))
    g = lat.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.percentile_approx("_m", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("_m").alias("max_minutes"))
    return g.select("project_name", "n_delivered", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_minutes")


def queue_enqueue(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Queue after adding one item per accepted DC split and per policy fan-out pair; the new queue is kept."""
    return kept_state(spark, root, "delivery_queue", enqueued(DeliveryJob(spark, root)), state_dir)


def kept_state(spark: SparkSession, root: str, name: str, rows: DataFrame, state_dir: str | None) -> DataFrame:
    """Make ``rows`` the current table of a store, by default a new one, and return what it holds."""
    store = StateStore(spark, state_dir or run_dir(spark, root, "state"))
    store.commit({name: rows})
    return store.state(name)


def kept_log(spark: SparkSession, root: str, name: str, rows: DataFrame, state_dir: str | None) -> DataFrame:
    """Append ``rows`` to a table of a store, by default a new one, and return them as written."""
    store = StateStore(spark, state_dir or run_dir(spark, root, "state"))
    store.commit(log={name: rows})
    return store.log(name, latest=True)


def enqueued(job: DeliveryJob) -> DataFrame:
    """The job's queue with an item for each accepted split and each policy fan-out pair of its arrivals."""
    arr = job.classified.select("feed_id", "file_name", "received_at", "bucket")
    dc_splits = routing.split_names(routing.accepted_splits(job.routed), job.arrivals)
    ptt_pairs = job.fan_out.select("feed_id", "project_name", "module_name", "split_file_name")
    new = dc_splits.unionByName(ptt_pairs).join(arr, "feed_id").select(
        "feed_id", F.col("file_name").alias("source_file_name"),
        F.col("received_at").alias("source_file_received_time"),
        F.col("module_name").alias("delivery_module"), F.col("project_name").alias("delivery_project_id"),
        "split_file_name", F.col("received_at").alias("split_time"),
        F.concat(F.lit("gs://"), F.col("bucket"), F.lit("/working/"), F.col("split_file_name"))
        .alias("split_file_location"),
        F.lit(None).cast("timestamp_ntz").alias("last_delivery_attempt_time"),
        F.lit("").alias("delivery_reattempt"), F.lit("").alias("failed_desc"), F.lit("").alias("status"))
    existing = job.queue.select(*delivery.QUEUE_COLUMNS).distinct()
    fresh = new.join(existing.select(*delivery.ITEM_KEY), list(delivery.ITEM_KEY), "left_anti")
    return existing.unionByName(fresh)


def trace_step_rows(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Trace events of feed intake, splitting and delivery, appended to the trace."""
    return kept_log(spark, root, "trace", traced(DeliveryJob(spark, root)), state_dir)


def traced(job: DeliveryJob) -> DataFrame:
    """Trace events of the job's feeds, their splits and its drained queue."""
    stamp = F.concat(F.lit("DGF_"), F.date_format(F.col("received_at"), "yyyy_MM_dd_HH:mm:ss"))
    o = job.outcomes
    arrived = F.when(F.col("kind") == feeds.DC, F.lit("DC FILE IN GCS COMMON BUCKET")) \
        .otherwise(F.lit("POLICY_TERM_TREATMENTS FILE IN GCS COMMON BUCKET"))
    verdict = F.when(F.col("outcome") == "VALID", F.lit("FILE VALIDATED")) \
        .when(F.col("outcome") == "EMPTY", F.lit("FILE NOT PROCESSED")).otherwise(F.lit("FILE REJECTED"))
    feed_steps = o.select("feed_id", "kind", "received_at",
                          F.explode(F.array(arrived, F.lit("CF TRIGGERED"), F.lit("BACKUP TAKEN"), verdict))
                          .alias("step_details")) \
        .withColumn("project_name", F.lit(None).cast("string"))
    ingest = dc_ingest_rows(job).filter(F.col("level") == "SPLIT")
    split_steps = ingest.join(job.arrivals.select("feed_id", "received_at"), "feed_id").select(
        "feed_id", F.lit(feeds.DC).alias("kind"), "received_at", "project_name",
        F.explode(F.when(F.col("outcome") == "REJECTED_PROJECT",
                         F.array(F.lit("FILE IS SPLIT"), F.lit("FILE REJECTED")))
                  .otherwise(F.array(F.lit("FILE IS SPLIT")))).alias("step_details"))
    arr_t = job.arrivals.select(F.col("feed_id").alias("_af"), F.col("received_at").alias("_ar"))
    s = job.states.filter(F.col("state").isin(delivery.DELIVERED, delivery.WITHHELD, delivery.FAILED))
    item_steps = s.join(arr_t, s.feed_id == arr_t._af, "left").select(
        "feed_id", "kind", F.coalesce(F.col("_ar"), F.col("source_file_received_time")).alias("received_at"),
        F.col("delivery_project_id").alias("project_name"),
        F.when(F.col("state") == delivery.DELIVERED, F.lit("FILE MOVED TO TARGETED BUCKET"))
        .otherwise(F.lit("FILE NOT PROCESSED")).alias("step_details"))
    allsteps = feed_steps.unionByName(split_steps).unionByName(item_steps)
    return allsteps.select("feed_id", "project_name", "step_details",
                           F.concat(F.lit("DGF_SPLIT_"), F.col("kind")).alias("step_code"),
                           stamp.alias("job_id"), F.col("step_details").alias("comments"))


def dc_ingest_rows(job: FeedJob) -> DataFrame:
    """Feed-level and split-level outcome rows of every DC upload."""
    o = job.outcomes.filter(F.col("kind") == feeds.DC)
    feed_rows = o.filter(F.col("outcome") != "VALID").select(
        "feed_id", F.lit("FEED").alias("level"), F.lit(None).cast("string").alias("project_name"),
        F.when(F.col("outcome") == "INVALID", F.lit("INVALID_HEADER")).otherwise(F.col("outcome")).alias("outcome"),
        F.col("n_data").alias("n_rows"))
    splits = job.routed.groupBy("feed_id", "project_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("route").alias("_route"))
    split_rows = splits.select(
        "feed_id", F.lit("SPLIT").alias("level"), "project_name",
        F.when(F.col("_route") == routing.ACCEPTED, F.lit("QUEUED")).otherwise(F.lit("REJECTED_PROJECT"))
        .alias("outcome"), "n_rows")
    return feed_rows.unionByName(split_rows)


def dc_feed_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Take DC uploads from arrival to queued splits; returns feed- and split-level outcomes.

    The side outputs are written to ``out_dir``, by default a new folder of
    the run: raw archive, ledger, split files, quarantine, queue state,
    history, attempts, stats and trace.  Every side output is overwritten by batch
    content, so replaying the same arrivals leaves the same files.
    """
    job = DeliveryJob(spark, root)
    rows = dc_ingest_rows(job)
    write_side_outputs(spark, root, out_dir or run_dir(spark, root, "ingest", "dc"), "dc")
    return rows


def write_side_outputs(spark: SparkSession, root: str, out_dir: str, kind: str) -> DeliveryJob:
    """Write the intake and drain side outputs of one batch of arrivals; returns the job with the drained queue.

    New splits are queued before the drain.  Policy snapshots first drop the
    queued policy items that are older than the newest of them.  Classification
    uploads have a folder each in archive and quarantine; otherwise feeds share
    files there.
    """
    from govflow.plans import classification
    job = DeliveryJob(spark, root)
    archive, quarantine = feeds.archive_rows(job.classified, job.lines), classification.quarantine_lines(job)
    if kind == "dc":
        sinks.overwrite_parquet(archive, f"{out_dir}/archive", ["kind", "feed_id"])
    else:
        sinks.add_rows(archive, f"{out_dir}/archive", ["feed_id", "line_no"], "kind")
    sinks.overwrite_parquet(feeds.feed_ledger(job.headers), f"{out_dir}/ledger")
    if kind == "dc":
        classification.dc_split_write(spark, root, f"{out_dir}/splits").count()
        sinks.overwrite_parquet(quarantine, f"{out_dir}/quarantine", ["reason", "feed_id"])
    else:
        sinks.add_rows(quarantine, f"{out_dir}/quarantine", ["feed_id", "line_no", "reason"], "reason")
    queue = enqueued(job)
    if kind == "ptt":
        newest = job.snapshots.agg(F.max("received_at")).scalar()
        queue = queue.filter((delivery.item_kind(F.col("split_file_name")) == feeds.DC) | newest.isNull()
                             | (F.col("source_file_received_time") >= newest))
    sinks.overwrite_parquet(queue, f"{out_dir}/queue_enqueued")
    job.queue = spark.read.parquet(f"{out_dir}/queue_enqueued")
    job.states = job.states.checkpoint()  # all that follows starts from it
    sinks.overwrite_parquet(delivery.settle(job.states, job.now_col), f"{out_dir}/queue")
    sinks.overwrite_parquet(delivery.history_rows(job.states), f"{out_dir}/history")
    sinks.overwrite_parquet(delivery.attempt_rows(job.states, job.now_col), f"{out_dir}/attempts")
    sinks.overwrite_parquet(split_counts(job), f"{out_dir}/stats")
    sinks.overwrite_parquet(traced(job), f"{out_dir}/trace")
    return job


def ptt_feed_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per policy snapshot upload: its intake outcome, data rows and fan-out size."""
    job = DeliveryJob(spark, root)
    o = job.outcomes.filter(F.col("kind") == feeds.PTT)
    pairs = job.fan_out.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_n"))
    outcome = (F.when(F.col("outcome") == "INVALID", F.lit("INVALID_HEADER"))
               .when((F.col("outcome") == "VALID") & (F.col("n_data") == 0), F.lit("HEADER_ONLY"))
               .when(F.col("outcome") == "VALID", F.lit("FANNED_OUT"))
               .otherwise(F.col("outcome")))
    res = o.join(pairs, "feed_id", "left").select(
        "feed_id", outcome.alias("outcome"), F.col("n_data").alias("n_rows"),
        F.when(outcome == "FANNED_OUT", F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("n_targets"))
    out_dir = out_dir or run_dir(spark, root, "ingest", "ptt")
    drained = write_side_outputs(spark, root, out_dir, "ptt")
    staged = job.records.join(routing.bounded_broadcast(job.snapshots.select("feed_id")), "feed_id", "left_semi")
    sinks.add_rows(staged, f"{out_dir}/staged", ["feed_id", "line_no"])
    sinks.overwrite_parquet(fan_out_progress(drained.states), f"{out_dir}/release")
    return res


def ptt_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Element ids added, removed or changed by each policy snapshot against the one before it."""
    from govflow.operators import snapshots
    job = DeliveryJob(spark, root)
    ordered = snapshots.ordered_snapshots(job.snapshots)
    entries = snapshots.snapshot_entries(job.records, job.snapshots)
    return snapshots.snapshot_diff(entries, ordered)


def delivery_publish(spark: SparkSession, root: str, out_dir: str | None = None, max_tries: int = 3) -> DataFrame:
    """Copy each deliverable item's rows to its project's destination file; one outcome per item.

    A destination's name carries no time, so it holds the item delivered last
    in the end, and only that one is written: headless CSV lines in source
    order under ``destination=<name>``, a large item as several part files.  A
    destination that can't be written after ``max_tries`` doesn't hold back the
    others.  Outcomes are 1 delivered, 0 failed (the answer was a failure, the
    write failed, or there were no rows to copy) and 2 withheld for a sensitive
    id; ``n_rows`` counts the rows of delivered items.
    """
    job = DeliveryJob(spark, root)
    tried = published(job, out_dir or run_dir(spark, root, "publish"), max_tries)
    delivered = tried.filter(F.col("state") == delivery.DELIVERED)
    counts = copied_rows(job, delivered).groupBy(*delivery.ITEM_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    found = tried.join(counts, list(delivery.ITEM_KEY), "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    outcome = F.when(F.col("state") == delivery.WITHHELD, 2).when(n_rows > 0, 1).otherwise(0)
    return found.select(*delivery.ITEM_KEY, "kind", "delivery_seq", "destination", outcome.alias("outcome"),
                        n_rows.alias("n_rows"))


def copied_rows(job: DeliveryJob, items: DataFrame) -> DataFrame:
    """The rows that each item brings to its destination file: ``record``, in the order of ``line_no``."""
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    records = job.records_of(items)
    dc = feeds.clean_dc_rows(records, feeds.overfull_feeds(job.queued_headers)).select("feed_id", "project_name", "line_no", F.to_csv(F.struct(
        "PHYSICAL_NM", "ELEMENT_NM", "COLUMN_NM", "SECURITY_ELEMENT_ID"), options).alias("record"))
    ptt = records.filter(F.col("kind") == feeds.PTT).select("feed_id", "line_no", F.to_csv(F.struct(
        *[F.col("values")[i].alias(c) for i, c in enumerate(feeds.PTT_COLUMNS)]), options).alias("record"))
    classified = items.filter(F.col("kind") == feeds.DC).withColumn("project_name", F.col("delivery_project_id"))
    return classified.join(dc, ["feed_id", "project_name"]).drop("project_name").unionByName(
        items.filter(F.col("kind") == feeds.PTT).join(ptt, "feed_id"))


def published(job: DeliveryJob, out_dir: str, max_tries: int = 3) -> DataFrame:
    """Copy the job's deliverable items to their destination files under ``out_dir``; returns the items tried or withheld.

    Each destination holds the item delivered last, so only the feeds of those
    are read.  Items whose destination can't be written are FAILED from then on,
    here and in the job's states.
    """
    tried = job.states.filter(F.col("state").isin(delivery.DELIVERED, delivery.FAILED, delivery.WITHHELD)).select(
        *delivery.ITEM_KEY, "kind", "delivery_seq", "destination", "attempted_at", "state").checkpoint()
    delivered = tried.filter(F.col("state") == delivery.DELIVERED)
    last = delivered.groupBy("destination").agg(F.max_by(F.struct(*delivery.ITEM_KEY), F.struct(
        "attempted_at", *delivery.ITEM_KEY)).alias("item")).select("destination", "item.*")
    final = delivered.join(last, ["destination", *delivery.ITEM_KEY], "left_semi").checkpoint()
    rows = copied_rows(job, routing.bounded_broadcast(final)).select("destination", "line_no", "record")
    unwritable = sinks.write_all_possible(rows, out_dir, "destination", "line_no", max_tries)
    if unwritable:
        lost = (F.col("state") == delivery.DELIVERED) & F.col("destination").isin(unwritable)
        job.states = job.states.withColumn("state", F.when(lost, delivery.FAILED).otherwise(F.col("state"))) \
            .withColumn("error_text", F.when(lost, "NOT WRITTEN").otherwise(F.col("error_text")))
        tried = tried.withColumn("state", F.when(lost, delivery.FAILED).otherwise(F.col("state")))
    return tried


def delivery_retry_backoff(spark: SparkSession, root: str, base_delay: dt.timedelta = dt.timedelta(hours=1),
                           max_delay: dt.timedelta = dt.timedelta(days=7), max_failures: int = 10) -> DataFrame:
    """Per failed item still queued: drains it has failed, when it is next due, and whether it is stuck.

    The delay doubles with each failure up to ``max_delay``.  The log may lack an
    item's tries; being marked for another attempt counts as one failure.
    """
    t = Tables(spark, root)
    key = list(delivery.ITEM_KEY)
    items = t.delivery_queue.filter(F.col("delivery_reattempt") == "YES").groupBy(*key).agg(
        F.max("last_delivery_attempt_time").alias("last_try"))
    tries = t.delivery_attempts.filter(F.col("status") == "FAILED").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.max("delivery_attempt_time").alias("last_logged"))
    same = [items[c].eqNullSafe(tries[c]) for c in key]
    joined = items.join(tries, same, "left").select(
        *[items[c] for c in key], F.greatest(F.coalesce("n", F.lit(1)), F.lit(1)).cast("long").alias("n_failed"),
        F.greatest("last_logged", "last_try").alias("last_failed_at"))
    seconds = F.least(F.lit(base_delay.total_seconds()) * F.pow(F.lit(2.0), F.col("n_failed") - 1),
                      F.lit(max_delay.total_seconds()))
    due = F.col("last_failed_at") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return joined.select(*key, "n_failed", "last_failed_at", due.alias("next_due_at"),
                         (F.col("n_failed") >= max_failures).alias("stuck"))
