"""The distribution as a stream: registry, queue and deliveries change with each upload.

Uploads count one by one, in the order of landing.  A valid config changes the
registry for those after it.  A feed adds its items to the queue, and if its
header is valid or it is empty, the whole queue is drained.

Replaying every drain would take as many steps as there are uploads times
queued items.  Instead, drains are numbered.  Each item's first drain, the drain
at which an earlier failure of its project blocks it, and the snapshot that
replaces it are then numbers, and its fate follows from comparing them.

Each micro-batch commits its tables to a state store together with its own
number, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govflow.operators import delivery, feeds, routing
from govflow.operators import registry as reg_ops
from govflow.operators.ordering import blocked_running_sum
from govflow.plans import classification
from govflow.plans.delivery import DeliveryJob, enqueued, published
from govflow.plans.distribution import one_per_item
from govflow.session import checkpoint_dir, input_key, shared_dir
from govflow.sources.state import StateStore
from govflow.sources.tables import read_stream

KEY = list(delivery.ITEM_KEY)
COLUMNS = (*KEY, "state", "ended_by", "n_tries")
ITEMS_PER_BLOCK = 4096


def timeline(job: DeliveryJob) -> DataFrame:
    """One row per upload with the drains and valid snapshots up to it, itself included."""
    drains = job.headers.select("feed_id", F.col("status").isin("VALID", "EMPTY").cast("long").alias("drains"))
    snapshots = job.snapshots.select("feed_id", F.lit(1).cast("long").alias("replaces"))
    line = job.arrivals.select("feed_id", "landed_at").join(drains, "feed_id", "left").join(snapshots, "feed_id", "left") \
        .fillna(0, ["drains", "replaces"])
    for value, name in (("drains", "n_drains"), ("replaces", "n_snapshots")):
        line = blocked_running_sum(line, [], F.date_trunc("day", "landed_at"), [F.col("landed_at"), F.col("feed_id")], F.col(value), name)
    return line


def new_items(job: DeliveryJob, history: DataFrame) -> DataFrame:
    """Queue rows that the job's uploads add, each routed by the registry as it was when the upload landed.

    All splits are left in ``job.splits``, and those that this registry refuses in
    ``job.refused``, with the reason.
    """
    landed = job.arrivals.select("feed_id", F.col("landed_at").alias("received_at"))
    version = F.col("then.status") == "ACTIVE"
    splits = reg_ops.in_force(job.facts.join(landed, "feed_id"), history, "then") \
        .withColumn("accepted", F.coalesce(version, F.lit(False))).checkpoint()
    job.splits = splits
    job.refused = splits.where("not accepted or split_sensitive").select(
        "feed_id", "project_name", F.when(F.col("accepted"), "SENSITIVE").otherwise("INVALID_PROJECT").alias("reason"))
    job.routed = splits.where("accepted").select("feed_id", "project_name", "then.module_name", F.lit(routing.ACCEPTED).alias("route"))
    ever = history.where("version.status = 'ACTIVE'").select("project_name", "version.module_name", "version.status").dropDuplicates(["project_name"])
    pairs = delivery.snapshot_fan_out(job.snapshots, ever).drop("module_name", "received_at").join(landed, "feed_id")
    job.fan_out = reg_ops.in_force(pairs, history, "then").where(version).select("*", "then.module_name")
    job.queue = job.t.delivery_queue
    return one_per_item(enqueued(job)).join(job.queue.select(*KEY), KEY, "left_anti")


def earliest_before(items: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the smallest ``value`` among the earlier items of the same project, by ``delivery_seq``."""
    block = F.floor(F.col("delivery_seq") / ITEMS_PER_BLOCK)
    valued = items.withColumn("_value", value).withColumn("_block", block)
    earlier = Window.partitionBy("delivery_project_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = valued.groupBy("delivery_project_id", "_block").agg(F.min("_value").alias("_least")) \
        .withColumn("_before", F.min("_least").over(earlier)).drop("_least")
    inside = Window.partitionBy("delivery_project_id", "_block").orderBy("delivery_seq").rowsBetween(Window.unboundedPreceding, -1)
    return valued.join(blocks, ["delivery_project_id", "_block"]).withColumn(
        name, F.least("_before", F.min("_value").over(inside))).drop("_value", "_block", "_before")


def drained(items: DataFrame, line: DataFrame, history: DataFrame) -> DataFrame:
    """The items after all drains of the timeline: ``state``, ``ended_by`` and ``n_tries``.

    ``items`` come with answers.  Those queued before the timeline have a null ``entered``.
    """
    n_drains = line.agg(F.coalesce(F.max("n_drains"), F.lit(0))).first()[0]
    places = line.select(F.col("feed_id").alias("entered"), (F.col("n_drains") - F.col("drains") + 1).alias("next_drain"), "n_snapshots")
    registered = history.select("project_name", F.col("version.feed_id").alias("entered")).join(places, "entered", "left") \
        .groupBy(F.col("project_name").alias("delivery_project_id")).agg(F.min(F.coalesce("next_drain", F.lit(1))).alias("known_from"))
    snapshots = line.where("replaces = 1").select(
        F.col("n_snapshots").alias("replaced_by"), F.col("feed_id").alias("newer"), (F.col("n_drains") - F.col("drains")).alias("drains_before"))
    opening = snapshots.where("replaced_by = 1").first()
    own = F.col("feed_id") == F.lit(opening.newer if opening else None)  # a snapshot does not replace its own items
    queued = items.join(places, "entered", "left").join(routing.bounded_broadcast(registered), "delivery_project_id", "left") \
        .withColumn("replaced_by", F.when(F.col("kind") == feeds.PTT, F.coalesce(
            F.col("n_snapshots") + 1, F.when(own, 2).otherwise(1)))) \
        .join(routing.bounded_broadcast(snapshots), "replaced_by", "left") \
        .withColumn("entry", F.coalesce("next_drain", F.lit(1))) \
        .withColumn("last", F.coalesce("drains_before", F.lit(n_drains))) \
        .withColumn("first", F.greatest("entry", F.when(F.col("known_from").isNotNull(), F.col("known_from")).otherwise(n_drains + 1)))
    found = earliest_before(queued, F.when(F.col("_would_fail") & (F.col("first") <= n_drains), F.col("first")), "blocked_from")
    blocked_from = F.when(F.col("kind") == feeds.DC, F.coalesce("blocked_from", F.lit(n_drains + 1))).otherwise(n_drains + 1)
    state = (F.when(F.col("entry") > F.col("last"), F.col("state"))
             .when(F.col("first") > F.col("last"), delivery.UNREGISTERED)
             .when(blocked_from <= F.col("first"), delivery.BLOCKED)
             .when(F.col("_withheld"), delivery.WITHHELD)
             .when(F.col("_succeeded"), delivery.DELIVERED)
             .when(blocked_from <= n_drains, delivery.BLOCKED)
             .otherwise(delivery.FAILED))
    tried = (F.col("first") <= F.col("last")) & (blocked_from > F.col("first")) & ~F.col("_withheld")
    tries = F.when(~tried, 0).when(F.col("_succeeded"), 1).otherwise(F.least(F.col("last"), blocked_from - 1) - F.col("first") + 1)
    left = F.col("state").isin(delivery.DELIVERED, delivery.WITHHELD)
    drains = line.where("drains = 1").select(F.col("n_drains").alias("first"), F.col("feed_id").alias("drained_by"))
    ended = found.withColumn("n_tries", F.col("n_tries") + tries).withColumn("tries", tries).withColumn("state", state) \
        .join(routing.bounded_broadcast(drains), "first", "left") \
        .withColumn("ended_by", F.when(left, F.col("drained_by")).otherwise(F.col("newer"))) \
        .withColumn("state", F.when(~left & F.col("newer").isNotNull(), delivery.SUPERSEDED).otherwise(F.col("state")))
    return ended.withColumn("attempted_at", F.when(tried, F.col("_at"))).withColumn("error_text", F.when(tried, F.col("_err"))).select(
        *delivery.QUEUE_COLUMNS, "kind", "delivery_seq", "destination", "attempted_at", "error_text", "state", "ended_by", "n_tries", "tries")


def handle_batch(spark: SparkSession, root: str, arrivals: DataFrame, batch_id: int, store: StateStore,
                 registry: DataFrame | None = None, keep: Callable[[DeliveryJob], None] | None = None) -> None:
    """Take in the uploads of one micro-batch and commit what they change, once.

    ``registry`` is the one to start from, by default the store's.  ``keep`` may
    write more of the job's results.  It is called before they are committed, so
    again if the batch is repeated after a stop.
    """
    done = store.log("batches")
    if done is not None and not done.where(F.col("batch_id") == batch_id).isEmpty():
        return
    job = DeliveryJob(spark, root)
    job.arrivals = arrivals.checkpoint()
    job.lines = job.t.feed_lines.join(routing.bounded_broadcast(job.arrivals.select("feed_id")), "feed_id", "left_semi")
    if registry is not None:
        job.registry = registry
    elif done is not None:
        job.registry = store.state("registry")
    landed = job.arrivals.select("feed_id", "landed_at")
    applied = reg_ops.applied_entries(job.config_entries, reg_ops.validate_configs(job.config_entries)).join(landed, "feed_id") \
        .withColumn("apply_order", F.col("apply_order").withField("t", F.col("landed_at"))).drop("landed_at").checkpoint()
    history = reg_ops.versions(job.registry, applied).checkpoint()
    line = timeline(job).checkpoint()

    job.facts = delivery.split_facts(job.dc_rows, job.sensitive_ids).checkpoint()
    fresh = new_items(job, history).withColumn("entered", F.col("feed_id"))
    if done is None:
        waiting = one_per_item(job.t.delivery_queue).withColumn("state", F.lit(delivery.QUEUED)).withColumn("n_tries", F.lit(0).cast("long"))
    else:
        waiting = store.state("delivery_queue").join(store.state("waiting"), KEY)
    items = waiting.unionByName(fresh, allowMissingColumns=True).fillna({"state": delivery.QUEUED, "n_tries": 0}).checkpoint()
    job.registry = reg_ops.upsert_registry(job.registry, applied).checkpoint()
    # The queue also holds feeds that landed in other batches; only their lines are still to be read.
    older = DeliveryJob(spark, root)
    feed_ids = routing.bounded_broadcast(items.join(job.arrivals, "feed_id", "left_anti").select("feed_id").distinct().checkpoint())
    older.arrivals = job.t.feed_arrivals.join(feed_ids, "feed_id", "left_semi")
    older.lines = job.t.feed_lines.join(feed_ids, "feed_id", "left_semi")
    job.queued_headers = job.headers.unionByName(older.headers)
    facts = job.facts.unionByName(delivery.split_facts(older.dc_rows, job.sensitive_ids).checkpoint())

    numbered = delivery.pending_items(items).select(*KEY, "kind", "delivery_seq")
    answered = delivery.with_answers(items.join(numbered, KEY), job.registry, facts,
                                     delivery.latest_outcomes(job.t.copy_outcomes))
    job.states = drained(answered, line, history).checkpoint()
    published(job, f"{store.folder}/destinations")
    ended = F.col("state").isin(delivery.DELIVERED, delivery.WITHHELD, delivery.SUPERSEDED)
    states = job.states.withColumn("ended_by", F.when(ended, F.col("ended_by"))).checkpoint()
    refused = routing.bounded_broadcast(job.refused.withColumnRenamed("feed_id", "_feed").withColumnRenamed("project_name", "_project"))
    refused_rows = feeds.clean_dc_rows(job.records, job.surplus, "text").join(
        refused, (F.col("feed_id") == F.col("_feed")) & F.col("project_name").eqNullSafe(F.col("_project")))
    if keep is not None:
        keep(job)
    store.commit(
        {"registry": job.registry, "delivery_queue": delivery.settle(states, job.now_col), "waiting": states.where(~ended).select(*KEY, "state", "n_tries")},
        {"items": states.where(ended).select(*COLUMNS), "history": delivery.history_rows(states),
         "attempts": states.where("tries > 0").select(*KEY, "delivery_module", "attempted_at", "state", "tries"),
         "quarantine": classification.rejected_uploads(job).unionByName(refused_rows.select("feed_id", "line_no", "reason", "text")),
         "batches": spark.range(batch_id, batch_id + 1).withColumnRenamed("id", "batch_id")})


def distribution_stream_run(spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all landed uploads through registry, queue and deliveries; one row per item ever queued.

    ``ended_by`` is the upload at which the item left the queue, ``n_tries`` how
    many drains tried to deliver it.  Called again with the same ``state_dir``, it
    goes on after the last upload.  Within a micro-batch, destination files go
    where the registry points at its end.
    """
    checkpoint_dir(spark)
    folder = state_dir or shared_dir(spark, "streams", "distribution", input_key(root))
    store = StateStore(spark, f"{folder}/state")
    query = read_stream(spark, root, "feed_arrivals", max_files_per_trigger).writeStream \
        .foreachBatch(lambda batch, batch_id: handle_batch(spark, root, batch, batch_id, store)) \
        .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    waiting = store.state("waiting").withColumn("ended_by", F.lit(None).cast("long"))
    return store.log("items").unionByName(waiting).select(*COLUMNS)
