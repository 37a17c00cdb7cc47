"""The delivery queue: order, destinations, drain states and the audit rows.

A drain retries the whole carried-over queue.  Within a project, items go in
``delivery_seq`` order (policy snapshots first, then oldest first); the first
failed classification item blocks the project's later classification items
for the rest of the drain.  Blocking is computed with one aggregate: the
smallest sequence number of a classification item that would fail, per
project; every later classification item is blocked.  No per-project loop
and no window over a whole project are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.functions.text import first_line, is_sensitive_id, split_stamp
from govflow.operators.ordering import blocked_row_number
from govflow.operators.routing import bounded_broadcast

QUEUE_COLUMNS = ("feed_id", "source_file_name", "source_file_received_time", "delivery_module",
                 "delivery_project_id", "split_file_name", "split_time", "split_file_location",
                 "last_delivery_attempt_time", "delivery_reattempt", "failed_desc", "status")
ITEM_KEY = ("feed_id", "delivery_project_id", "split_file_name")
DELIVERED, FAILED, BLOCKED, WITHHELD, UNREGISTERED = "DELIVERED", "FAILED", "BLOCKED", "WITHHELD", "UNREGISTERED"
QUEUED, SUPERSEDED = "QUEUED", "SUPERSEDED"


def item_kind(split_file_name: Column) -> Column:
    return F.when(F.lower(split_file_name).contains("policy_term_treatments"), F.lit("PTT")).otherwise(F.lit("DC"))


def pending_items(queue: DataFrame) -> DataFrame:
    """Distinct queue rows with ``kind`` and per-project ``delivery_seq``."""
    items = queue.select(*QUEUE_COLUMNS).distinct().withColumn("kind", item_kind(F.col("split_file_name")))
    rank = F.when(F.col("kind") == "PTT", F.lit(0)).otherwise(F.lit(1))
    order = [rank, F.col("source_file_received_time"), F.col("source_file_name"), F.col("feed_id"),
             F.col("delivery_project_id"), F.col("split_file_name")]
    block = F.struct(rank.alias("r"), F.date_trunc("day", F.col("source_file_received_time")).alias("d"))
    return blocked_row_number(items, ["delivery_project_id"], block, order, "delivery_seq")


def classification_file(path: Column, module: Column) -> Column:
    """The file that a project's classification splits are delivered to."""
    return F.concat(F.regexp_replace(path, "/+$", ""), F.lit("/"), module, F.lit("_DATA_CLASSIFICATION.csv"))


def destinations(items: DataFrame, reg: DataFrame) -> DataFrame:
    """Where each item is delivered, from the registry's current path and module."""
    r = bounded_broadcast(reg.select(F.col("project_name").alias("_p"), F.col("module_name").alias("_m"),
                                     F.col("delivery_path").alias("_path")))
    j = items.join(r, items.delivery_project_id == r._p, "left")
    base = F.regexp_replace(F.col("_path"), "/+$", "")
    dest = F.when(F.col("kind") == "DC", classification_file(F.col("_path"), F.col("_m"))) \
        .otherwise(F.concat(base, F.lit("/Policy_Term_Treatments.csv")))
    return j.withColumn("registered", F.col("_p").isNotNull()) \
        .withColumn("destination", F.when(F.col("registered"), dest)) \
        .withColumn("dest_bucket", F.when(F.col("registered") & F.col("_path").contains("gs://"),
                                          F.regexp_extract(F.col("_path"), "gs://([^/]*)", 1))) \
        .withColumn("registry_module", F.col("_m")) \
        .drop("_p", "_m", "_path")


def split_facts(dc_rows: DataFrame, sensitive_ids: Sequence[int] = (902,)) -> DataFrame:
    """Per DC feed and project value: row count and whether any row is sensitive."""
    return dc_rows.groupBy("feed_id", "project_name").agg(
        F.count(F.lit(1)).alias("split_rows"),
        F.bool_or(is_sensitive_id(F.col("SECURITY_ELEMENT_ID"), sensitive_ids)).alias("split_sensitive"))


def latest_outcomes(copy_outcomes: DataFrame) -> DataFrame:
    """One answer per feed and project (repeated answers are copies)."""
    return copy_outcomes.groupBy("feed_id", "project_name").agg(
        F.max_by(F.struct("attempted_at", "succeeded", "error_text"), F.col("attempted_at")).alias("o")) \
        .select("feed_id", "project_name", "o.*")


def with_answers(items: DataFrame, reg: DataFrame, facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each item with its destination and what a try gives: ``_withheld``, ``_succeeded``, ``_would_fail``, ``_at`` and ``_err``."""
    d = destinations(items, reg)
    f = facts.select(F.col("feed_id").alias("_ff"), F.col("project_name").alias("_fp"), "split_rows",
                     "split_sensitive")
    o = outcomes.select(F.col("feed_id").alias("_of"), F.col("project_name").alias("_op"),
                        F.col("attempted_at").alias("_at"), F.col("succeeded").alias("_ok"),
                        F.col("error_text").alias("_err"))
    j = (d.join(f, (d.feed_id == f._ff) & (d.delivery_project_id == f._fp) & (d.kind == "DC"), "left")
          .join(o, (d.feed_id == o._of) & (d.delivery_project_id == o._op), "left"))
    is_dc = F.col("kind") == "DC"
    withheld = is_dc & F.coalesce(F.col("split_sensitive"), F.lit(False))
    succeeded = F.coalesce(F.col("_ok"), F.lit(False)) & (~is_dc | (F.coalesce(F.col("split_rows"), F.lit(0)) > 0))
    would_fail = is_dc & F.col("registered") & ~withheld & ~succeeded
    return j.withColumn("_withheld", withheld).withColumn("_succeeded", succeeded) \
        .withColumn("_would_fail", would_fail).drop("_ff", "_fp", "_of", "_op", "_ok")


def drain_states(items: DataFrame, reg: DataFrame, facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Give every pending item one state: DELIVERED, FAILED, BLOCKED, WITHHELD or UNREGISTERED."""
    base = with_answers(items, reg, facts, outcomes)
    is_dc = F.col("kind") == "DC"
    first_fail = base.filter("_would_fail").groupBy(F.col("delivery_project_id").alias("_fp2")) \
        .agg(F.min("delivery_seq").alias("first_failed_seq"))
    s = base.join(first_fail, base.delivery_project_id == first_fail._fp2, "left")
    state = (F.when(~F.col("registered"), F.lit(UNREGISTERED))
             .when(is_dc & (F.col("delivery_seq") > F.col("first_failed_seq")), F.lit(BLOCKED))
             .when(F.col("_withheld"), F.lit(WITHHELD))
             .when(F.col("_succeeded"), F.lit(DELIVERED))
             .otherwise(F.lit(FAILED)))
    tried = F.col("state").isin(DELIVERED, FAILED)
    return (s.withColumn("state", state)
            .withColumn("attempted_at", F.when(tried, F.col("_at")))
            .withColumn("error_text", F.when(tried, F.col("_err")))
            .drop("_at", "_err", "_withheld", "_succeeded", "_would_fail", "_fp2"))


def settle(states: DataFrame, now: Column) -> DataFrame:
    """Queue after the drain: delivered and withheld items leave; failed items are marked for retry."""
    failed = F.col("state") == FAILED
    keep = states.filter(F.col("state").isin(FAILED, BLOCKED, UNREGISTERED, QUEUED))
    return keep.select(
        *[c for c in QUEUE_COLUMNS if c not in ("last_delivery_attempt_time", "delivery_reattempt",
                                                 "failed_desc", "status")],
        F.when(failed, F.coalesce(F.col("attempted_at"), now)).otherwise(F.col("last_delivery_attempt_time"))
        .alias("last_delivery_attempt_time"),
        F.when(failed, F.lit("YES")).otherwise(F.col("delivery_reattempt")).alias("delivery_reattempt"),
        F.when(failed, F.coalesce(first_line(F.col("error_text")), F.lit("NO RESPONSE")))
        .otherwise(F.col("failed_desc")).alias("failed_desc"),
        F.when(failed, F.lit("VALID [DELIVERY FAILED]")).otherwise(F.col("status")).alias("status"))


def history_rows(states: DataFrame) -> DataFrame:
    """History of items that finished: delivered, or withheld for good."""
    done = states.filter(F.col("state").isin(DELIVERED, WITHHELD))
    delivered = F.col("state") == DELIVERED
    return done.select(
        *[c for c in QUEUE_COLUMNS if c not in ("delivery_module", "last_delivery_attempt_time",
                                                 "delivery_reattempt", "failed_desc", "status")],
        F.when(delivered, F.col("delivery_module")).otherwise(F.lit("INVALID")).alias("delivery_module"),
        F.when(delivered, F.col("attempted_at")).alias("last_delivery_attempt_time"),
        F.when(delivered, F.lit("NA")).otherwise(F.lit("NO")).alias("delivery_reattempt"),
        F.when(delivered, F.lit("")).otherwise(F.lit("INVALID POLICY TERM ID")).alias("failed_desc"),
        F.when(delivered, F.lit("VALID [DELIVERED SUCCESSFULLY]")).otherwise(F.lit("FAILED PERMANENTLY"))
        .alias("status"))


def attempt_rows(states: DataFrame, now: Column) -> DataFrame:
    """One attempt record per item the drain tried to copy."""
    tried = states.filter(F.col("state").isin(DELIVERED, FAILED))
    return tried.select(
        "feed_id", "delivery_project_id", "delivery_module", "split_file_name",
        F.coalesce(F.col("attempted_at"), now).alias("delivery_attempt_time"),
        F.when(F.col("state") == DELIVERED, F.lit("PASS")).otherwise(F.lit("FAILED")).alias("status"))


def snapshot_fan_out(snapshots: DataFrame, reg: DataFrame, buckets: int = 64) -> DataFrame:
    """Pair each valid, non-empty snapshot with every ACTIVE registry project.

    Projects are dealt to hash buckets and each snapshot is joined with every
    bucket, so even a registry too large to broadcast is spread over tasks.
    """
    name = F.concat(F.lit("Policy_Term_Treatments_"), split_stamp(F.col("received_at")), F.lit(".csv"))
    snaps = snapshots.select("feed_id", "received_at", F.col("n_data").alias("n_rows"), name.alias("split_file_name"),
                             F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_b"))
    active = reg.filter(F.col("status") == "ACTIVE").select(
        "project_name", "module_name", F.pmod(F.xxhash64("project_name"), F.lit(buckets)).cast("int").alias("_b"))
    return snaps.join(bounded_broadcast(active), "_b").select(
        "feed_id", "project_name", "module_name", "split_file_name", "n_rows", "received_at")
