"""Policy-term-treatment (PTT) snapshots: pick the newest, compare consecutive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.operators.feeds import PTT
from govflow.operators.ordering import blocked_row_number

# Positions of the treatment fields in a PTT record's values.
TREATMENT_FIELDS = ("SECURITY_CLASS", "SECURITY_CLASS_CATEGORY", "DATA_ELEMENT",
                    "ATTR_1", "ATTR_2", "ATTR_3", "ATTR_4", "ATTR_5", "ATTR_6", "ATTR_7", "ATTR_8", "ATTR_9")


def newest_snapshot(headers: DataFrame) -> DataFrame:
    """One row (or none): the PTT feed with a VALID header and data, latest by (received_at, feed_id)."""
    cand = headers.filter((F.col("kind") == PTT) & (F.col("status") == "VALID") & (F.col("n_data") > 0))
    return cand.agg(F.max_by("feed_id", F.struct("received_at", "feed_id")).alias("feed_id")) \
        .filter(F.col("feed_id").isNotNull())


def snapshot_entries(records: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """Per snapshot and element id (exact text): its treatment values, last listing wins."""
    recs = records.join(snapshot_ids.select("feed_id"), "feed_id", "left_semi")
    return recs.groupBy("feed_id", F.col("values")[0].alias("security_element_id")).agg(
        F.max_by(F.slice(F.col("values"), 2, len(TREATMENT_FIELDS)), F.col("line_no")).alias("treatment"))


def ordered_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots numbered 1.. by (received_at, feed_id)."""
    return blocked_row_number(snapshots.select("feed_id", "received_at"), [],
                              F.date_trunc("month", F.col("received_at")),
                              [F.col("received_at"), F.col("feed_id")], "snap_seq")


def snapshot_diff(entries: DataFrame, ordered: DataFrame) -> DataFrame:
    """ADDED, REMOVED and CHANGED element ids of each snapshot against the one before it."""
    seq = ordered.select("feed_id", "snap_seq")
    cur = entries.join(seq, "feed_id")
    pairs = seq.alias("c").join(seq.alias("p"), F.col("p.snap_seq") == F.col("c.snap_seq") - 1) \
        .select(F.col("c.feed_id").alias("feed_id"), F.col("p.feed_id").alias("prev_feed_id"))
    now = cur.join(pairs, "feed_id").select("feed_id", "prev_feed_id", "security_element_id",
                                           F.col("treatment").alias("_now"))
    before = entries.withColumnRenamed("feed_id", "prev_feed_id").join(pairs, "prev_feed_id") \
        .select("feed_id", "prev_feed_id", "security_element_id", F.col("treatment").alias("_before"))
    # An id may be null: a struct around it is not, and compares equal.
    keyed = [df.withColumn("_id", F.struct("security_element_id")).drop("security_element_id") for df in (now, before)]
    both = keyed[0].join(keyed[1], ["feed_id", "prev_feed_id", "_id"], "full").withColumn(
        "security_element_id", F.col("_id.security_element_id"))
    change = (F.when(F.col("_before").isNull(), F.lit("ADDED"))
              .when(F.col("_now").isNull(), F.lit("REMOVED"))
              .when(~F.col("_now").eqNullSafe(F.col("_before")), F.lit("CHANGED")))
    return both.select("feed_id", "prev_feed_id", "security_element_id", change.alias("change")) \
        .filter(F.col("change").isNotNull())
