"""Reports over the arrival records themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_uploads(arrivals: DataFrame) -> DataFrame:
    """Objects uploaded more than once under the exact same bucket and name."""
    return (arrivals.groupBy("bucket", "object_name")
            .agg(F.count(F.lit(1)).alias("n_uploads"),
                 F.sort_array(F.collect_list("feed_id")).alias("feed_ids"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 (F.min("byte_size") == F.max("byte_size")).alias("same_size"))
            .filter(F.col("n_uploads") >= 2))


def late_arrivals(classified: DataFrame, max_delay_seconds: int = 86400) -> DataFrame:
    """Uploads whose arrival record landed more than ``max_delay_seconds`` late.

    ``overtaken`` counts uploads received later but landed earlier.  Uploads
    are counted per hour of receipt and hour of landing.  A late upload adds
    up whole pairs of hours inside its window and looks at single uploads only
    in the two hours at the window's edges.
    """
    exact_delay = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("landed_at"))

    def hour(column: str) -> Column:
        return F.date_trunc("hour", F.col(column))

    late = classified.filter(exact_delay > F.lit(max_delay_seconds * 1_000_000)).select(
        "feed_id", "kind", "received_at", "landed_at",
        F.floor(exact_delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"))
    window = late.select(F.col("feed_id").alias("_late_id"), F.col("received_at").alias("_lr"), F.col("landed_at").alias("_ll"),
                         hour("received_at").alias("_first"), hour("landed_at").alias("_last"))
    times = classified.select(F.col("received_at").alias("_or"), F.col("landed_at").alias("_ol"),
                              hour("received_at").alias("_hr"), hour("landed_at").alias("_hl"))
    blocks = times.groupBy(F.to_date("_hr").alias("_day"), "_hr", "_hl").agg(F.count(F.lit(1)).alias("_n"))
    whole = (window.withColumn("_day", F.explode(F.sequence(F.to_date("_first"), F.to_date("_last")))).join(blocks, "_day")
             .filter((F.col("_hr") > F.col("_first")) & (F.col("_hl") < F.col("_last"))).select("_late_id", "_n"))
    inside = (F.col("_or") > F.col("_lr")) & (F.col("_ol") < F.col("_ll"))
    received = window.join(times, F.col("_hr") == F.col("_first")).filter(inside)
    landed = window.join(times, F.col("_hl") == F.col("_last")).filter(inside & (F.col("_hr") > F.col("_first")))
    edges = received.unionByName(landed).select("_late_id", F.lit(1).cast("long").alias("_n"))
    counts = whole.unionByName(edges).groupBy("_late_id").agg(F.sum("_n").alias("overtaken"))
    return (late.join(counts, late.feed_id == counts._late_id, "left")
            .select("feed_id", "kind", "received_at", "landed_at", "delay_seconds",
                    F.coalesce(F.col("overtaken"), F.lit(0)).cast("long").alias("overtaken")))
