"""Registry, routing of classification rows, sensitive gate and splits.

The registry (``targets``) is one row per project and is small by nature: it
has one row per delivery project.  It is broadcast only after its row count
is compared with a bound; above the bound the join shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.functions.text import is_sensitive_id, split_stamp

ACCEPTED = "ACCEPTED"
INVALID_PROJECT = "INVALID PROJECT ID"
REGISTRY_BROADCAST_MAX_ROWS = 1_000_000


def flag_column(targets: DataFrame) -> str:
    """Name of the registry's sensitive-gate flag column (``..._902_flag``)."""
    for name in targets.columns:
        if name.lower().endswith("_902_flag"):
            return name
    raise ValueError("registry has no *_902_flag column")


def registry(targets: DataFrame) -> DataFrame:
    """One row per project: exact duplicates collapsed, defaults applied.

    Status null means ACTIVE and a null flag means FALSE.  Should a project
    still have conflicting rows, the newest ``entry_dt`` (then file name)
    wins, so joins never multiply rows.
    """
    flag = flag_column(targets)
    t = targets.distinct().select(
        "project_name", "module_name", "delivery_path",
        F.coalesce(F.col(flag), F.lit("FALSE")).alias("gate_flag"),
        F.coalesce(F.col("status"), F.lit("ACTIVE")).alias("status"),
        "entry_dt", "filename")
    latest = t.groupBy("project_name").agg(
        F.max_by(F.struct(*[c for c in t.columns if c != "project_name"]),
                 F.struct("entry_dt", "filename")).alias("r"))
    return latest.select("project_name", "r.*")


def bounded_broadcast(df: DataFrame, max_rows: int = REGISTRY_BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def route_rows(rows: DataFrame, reg: DataFrame) -> DataFrame:
    """Route each conformed DC row: ACCEPTED for an exact ACTIVE project match."""
    r = bounded_broadcast(reg.select(F.col("project_name").alias("_p"), F.col("module_name").alias("_m"),
                                     F.col("status").alias("_s")))
    j = rows.join(r, rows.project_name == r._p, "left")
    accepted = F.col("_p").isNotNull() & (F.col("_s") == "ACTIVE")
    return j.withColumn("route", F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(INVALID_PROJECT))) \
        .withColumn("module_name", F.when(accepted, F.col("_m"))) \
        .drop("_p", "_m", "_s")


def split_dispositions(rows: DataFrame, reg: DataFrame, sensitive_ids: Sequence[int] = (902,)) -> DataFrame:
    """Per feed and project value: UNKNOWN, INACTIVE, SENSITIVE or DELIVERABLE, with row counts."""
    groups = rows.groupBy("feed_id", "project_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_sensitive_id(F.col("SECURITY_ELEMENT_ID"), sensitive_ids)).alias("n_sensitive_rows"))
    r = bounded_broadcast(reg.select(F.col("project_name").alias("_p"), F.col("status").alias("_s")))
    j = groups.join(r, groups.project_name == r._p, "left")
    return j.select(
        "feed_id", "project_name",
        F.when(F.col("_p").isNull(), F.lit("UNKNOWN"))
         .when(F.col("_s") == "INACTIVE", F.lit("INACTIVE"))
         .when(F.col("n_sensitive_rows") > 0, F.lit("SENSITIVE"))
         .otherwise(F.lit("DELIVERABLE")).alias("disposition"),
        "n_rows", "n_sensitive_rows")


def gate_splits(routed: DataFrame, reg: DataFrame, sensitive_ids: Sequence[int] = (902,),
                honor_flag: bool = False) -> DataFrame:
    """Per accepted split: whether it holds a sensitive id and whether it is WITHHELD."""
    acc = routed.filter(F.col("route") == ACCEPTED)
    groups = acc.groupBy("feed_id", "project_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(is_sensitive_id(F.col("SECURITY_ELEMENT_ID"), sensitive_ids)).alias("has_sensitive"))
    r = bounded_broadcast(reg.select(F.col("project_name").alias("_p"), F.col("gate_flag").alias("_f")))
    j = groups.join(r, groups.project_name == r._p, "left")
    withheld = F.col("has_sensitive") & (F.lit(not honor_flag) | (F.col("_f") == "TRUE"))
    return j.select("feed_id", "project_name", "n_rows", "has_sensitive",
                    F.when(withheld, F.lit("WITHHELD")).otherwise(F.lit("PASSED")).alias("outcome"))


def split_names(splits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Accepted splits (``feed_id, project_name, module_name``) with their file name."""
    times = arrivals.select("feed_id", "received_at")
    return splits.join(times, "feed_id").select(
        "feed_id", "project_name", "module_name",
        F.concat(F.col("module_name"), F.lit("_DATA_CLASSIFICATION_"), split_stamp(F.col("received_at")),
                 F.lit(".csv")).alias("split_file_name"))


def accepted_splits(routed: DataFrame) -> DataFrame:
    """One row per feed and accepted project."""
    return routed.filter(F.col("route") == ACCEPTED).select("feed_id", "project_name", "module_name").distinct()
