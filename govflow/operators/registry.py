"""Registry configuration uploads: parse, validate, apply, log changes.

A config upload is a dict literal ``{project: {module: path, FLAG: 'TRUE',
'STATUS': 'ACTIVE'}}``, on one line or spread over several.  It is parsed as
JSON with single quotes allowed, never evaluated: a function call, a
trailing comma, a second dict or any other text makes the file unparseable.
A file applies wholly or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govflow.operators.feeds import CONFIG

STATUS_KEY = "STATUS"
FLAG_VALUES = ("TRUE", "FALSE")
STATUS_VALUES = ("ACTIVE", "INACTIVE")
REGISTRY_FIELDS = ("module_name", "delivery_path", "gate_flag", "status")


def config_texts(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per CONFIG arrival with its whole text (lines joined by newlines).

    A registry config lists delivery projects, so its size is bounded by
    the number of projects; its lines are gathered into one value per file.
    """
    cfg = classified.filter(F.col("kind") == CONFIG).select(
        "feed_id", "file_name", "received_at", "landed_at")
    texts = (lines.join(cfg.select("feed_id"), "feed_id", "left_semi")
             .groupBy("feed_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))),
                                           lambda x: x["text"]), "\n").alias("config_text")))
    return cfg.join(texts, "feed_id", "left")


def config_entries(classified: DataFrame, lines: DataFrame, flag_key: str) -> DataFrame:
    """One row per CONFIG arrival and entry; unparseable files keep one row with null entry.

    Columns: feed_id, file_name, received_at, landed_at, parsed (bool), pos,
    project_name, module_name, delivery_path, flag, status, entry_ok.
    """
    texts = config_texts(classified, lines)
    # Read as the only member of a list: text after the dict then breaks the list.
    members = F.from_json(F.concat(F.lit("["), F.col("config_text"), F.lit("]")), "array<map<string,map<string,string>>>",
                          {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    alone = F.col("config_text").rlike(r"\}\s*$")
    parsed = texts.withColumn("_l", members).withColumn("_m", F.when(alone & (F.size("_l") == 1), F.get("_l", 0)))
    exploded = parsed.select(
        "feed_id", "file_name", "received_at", "landed_at",
        F.col("_m").isNotNull().alias("parsed"),
        F.posexplode_outer(F.map_entries(F.col("_m"))).alias("pos", "_e"))
    inner = F.col("_e.value")
    module = F.get(F.filter(F.map_keys(inner), lambda k: ~k.isin(flag_key, STATUS_KEY)), 0)
    out = exploded.select(
        "feed_id", "file_name", "received_at", "landed_at", "parsed", "pos",
        F.col("_e.key").alias("project_name"),
        module.alias("module_name"),
        F.element_at(inner, module).alias("delivery_path"),
        F.element_at(inner, F.lit(flag_key)).alias("flag"),
        F.element_at(inner, F.lit(STATUS_KEY)).alias("status"),
        F.col("_e").isNotNull().alias("_has_entry"))
    ok = (F.col("module_name").isNotNull()
          & (F.col("flag").isNull() | F.col("flag").isin(*FLAG_VALUES))
          & (F.col("status").isNull() | F.col("status").isin(*STATUS_VALUES)))
    return out.withColumn("entry_ok", F.when(F.col("_has_entry"), ok)).drop("_has_entry")


def validate_configs(entries: DataFrame) -> DataFrame:
    """Per CONFIG arrival: entry count (null when unparseable) and whole-file validity."""
    agg = entries.groupBy("feed_id", "file_name", "received_at", "landed_at").agg(
        F.bool_and("parsed").alias("_parsed"),
        F.count("project_name").alias("_n"),
        F.coalesce(F.bool_and("entry_ok"), F.lit(True)).alias("_all_ok"))
    return agg.select(
        "feed_id", "file_name", "received_at", "landed_at",
        F.when(F.col("_parsed"), F.col("_n")).cast("int").alias("n_entries"),
        (F.col("_parsed") & (F.col("_n") >= 1) & F.col("_all_ok")).alias("valid"))


def applied_entries(entries: DataFrame, validity: DataFrame) -> DataFrame:
    """Entries of valid files as registry rows, with their apply order key."""
    valid_ids = validity.filter("valid").select("feed_id")
    e = entries.join(valid_ids, "feed_id", "left_semi")
    return e.select(
        "feed_id", "project_name", "module_name", "delivery_path",
        F.coalesce(F.col("flag"), F.lit("FALSE")).alias("gate_flag"),
        F.coalesce(F.col("status"), F.lit("ACTIVE")).alias("status"),
        F.col("received_at").alias("entry_dt"), F.col("file_name").alias("filename"),
        F.struct(F.lit(1).alias("stage"), F.col("received_at").alias("t"), F.col("feed_id").alias("f"),
                 F.col("pos").cast("long").alias("p")).alias("apply_order"))


def _with_base(reg: DataFrame, applied: DataFrame) -> DataFrame:
    base = reg.select(
        F.lit(None).cast("long").alias("feed_id"), "project_name", *REGISTRY_FIELDS, "entry_dt", "filename",
        F.struct(F.lit(0).alias("stage"), F.lit(None).cast(applied.schema["entry_dt"].dataType).alias("t"),
                 F.lit(None).cast("long").alias("f"), F.lit(None).cast("long").alias("p")).alias("apply_order"))
    return base.unionByName(applied)


def change_log(reg: DataFrame, applied: DataFrame) -> DataFrame:
    """One row per applied entry: is it new, and which registry fields it changed.

    Rows of one project are few (its base row and its config entries), so a
    window per project compares each entry with the state before it.
    """
    allrows = _with_base(reg, applied)
    w = Window.partitionBy("project_name").orderBy("apply_order")
    prev = {f: F.lag(f).over(w) for f in REGISTRY_FIELDS}
    had_row = F.lag("apply_order").over(w).isNotNull()
    changed = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(prev[f]), F.lit(f)) for f in REGISTRY_FIELDS]),
                       lambda x: x.isNotNull())
    logged = allrows.select(
        "feed_id", "project_name", "apply_order",
        (~had_row).alias("is_new"),
        F.when(~had_row, F.array(*[F.lit(f) for f in REGISTRY_FIELDS])).otherwise(changed).alias("changed_fields"))
    return logged.filter(F.col("apply_order.stage") == 1)


def upsert_registry(reg: DataFrame, applied: DataFrame) -> DataFrame:
    """Registry after applying every valid file in order: the last row per project wins."""
    allrows = _with_base(reg, applied)
    last = allrows.groupBy("project_name").agg(
        F.max_by(F.struct(*REGISTRY_FIELDS, "entry_dt", "filename"), F.col("apply_order")).alias("r"))
    return last.select("project_name", "r.*")


def versions(reg: DataFrame, applied: DataFrame) -> DataFrame:
    """Every row a project ever had: ``project_name``, ``apply_order`` and ``version`` (its fields, and the config that set them)."""
    return _with_base(reg, applied).select("project_name", "apply_order", F.struct("feed_id", *REGISTRY_FIELDS).alias("version"))


def in_force(events: DataFrame, history: DataFrame, name: str) -> DataFrame:
    """Add the version of each event's project that held when it arrived, null if there was none.

    Events have ``project_name``, ``received_at`` and ``feed_id``.  Events and
    versions are sorted together, and each event takes the last version before
    it.  First every day with events gets the version it opens with, then days
    are sorted by themselves, so a project with a large share of all events is
    spread over its days.
    """
    day = F.date_trunc("day", "at").cast("timestamp_ntz").alias("day")
    changes = history.select("project_name", F.col("apply_order.t").alias("at"), F.col("apply_order.f").alias("feed"),
                             F.col("apply_order.p").alias("place"), "version")
    placed = events.select("project_name", F.col("received_at").alias("at"), F.col("feed_id").alias("feed"), F.struct(*events.columns).alias("event"))
    last = F.last("version", ignorenulls=True)

    def before(*group: str) -> Column:
        return last.over(Window.partitionBy(*group).orderBy("at", "feed", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow))

    days = placed.select("project_name", day).distinct().select("project_name", F.col("day").alias("at"), F.lit(True).alias("opens"))
    opening = days.unionByName(changes, allowMissingColumns=True).withColumn("version", before("project_name")).where("opens")
    rows = placed.unionByName(opening.drop("opens"), allowMissingColumns=True).unionByName(changes.where("at is not null"), allowMissingColumns=True)
    found = rows.select("*", day).withColumn("version", before("project_name", "day")).where("event is not null")
    return found.select("event.*", F.col("version").alias(name))
