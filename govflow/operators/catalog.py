"""Landed catalog responses: paged searches and detail documents.

Searches are walked from offset 0 in steps of the page limit.  A search ends
after its first short page (complete), or before its first missing or bad
page (incomplete, earlier entities kept).  The walk is computed with
aggregates per search (first bad, first short, first missing page index),
so no search is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAIL_KINDS = ("category", "term", "rule")
# Default field map for table entities: dotted paths into the entity JSON.
TABLE_FIELDS = ("guid", "displayText", "attributes.name", "attributes.catalog_id", "attributes.connection_id",
                "attributes.createTime", "attributes.modificationTime", "attributes.owner")


def _latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the response with the greatest (fetched_at, response_id) per key."""
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("_r")) \
        .select(*keys, "_r.*")


def search_pages(responses: DataFrame) -> DataFrame:
    """Search pages with their grid index ``k`` and page verdicts."""
    pages = responses.filter(F.col("request_kind").contains("search") & F.col("page_offset").isNotNull())
    pages = _latest(pages, ["request_kind", "request_key", "page_offset"])
    on_grid = (F.col("page_limit") > 0) & (F.pmod(F.col("page_offset"), F.col("page_limit")) == 0)
    parsed = F.from_json(F.col("body"), "entities array<string>")
    good = (F.col("http_status") == 200) & F.try_parse_json(F.col("body")).isNotNull()
    return (pages.filter(on_grid)
            .withColumn("k", (F.col("page_offset") / F.col("page_limit")).cast("long"))
            .withColumn("entities", F.when(good, parsed["entities"]))
            .withColumn("good", good)
            .withColumn("short", good & (F.coalesce(F.size("entities"), F.lit(0)) < F.col("page_limit"))))


def search_walk(pages: DataFrame) -> DataFrame:
    """Per search: index of its last page read and whether the search completed."""
    keys = ["request_kind", "request_key"]
    present = pages.select(*keys, "k")
    nxt = present.select(*keys, (F.col("k") + 1).alias("k"))
    gaps = nxt.join(present, keys + ["k"], "left_anti")
    starts = present.groupBy(*keys).agg(F.min("k").alias("_mink")) \
        .select(*keys, F.when(F.col("_mink") > 0, F.lit(0)).alias("k")).filter(F.col("k").isNotNull())
    first_missing = gaps.unionByName(starts).groupBy(*keys).agg(F.min("k").alias("first_missing"))
    verdicts = pages.groupBy(*keys).agg(
        F.min(F.when(~F.col("good"), F.col("k"))).alias("first_bad"),
        F.min(F.when(F.col("short"), F.col("k"))).alias("first_short"),
        F.first("catalog_name", ignorenulls=True).alias("catalog_name"))
    w = verdicts.join(first_missing, keys, "left")
    stop = F.least(F.col("first_missing"), F.col("first_bad"), F.col("first_short"))
    complete = F.col("first_short").isNotNull() & (F.col("first_short") == stop)
    return w.select(*keys, "catalog_name", stop.alias("stop_k"), complete.alias("complete"))


def search_entities(responses: DataFrame) -> DataFrame:
    """One row per entity of the pages each search read, with the search's completeness."""
    pages = search_pages(responses)
    walk = search_walk(pages)
    keys = ["request_kind", "request_key"]
    used = pages.join(walk.select(*keys, "stop_k", "complete"), keys).filter(
        (F.col("k") < F.col("stop_k")) | ((F.col("k") == F.col("stop_k")) & F.col("complete")))
    ents = used.select(*keys, "catalog_name", "page_offset", "complete",
                       F.posexplode("entities").alias("_i", "entity"))
    return ents.select(
        *keys, "catalog_name", (F.col("page_offset") + F.col("_i")).alias("position"),
        F.get_json_object("entity", "$.guid").alias("guid"),
        F.get_json_object("entity", "$.displayText").alias("display_text"),
        "entity", "complete")


def detail_entities(responses: DataFrame) -> DataFrame:
    """One row per detail kind and GUID: the latest response, parsed."""
    d = responses.filter(F.col("request_kind").isin(*DETAIL_KINDS))
    d = _latest(d, ["request_kind", "request_key"])
    entity = F.from_json(F.col("body"), "entity string")["entity"]
    parses = F.try_parse_json(F.col("body")).isNotNull()
    ok = (F.col("http_status") == 200) & parses & entity.isNotNull() & F.ltrim(entity).startswith("{")
    err = F.from_json(F.col("body"), "errorCode string, errorMessage string")
    return d.select(
        "request_kind", F.col("request_key").alias("guid"), ok.alias("ok"),
        F.when(ok, entity).alias("entity"), "http_status",
        F.when(~ok & parses, err["errorCode"]).alias("error_code"),
        F.when(~ok & parses, err["errorMessage"]).alias("error_message"))


def _falsy(text: Column, path: str) -> Column:
    """True for a missing, null, false, zero or empty value; the texts '0' and 'false' are none of these."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("entity"), path, "variant"))
    zero = text.rlike(r"^-?0+(\.0*)?([eE][+-]?\d+)?$")
    return text.isNull() | (text == "") | (~F.coalesce(kind == "STRING", F.lit(False)) & (text.isin("false", "[]", "{}", "null") | zero))


def project_fields(entities: DataFrame, paths: Sequence[str] = TABLE_FIELDS) -> DataFrame:
    """One text column per dotted path (named by its last segment), '' for falsy values.

    ``missing_fields`` lists the last segments of falsy paths in field-map
    order; ``created_at`` / ``modified_at`` parse the ISO 'Z' times.
    """
    out = entities
    names = [p.split(".")[-1] for p in paths]
    for name, p in zip(names, paths):
        raw = F.get_json_object("entity", f"$.{p}")
        out = out.withColumn(f"_raw_{name}", F.when(~_falsy(raw, f"$.{p}"), raw))
    missing = F.filter(F.array(*[F.when(F.col(f"_raw_{n}").isNull(), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    sel = [F.coalesce(F.col(f"_raw_{n}"), F.lit("")).alias(n) for n in names]
    res = out.select(*[c for c in entities.columns if c not in names], *sel, missing.alias("missing_fields"))
    if "createTime" in names:
        res = res.withColumn("created_at", iso_utc(F.col("createTime")))
    if "modificationTime" in names:
        res = res.withColumn("modified_at", iso_utc(F.col("modificationTime")))
    return res


def iso_utc(text: Column) -> Column:
    """ISO text such as 2026-03-01T10:00:00.000Z as a zoneless UTC wall time; null when unparseable."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
