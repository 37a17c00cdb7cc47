"""Table selection for the three refresh modes, replays, de-duplication and column tagging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.operators.catalog import project_fields
from govflow.operators.ordering import blocked_row_number
from govflow.operators.routing import bounded_broadcast

CONNECTION_PREFIXES = ("AUTO", "BUILD")
FULL_CATALOGS = ("cat-finance", "cat-retail")
AS_OF = dt.datetime(2026, 6, 1)
ADHOC_TYPE = "data_asset"
PROJECT = "dg-core"
SELECTION_COLUMNS = ("request_key", "position", "guid", "name", "catalog_id", "connection_id", "modified_at")


def table_rows(search_rows: DataFrame, kind: str) -> DataFrame:
    """Field-projected table entities of one table search kind."""
    return project_fields(search_rows.filter(F.col("request_kind") == kind))


def select_connections(search_rows: DataFrame, prefixes: Sequence[str] = CONNECTION_PREFIXES) -> DataFrame:
    """Connections whose name starts with one of ``prefixes`` (case-sensitive)."""
    c = search_rows.filter(F.col("request_kind") == "connection_search").select(
        "position", "guid", F.get_json_object("entity", "$.attributes.name").alias("name"),
        F.get_json_object("entity", "$.attributes.wkcGuid").alias("wkc_guid"))
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | F.col("name").startswith(p)
    return c.filter(hit)


def select_full(search_rows: DataFrame, connections: DataFrame,
                catalogs: Sequence[str] = FULL_CATALOGS) -> DataFrame:
    t = table_rows(search_rows, "table_search_full").filter(F.col("catalog_id").isin(*catalogs))
    conn = connections.select(F.col("wkc_guid").alias("connection_id")).filter(F.col("connection_id").isNotNull())
    return t.join(conn.distinct(), "connection_id", "left_semi")


def select_incremental(search_rows: DataFrame, watermarks: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Tables created or modified after their catalog's watermark, up to ``as_of``."""
    return changed_since(table_rows(search_rows, "table_search_incremental"), watermarks, as_of)


def changed_since(t: DataFrame, watermarks: DataFrame, as_of: dt.datetime) -> DataFrame:
    wm = bounded_broadcast(watermarks.select(F.col("catalog_name").alias("catalog_id"),
                                             F.col("last_job_timestamp").alias("_wm")))
    upper = F.lit(as_of).cast("timestamp_ntz")
    def within(c):
        return (F.col(c) > F.col("_wm")) & (F.col(c) <= upper)
    return t.join(wm, "catalog_id").filter(F.coalesce(within("created_at"), F.lit(False))
                                           | F.coalesce(within("modified_at"), F.lit(False))).drop("_wm")


def select_adhoc(search_rows: DataFrame, type_name: str = ADHOC_TYPE) -> DataFrame:
    t = table_rows(search_rows.filter(F.get_json_object("entity", "$.typeName") == type_name), "table_search_adhoc")
    return t


def open_error_tables(errors: DataFrame) -> DataFrame:
    """Distinct table payloads of open errors, from any job."""
    return errors.filter(F.col("error_status_cd") == "E").select("error_column").distinct()


def with_replays(selected: DataFrame, errors: DataFrame) -> DataFrame:
    """Selected tables plus the tables of all open errors (duplicates kept)."""
    sel = selected.select(F.lit("SELECTED").alias("source"), "request_key", F.col("position").cast("long"),
                          "guid", "name")
    rep = open_error_tables(errors).select(
        F.lit("REPLAY").alias("source"), F.lit(None).cast("string").alias("request_key"),
        F.lit(None).cast("long").alias("position"), F.col("error_column.guid").alias("guid"),
        F.col("error_column.displayText").alias("name"))
    return sel.unionByName(rep)


def dedupe_records(union: DataFrame) -> DataFrame:
    """Distinct (guid, name) records with the first global position among their copies.

    Selected rows come first, ordered by request key and position; replays
    follow, ordered by GUID and name.  Positions are numbered from 1.
    """
    src = F.when(F.col("source") == "SELECTED", F.lit(0)).otherwise(F.lit(1))
    block = F.struct(src.alias("s"),
                     F.when(src == 0, F.col("request_key")).otherwise(F.substring(F.coalesce("guid", F.lit("")), 1, 2))
                     .alias("k"),
                     F.when(src == 0, F.floor(F.col("position") / F.lit(65536))).otherwise(F.lit(0)).alias("b"))
    ranked = blocked_row_number(union, [], block, [src, F.col("request_key"), F.col("position"), F.col("guid"),
                                                   F.col("name")], "_order")
    return ranked.groupBy("guid", "name").agg(F.min("_order").cast("long").alias("first_position"),
                                              F.count(F.lit(1)).alias("n_copies"))


def distinct_columns(columns: DataFrame) -> DataFrame:
    """Column listing without stored copies (rows with one column GUID are copies)."""
    return columns.dropDuplicates(["column_guid"])


def expand_columns(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Each table record with its column GUIDs ordered by ordinal, then GUID."""
    cols = distinct_columns(columns).select(F.col("table_guid").alias("guid"), "ordinal", "column_guid")
    per_table = cols.groupBy("guid").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "column_guid"))),
                    lambda x: x["column_guid"]).alias("_cols"))
    j = records.select("guid", "name").join(per_table, "guid", "left")
    c = F.coalesce(F.col("_cols"), F.array().cast("array<string>"))
    return j.select("guid", "name", c.alias("columns"), F.size(c).cast("int").alias("n_columns"))


def tag_columns(expanded: DataFrame, columns: DataFrame, policy_terms: DataFrame, project: str = PROJECT) -> DataFrame:
    """One row per column of the selected tables and distinct assigned term; untagged columns kept."""
    tables = expanded.select(F.col("guid").alias("table_guid")).distinct()
    cols = distinct_columns(columns).join(tables, "table_guid", "left_semi")
    exploded = cols.select("table_guid", "column_guid", "column_name",
                           F.explode_outer(F.array_distinct("term_guids")).alias("term_guid"))
    pt = policy_terms.select(F.col("guid").alias("term_guid"), "policy_term_id", "data_protection_rule")
    return exploded.join(pt, "term_guid", "left").select(
        F.concat(F.lit(project + "."), F.col("table_guid")).alias("table_key"), "column_guid", "column_name",
        "term_guid", "policy_term_id", "data_protection_rule")
