"""Feed intake: classify uploads, validate headers, read and conform records.

An upload is one row of ``feed_arrivals``; its records are rows of
``feed_lines`` (line 0 is the CSV header).  Each record is bound by its own
file's header, so files whose columns come in a different order or case give
the same conformed rows.  All work is columnar: the header of each feed is
reduced to a permutation array, and data records are projected through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.functions.csv import count_cells, split_record
from govflow.functions.text import backup_name, base_name
from govflow.operators.routing import bounded_broadcast

# Output names of a classification (DC) feed, in contract order.
DC_COLUMNS = ("projectName", "PHYSICAL_NM", "ELEMENT_NM", "COLUMN_NM", "SECURITY_ELEMENT_ID")
# Columns of a policy-term-treatments (PTT) snapshot, in contract order.
PTT_COLUMNS = ("SECURITY_ELEMENT_ID", "SECURITY_CLASS", "SECURITY_CLASS_CATEGORY", "DATA_ELEMENT",
               "ATTR_1", "ATTR_2", "ATTR_3", "ATTR_4", "ATTR_5", "ATTR_6", "ATTR_7", "ATTR_8", "ATTR_9")

DEFAULT_PREFIX = "inbound/dgf/"
# Working folders whose copies of feeds must never be processed again.
DEFAULT_EXCLUDED = ("backup/", "working/", "manual/", "transfer/", "failed/")

DC, PTT, CONFIG, EXCLUDED, UNKNOWN = "DC", "PTT", "CONFIG", "EXCLUDED", "UNKNOWN"


def kind_of(object_name: Column, prefix: str = DEFAULT_PREFIX,
            excluded: Sequence[str] = DEFAULT_EXCLUDED) -> Column:
    """Feed kind from the object name; the first matching rule wins."""
    lower = F.lower(object_name)
    in_excluded = F.lit(False)
    for folder in excluded:
        in_excluded = in_excluded | object_name.contains(folder)
    feed_like = object_name.contains("data_classification") | lower.contains("policy_term_treatments")
    return (F.when(in_excluded & feed_like, F.lit(EXCLUDED))
            .when(object_name.contains(prefix + "data_classification"), F.lit(DC))
            .when(lower.contains("policy_term_treatments"), F.lit(PTT))
            .when(lower.contains("target_bucket"), F.lit(CONFIG))
            .otherwise(F.lit(UNKNOWN)))


def classify_arrivals(arrivals: DataFrame, prefix: str = DEFAULT_PREFIX,
                      excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Every arrival with its base ``file_name`` and ``kind``; other columns kept."""
    return arrivals.withColumn("file_name", base_name(F.col("object_name"))) \
        .withColumn("kind", kind_of(F.col("object_name"), prefix, excluded))


def line_stats(lines: DataFrame) -> DataFrame:
    """Per feed: number of lines, of data lines, most cells in a data line, and the header text.

    The numbers are one hash aggregation with map-side combine, so a feed
    holding a large share of all lines costs no more than its partial
    aggregates.  The header text comes from the line-0 rows alone (one per
    feed), so only those few rows reach the text aggregate.
    """
    counts = lines.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line_no") >= 1).alias("n_data"),
        F.max(F.when(F.col("line_no") >= 1, count_cells(F.col("text")))).alias("most_cells"))
    header = lines.filter(F.col("line_no") == 0).groupBy("feed_id") \
        .agg(F.max("text").alias("header_text"))
    return counts.join(header, "feed_id", "left")


def expected_table(spark) -> DataFrame:
    """Lower-cased expected header names per feed kind (a two-row lookup)."""
    return spark.createDataFrame(
        [(DC, [c.lower() for c in DC_COLUMNS]), (PTT, [c.lower() for c in PTT_COLUMNS])],
        "kind string, expected array<string>")


def validate_headers(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Header status of every DC and PTT arrival.

    EMPTY: no lines, or one empty line.  VALID: exactly as many names as
    expected and every expected name present ignoring case and order.
    Otherwise INVALID.  Also returns ``perm``: for each expected column, the
    0-based position of the matching header name; and ``has_surplus``: whether a
    data line has more cells than the header.
    """
    feeds = classified.filter(F.col("kind").isin(DC, PTT)) \
        .select("feed_id", "kind", "received_at", "object_name", "bucket", "file_name")
    expected = F.broadcast(expected_table(classified.sparkSession))
    stats = line_stats(lines)
    joined = feeds.join(expected, "kind").join(stats, "feed_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    empty = (n_lines == 0) | ((n_lines == 1) & (F.col("header_text") == F.lit("")))
    named = joined.select(
        "*", empty.alias("_empty"),
        F.when(~empty, F.transform(split_record(F.col("header_text")), lambda c: F.lower(c))).alias("_lower"))
    valid = (F.size("_lower") == F.size("expected")) & (F.size(F.array_except("expected", "_lower")) == 0)
    judged = named.select(
        "*",
        F.when(F.col("_empty"), F.lit("EMPTY")).when(valid, F.lit("VALID")).otherwise(F.lit("INVALID"))
        .alias("status"))
    return judged.select(
        "feed_id", "kind", "received_at", "object_name", "bucket", "file_name", "status",
        F.when(F.col("_empty"), F.lit(0)).otherwise(F.size("_lower")).cast("int").alias("n_columns"),
        F.when(F.col("status") == "VALID",
               F.transform("expected", lambda e: F.array_position(F.col("_lower"), e).cast("int") - 1))
        .alias("perm"),
        F.coalesce(F.col("n_data"), F.lit(0)).cast("long").alias("n_data"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.col("most_cells") > F.size("_lower"), F.lit(False)).alias("has_surplus"))


def feed_records(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Data records of VALID feeds, cells bound by their own file's header.

    The header statuses (one row per feed) are broadcast after a row-count
    comparison, so the lines are split where they are read, with no shuffle.

    ``values`` holds the cells in expected-column order (missing cells of a
    short record are null); ``surplus`` marks a record with more cells than
    its header.  ``text`` is the record as uploaded.  Most records are complete
    and in the expected order, and their cells are taken as they are.
    """
    in_order = F.col("perm") == F.sequence(F.lit(0), F.col("n_columns") - 1)
    valid = bounded_broadcast(
        headers.filter(F.col("status") == "VALID").select("feed_id", "kind", "n_columns", "perm", in_order.alias("in_order")))
    data = lines.filter(F.col("line_no") >= 1).select("feed_id", "line_no", "text")
    cells = data.join(valid, "feed_id").withColumn("cells", split_record(F.col("text")))
    # The cells are the argument of the outer transform, so that a record is split once and not once per position.
    bound = F.transform(F.array("cells"), lambda cells: F.transform("perm", lambda p: F.get(cells, p)))[0]
    complete = F.col("in_order") & (F.size("cells") == F.col("n_columns"))
    return cells.select(
        "feed_id", "line_no", "kind", "text",
        F.when(complete, F.col("cells")).otherwise(bound).alias("values"),
        (F.size("cells") > F.col("n_columns")).alias("surplus"))


def surplus_feeds(records: DataFrame) -> DataFrame:
    """Distinct feed ids holding at least one surplus record (a small set)."""
    return records.filter(F.col("surplus")).select("feed_id").distinct()


def overfull_feeds(headers: DataFrame) -> DataFrame:
    """Ids of valid feeds holding a surplus record, as counted with their headers."""
    return headers.filter((F.col("status") == "VALID") & F.col("has_surplus")).select("feed_id")


def conform_dc(records: DataFrame, *also: str) -> DataFrame:
    """DC records in contract column order and names, followed by the columns ``also``."""
    v = F.col("values")
    return records.filter(F.col("kind") == DC).select(
        "feed_id", "line_no",
        v[0].alias("project_name"), v[1].alias("PHYSICAL_NM"), v[2].alias("ELEMENT_NM"),
        v[3].alias("COLUMN_NM"), v[4].alias("SECURITY_ELEMENT_ID"), *also)


def clean_dc_rows(records: DataFrame, surplus: DataFrame | None = None, *also: str) -> DataFrame:
    """Conformed DC rows of feeds without any surplus record.

    The surplus feed ids (at most one per feed) are broadcast after a
    row-count comparison, so the records are never shuffled by feed.
    """
    dc = records.filter(F.col("kind") == DC)
    surplus = surplus_feeds(dc) if surplus is None else surplus
    return conform_dc(dc.join(bounded_broadcast(surplus), "feed_id", "left_anti"), *also)


def feed_ledger(headers: DataFrame) -> DataFrame:
    """One ledger row per VALID feed with its backup name and data-row count."""
    return headers.filter(F.col("status") == "VALID").select(
        "feed_id",
        F.when(F.col("kind") == DC, F.lit("DATA_CLASSIFICATION"))
         .otherwise(F.lit("Policy_Term_Treatments")).alias("parent_file"),
        backup_name(F.col("object_name"), F.col("received_at")).alias("file_name"),
        F.col("received_at").alias("file_received_date"),
        F.col("n_data").alias("total_records"))


def archive_rows(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw, stamped copy of every line of DC, PTT and CONFIG uploads."""
    feeds = classified.filter(F.col("kind").isin(DC, PTT, CONFIG)).select(
        "feed_id", "kind", backup_name(F.col("object_name"), F.col("received_at")).alias("backup_name"),
        "received_at")
    return lines.join(feeds, "feed_id").select(
        "feed_id", "kind", "backup_name", "received_at", "line_no", "text")


def intake_outcomes(headers: DataFrame, records: DataFrame, surplus: DataFrame | None = None) -> DataFrame:
    """Per DC/PTT arrival: header status, with VALID feeds holding a surplus record as SURPLUS."""
    sp = (surplus_feeds(records) if surplus is None else surplus).withColumn("_surplus", F.lit(True))
    return headers.join(sp, "feed_id", "left").withColumn(
        "outcome",
        F.when((F.col("status") == "VALID") & F.col("_surplus").isNotNull(), F.lit("SURPLUS"))
         .otherwise(F.col("status"))).drop("_surplus")
