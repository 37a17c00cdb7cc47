"""Sinks: a hot split written by several tasks reads back whole and in line order;
quarantine and archive files hold exactly the rows their jobs return."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from govflow.plans.classification import feed_archive, quarantine_write, read_splits
from govflow.sources import sinks
from tests.conftest import data_dir


def _split_rows(spark):
    # One project holds most rows (a hot split); cells include quotes,
    # commas, empty text and nulls.
    hot = spark.range(0, 6000).select(
        F.lit(7).cast("long").alias("feed_id"), F.lit("HOT").alias("project_name"),
        F.col("id").alias("line_no"))
    cold = spark.range(0, 5).select(
        F.lit(7).cast("long").alias("feed_id"), F.lit("cold").alias("project_name"),
        (F.col("id") * 3 + 1).alias("line_no"))
    other = spark.range(0, 3).select(
        F.lit(9).cast("long").alias("feed_id"), F.lit("HOT").alias("project_name"),
        F.col("id").alias("line_no"))
    rows = hot.unionByName(cold).unionByName(other)
    return rows.select(
        F.concat(F.lit("tbl,"), F.col("line_no").cast("string")).alias("PHYSICAL_NM"),
        F.when(F.col("line_no") % 7 == 0, F.lit(None)).otherwise(F.lit('say "hi"')).alias("ELEMENT_NM"),
        F.when(F.col("line_no") % 5 == 0, F.lit("")).otherwise(F.lit("c")).alias("COLUMN_NM"),
        F.col("line_no").cast("string").alias("SECURITY_ELEMENT_ID"),
        "feed_id", "project_name", "line_no")


def test_hot_split_spans_writers_and_reads_back_in_order(spark, out_dir, monkeypatch):
    monkeypatch.setattr(sinks, "LINE_SPREAD", 1000)
    rows = _split_rows(spark)
    path = os.path.join(out_dir, "splits")
    sinks.write_csv_partitions(rows, path, ["feed_id", "project_name"], ["line_no"], drop=["line_no"])

    hot_dir = os.path.join(path, "feed_id=7", "project_name=HOT")
    parts = [f for f in os.listdir(hot_dir) if f.endswith(".csv")]
    assert len(parts) > 1

    back = read_splits(spark, path)
    got = {(r.feed_id, r.project_name, r.row_order): r.SECURITY_ELEMENT_ID for r in back.collect()}
    expected = {}
    for r in rows.collect():
        expected[(r.feed_id, r.project_name, r.line_no)] = r.SECURITY_ELEMENT_ID
    # Positions are 1-based ranks of line_no inside each split.
    ranked = {}
    for key in sorted(expected, key=lambda k: (k[0], k[1], k[2])):
        group = key[:2]
        ranked.setdefault(group, []).append(expected[key])
    want = {(g[0], g[1], i + 1): v for g, vals in ranked.items() for i, v in enumerate(vals)}
    assert got == want


def test_split_file_text_is_verbatim(spark, out_dir):
    rows = _split_rows(spark).filter(F.col("project_name") == "cold")
    path = os.path.join(out_dir, "splits")
    sinks.write_csv_partitions(rows, path, ["feed_id", "project_name"], ["line_no"], drop=["line_no"])
    folder = os.path.join(path, "feed_id=7", "project_name=cold")
    header = "PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            text = fh.read().splitlines()
        assert text[0] == header
        lines.extend(text[1:])

    def cell(v):
        if v is None:
            return ""
        if v == "" or any(ch in v for ch in ',"'):
            return '"' + v.replace('"', '""') + '"'
        return v

    want = []
    for r in rows.orderBy("line_no").collect():
        want.append(",".join(cell(v) for v in (r.PHYSICAL_NM, r.ELEMENT_NM, r.COLUMN_NM, r.SECURITY_ELEMENT_ID)))
    assert lines == want


def _as_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_quarantine_files_hold_exactly_the_returned_rows(spark, out_dir):
    path = os.path.join(out_dir, "quarantine")
    cols = ["feed_id", "line_no", "reason", "text"]
    returned = _as_rows(quarantine_write(spark, data_dir("sf0.001"), path), cols)
    written = _as_rows(spark.read.parquet(path), cols)
    assert returned == written
    assert returned, "the sample holds rejected uploads"


def test_archive_files_hold_exactly_the_returned_rows(spark, out_dir):
    path = os.path.join(out_dir, "archive")
    returned_df = feed_archive(spark, data_dir("sf0.001"), path)
    cols = returned_df.columns
    written = spark.read.parquet(path).select(*cols)
    assert _as_rows(returned_df, cols) == _as_rows(written, cols)
    assert not [f for f in returned_df.inputFiles() if path in f], "one small file per feed is not opened again"


def test_cells_survive_the_round_trip_in_every_column(spark, out_dir):
    cells = ["", None, " ", 'a "quoted" cell', "two\nlines", "x,y", "Größe", "\\", '"', "null"]
    rows = spark.createDataFrame(
        [(*[cells[(i + k) % len(cells)] for k in range(4)], 1, "p", i) for i in range(len(cells))],
        "PHYSICAL_NM string, ELEMENT_NM string, COLUMN_NM string, SECURITY_ELEMENT_ID string, feed_id long, "
        "project_name string, line_no long")
    path = os.path.join(out_dir, "cells")
    sinks.write_csv_partitions(rows, path, ["feed_id", "project_name"], ["line_no"], drop=["line_no"])
    assert len([f for f in os.listdir(os.path.join(path, "feed_id=1", "project_name=p")) if f.endswith(".csv")]) == 1
    back = read_splits(spark, path).orderBy("row_order").collect()
    assert [tuple(r[:4]) for r in back] == [tuple(r[:4]) for r in rows.orderBy("line_no").collect()]


def test_split_files_are_opened_once(spark, out_dir):
    path = os.path.join(out_dir, "splits")
    sinks.write_csv_partitions(_split_rows(spark), path, ["feed_id", "project_name"], ["line_no"], drop=["line_no"])
    back = read_splits(spark, path)
    assert back.count() == 6008
    assert not [f for f in back.inputFiles() if f.endswith(".csv")]


def test_writing_again_replaces_only_the_partitions_written(spark, out_dir):
    path = os.path.join(out_dir, "table")
    for rows in ([(1, "a"), (2, "b")], [(2, "c")]):
        sinks.overwrite_parquet(spark.createDataFrame(rows, "feed_id int, text string"), path, ["feed_id"])
    assert _as_rows(spark.read.parquet(path), ["feed_id", "text"]) == [(1, "a"), (2, "c")]
