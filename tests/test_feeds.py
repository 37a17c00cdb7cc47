"""Feed intake: record splitting, header validation, binding, routing and the sensitive gate."""

from __future__ import annotations

import csv
import datetime as dt
import io
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from govflow.functions.csv import count_cells, split_record
from govflow.functions.text import is_sensitive_id
from govflow.operators import feeds, routing, snapshots
from govflow.plans.context import FeedJob
from tests.conftest import data_dir

T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def arrivals_df(spark, rows):
    return spark.createDataFrame(
        [(fid, "bkt", name, T0 + dt.timedelta(minutes=fid), T0 + dt.timedelta(minutes=fid, seconds=5), 10)
         for fid, name in rows],
        "feed_id long, bucket string, object_name string, received_at timestamp_ntz, landed_at timestamp_ntz, "
        "byte_size long")


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "feed_id long, line_no int, text string")


cell = st.text(alphabet=st.sampled_from(list('ab ,"\né1')), max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(cell, min_size=1, max_size=5), min_size=1, max_size=8))
def test_split_record_inverts_the_csv_writer(spark, records):
    texts = []
    for cells in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(cells)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", split_record(F.col("t")).alias("c")).collect()}
    for i, cells in enumerate(records):
        want = list(cells) if cells != [""] else [""]
        assert got[i] == want


def test_a_record_is_split_once_for_all_its_cells(spark):
    n = 20_000
    headers = spark.range(1).select(
        F.lit(1).cast("long").alias("feed_id"), F.lit("VALID").alias("status"), F.lit(feeds.DC).alias("kind"),
        F.lit(n).alias("n_columns"), F.reverse(F.sequence(F.lit(0), F.lit(n - 1))).alias("perm"))
    text = ",".join(['"a,b"', *map(str, range(1, n))])
    begun = time.monotonic()
    values = feeds.feed_records(headers, lines_df(spark, [(1, 1, text)])).select("values").first()[0]
    assert time.monotonic() - begun < 30
    assert values == [*map(str, range(n - 1, 0, -1)), "a,b"]


def test_classify_first_rule_wins(spark):
    a = arrivals_df(spark, [
        (1, "inbound/dgf/data_classification_x.csv"),
        (2, "inbound/dgf/Data_Classification_x.csv"),
        (3, "inbound/dgf/backup/data_classification_x.csv"),
        (4, "inbound/dgf/POLICY_TERM_TREATMENTS_x.CSV"),
        (5, "inbound/dgf/TARGET_BUCKET_x.txt"),
        (6, "inbound/dgf/readme.txt"),
        (7, "inbound/dgf/working/policy_term_treatments_x.csv"),
    ])
    got = {r.feed_id: r.kind for r in feeds.classify_arrivals(a).collect()}
    assert got == {1: "DC", 2: "UNKNOWN", 3: "EXCLUDED", 4: "PTT", 5: "CONFIG", 6: "UNKNOWN", 7: "EXCLUDED"}


def _dc(i):
    return (i, f"inbound/dgf/data_classification_{i}.csv")


def test_header_status_and_binding(spark):
    a = arrivals_df(spark, [_dc(i) for i in range(1, 8)])
    lines = lines_df(spark, [
        (1, 0, "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"),
        (1, 1, 'p1,db,"t,1",c,902'),
        (2, 0, "SECURITY_ELEMENT_ID,column_nm,ELEMENT_NM,physical_nm,PROJECTNAME"),
        (2, 1, '902,c,"t,1",db,p1'),
        (2, 2, "7,c"),
        (3, 0, "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM"),
        (4, 0, "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID,COMMENTS"),
        (5, 0, "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"),
        (6, 0, ""),
        (7, 0, "﻿projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"),
    ])
    headers = feeds.validate_headers(feeds.classify_arrivals(a), lines)
    status = {r.feed_id: (r.status, r.n_columns) for r in headers.collect()}
    assert status == {1: ("VALID", 5), 2: ("VALID", 5), 3: ("INVALID", 4), 4: ("INVALID", 6),
                      5: ("VALID", 5), 6: ("EMPTY", 0), 7: ("INVALID", 5)}
    recs = {(r.feed_id, r.line_no): (r.values, r.surplus) for r in feeds.feed_records(headers, lines).collect()}
    assert recs[(1, 1)] == (["p1", "db", "t,1", "c", "902"], False)
    assert recs[(2, 1)] == (["p1", "db", "t,1", "c", "902"], False)
    assert recs[(2, 2)] == ([None, None, None, "c", "7"], False)


def test_surplus_record_marks_the_feed(spark):
    a = arrivals_df(spark, [_dc(1)])
    lines = lines_df(spark, [(1, 0, "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"),
                             (1, 1, "p,a,b,c,1,extra"), (1, 2, "p,a,b,c,1")])
    headers = feeds.validate_headers(feeds.classify_arrivals(a), lines)
    records = feeds.feed_records(headers, lines)
    assert [r.feed_id for r in feeds.surplus_feeds(records).collect()] == [1]
    assert feeds.clean_dc_rows(records).count() == 0
    assert [r.outcome for r in feeds.intake_outcomes(headers, records).collect()] == ["SURPLUS"]


def test_sensitive_ids_by_value(spark):
    ids = ["902", "902.0", "0902", " 902 ", "9.02e2", "901.6", "x", "", None, "NA", "1.2e3"]
    df = spark.createDataFrame([(i,) for i in ids], "t string")
    got = [r.s for r in df.select(is_sensitive_id(F.col("t")).alias("s")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False]


def registry_df(spark):
    # Made-up registry rows for the test, one of them stored twice.
    return spark.createDataFrame([
        ("p1", "m1", "gs://b1/x/", "TRUE", "ACTIVE", T0, "f"),
        ("p1", "m1", "gs://b1/x/", "TRUE", "ACTIVE", T0, "f"),
        ("p2", "m2", "gs://b2/x", "FALSE", "INACTIVE", T0, "f"),
        ("p3", "m1", "gs://b3", None, None, T0, "f"),
    ], "project_name string, module_name string, delivery_path string, gate_902_flag string, status string, "
       "entry_dt timestamp_ntz, filename string")


def test_routing_and_dispositions(spark):
    reg = routing.registry(registry_df(spark))
    rows = spark.createDataFrame([
        (1, 1, "p1", "a", "b", "c", "1"), (1, 2, "p1", "a", "b", "c", "902.0"),
        (1, 3, "p2", "a", "b", "c", "1"), (1, 4, "P1", "a", "b", "c", "1"), (1, 5, "p1 ", "a", "b", "c", "1"),
        (1, 6, None, "a", "b", "c", "1"), (1, 7, "", "a", "b", "c", "1"), (1, 8, "p3", "a", "b", "c", "901.6"),
    ], "feed_id long, line_no int, project_name string, PHYSICAL_NM string, ELEMENT_NM string, COLUMN_NM string, "
       "SECURITY_ELEMENT_ID string")
    routed = {r.line_no: (r.route, r.module_name) for r in routing.route_rows(rows, reg).collect()}
    assert routed[1] == ("ACCEPTED", "m1") and routed[8] == ("ACCEPTED", "m1")
    assert all(routed[i] == ("INVALID PROJECT ID", None) for i in (3, 4, 5, 6, 7))
    disp = {r.project_name: (r.disposition, r.n_rows) for r in routing.split_dispositions(rows, reg).collect()}
    assert disp["p1"] == ("SENSITIVE", 2) and disp["p2"] == ("INACTIVE", 1) and disp["p3"] == ("DELIVERABLE", 1)
    assert disp["P1"][0] == disp["p1 "][0] == disp[None][0] == disp[""][0] == "UNKNOWN"
    gate = routing.gate_splits(routing.route_rows(rows, reg), reg)
    assert {r.project_name: r.outcome for r in gate.collect()} == {"p1": "WITHHELD", "p3": "PASSED"}
    honored = routing.gate_splits(routing.route_rows(rows, reg), reg, honor_flag=True)
    assert {r.project_name: r.outcome for r in honored.collect()}["p1"] == "WITHHELD"


def test_only_lines_of_the_newest_snapshot_are_parsed_for_its_treatments(spark):
    job = FeedJob(spark, data_dir("sf0.01"))
    newest = snapshots.newest_snapshot(job.headers).first().feed_id
    expected = job.records.where(F.col("feed_id") == newest)
    assert sorted(job.newest_records.collect()) == sorted(expected.collect())
    plan = job.newest_records._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(feed_id,{newest})" in plan, "the scan itself leaves out other feeds"


def test_most_cells_are_counted_as_the_records_are_split(spark):
    texts = ["", ",", "a,b", '"a,b"', '"a,b",c', '"a""b,",', 'a"b,c', '"a"b,c', '"open,c', '"two\nlines",x,', "é,ü"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    counted = rows.select(count_cells(F.col("t")), F.size(split_record(F.col("t")))).collect()
    assert all(count == size for count, size in counted)
