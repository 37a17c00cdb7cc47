"""Drain states: blocking after a failure, withheld splits, unregistered projects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from govflow.operators import delivery, routing

T0 = dt.datetime(2026, 2, 1)
QUEUE_SCHEMA = ("feed_id long, source_file_name string, source_file_received_time timestamp_ntz, "
                "delivery_module string, delivery_project_id string, split_file_name string, "
                "split_time timestamp_ntz, split_file_location string, last_delivery_attempt_time timestamp_ntz, "
                "delivery_reattempt string, failed_desc string, status string")


def item(fid, project, kind="DC", minutes=0):
    name = (f"m_DATA_CLASSIFICATION_{fid}.csv" if kind == "DC" else f"Policy_Term_Treatments_{fid}.csv")
    t = T0 + dt.timedelta(minutes=minutes)
    return (fid, f"src_{fid}.csv", t, "m", project, name, t, "gs://b/working/" + name, None, "", "", "")


def test_first_failure_blocks_later_dc_items(spark):
    # Made-up queue: four DC items of one project, one PTT item, one unregistered project.
    q = spark.createDataFrame([item(1, "p", minutes=1), item(2, "p", minutes=2), item(3, "p", minutes=3),
                               item(4, "p", minutes=4), item(5, "p", "PTT", minutes=5), item(6, "zz", minutes=0)],
                              QUEUE_SCHEMA)
    reg = routing.registry(spark.createDataFrame(
        [("p", "m", "gs://t/p/", "FALSE", "INACTIVE", T0, "f")],
        "project_name string, module_name string, delivery_path string, gate_902_flag string, status string, "
        "entry_dt timestamp_ntz, filename string"))
    facts = spark.createDataFrame([(1, "p", 3, False), (2, "p", 2, True), (3, "p", 1, False), (4, "p", 5, False)],
                                  "feed_id long, project_name string, split_rows long, split_sensitive boolean")
    outcomes = spark.createDataFrame(
        [(1, "p", T0, True, None), (2, "p", T0, True, None), (3, "p", T0, False, "disk full\nat step 2"),
         (4, "p", T0, True, None), (5, "p", T0, False, "denied")],
        "feed_id long, project_name string, attempted_at timestamp_ntz, succeeded boolean, error_text string")
    items = delivery.pending_items(q)
    states = delivery.drain_states(items, reg, facts, outcomes)
    got = {r.feed_id: (r.state, r.delivery_seq) for r in states.collect()}
    assert got[5] == ("FAILED", 1)
    assert got[1] == ("DELIVERED", 2) and got[2] == ("WITHHELD", 3)
    assert got[3] == ("FAILED", 4) and got[4] == ("BLOCKED", 5)
    assert got[6][0] == "UNREGISTERED"
    settled = {r.feed_id: r for r in delivery.settle(states, F.lit(T0).cast("timestamp_ntz")).collect()}
    assert set(settled) == {3, 4, 5, 6}
    assert settled[3].failed_desc == "disk full" and settled[3].delivery_reattempt == "YES"
    assert settled[4].status == "" and settled[6].status == ""
    history = {r.feed_id: r.status for r in delivery.history_rows(states).collect()}
    assert history == {1: "VALID [DELIVERED SUCCESSFULLY]", 2: "FAILED PERMANENTLY"}
    attempts = {r.feed_id: r.status for r in delivery.attempt_rows(states, F.lit(T0)).collect()}
    assert attempts == {1: "PASS", 3: "FAILED", 5: "FAILED"}
