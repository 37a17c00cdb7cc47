"""Policy snapshots: fan-out and differences; retry schedule and term drift; state of the arrival stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from govflow.operators import delivery, snapshots
from govflow.plans.delivery import delivery_retry_backoff
from govflow.plans.reports import harvest_term_drift
from govflow.streaming.arrivals import _previous_registry

DAY = dt.datetime(2026, 1, 1)


def test_each_snapshot_goes_to_every_active_project(spark):
    snaps = spark.createDataFrame([(1, DAY, 5), (2, DAY, 6)], "feed_id long, received_at timestamp_ntz, n_data long")
    reg = spark.createDataFrame([("a", "m", "ACTIVE"), ("b", "m", "ACTIVE"), ("c", "n", "INACTIVE")],
                                "project_name string, module_name string, status string")
    pairs = delivery.snapshot_fan_out(snaps, reg).collect()
    assert sorted((p.feed_id, p.project_name, p.n_rows) for p in pairs) == [(1, "a", 5), (1, "b", 5), (2, "a", 6), (2, "b", 6)]


def test_snapshot_diff_compares_null_ids(spark):
    entries = spark.createDataFrame(
        [(1, None, ["x"]), (1, "7", ["x"]), (1, "8", [None]), (2, None, ["x"]), (2, "7", ["y"]), (2, "9", ["x"])],
        "feed_id long, security_element_id string, treatment array<string>")
    ordered = spark.createDataFrame([(1, 1), (2, 2)], "feed_id long, snap_seq int")
    found = {(r.security_element_id, r.change) for r in snapshots.snapshot_diff(entries, ordered).collect()}
    assert found == {("7", "CHANGED"), ("8", "REMOVED"), ("9", "ADDED")}


def test_retry_delay_doubles_up_to_a_limit(spark, out_dir):
    queue = [(1, "p", "s", "YES", DAY), (1, "p", "s", "YES", None), (2, "p", "s", "YES", DAY), (3, "p", "s", "YES", None), (4, "p", "s", "", DAY)]
    tries = [(1, "p", "s", DAY + dt.timedelta(days=i), "FAILED") for i in range(3)] \
        + [(2, "p", "s", DAY, "FAILED")] * 12 + [(1, "p", "s", DAY + dt.timedelta(days=9), "PASS")]
    spark.createDataFrame(queue, "feed_id long, delivery_project_id string, split_file_name string, delivery_reattempt string, "
                          "last_delivery_attempt_time timestamp_ntz").write.parquet(f"{out_dir}/delivery_queue.parquet")
    spark.createDataFrame(tries, "feed_id long, delivery_project_id string, split_file_name string, delivery_attempt_time timestamp_ntz, "
                          "status string").write.parquet(f"{out_dir}/delivery_attempts.parquet")
    rows = {r.feed_id: r[3:] for r in delivery_retry_backoff(spark, out_dir).collect()}
    last = DAY + dt.timedelta(days=2)
    assert rows == {1: (3, last, last + dt.timedelta(hours=4), False), 2: (12, DAY, DAY + dt.timedelta(days=7), True),
                    3: (1, None, None, False)}


def test_term_drift_ignores_order_and_repetition(spark, out_dir):
    later = DAY + dt.timedelta(days=1)
    rows = [(DAY, "same", "t", ["a", "b"]), (later, "same", "t", ["b", "a", "b", None, ""]), (DAY, "moved", "t", ["a"]),
            (later, "moved", "u", ["b"]), (DAY, "gone", "t", ["a"]), (later, "new", "t", ["c"]), (later, "bare", "t", [])]
    spark.createDataFrame(rows, "snapshot_at timestamp_ntz, column_guid string, table_guid string, policy_term_guids array<string>") \
        .write.parquet(f"{out_dir}/column_snapshots.parquet")
    drift = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r)) for r in harvest_term_drift(spark, out_dir).collect()}
    assert drift == {("moved", "u", "BOTH", ("b",), ("a",)), ("gone", "t", "DROPPED", (), ("a",)), ("new", "t", "NEW", ("c",), ())}
    assert harvest_term_drift(spark, out_dir, DAY, DAY).count() == 0


def test_unreadable_stream_state_is_an_error(spark, out_dir):
    base = spark.createDataFrame([("a",)], "project_name string")
    assert _previous_registry(spark, f"{out_dir}/none", 1, base) is base
    os.makedirs(f"{out_dir}/state/batch_id=0")
    with open(f"{out_dir}/state/batch_id=0/part-0.parquet", "w") as f:
        f.write("not a parquet file")  # damaged on purpose
    with pytest.raises((PySparkException, Py4JJavaError)):
        _previous_registry(spark, f"{out_dir}/state", 1, base).collect()
