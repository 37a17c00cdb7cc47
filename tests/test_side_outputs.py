"""Ingest jobs write their side outputs without being given a folder."""

from __future__ import annotations

import os

from govflow.plans import classification, delivery, registry
from govflow.sources import sinks
from tests.conftest import data_dir


def test_new_splits_are_queued_and_drained(spark, out_dir, monkeypatch):
    monkeypatch.setattr(delivery, "run_dir", lambda *_: out_dir)
    root = data_dir("sf0.001")
    settled = []
    monkeypatch.setattr(delivery.delivery, "settle", lambda states, now, settle=delivery.delivery.settle: settled.append(states) or settle(states, now))
    queued = delivery.dc_feed_ingest(spark, root).where("outcome = 'QUEUED'").select("feed_id").distinct()
    drained = spark.read.parquet(f"{out_dir}/queue").select("feed_id").union(spark.read.parquet(f"{out_dir}/history").select("feed_id"))
    assert queued.count() and not queued.join(drained, "feed_id", "left_anti").count()
    assert not settled[0].inputFiles(), "the drain is computed once for all its outputs"


def test_merged_registry_is_written(spark, out_dir, monkeypatch):
    monkeypatch.setattr(registry, "run_dir", lambda *_: out_dir)
    root = data_dir("sf0.001")
    registry.target_config_apply(spark, root)
    assert spark.read.parquet(f"{out_dir}/registry").count() == registry.targets_upsert(spark, root).count()


def test_policy_ingest_keeps_all_lines_without_a_folder_for_each_feed(spark, out_dir):
    root = data_dir("sf0.001")
    expected = {"archive": classification.feed_archive(spark, root), "quarantine": classification.quarantine_write(spark, root)}
    for _ in range(2):  # the second time changes nothing
        delivery.ptt_feed_ingest(spark, root, out_dir)
        for name, rows in expected.items():
            written = spark.read.parquet(f"{out_dir}/{name}").select(*rows.columns)
            assert rows.count() and sorted(written.collect()) == sorted(rows.collect())
        staged = spark.read.parquet(f"{out_dir}/staged")
        assert staged.count() == staged.select("feed_id", "line_no").distinct().count()
    folders = [d for name in ("archive", "quarantine", "staged") for _, below, _ in os.walk(f"{out_dir}/{name}") for d in below]
    assert folders and not [d for d in folders if d.startswith("feed_id=")]


def test_rows_already_kept_are_not_added_again(spark, out_dir):
    path = os.path.join(out_dir, "table")
    for rows in ([(1, "a"), (None, "b")], [(1, "a"), (None, "b"), (2, "c")]):
        sinks.add_rows(spark.createDataFrame(rows, "feed_id int, text string"), path, ["feed_id"])
    assert sorted(r.text for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]
