"""Batch runs of the distribution that start from each other's state; uploads are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from govflow.operators import feeds
from govflow.plans import delivery

DAY = dt.datetime(2026, 1, 1)
QUEUE = ("feed_id long, source_file_name string, source_file_received_time timestamp_ntz, delivery_module string, delivery_project_id string, "
         "split_file_name string, split_time timestamp_ntz, split_file_location string, last_delivery_attempt_time timestamp_ntz, "
         "delivery_reattempt string, failed_desc string, status string")
DC_HEADER = "projectName,PHYSICAL_NM,ELEMENT_NM,COLUMN_NM,SECURITY_ELEMENT_ID"
PTT_HEADER = "SECURITY_ELEMENT_ID,SECURITY_CLASS,SECURITY_CLASS_CATEGORY,DATA_ELEMENT," + ",".join(f"ATTR_{i}" for i in range(1, 10))
FIRST = {
    1: ("data_classification_1.csv", [DC_HEADER, "alpha,t,e,c,7", "beta,t,e,c,7", "nobody,t,e,c,7"]),
    2: ("target_bucket_1.txt", ["{'beta': {'mod_b': 'gs://b/in/', 'DGF_902_FLAG': 'TRUE', 'STATUS': 'ACTIVE'}}"]),
    3: ("data_classification_3.csv", [DC_HEADER, "alpha,t,e,c,902", "beta,t,e,c,8"]),
    4: ("policy_term_treatments_4.csv", [PTT_HEADER, "7" + ",x" * 12]),
}
SECOND = {5: ("data_classification_5.csv", [DC_HEADER, "alpha,t,e,c,7", "beta,t,e,c,8"])}


def land(spark, folder, uploads, answers, queue=()):
    """Write the landed tables for a set of uploads, one a day."""
    def save(name, rows, schema):
        spark.createDataFrame(list(rows), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("feed_arrivals", [(i, "in", f"inbound/dgf/{name}", DAY + dt.timedelta(days=i), DAY + dt.timedelta(days=i), 1)
                           for i, (name, _) in uploads.items()],
         "feed_id long, bucket string, object_name string, received_at timestamp_ntz, landed_at timestamp_ntz, byte_size long")
    save("feed_lines", [(i, n, line) for i, (_, lines) in uploads.items() for n, line in enumerate(lines)], "feed_id long, line_no int, text string")
    save("targets", [("alpha", "mod_a", "gs://a/in", "TRUE", "ACTIVE", DAY, "f")], "project_name string, module_name string, "
         "delivery_path string, dgf_902_flag string, status string, entry_dt timestamp_ntz, filename string")
    save("delivery_queue", queue, QUEUE)
    save("copy_outcomes", [(i, p, DAY, ok, None if ok else "no") for i, p, ok in answers],
         "feed_id long, project_name string, attempted_at timestamp_ntz, succeeded boolean, error_text string")


def old_policy_item(feed_id=0):
    return (feed_id, "old", DAY, "mod_a", "alpha", "Policy_Term_Treatments_old.csv", DAY, "gs://in/old", None, "", "", "")


def states(rows):
    return {(r.feed_id, r.delivery_project_id): (r.origin, r.state) for r in rows.collect()}


def test_snapshots_that_every_project_has_are_released(spark, out_dir):
    land(spark, out_dir, {4: FIRST[4]}, [(4, "alpha", True)])
    delivery.ptt_feed_ingest(spark, out_dir, f"{out_dir}/run")
    assert [(r.feed_id, r.complete) for r in spark.read.parquet(f"{out_dir}/run/release").collect()] == [(4, True)]


def test_only_feeds_that_a_destination_keeps_are_read_again(spark, out_dir, monkeypatch):
    uploads = {i: (f"data_classification_{i}.csv", [DC_HEADER, f"alpha,t,e,c,{i}"]) for i in (1, 2, 3)}
    land(spark, out_dir, uploads, [(i, "alpha", True) for i in uploads])
    job = delivery.DeliveryJob(spark, out_dir)
    job.queue = delivery.enqueued(job)
    job.states = job.states.checkpoint()
    read, records = [], feeds.feed_records

    def noted(headers, lines):
        read.append({r.feed_id for r in lines.select("feed_id").distinct().collect()})
        return records(headers, lines)

    monkeypatch.setattr(feeds, "feed_records", noted)
    delivery.published(job, f"{out_dir}/destinations")
    assert read == [{3}]
    assert [r.value for r in spark.read.text(f"{out_dir}/destinations").collect()] == ["t,e,c,3"]
