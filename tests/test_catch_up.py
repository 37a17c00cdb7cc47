"""A chain of harvests in which errors and watermarks of one run feed the next."""

from __future__ import annotations

import datetime as dt

from govflow.plans import catch_up
from govflow.plans.harvest import HarvestJob
from tests.conftest import data_dir


def test_the_first_run_equals_a_plain_reading(spark):
    root, now = data_dir("sf0.01"), dt.datetime(2026, 4, 1)
    job = HarvestJob(spark, root)
    marks = {r.catalog_name: r.last_job_timestamp for r in job.t.catalog_watermarks.collect()}
    from govflow.operators import tables
    listed = tables.table_rows(job.search_rows, "table_search_incremental").collect()
    selected = {r.guid for r in listed if r.catalog_id in marks and any(t and marks[r.catalog_id] < t <= now for t in (r.created_at, r.modified_at))}
    replayed = {r.error_column.guid for r in job.t.error_log.collect() if r.error_status_cd == "E"}
    with_columns = {r.table_guid for r in job.t.catalog_columns.collect()}
    done = {r.table_guid for r in job.t.processed_messages.collect() if r.processed_at <= now}
    wanted = {(g, "BOTH" if g in selected & replayed else "SELECTED" if g in selected else "REPLAY",
               "PROCESSED" if g in done else "DEAD_LETTERED") for g in (selected | replayed) & with_columns}
    assert {(r.guid, r.source, r.status) for r in catch_up.harvest_catch_up(spark, root, [now]).collect()} == wanted
