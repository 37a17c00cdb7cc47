"""Column listing and tagging, acknowledged errors, closed jobs and watermarks on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from govflow.operators import reconcile, tables

COLUMNS = "column_guid string, table_guid string, column_name string, ordinal int, term_guids array<string>"
JOBS = ("job_control_id long, refresh_mode string, catalog_names array<string>, job_status_cd string, "
        "last_run_date timestamp_ntz, last_update_dt date, last_update_by string")
TODAY = dt.date(2026, 6, 1)


def listing(spark):
    return spark.createDataFrame([
        ("c2", "t1", "second", 2, ["p1", "p1", "x"]), ("c1", "t1", "first", 1, []), ("c1", "t1", "first", 1, []),
        ("c3", "t2", None, 1, ["p1"])], COLUMNS)


def test_columns_are_listed_once_in_order(spark):
    records = spark.createDataFrame([("t1", "one"), ("t9", "none")], "guid string, name string")
    rows = {r.guid: (r.columns, r.n_columns) for r in tables.expand_columns(records, listing(spark)).collect()}
    assert rows == {"t1": (["c1", "c2"], 2), "t9": ([], 0)}


def test_each_distinct_term_of_selected_tables_is_tagged(spark):
    selected = spark.createDataFrame([("t1",)], "guid string")
    terms = spark.createDataFrame([("p1", "902", "rule")], "guid string, policy_term_id string, data_protection_rule string")
    tagged = tables.tag_columns(selected, listing(spark), terms, "dg")
    rows = {(r.table_key, r.column_guid, r.term_guid, r.policy_term_id) for r in tagged.collect()}
    assert rows == {("dg.t1", "c1", None, None), ("dg.t1", "c2", "p1", "902"), ("dg.t1", "c2", "x", None)}
    assert tagged.count() == 3


def test_copies_of_a_record_keep_the_first_position(spark):
    union = spark.createDataFrame([
        ("REPLAY", None, None, "a", "A"), ("SELECTED", "s1", 1, "a", "A"), ("SELECTED", "s1", 0, "b", "B"),
        ("REPLAY", None, None, "a", "other")], "source string, request_key string, position long, guid string, name string")
    rows = {(r.guid, r.name): (r.first_position, r.n_copies) for r in tables.dedupe_records(union).collect()}
    assert rows == {("b", "B"): (1, 1), ("a", "A"): (2, 2), ("a", "other"): (4, 1)}


def test_only_started_jobs_are_closed(spark):
    jobs = spark.createDataFrame([(1, "FR", [], "STRT", None, None, None), (2, "FR", [], "FAIL", None, None, None),
                                  (3, "AH", [], "STRT", None, None, None)], JOBS)
    outcomes = spark.createDataFrame([("FR", "COMP")], "refresh_mode string, status string")
    closed = reconcile.close_jobs(jobs, outcomes, F.lit(TODAY), "job").collect()
    assert {r.job_control_id: r.job_status_cd for r in closed} == {1: "COMP", 2: "FAIL", 3: "STRT"}
    assert {r.job_control_id: r.last_update_by for r in closed}[2] is None


def test_watermarks_move_forward_on_completed_runs_only(spark):
    early, middle, late = (dt.datetime(2026, month, 1) for month in (1, 2, 3))
    marks = spark.createDataFrame([("a", middle, None), ("b", middle, "0"), ("c", middle, "0")],
                                  "catalog_name string, last_job_timestamp timestamp_ntz, is_fr_comp string")
    jobs = spark.createDataFrame([(1, "FR", ["a", "new"], "COMP", late, None, None), (2, "IR", ["b"], "COMP", early, None, None),
                                  (3, "FR", ["c"], "FAIL", late, None, None)], JOBS)
    rows = {r.catalog_name: (r.last_job_timestamp, r.is_fr_comp) for r in reconcile.advance_watermarks(marks, jobs).collect()}
    assert rows == {"a": (late, "1"), "b": (middle, "0"), "c": (middle, "0")}
