"""Dead letters of tables that were never processed."""

from __future__ import annotations

from govflow.plans import harvest
from tests.conftest import data_dir


def test_leftover_records_become_errors(spark, out_dir):
    root = data_dir("sf0.01")
    rows = harvest.harvest_reconcile_retry(spark, root, out_dir).where("status = 'DEAD_LETTERED'").collect()
    errors = spark.read.parquet(f"{out_dir}/errors").drop("error_log_id")
    wanted = harvest.missing_tables_dead_letter(spark, root).drop("error_log_id")
    assert rows and errors.count() == sum(r.n_records for r in rows)
    assert not errors.exceptAll(wanted).count()
