"""Published messages of processed tables."""

from __future__ import annotations

from govflow.operators import reconcile
from govflow.plans.reports import column_message_shape
from govflow.sources.tables import Tables
from tests.conftest import data_dir


def test_every_processed_table_has_a_message(spark):
    root = data_dir("sf0.001")
    processed = {r.guid for r in reconcile.processed_tables(Tables(spark, root).processed_messages).collect()}
    assert processed and {r.table_guid for r in column_message_shape(spark, root).collect()} == processed
