"""Registry config uploads: what parses, and what one bad entry does to its file."""

from __future__ import annotations

import datetime as dt

import pytest

from govflow.operators import registry

FLAG = "GATE_902_FLAG"
GOOD = "{'p1': {'mod': 'gs://b/x/', 'GATE_902_FLAG': 'TRUE', 'STATUS': 'ACTIVE'}}"


@pytest.mark.parametrize("text, n_entries, valid", [
    (GOOD, 1, True),
    (GOOD + " \n", 1, True),
    (GOOD.replace(", ", ",\n"), 1, True),
    (GOOD + " junk", None, False),
    (GOOD + GOOD, None, False),
    (GOOD + ", " + GOOD, None, False),
    (GOOD + ",", None, False),
    (GOOD.replace("'TRUE'", "str(1)"), None, False),
    (GOOD.replace("'TRUE'", "'true'"), 1, False),
    ("{}", 0, False),
    ("", None, False),
])
def test_config_validity(spark, text, n_entries, valid):
    now = dt.datetime(2026, 1, 1)
    uploads = spark.createDataFrame([(1, "target_bucket.txt", now, now, "CONFIG")],
                                    "feed_id long, file_name string, received_at timestamp_ntz, landed_at timestamp_ntz, kind string")
    lines = spark.createDataFrame([(1, i, line) for i, line in enumerate(text.split("\n"))], "feed_id long, line_no int, text string")
    row = registry.validate_configs(registry.config_entries(uploads, lines, FLAG)).first()
    assert (row.n_entries, row.valid) == (n_entries, valid)
