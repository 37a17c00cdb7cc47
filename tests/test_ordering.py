"""Blocked row numbering equals a plain row_number, including for one very large group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from govflow.operators.ordering import blocked_row_number


def test_blocked_row_number_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 11}", i, rnd.randint(0, 50)) for i in range(3000)]
    rows += [(None, i, 1) for i in range(3000, 3010)]
    df = spark.createDataFrame(rows, "g string, line_no int, v int")
    got = blocked_row_number(df, ["g"], F.floor(F.col("line_no") / 64), [F.col("line_no")], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("line_no")))
    def rows(df):
        return sorted(df.select("g", "line_no", "rn").collect(), key=lambda r: (r.g is None, r.g or "", r.line_no))

    assert rows(got) == rows(want)


def test_blocked_row_number_without_groups(spark):
    df = spark.createDataFrame([(i, f"k{i % 7}") for i in range(500)], "p int, k string")
    got = blocked_row_number(df, [], F.col("k"), [F.col("k"), F.col("p")], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "p")))
    assert sorted(got.collect()) == sorted(want.collect())
