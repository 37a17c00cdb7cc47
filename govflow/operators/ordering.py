"""Row numbering that stays parallel when one group is very large.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each group
in a single task, so a group holding a third of all rows becomes one task.
Here the order is cut into blocks by a coarse prefix of the sort key:

1. rows are counted per (group, block) with a map-side-combined aggregate;
2. a running sum over each group's block counts (a few rows per block) gives
   every block its starting offset;
3. rows are numbered inside their own (group, block) only.

A block is bounded by the block function (for example ``line_no div B``), so
no task ever sorts more than one block of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_row_number(df: DataFrame, group_cols: Sequence[str], block: Column,
                       order_cols: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group."""
    return blocked_running_sum(df, group_cols, block, order_cols, F.lit(1), name).withColumn(name, F.col(name).cast("int"))


def blocked_running_sum(df: DataFrame, group_cols: Sequence[str], block: Column,
                        order_cols: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to and including each row.

    ``block`` must be monotone in the order: rows of a smaller block come
    before rows of a larger block.  Null group values form one group each.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_blk", block)
    sums = keyed.groupBy(*[F.col(c) for c in group_cols], "_blk").agg(F.sum(value).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    renamed = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in group_cols],
                             F.col("_blk").alias("_o_blk"), "_off")
    cond = keyed["_blk"] == renamed["_o_blk"]
    for c in group_cols:
        cond = cond & keyed[c].eqNullSafe(renamed[f"_o_{c}"])
    joined = keyed.join(renamed, cond).drop(*[f"_o_{c}" for c in group_cols], "_o_blk")
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(name, F.col("_off") + F.sum(value).over(inner)).drop("_blk", "_off")
