"""Writers for side outputs: state tables, quarantine, archives, splits, snapshots.

Every writer overwrites what it owns (whole table, or the partitions present
in the data with dynamic partition overwrite) or adds only rows that are not
there yet, so re-running a batch over the same input leaves the same rows:
replays converge instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows of one feed are spread over writers in blocks of this many lines.
LINE_SPREAD = 1_000_000

# Cells are written verbatim: no trimming, quotes doubled inside quoted cells.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Only cells without quotes are null; a quoted empty cell is empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    # Split files are many and mostly small: a parser's default buffer takes 2 MB for each.
    "inputBufferSize": "16384",
}
MAX_UNWRITABLE = 32


def _writers(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _partition_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer that replaces the partitions present in ``df``.

    In a folder that exists, this moves one partition after the other when all
    tasks are done.  A new folder has nothing to replace, and whole subfolders
    are moved at once.
    """
    if _exists(df.sparkSession, path):
        return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return df.write.mode("error")


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                      spread: Column | None = None) -> None:
    """Overwrite a Parquet table; with partitions, only those present in ``df``.

    Partitioned writes first hash rows to a fixed number of writer tasks by
    the partition values (and ``spread``, a coarse block of the rows, so a
    partition holding a large share of the data is written by several
    tasks), giving few files per partition folder and parallel writers.
    """
    if partition_by:
        keys = [F.col(c) for c in partition_by] + ([spread] if spread is not None else [])
        _partition_writer(df.repartition(_writers(df), *keys), path).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def add_rows(df: DataFrame, path: str, key: Sequence[str], partition_by: str | None = None) -> None:
    """Add to a Parquet table the rows whose ``key`` it does not hold yet.

    Rows already there stay as they are, so writing the same rows again changes
    nothing.  Feeds share files: their number grows with the writing tasks, not
    with the feeds.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*[F.col(c).alias(f"_held_{c}") for c in key])
        same = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in key]
        df = df.join(held, same, "left_anti")
    df.write.mode("append").partitionBy(*[partition_by] if partition_by else []).parquet(path)


def write_csv_partitions(df: DataFrame, path: str, partition_by: Sequence[str], order_by: Sequence[str],
                         drop: Sequence[str] = ()) -> None:
    """Headed CSV part files per partition value combination, rows in ``order_by`` order.

    Rows are range-partitioned on the partition columns and then on blocks of
    ``LINE_SPREAD`` values of the first order column, so each writer task holds
    one contiguous slice of the global order.  A group of one block is one
    file; a larger one may be cut between blocks, each task writing its own
    part file.  Part files are numbered by task, so reading a group's files
    in name order (``read_csv_partitions``) gives its rows in order.  The
    partition columns become folder names and are left out of the files.
    """
    block = F.floor(F.col(order_by[0]) / F.lit(LINE_SPREAD))
    rows = df.repartitionByRange(_writers(df), *partition_by, block) \
        .sortWithinPartitions(*partition_by, *order_by).drop(*drop)
    _partition_writer(rows, path).options(**CSV_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def write_text_partitions(df: DataFrame, path: str, partition_by: str, order_by: str) -> None:
    """Lines of text (``record``) per value of ``partition_by``, cut into blocks like headed CSV files."""
    block = F.floor(F.col(order_by) / F.lit(LINE_SPREAD))
    (df.repartitionByRange(_writers(df), partition_by, block)
       .sortWithinPartitions(partition_by, order_by)
       .select(partition_by, "record")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).text(path))


def write_all_possible(df: DataFrame, path: str, partition_by: str, order_by: str, tries: int = 3) -> list[str]:
    """Write text partitions; returns the ones that can't be written, so that these don't hold back the others.

    A write that fails is done again in halves, down to single partitions, and
    those are tried ``tries`` times.  More than ``MAX_UNWRITABLE`` of them mean
    that the store itself is at fault, and the error is raised.
    """
    unwritable: list[str] = []
    pending = [(df, 1, 1)]
    while pending:
        part, halvings, tried = pending.pop()
        try:
            write_text_partitions(part, path, partition_by, order_by)
        except (Py4JJavaError, PySparkException):
            names = [row[0] for row in part.select(partition_by).distinct().limit(2).collect()]
            if len(names) > 1:
                half = F.shiftright(F.xxhash64(partition_by), halvings).bitwiseAND(1)
                pending += [(part.where(half == side), halvings + 1, 1) for side in (0, 1)]
            elif tried < tries:
                pending.append((part, halvings, tried + 1))
            else:
                unwritable += names
            if len(unwritable) > MAX_UNWRITABLE:
                raise
    return unwritable


def read_csv_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back files written by ``write_csv_partitions`` with an explicit schema.

    Adds ``_file`` (part file name), ``_block`` (start offset of the file
    split the row was read from) and ``_pos`` (increasing within one split):
    ordered together they give each row's position in its group.
    """
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
            .select("*", F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"))
            .withColumn("_pos", F.monotonically_increasing_id()))


def overwrite_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def line_spread() -> Column:
    """Coarse block of a line-keyed row, used to split very large feeds across writers."""
    return F.floor(F.col("line_no") / F.lit(LINE_SPREAD))
