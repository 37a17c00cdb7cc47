"""Loading the landed input tables.

Every table is one Parquet dataset named after the table under a root
folder.  Column pruning and filter pushdown happen in the scan because the
jobs only ever select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feed_arrivals", "feed_lines", "targets", "delivery_queue", "copy_outcomes",
    "catalog_responses", "catalog_columns", "processed_messages", "harvest_jobs",
    "error_log", "error_codes", "catalog_watermarks", "delivery_attempts", "column_snapshots",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).feed_lines`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.root, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over a landed table, with the table's own schema.

    A table landed as a folder is streamed as that folder.  A table landed as
    one file is streamed from its parent folder, restricted to that file
    name, because a file source watches folders.
    """
    import os
    schema = load(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = path.startswith("/") or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
