"""Session settings the jobs rely on.

The jobs are written for adaptive execution: small sides found at run time
are broadcast, skewed shuffle partitions are split, and empty relations are
propagated.  Zoneless timestamps are read and written with the session zone
pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Plain JVM case mapping: lower()/upper() are used on ASCII names, and
    # the ICU tables cost tens of seconds to load on first use.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume; returns the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "govflow", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Read from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
    Only when neither is set is one chosen: a folder under the session's
    warehouse location.  Where that is not on shared storage, name one.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for side outputs (splits, quarantine, snapshots, state) under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "govflow", *parts])


def run_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A new side-output folder for one run over one input, so runs never mix their files."""
    import uuid
    return shared_dir(spark, *parts, input_key(root), uuid.uuid4().hex)


def input_key(root: str) -> str:
    """A short stable name for an input root, so stream checkpoints of different inputs never mix."""
    import hashlib
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
