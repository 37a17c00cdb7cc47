"""Shared building blocks of the distribution jobs.

``FeedJob`` names each intermediate result once (classified arrivals,
header statuses, bound records, conformed rows, routed rows...), so that a
job composing several of them hands Spark one plan in which common parts are
planned once and shuffles on the same keys can be reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.operators import feeds, routing, snapshots
from govflow.operators import registry as reg_ops
from govflow.session import checkpoint_dir
from govflow.sources.tables import Tables


class FeedJob:
    def __init__(self, spark: SparkSession, root: str, sensitive_ids=(902,)):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.sensitive_ids = tuple(sensitive_ids)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.t.feed_arrivals

    @cached_property
    def lines(self) -> DataFrame:
        return self.t.feed_lines

    @cached_property
    def classified(self) -> DataFrame:
        return feeds.classify_arrivals(self.arrivals)

    @cached_property
    def headers(self) -> DataFrame:
        """Header status per DC/PTT feed, checkpointed: one small row per feed,
        reused by every later step without another pass over the lines."""
        checkpoint_dir(self.spark)
        return feeds.validate_headers(self.classified, self.lines).checkpoint()

    @cached_property
    def records(self) -> DataFrame:
        return feeds.feed_records(self.headers, self.lines)

    @cached_property
    def newest_records(self) -> DataFrame:
        """Records of the newest policy snapshot; other feeds' lines are not parsed."""
        newest = snapshots.newest_snapshot(self.headers).first()
        return feeds.feed_records(self.headers, self.lines.where(F.col("feed_id") == F.lit(newest.feed_id if newest else None)))

    @cached_property
    def surplus(self) -> DataFrame:
        """Ids of valid feeds holding a surplus record, as counted with the headers."""
        return feeds.overfull_feeds(self.headers)

    @cached_property
    def outcomes(self) -> DataFrame:
        """DC/PTT arrivals with intake outcome EMPTY, INVALID, SURPLUS or VALID."""
        return feeds.intake_outcomes(self.headers, self.records, self.surplus)

    @cached_property
    def dc_rows(self) -> DataFrame:
        """Conformed DC rows of feeds without surplus records."""
        return feeds.clean_dc_rows(self.records, self.surplus)

    @cached_property
    def flag_key(self) -> str:
        """How registry configs name the sensitive-gate flag: the registry's own column in capitals."""
        return routing.flag_column(self.t.targets).upper()

    @cached_property
    def config_entries(self) -> DataFrame:
        """Entries of the uploaded registry configs, checkpointed: validation and all that follows from it start here."""
        checkpoint_dir(self.spark)
        return reg_ops.config_entries(self.classified, self.lines, self.flag_key).checkpoint()

    @cached_property
    def registry(self) -> DataFrame:
        return routing.registry(self.t.targets)

    @cached_property
    def routed(self) -> DataFrame:
        return routing.route_rows(self.dc_rows, self.registry)

    @cached_property
    def dispositions(self) -> DataFrame:
        return routing.split_dispositions(self.dc_rows, self.registry, self.sensitive_ids)

    @cached_property
    def gate(self) -> DataFrame:
        return routing.gate_splits(self.routed, self.registry, self.sensitive_ids)

    @cached_property
    def snapshots(self) -> DataFrame:
        """PTT arrivals with a VALID header, data records and no surplus record."""
        o = self.outcomes
        return o.filter((F.col("kind") == feeds.PTT) & (F.col("outcome") == "VALID") & (F.col("n_data") > 0))
