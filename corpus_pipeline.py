"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes all documents that the step
before kept and is written to Parquet before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.llm import line_dedup, near_duplicates, packing, passage_dedup, quality_rules
from govflow.llm.common import small_batches, stored


def _like(out: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of a changed text brought up to date."""
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    return out.select(*columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for all columns but id and text, so that an operator's own columns can't clash with them."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"_column{i}" for i, c in enumerate(docs.columns)])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    small_batches(spark)
    named = _numbered(docs)
    counted = stored(quality_rules.with_stats(named))
    return quality_rules.judge(counted).where("kept").select(*named.columns).toDF(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents share."""
    small_batches(spark)
    return _like(line_dedup.drop_common_lines(docs), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    named = _numbered(docs)
    marked = near_duplicates.near_duplicates(named, shingle=5)
    return near_duplicates.one_per_group(marked).select(*named.columns).toDF(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    small_batches(spark)
    return _like(passage_dedup.drop_repeated_passages(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
