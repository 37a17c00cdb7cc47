"""Dropping lines that many documents repeat.

Lines are compared by a normalised key: white space stripped at both ends and
A-Z lower-cased.  Only hashes of keys are shuffled.  Counting distinct
documents combines rows per key and document before it combines per key, so a
line that a third of all documents hold is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import row_key, with_columns

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> int | None:
    """Hash of the normalised line; null if it has fewer than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key) - (1 << 63)


def drop_common_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Cut lines of at least ``min_chars`` characters that ``min_documents`` documents hold.

    Such a line stays only in the document with the largest ``doc_id`` that
    holds it.  ``text`` gets the lines that stay, joined by newlines; ``n_lines``
    and ``n_dropped`` count the lines before and those dropped.  A null text
    is one empty line.  Rows with equal ids are one document; each text
    without an id is one of its own, and ranks below those with an id.
    """
    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [line_key(x, min_chars) for x in (text or "").encode().split(b"\n")])

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([text if gone is None else cut_lines(text, gone) for text, gone in zip(texts, dropped)], dtype=object)

    text = F.coalesce("text", F.lit(""))
    nameless = F.lit(-(1 << 62)) - row_key().bitwiseAND(F.lit((1 << 61) - 1))
    lines = documents.select(row_key().alias("row"), F.coalesce("doc_id", nameless).alias("owner"),
                             F.posexplode(keys("text")).alias("line", "key")).where("key is not null")
    common = (lines.groupBy("key", "owner").agg(F.lit(1).alias("one"))
              .groupBy("key").agg(F.count("one").alias("n"), F.max("owner").alias("keeper"))
              .where(F.col("n") >= min_documents).select("key", "keeper"))
    dropped = (lines.join(common, "key").where("owner <> keeper")
               .groupBy("row").agg(F.collect_set("line").alias("_dropped")).withColumnRenamed("row", "_row"))
    joined = with_columns(documents, _row=row_key()).join(dropped, "_row", "left")
    return with_columns(
        joined, text=without(text, F.col("_dropped")), n_lines=F.size(F.split(text, "\n")).cast("long"),
        n_dropped=F.coalesce(F.when(F.col("_dropped").isNotNull(), F.size("_dropped")), F.lit(0)).cast("long"),
    ).drop("_row", "_dropped")


def cut_lines(text: str, dropped: np.ndarray) -> str:
    gone = set(dropped.tolist())
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
