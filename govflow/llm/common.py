"""Helpers shared by the corpus operators: stored intermediates, word hashes, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govflow.session import checkpoint_dir

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint location and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 2,000 rows at a time: Spark's default of 10,000 suits rows of numbers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def with_columns(df: DataFrame, **new: Column) -> DataFrame:
    """Add columns; an input column of the same name (in any case) gives way."""
    taken = {name.lower() for name in new}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken],
                     *[column.alias(name) for name, column in new.items()])


def row_key() -> Column:
    """A 64-bit key of a document: rows that repeat both id and text share it."""
    return F.xxhash64("doc_id", "text")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def lowered_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    words = lowered_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n_runs = len(words) - size + 1
    runs, scrambled = hashes[:n_runs], mixed(hashes)
    for k in range(1, size):
        runs = runs * _ODD + scrambled[k: n_runs + k]
    elements = np.sort(mixed(runs))  # np.unique takes several times as long for the few hundred runs of a text
    return elements[np.append(True, elements[1:] != elements[:-1])]


def grouped(batches: Iterator, key: str) -> Iterator:
    """Whole groups of consecutive rows with equal ``key`` from a stream of pandas frames."""
    import pandas as pd

    held = []
    for frame in batches:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(frame)]
        for start, end in zip(cuts, cuts[1:]):
            part = frame.iloc[start:end]
            if held and held[-1][key].iloc[0] != values[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``a, b`` (64-bit ids); root is the smallest id.

    Alternates two contractions: each node sends its larger neighbours to the
    smallest one, then its smaller neighbours.  Both keep components whole and
    end in one star per component after a number of turns that grows with the
    logarithm of the graph's size.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(lowest).distinct())
