"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by how often they occur.  Every sample of the
fingerprint draws two gamma variables and a uniform one for each word from
the word's hash, turns them with the word's weight into a score, and keeps
the word and weight step of lowest score.  Two texts keep the same one with a
probability equal to their generalised Jaccard similarity: the sum over all
words of the smaller weight, divided by that of the larger.

Each of a text's 64 samples is drawn from all of its words.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
TOGETHER = 4
QUANTILES = 1024
DOCUMENTS_PER_BLOCK = 512
SPACE = "[\\x20\\x09-\\x0D]+"


def _gamma(share: float, upper: bool) -> float:
    """The value that a gamma variable of shape 2 exceeds (``upper``) or stays below with a probability of ``share``."""
    low, high = 0.0, 64.0
    for _ in range(48):
        middle = (low + high) / 2
        above = (1 + middle) * math.exp(-middle)
        if (above < share) if upper else (1 - above > share):
            high = middle
        else:
            low = middle
    return low


@cache
def _quantiles(upper: bool) -> tuple[str, str]:
    """Two tables of gamma values as text: one over all shares, one over those of its first entry.

    Each starts at the end of the distribution that decides which word has the
    lowest score: large rates, and small sizes, which are given as logarithms.
    """
    def table(width: float) -> str:
        values = [_gamma((k + 0.5) / QUANTILES * width, upper) for k in range(QUANTILES)]
        return ",".join(f"{x if upper else math.log(x):.7g}" for x in values)

    return table(1.0), table(1.0 / QUANTILES)


def _drawn(upper: bool, bits: Column, start: int) -> Column:
    """A gamma variable from ten bits of a hash, and ten more from its top where the first are all 0."""
    coarse, fine = (F.split(F.lit(table), ",").cast("array<double>") for table in _quantiles(upper))
    place = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit(QUANTILES - 1)).cast("int")
    return F.when(place == 0, F.get(fine, F.shiftrightunsigned(bits, 54).cast("int"))).otherwise(F.get(coarse, place))


def scored(words: DataFrame, *keys: str) -> DataFrame:
    """``s0``, ``s1`` ... for the samples from ``lane`` on: score of a weighted ``word`` in the high bits of a long,
    what identifies the word and its weight step in the low 16.

    The word's rate and size are gamma variables of shape 2, read from tables of
    their quantiles.  Scores are logarithms.  Values used more than once have a
    step of their own, so that each is computed once.
    """
    def step(df: DataFrame, *kept: str, **made: Callable[[int], Column]) -> DataFrame:
        held = [f"{name}{k}" for name in kept for k in range(TOGETHER)]
        return df.select(*keys, "lane", "word", "weight", *held, *[column(k).alias(f"{name}{k}") for name, column in made.items() for k in range(TOGETHER)])

    def col(name: str) -> Callable[[int], Column]:
        return lambda k: F.col(f"{name}{k}")

    bits, rate, size, shift, turn = map(col, ("bits", "rate", "size", "shift", "turn"))
    df = step(words, bits=lambda k: F.xxhash64("word", F.col("lane") + k))
    df = step(df, rate=lambda k: _drawn(True, bits(k), 0), size=lambda k: _drawn(False, bits(k), 10),
              shift=lambda k: (F.shiftrightunsigned(bits(k), 20).bitwiseAND(F.lit((1 << 32) - 1)) + 0.5) / float(1 << 32))
    df = step(df, "rate", "size", "shift", turn=lambda k: F.floor(F.col("weight") / rate(k) + shift(k)))
    return step(df, s=lambda k: F.shiftleft(
        ((size(k) - rate(k) * (turn(k) - shift(k) + 1)) * float(1 << 24)).cast("long"), 16).bitwiseOR(
        F.xxhash64("word", turn(k)).bitwiseAND(F.lit(0xFFFF))))


def counted_words(texts: DataFrame, *keys: str) -> DataFrame:
    """Hash and count (``times``) of each distinct ``word`` of every row's ``text``.

    Words are counted inside their row, in the sorted array of their hashes: a
    grouping by row and word would hold the words of all texts of a task at once.
    """
    trimmed = F.regexp_replace(F.coalesce("text", F.lit("")), f"^{SPACE}|{SPACE}$", "")
    hashes = F.sort_array(F.transform(F.split(trimmed, SPACE), lambda word: F.xxhash64(word)))
    ends = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda i: ~F.get("hashes", i).eqNullSafe(F.get("hashes", i + 1)))
    counts = F.transform("ends", lambda end, i: F.struct(
        F.get("hashes", end).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(-1))).alias("times")))
    rows = texts.select(*keys, hashes.alias("hashes")).select(*keys, "hashes", ends.alias("ends"))
    return rows.select(*keys, F.inline(counts))


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct ``keys`` with ``samples``, an array of 64 small integers, for its ``text``.

    ``keys`` must name one row each.  Null, empty and blank texts hold one empty word.
    """
    weighted = counted_words(texts, *keys).select(*keys, "word", F.log(F.col("times").cast("double")).alias("weight"))
    # A few samples per aggregation keep the generated code small enough to be compiled.
    drawn = weighted.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1), F.lit(TOGETHER))))
    lowest = [F.min(f"s{k}").alias(f"s{k}") for k in range(TOGETHER)]
    lanes = scored(drawn, *keys).groupBy(*keys, "lane").agg(*lowest).select(
        *keys, "lane", F.array(*[F.col(f"s{k}").bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(TOGETHER)]).alias("part"))
    held = lanes.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("lane", "part"))).alias("held"))
    return held.select(*keys, F.flatten("held.part").alias("samples"))


def printed(samples: Column) -> Column:
    """A fingerprint as text, four hexadecimal digits a sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the texts' similarity."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, same: n + same) / F.size(equal)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each document's place (``block``, ``rank``) by descending ``doc_id``, and the text and place of the next.

    The first follows the last.  Ids are ordered in blocks of neighbours, so no
    task sees them all; only a row per block is ordered at once.  Texts
    without an id follow those with one, ordered by hash.
    """
    nameless = F.lit(-(1 << 53)) - F.xxhash64("text").bitwiseAND(F.lit((1 << 52) - 1))
    base = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("block", F.coalesce(F.floor(F.col("doc_id") / DOCUMENTS_PER_BLOCK), nameless))
    order = Window.partitionBy("block").orderBy(F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    placed = base.withColumn("rank", F.row_number().over(order)).withColumn("inside", F.lead("text").over(order))
    all_blocks = Window.orderBy(F.col("block").desc())
    follow = base.select("block").distinct().select(F.col("block").alias("ended"), F.coalesce(
        F.lead("block").over(all_blocks), F.first("block").over(all_blocks)).alias("follower"))
    heads = placed.where("rank = 1").select(F.col("block").alias("follower"), F.col("text").alias("head"))
    after = follow.join(heads, "follower")
    inside = F.col("inside").isNotNull()
    return placed.join(after, (F.col("block") == F.col("ended")) & ~inside, "left").select(
        "block", "rank", "doc_id", "text", F.coalesce("inside", "head").alias("next_text"),
        F.when(inside, F.col("block")).otherwise(F.col("follower")).alias("next_block"),
        F.when(inside, F.col("rank") + 1).otherwise(1).alias("next_rank"))
