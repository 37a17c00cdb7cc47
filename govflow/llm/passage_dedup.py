"""Cutting passages that several documents repeat.

Texts are cut into chunks by their content: a gear hash rolls over the bytes, and
a word starts a chunk where its value is the lowest of some stretch of
neighbouring words.  An insertion therefore moves only the cuts next to it, and
texts that share a passage share the chunks inside it.  Chunks are deduplicated by
digest over all documents.

A chunk is too short to be cut out by itself.  Stretches are so short that each run
of ``min_words`` words holds a whole chunk, whatever stands around it.  Runs whose
chunks all occur in several documents are compared by digests of the whole run, and
words go only where an earlier document holds such a run word for word, white space
included.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govflow.llm.common import mixed, row_key, stored, with_columns
from govflow.operators.routing import bounded_broadcast

MIN_PASSAGE_WORDS = 25

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The gear hash moves by this many bits a byte, so that its 64 bits depend on the last three bytes ...
GEAR_SHIFT, GEAR_BYTES = 22, 3
#: ... and these belong to at most two words.
GEAR_WORDS = 2
_GEAR = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words between ASCII white space start and end."""
    edges = np.flatnonzero(np.diff(_SPACE[np.frombuffer(raw, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def run_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Digests of all runs of ``size`` words with the white space between them."""
    if size == 1:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, raw.split()), np.uint64, len(starts))
    if size == 2:
        words = run_digests(raw, starts, ends, 1)
        gaps = np.frombuffer(raw, np.uint8)[ends[:-1]].astype(np.uint64)
        for i in np.flatnonzero(starts[1:] - ends[:-1] > 1).tolist():
            gaps[i] = xxhash.xxh3_64_intdigest(raw[ends[i]:starts[i + 1]])
        return mixed((words[:-1] * _ODD + gaps) * _ODD + words[1:])
    return joined(run_digests(raw, starts, ends, (size + 1) // 2), size)


def joined(halves: np.ndarray, size: int) -> np.ndarray:
    """Digests of runs of ``size`` words from those of half the size, rounded up."""
    return mixed(halves[:len(halves) - size // 2] * _ODD + halves[size // 2:])


def gear_hashes(raw: bytes, places: np.ndarray) -> np.ndarray:
    """The rolling hash at some bytes: the value before moved by ``GEAR_SHIFT`` bits, plus the byte's entry in a fixed table.

    Older bytes have left the 64 bits, so each value is made from the last few alone.
    """
    text = np.frombuffer(raw, np.uint8)
    hashes = _GEAR[text[places]]
    for back in range(1, GEAR_BYTES):
        hashes += _GEAR[text[places - back]] << np.uint64(GEAR_SHIFT * back)
    return hashes


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` values the place of the lowest, the first one of equals."""
    places = np.arange(len(values))
    reach = 1
    while reach < width:  # each turn widens the stretch that a place stands for
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        reach += step
    return places


def chunks_and_runs(raw: bytes, starts: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of a text's chunks, and for each run of ``min_words`` words the first chunk inside it and the one after the last.

    The two stretches at the ends of a run do not overlap, so their lowest places
    differ; cuts between these are the same wherever the run stands.
    """
    if len(starts) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.intp), np.empty(0, np.intp)
    inside = min_words - GEAR_WORDS + 1
    width, n_runs = inside // 2, len(starts) - min_words + 1
    lowest = lowest_places(gear_hashes(raw, ends[GEAR_WORDS - 1:] - 1), width)
    is_cut = np.zeros(len(starts), np.intp)
    is_cut[lowest] = 1
    number = np.cumsum(is_cut) - 1
    edges = starts[np.flatnonzero(is_cut) + GEAR_WORDS - 1].tolist()
    digests = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(edges, edges[1:])), np.uint64, len(edges) - 1)
    return digests.view(np.int64), number[lowest[:n_runs]], number[lowest[inside - width:][:n_runs]]


def candidate_runs(chunks: np.ndarray, first: np.ndarray, after: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which runs hold only chunks that are among the ``shared`` ones."""
    alone = np.append(0, np.cumsum(~np.isin(chunks, shared)))
    return alone[after] == alone[first]


def repeated_spans(starts: np.ndarray, ends: np.ndarray, repeated: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Byte spans covered by runs of ``min_words`` words, given which of them are repeated."""
    numbers = np.flatnonzero(repeated)
    if not len(numbers):
        return []
    breaks = np.flatnonzero(np.diff(numbers) >= min_words)
    first, last = numbers[np.append(0, breaks + 1)], numbers[np.append(breaks, len(numbers) - 1)]
    return list(zip(starts[first].tolist(), ends[last + min_words - 1].tolist()))


def in_several_documents(digests: DataFrame) -> DataFrame:
    """``owner, digest, keeper`` of the digests that several owners have; the smallest is the keeper."""
    same = Window.partitionBy("digest")  # one shuffle of all digests, where grouping and joining back would take two
    return digests.select("owner", F.explode("digests").alias("digest")).select(
        "*", F.min("owner").over(same).alias("keeper"), F.max("owner").over(same).alias("last")).where("keeper <> last").drop("last")


def drop_repeated_passages(documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Cut passages of ``min_words`` words or more that a document with a smaller id has too.

    ``text`` loses them; ``passages`` lists their spans in characters of the
    old text, ``n_dropped_chars`` counts those.  Shorter repetitions stay, as do
    those within one document.  Passages begin and end with whole words; the white
    space around them stays.  Null and empty texts are kept as they are.  Rows with
    equal ids are one document; texts without an id come after all others.
    """
    if min_words <= GEAR_WORDS:
        raise ValueError(f"min_words must be over {GEAR_WORDS}")

    def split(text):
        raw = (text or "").encode()
        return raw, *word_spans(raw)

    @F.pandas_udf("array<long>")
    def chunks(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(chunks_and_runs(*split(text), min_words)[0]) for text in texts], dtype=object)

    @F.pandas_udf("array<long>")
    def runs_of_shared_chunks(texts: pd.Series, shared: pd.Series) -> pd.Series:
        def wanted(text, digests):
            words = split(text)
            chosen = candidate_runs(*chunks_and_runs(*words, min_words), digests)
            return np.unique(run_digests(*words, min_words)[chosen]).view(np.int64) if chosen.any() else np.empty(0, np.int64)
        return pd.Series([wanted(text, digests) for text, digests in zip(texts, shared)], dtype=object)

    @F.pandas_udf("text string, passages array<struct<start: long, end: long>>")
    def without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, repeated):
            raw, starts, ends = split(text)
            runs = run_digests(raw, starts, ends, min_words).view(np.int64) if len(starts) >= min_words else np.empty(0, np.int64)
            kept, passages, done, at = [], [], 0, 0
            for a, b in repeated_spans(starts, ends, np.isin(runs, digests), min_words):
                before, cut = raw[done:a].decode(), raw[a:b].decode()
                kept.append(before)
                passages.append({"start": at + len(before), "end": at + len(before) + len(cut)})
                done, at = b, passages[-1]["end"]
            rows.append(("".join([*kept, raw[done:].decode()]), passages))
        return pd.DataFrame(rows, columns=["text", "passages"])

    nameless = F.lit(1 << 62) + row_key().bitwiseAND(F.lit((1 << 61) - 1))
    owner = F.coalesce("doc_id", nameless)
    texts = documents.select(owner.alias("owner"), "text")
    common = in_several_documents(stored(texts.select("owner", chunks("text").alias("digests"))))
    wanted = common.groupBy("owner").agg(F.collect_set("digest").alias("shared"))
    runs = stored(texts.join(wanted, "owner").select("owner", runs_of_shared_chunks("text", "shared").alias("digests")))
    repeated = stored(in_several_documents(runs).where("owner <> keeper")
                      .groupBy("owner").agg(F.collect_set("digest").alias("_repeated")).withColumnRenamed("owner", "_owner"))
    # Most texts repeat nothing and stay where they are: only the others are shuffled to meet their digests.
    named, owners = with_columns(documents, _owner=owner), bounded_broadcast(repeated.select("_owner"))
    cut = named.join(owners, "_owner", "left_semi").join(repeated, "_owner")
    cut = with_columns(cut, _cut=without("text", F.col("_repeated")))
    spans = F.col("_cut.passages")
    cut = with_columns(cut, text=F.col("_cut.text"), passages=spans, n_dropped_chars=F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)).drop("_owner", "_repeated", "_cut")
    whole = with_columns(named.join(owners, "_owner", "left_anti"), text=F.col("text"), passages=F.array().cast(
        cut.schema["passages"].dataType), n_dropped_chars=F.lit(0).cast("long")).drop("_owner")
    return whole.unionByName(cut)
