"""Token ids of a corpus in compressed files.

A data set is a folder of Parquet files that any Hadoop file system can hold:
``codebook`` has the code length of each id, ``blocks`` the coded ids.  Codes
are canonical Huffman codes of at most 20 bits, made from the counts of all ids
in the corpus.  A block holds whole documents and is decoded on its own; it
records the bit offset of every 512th id, so that all its stretches can be
decoded side by side.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govflow.llm.common import stored
from govflow.llm.tokens import IDS, tokenizer_file, word_chunks

LONGEST = 20
STRETCH = 512
BLOCK = 65_536
BLOCKS_AT_ONCE = 32
PLAIN_COLUMNS = ("part int, block int, start long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
                 "ids binary, counts array<long>")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code length of each symbol under the limit; symbols that never occur get 0.

    Package-merge: at each level the cheapest pairs of the level before join
    the symbols; a symbol's length is the number of levels that use it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights, pairs, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        both = both[rank]
        pairs = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(weights) - 2
    for symbols in reversed(levels):
        n = int(symbols[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes, used = np.zeros(len(lengths), np.uint64), np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    starts = np.cumsum(1 << (LONGEST - lengths[order])) - (1 << (LONGEST - lengths[order]))
    codes[order] = starts >> (LONGEST - lengths[order])
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after the other in big-endian 32-bit words, and the bit offset of each stretch."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    word = at >> 5
    value = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(at[-1] + size[-1] >> 5) + 3, np.uint64)
    words[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
    words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), at[::STRETCH]


@functools.lru_cache(maxsize=2)
def _decoder(lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the next 20 bits the id they start with and its code's length."""
    size = np.frombuffer(lengths, np.uint8).astype(np.int64)
    used = np.flatnonzero(size)
    order = used[np.argsort(size[used], kind="stable")]
    span = 1 << (LONGEST - size[order])
    ids, steps = np.zeros(1 << LONGEST, IDS), np.ones(1 << LONGEST, np.int64)
    ids[: span.sum()], steps[: span.sum()] = np.repeat(order, span), np.repeat(size[order], span)
    return ids, steps


def decode_blocks(bits: list[bytes], offsets: list[np.ndarray], n_ids: list[int], lengths: bytes) -> list[np.ndarray]:
    """Ids of several blocks, an id of every stretch in each step."""
    ids, steps = _decoder(lengths)
    begins = np.cumsum([0, *(len(b) * 8 for b in bits)])
    words = np.frombuffer(b"".join(bits), ">u4").astype(np.uint64)
    at = np.concatenate([o + b for o, b in zip(offsets, begins)]).astype(np.int64)
    last = begins[-1] - 64
    out = np.empty((len(at), STRETCH), IDS)
    for step in range(STRETCH):
        word = at >> 5
        window = (words[word] << np.uint64(32)) | words[word + 1]
        code = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST)
        out[:, step] = ids[code]
        at = np.minimum(at + steps[code], last)  # a block's last stretch may run on into what follows
    rows = np.cumsum([0, *map(len, offsets)])
    return [out[a:b].ravel()[:n] for a, b, n in zip(rows, rows[1:], n_ids)]


def ordered_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of plain ids in ascending order of ``doc_id``.

    A task's last row has no block, but the task's ``counts`` of each id.
    """
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks, end, part = word_chunks(tokenizer), np.array([end_id], IDS), TaskContext.get().partitionId()
        counts = np.zeros(max(end_id, *chunks.tokenizer.get_vocab().values()) + 1, np.int64)
        width = np.min_scalar_type(len(counts) - 1)
        held, size, block, start = [], 0, 0, 0

        def closed() -> pd.DataFrame:
            ids = np.concatenate([x for _, x in held])
            counts[:] += np.bincount(ids, minlength=len(counts))
            return row(part, block, start, len(ids), [None if pd.isna(d) else int(d) for d, _ in held], [len(x) for _, x in held],
                       ids.astype(width).tobytes(), None)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], chunks.encode_all(batch["text"])):
                held.append((doc_id, np.concatenate([ids, end])))
                size += len(ids) + 1
                if size >= BLOCK:
                    yield closed()
                    held, size, block, start = [], 0, block + 1, start + size
        if held:
            yield closed()
        if counts.any():
            yield row(part, None, None, None, None, None, None, counts)

    def row(*values) -> pd.DataFrame:
        return pd.DataFrame([values], columns=[c.split()[0] for c in PLAIN_COLUMNS.split(", ")])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(tokenize, PLAIN_COLUMNS)


def total_counts(plain: DataFrame, end_id: int) -> np.ndarray:
    """How often each id occurs in all documents; one row per id and task is shuffled."""
    numbered = F.transform("counts", lambda n, i: F.struct(i.alias("id"), n.alias("n")))
    found = plain.select(F.explode(F.filter(numbered, lambda c: c.n > 0)).alias("c")).groupBy("c.id").agg(F.sum("c.n").alias("n"))
    rows = found.collect()
    counts = np.zeros(max((r.id for r in rows), default=end_id) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id``.

    Rows without an id come first, rows with equal ids one after the other.
    Null and empty texts are an end id alone.  ``path`` must be new and on
    storage that all executors share.  Plain ids are stored in between, so that
    texts are tokenized once for both the counts and the codes.
    """
    spark, tokenizer = documents.sparkSession, tokenizer or tokenizer_file("byte_bpe_50k.json")
    plain = stored(ordered_ids(documents, tokenizer, end_id), "zstd")
    lengths = code_lengths(total_counts(plain, end_id))
    codes = canonical_codes(lengths)
    spark.createDataFrame(pd.DataFrame({"id": np.arange(len(lengths)), "length": lengths})).coalesce(1) \
        .write.parquet(f"{path}/codebook")

    @F.pandas_udf("bits binary, offsets array<long>")
    def coded(packed: pd.Series, n_ids: pd.Series) -> pd.DataFrame:
        rows = [encode_ids(np.frombuffer(ids, f"<u{len(ids) // n}"), codes, lengths) for ids, n in zip(packed, n_ids)]
        return pd.DataFrame(rows, columns=["bits", "offsets"])

    placed = ["part", "block", "start", "n_ids", "doc_ids", "doc_tokens"]
    plain.where("block is not null").select(*placed, coded("ids", "n_ids").alias("coded")).select(*placed, "coded.*") \
        .write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and packed ``ids`` of every document in the files."""
    book = spark.read.parquet(f"{path}/codebook").orderBy("id").collect()
    lengths = bytes(row.length for row in book)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row per writing task
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BLOCKS_AT_ONCE):
                some = batch.iloc[i:i + BLOCKS_AT_ONCE]
                decoded = decode_blocks(list(some["bits"]), list(some["offsets"]), list(some["n_ids"]), lengths)
                rows = []
                for start, doc_ids, sizes, ids in zip(some["start"], some["doc_ids"], some["doc_tokens"], decoded):
                    ends = np.cumsum(sizes)
                    rows += [(d, start + e - n, ids[e - n:e].tobytes()) for d, n, e in zip(doc_ids, sizes, ends)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "n_ids", F.transform("doc_ids", lambda d: d.cast("string")).alias("doc_ids"), "doc_tokens", "offsets", "bits") \
        .mapInPandas(decode, "doc_id string, start long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))
