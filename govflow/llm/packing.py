"""Packing documents into token sequences of equal length.

Every task packs the documents of its own partition as they stream by, so
nothing is shuffled and a retried task repeats the same sequences.  Full
windows of a long document are sequences of their own.  What remains is
gathered until it fills ``WINDOWS`` windows but for ``SLACK`` ids each, and is
dealt to them by Karmarkar-Karp differencing.  A partition's last ids go to
sequences whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.llm.tokens import IDS, tokenizer_file, word_chunks

CAPACITY = 4096
WINDOWS = 64
SLACK = 24
PIECE = 512
COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` windows of nearly equal sums; returns item numbers per window.

    Each item starts as a partition with one filled window.  The two partitions
    with the widest spread are merged again and again, the fullest window of
    one with the emptiest of the other.
    """
    heap = []
    for item, size in enumerate(sizes):
        sums = [0] * (windows - 1) + [size]
        heap.append((-size, item, sums, [()] * (windows - 1) + [(item,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, held = heapq.heappop(heap)
        _, _, more, added = heapq.heappop(heap)
        merged = np.array(sums) + np.array(more[::-1])
        rank = np.argsort(merged, kind="stable").tolist()
        low = int(merged[rank[0]])
        added = added[::-1]
        heapq.heappush(heap, (low - int(merged[rank[-1]]), order, (merged[rank] - low).tolist(),
                              [(held[i], added[i]) if held[i] and added[i] else held[i] or added[i] for i in rank]))
    return [_flat(tree) for tree in heap[0][3]] if heap else []


def _flat(tree: tuple) -> list[int]:
    out, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            out.append(node)
    return out


class _Packer:
    """Turns a stream of documents' ids into placed pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pieces: list[tuple] = []
        self.total = 0
        self.placed: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.place([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        room = WINDOWS * (self.capacity - SLACK)
        start = whole
        while start < len(ids):
            end = min(start + PIECE, len(ids), start + room - self.total)
            self.pieces.append((doc_id, start, ids[start:end], len(ids)))
            self.total += end - start
            start = end
            if self.total == room:
                self.deal(self.pieces, WINDOWS)
                self.pieces, self.total = [], 0

    def deal(self, pieces: list[tuple], windows: int) -> None:
        """Fill windows evenly; take one more as long as any would overflow."""
        sizes = [len(p[2]) for p in pieces]
        while True:
            dealt = balanced(sizes, windows)
            if all(sum(sizes[i] for i in window) <= self.capacity for window in dealt):
                break
            windows += 1
        for window in dealt:
            if window:
                self.place([pieces[i] for i in window])

    def finish(self) -> None:
        """Whole windows of what is left, then sequences of ever smaller powers of two."""
        windows = self.total // self.capacity
        full, rest = self.split(self.pieces, windows * (self.capacity - SLACK))
        if full:
            self.deal(full, windows)
        left = sum(len(p[2]) for p in rest)
        while left:
            size = min(1 << (left.bit_length() - 1), 1 << (self.capacity.bit_length() - 1))
            head, rest = self.split(rest, size)
            self.place(head)
            left -= size
        self.pieces, self.total = [], 0

    @staticmethod
    def split(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
        """Cut a list of pieces after ``size`` ids."""
        for i, (doc_id, start, ids, n) in enumerate(pieces):
            if size < len(ids):
                head = [(doc_id, start, ids[:size], n)] if size else []
                return pieces[:i] + head, [(doc_id, start + size, ids[size:], n), *pieces[i + 1:]]
            size -= len(ids)
        return pieces, []

    def place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.placed.append((doc_id, start, len(ids), n, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def taken(self) -> pd.DataFrame:
        out = pd.DataFrame(self.placed, columns=[c.split()[0] for c in COLUMNS.split(", ")]).astype({"doc_id": "Int64"})
        self.placed = []
        return out


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Place the ids of every document, each followed by ``end_id``, in sequences of at most ``capacity`` ids.

    Returns a row per piece: ``ids`` (little-endian 32-bit), its ``start`` in
    the document and its place, ``sequence_id`` and ``offset``.  Pad sequences
    whose length is no power of two to ``capacity``.  Null and empty texts are
    an end id alone; each row is packed, repeated ones too, and null ids stay
    null.  Other columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks, end = word_chunks(tokenizer), np.array([end_id], IDS)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], chunks.encode_all(batch["text"])):
                packer.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([ids, end]))
                if len(packer.placed) >= 4096:
                    yield packer.taken()
        packer.finish()
        yield packer.taken()

    # Ids travel as text: pandas would turn a column with nulls into floats.
    return documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(pack, COLUMNS)
