"""How two tokenizers cut the same text: groups of tokens that end together, and which ids go with which.

Both tokenizers mark the space before a word at the start of a token.  After a
whole text is tokenised both ways, each place where both have such a token is
a verified anchor: the tokens before it end at the same byte.  Anchors cut
a text into windows of a few ids, mostly one word each.  A window's alignment
depends on its ids alone, so each worker keeps it and looks it up by the ids
from then on, until the table is full; frequent windows are in it by then.
Windows that are not in the table are aligned many at once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import mixed, with_columns
from govflow.llm.tokens import IDS, piece_chunks, tokenizer_file, word_chunks
from govflow.operators.routing import bounded_broadcast

KNOWN_WINDOWS = 100_000
#: A worker holds tables for two vocabularies besides the windows, so each is smaller than usual.
KNOWN_WORDS = 250_000
CHARS_AT_ONCE = 1_000_000
#: Above this many different id pairs their counts are joined by shuffling.
BROADCAST_PAIRS = 2_000_000
FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
NOTHING = (0, 0, 0, 0, "", [], [])


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner(dict):
    """Windows, by their packed ids in both vocabularies, to (groups, bytes, number of groups, packed id pairs)."""

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        self.a, self.b = word_chunks(byte_level, KNOWN_WORDS), piece_chunks(pieces, KNOWN_WORDS)
        letters, tokenizer, model = byte_letters(), self.a.tokenizer, self.b.model
        special = tokenizer.get_added_tokens_decoder()
        self.a_bytes = _objects(b"" if i in special else bytes(map(letters.__getitem__, tokenizer.id_to_token(i)))
                                for i in range(tokenizer.get_vocab_size()))
        self.b_bytes = _objects(bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                                model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size()))
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in table]) for table in (self.a_bytes, self.b_bytes))
        #: How ids are written inside a group, and at the end of their side of it.
        self.a_written = [_objects(f"{i}{mark}" for i in range(len(self.a_bytes))) for mark in ",|"]
        self.b_written = [_objects(f"{i}{mark}" for i in range(len(self.b_bytes))) for mark in ",;"]

    def align_all(self, texts: list[str | None]) -> Iterator[tuple]:
        """The values of ``FIELDS`` for each text."""
        ids = self.a.encode_all(" " + text if text else None for text in texts)
        held, chars = [], 0
        for text, a in zip(texts, ids):
            held.append((text, a))
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE:
                yield from self._align_some(held)
                held, chars = [], 0
        yield from self._align_some(held)

    def _align_some(self, texts: list[tuple]) -> Iterator[tuple]:
        """Align texts given with their ids; each distinct window of them is looked up once."""
        coded = self.b.encode_all(text for text, _ in texts)
        even = [(text, a, b) for (text, a), b in zip(texts, coded) if text and self.a_size[a].sum() == self.b_size[b].sum()]
        found = self._join(even) if even else iter(())
        kept = {id(a) for _, a, _ in even}
        for _, a in texts:
            yield next(found) if id(a) in kept else NOTHING

    def _join(self, texts: list[tuple]) -> Iterator[tuple]:
        """Align texts that have as many bytes in both vocabularies."""
        a, b = (np.concatenate([text[side] for text in texts]) for side in (1, 2))
        at_a, at_b = self._anchors(a, b)
        key = _window_hash(a, at_a) ^ mixed(_window_hash(b, at_b))
        _, first, number = np.unique(key, return_index=True, return_inverse=True)
        windows = self._look_up(a, b, *((at[first], np.append(at, len(ids))[first + 1]) for at, ids in ((at_a, a), (at_b, b))))
        groups, raw = (_objects(window[field] for window in windows) for field in (0, 1))
        n_groups, n_links = np.array([(window[2], len(window[3]) // 8) for window in windows]).T
        links = np.frombuffer(b"".join([window[3] for window in windows]), np.int64)
        begins, taken = np.cumsum(n_links) - n_links, n_links[number]
        ends = np.cumsum(taken)
        links = links[np.repeat(begins[number] - ends + taken, taken) + np.arange(ends[-1])]
        ends = np.append(0, ends)
        bounds = np.searchsorted(at_a, np.cumsum([0, *(len(text[1]) for text in texts)]))
        for (text, own_a, own_b), low, high in zip(texts, bounds, bounds[1:]):
            own = number[low:high]
            read = raw[own].tolist()
            if None in read or b"".join(read) != b" " + text.encode():
                yield NOTHING
                continue
            pairs, times = np.unique(links[ends[low]:ends[high]], return_counts=True)
            yield (len(own_a), len(own_b), int(n_groups[own].sum()), int(taken[low:high].sum()), "".join(groups[own].tolist())[:-1],
                   pairs, times)

    def _look_up(self, a: np.ndarray, b: np.ndarray, a_cuts: tuple, b_cuts: tuple) -> list[tuple]:
        """The alignments of windows of ``a`` and ``b``, given by their starts and ends on both sides."""
        packed_a, packed_b = a.tobytes(), b.tobytes()
        cuts = [(at * IDS.itemsize).tolist() for at in (*a_cuts, *b_cuts)]
        keys = [(packed_a[i:j], packed_b[k:m]) for i, j, k, m in zip(*cuts)]
        windows = list(map(self.get, keys))
        missed = [i for i, window in enumerate(windows) if window is None]
        if missed:
            sides = [(ids[_ranges(start[missed], end[missed])], np.cumsum(end[missed] - start[missed]))
                     for ids, (start, end) in ((a, a_cuts), (b, b_cuts))]
            for i, window in zip(missed, self._align_windows(*sides[0], *sides[1])):
                windows[i] = window
                if len(self) < KNOWN_WINDOWS:
                    self[keys[i]] = window
        return windows

    def _align_windows(self, a: np.ndarray, a_stops: np.ndarray, b: np.ndarray, b_stops: np.ndarray) -> Iterator[tuple]:
        """Align windows that lie one after the other; each has as many bytes in ``a`` as in ``b``.

        Between two neighbouring token ends of either side lies the overlap of
        exactly one pair of tokens.
        """
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.union1d(end_a, end_b)
        links = (a[np.searchsorted(end_a, ends)].astype(np.int64) << 32 | b[np.searchsorted(end_b, ends)]).tobytes()
        closes_a, closes_b = (own == other[np.searchsorted(other, own)] for own, other in ((end_a, end_b), (end_b, end_a)))
        group_a, group_b = (np.cumsum(closes) - closes for closes in (closes_a, closes_b))
        place_a = np.arange(len(a)) + np.append(0, np.flatnonzero(closes_b) + 1)[group_a]
        place_b = np.arange(len(b)) + (np.flatnonzero(closes_a) + 1)[group_b]
        written = np.empty(len(a) + len(b), object)
        written[place_a] = np.where(closes_a, self.a_written[1][a], self.a_written[0][a])
        written[place_b] = np.where(closes_b, self.b_written[1][b], self.b_written[0][b])
        written = written.tolist()
        raw_a, raw_b = (b"".join(table[ids].tolist()) for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        bytes_to = end_a[a_stops - 1]
        stops = [np.append(0, to).tolist() for to in (
            a_stops + b_stops, bytes_to, np.cumsum(closes_a)[a_stops - 1], np.searchsorted(ends, bytes_to, "right") * 8)]
        for (i, j), (k, m), (g, h), (s, t) in zip(*map(pairwise, stops)):
            if raw_a[k:m] == raw_b[k:m]:
                yield "".join(written[i:j]), raw_a[k:m], h - g, links[s:t]
            else:
                yield "", None, 0, b""  # the tokenizers read different text

    def _anchors(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each side that begin with a space at a byte where the other side has such a token too."""
        places = []
        for ids, size, spaced in ((a, self.a_size, self.a_spaced), (b, self.b_size, self.b_spaced)):
            at = np.flatnonzero(spaced[ids])
            places.append((at, (np.cumsum(size[ids]) - size[ids])[at]))
        (at_a, start_a), (at_b, start_b) = places
        both = np.zeros(max(start_a[-1], start_b[-1]) + 1, np.int8)
        both[start_a] += 1
        both[start_b] += 1
        return at_a[both[start_a] == 2], at_b[both[start_b] == 2]


def _objects(values: Iterable) -> np.ndarray:
    """An array of Python objects."""
    values = list(values)
    return np.fromiter(values, object, len(values))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _window_hash(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids from each place in ``at`` to the next."""
    place = np.arange(len(ids)) - np.repeat(at, np.diff(at, append=len(ids)))
    return np.add.reduceat(mixed(ids + (place.astype(np.uint64) + np.uint64(1) << np.uint64(32))), at)


@functools.lru_cache(maxsize=None)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The worker's table for two vocabularies; it stays for later tasks."""
    return Aligner(byte_level, pieces)


def aligned(text: Column, byte_level: str | None = None, pieces: str | None = None) -> Column:
    """The alignment of a text's tokens as a struct.

    ``groups`` lists the ids between shared ends, first vocabulary before the
    bar; ``pairs`` holds each distinct pair of overlapping ids as
    ``a << 32 | b`` and ``times`` how often it occurs.  A space is put before
    the text, as the sentencepiece model does.  Null and empty texts have no
    tokens, nor have texts that one of the tokenizers changes.
    """
    files = byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model")

    @F.pandas_udf(FIELDS)
    def align(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(aligner(*files).align_all(texts.tolist())), columns=[f.split()[0] for f in FIELDS.split(", ")])

    return align(text)


def count_links(alignments: DataFrame) -> DataFrame:
    """Weigh each row's links by the number of rows that hold the same pair of ids.

    ``alignments`` has ``pairs`` and ``times``, which give way to
    ``count_sum``, the sum of those numbers over all links, and ``n_best``, the
    links whose number is the highest of their first id.  It is read twice, so
    pass a stored table.  Every row counts, repeated ones too; ``row`` must
    tell them apart.  Rows without links get zeros.
    """
    held = alignments.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("pair").alias("n_rows"))
    highest = held.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n_rows").alias("highest"))
    known = held.join(highest, F.shiftright("pair", 32) == F.col("a")) \
        .select("pair", "n_rows", (F.col("n_rows") == F.col("highest")).cast("long").alias("best")).checkpoint()
    others = [f"`{c}`" for c in alignments.columns if c not in ("pairs", "times")]
    links = alignments.select(*others, F.explode_outer(F.arrays_zip("pairs", "times")).alias("_link")) \
        .select(*others, F.col("_link.pairs").alias("pair"), F.col("_link.times").alias("_times"))
    return links.join(bounded_broadcast(known, BROADCAST_PAIRS), "pair", "left").groupBy(*others).agg(
        F.coalesce(F.sum(F.col("best") * F.col("_times")), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n_rows") * F.col("_times")), F.lit(0)).alias("count_sum"))


def align_documents(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Add the fields of ``aligned`` to every row of a table with a ``text`` column.

    Rows are independent, and an empty table stays empty.  Input columns named
    like the new ones give way to them.
    """
    found = with_columns(documents, _aligned=aligned(F.col("text"), byte_level, pieces))
    return with_columns(found, **{f.split()[0]: F.col(f"_aligned.{f.split()[0]}") for f in FIELDS.split(", ")}).drop("_aligned")
