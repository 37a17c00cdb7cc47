"""Token ids of whole texts by way of tables of distinct chunks.

Both kinds of tokenizer never join text across certain spaces, so a text's ids
are the ids of its space-separated chunks, one after the other.  Each distinct
chunk is segmented once per Python worker, and ids are joined back by position.
A table stops growing at ``TABLE_ENTRIES`` chunks, which bounds its memory:
frequent chunks are in it by then, and rarer ones are segmented each time.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLE_ENTRIES = 500_000
CHARS_AT_ONCE = 6_000_000
IDS = np.dtype("<u4")

_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CUT = re.compile(r" (?=\S)")
_UNEVEN = re.compile(r" (?:\s|$)")
_SPACED = re.compile(" +[^ ]*")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Table(dict):
    """Chunk to its ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, segment, entries: int | None = None):
        super().__init__()
        self.segment = segment
        self.entries = entries or TABLE_ENTRIES

    def __missing__(self, chunk: str) -> bytes:
        return self.keep(chunk, self.segment(chunk))

    def keep(self, chunk: str, ids: bytes) -> bytes:
        """Enter the ids unless the table is full; returns them."""
        if len(self) < self.entries:
            self[chunk] = ids
        return ids


def _distinct_chunks(texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The number of every chunk between single spaces, the distinct chunks, and where each text begins."""
    split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    coded = split.values.dictionary_encode()
    return coded.indices.to_numpy().copy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist(), split.offsets.to_numpy()


def _put_together(entries: list[bytes], number: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Ids of each text from the ids of its numbered chunks."""
    sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // IDS.itemsize
    starts, taken = np.cumsum(sizes) - sizes, sizes[number]
    ends = np.cumsum(taken)
    places = np.repeat(starts[number] - ends + taken, taken) + np.arange(ends[-1])
    return np.split(np.frombuffer(b"".join(entries), IDS)[places], ends[bounds[1:-1] - 1])


class PieceChunks:
    """A sentencepiece model whose pieces hold the space marker only at their start.

    A chunk is a run of spaces and the text up to the next one.  Merges never
    cross chunks, so segmenting chunks alone gives the ids of the whole text.
    """

    def __init__(self, path: str, entries: int | None = None):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        for i in range(self.model.get_piece_size()):
            if "▁" in self.model.id_to_piece(i).lstrip("▁"):
                raise ValueError(f"{path} has pieces that cross a space marker")
        self.marker = self.model.piece_to_id("▁")
        self.words = _Table(self._segment, entries)
        self.begin, self.end = _packed([self.model.bos_id()]), _packed([self.model.eos_id()])

    def _segment(self, chunk: str) -> bytes:
        """Ids of a chunk whose first space is left out, as the model adds one itself."""
        return _packed(self.model.encode(chunk, num_threads=1) if chunk else [self.marker])

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the text between the begin and end ids."""
        text = (text or "").replace("▁", " ")
        if not text:
            return self.begin + self.end
        chunks = [c[1:] for c in _SPACED.findall(" " + text)] if self._uneven(text) else text.split(" ")
        return b"".join([self.begin, *map(self.words.__getitem__, chunks), self.end])

    @staticmethod
    def _uneven(text: str) -> bool:
        return text[0] == " " or text[-1] == " " or "  " in text

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text without begin and end ids; distinct chunks are looked up once for all of them."""
        texts = [(text or "").replace("▁", " ") for text in texts]
        even = [text for text in texts if text and not self._uneven(text)]
        found = iter(self._gather(even) if even else ())
        for text in texts:
            yield next(found) if text and not self._uneven(text) else np.frombuffer(self.encode(text), IDS)[1:-1]

    def _gather(self, texts: list[str]) -> list[np.ndarray]:
        number, words, bounds = _distinct_chunks(texts)
        entries = list(map(self.words.get, words))
        new = [i for i, ids in enumerate(entries) if ids is None]
        for i, ids in zip(new, self.model.encode([words[i] for i in new], num_threads=1)):
            entries[i] = self.words.keep(words[i], _packed(ids))
        return _put_together(entries, number, bounds)

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, IDS).tolist())


class WordChunks:
    """A tokenizer of the tokenizers library that splits before each space followed by other text.

    Special token strings in a text count as ordinary text.
    """

    def __init__(self, path: str, entries: int | None = None):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.bare = _Table(lambda chunk: self._segment(chunk, self.bare, ""), entries)
        self.spaced = _Table(lambda chunk: self._segment(chunk, self.spaced, " "), entries)
        self.marks = {c: _packed(self._whole(c)) for c in ".,\n"}
        #: How the tokenizer writes a letter, and a space before a word, in its vocabulary.
        self.letters = {ord(c): self._pieces(c)[0] for c in map(chr, range(0x250)) if _LATIN.fullmatch(c)}
        self.prefix = {"": "", " ": self._pieces(" a")[0].removesuffix("a")}

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _whole(self, text: str) -> list[int]:
        return [token.id for piece in self._pieces(text) for token in self.model.tokenize(piece)]

    def _segment(self, chunk: str, table: _Table, space: str) -> bytes:
        """Ids of a chunk.

        Letters, a stop or comma after them, and a line's end are never joined,
        so chunks made of these are put together from the table's entries.
        """
        if _LATIN.fullmatch(chunk):
            return _packed([t.id for t in self.model.tokenize(self.prefix[space] + chunk.translate(self.letters))])
        if chunk[-1:] in (".", ",") and _LATIN.fullmatch(chunk, 0, len(chunk) - 1):
            return table[chunk[:-1]] + self.marks[chunk[-1]]
        head, line, tail = chunk.partition("\n")
        if head and tail and not head[-1].isspace() and not tail[0].isspace():
            return table[head] + self.marks[line] + self.bare[tail]
        return _packed(self._whole(space + chunk))

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the text, without special ids."""
        if not text:
            return b""
        first, *rest = _CUT.split(text)
        return b"".join([self.bare[first] if first else b"", *map(self.spaced.__getitem__, rest)])

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; distinct chunks are looked up once for many texts."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= CHARS_AT_ONCE:
                yield from self._encode_some(held)
                held, chars = [], 0
        yield from self._encode_some(held)

    def _encode_some(self, texts: list[str]) -> Iterator[np.ndarray]:
        even = [text for text in texts if text and not _UNEVEN.search(text)]
        found = iter(self._gather(even) if even else ())
        for text in texts:
            yield next(found) if text and not _UNEVEN.search(text) else np.frombuffer(self.encode(text), IDS)

    def _gather(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts in which each space is followed by something else."""
        number, words, bounds = _distinct_chunks(texts)
        first = [self.bare[words[i]] if words[i] else b"" for i in number[bounds[:-1]]]
        number[bounds[:-1]] = np.arange(len(words), len(words) + len(texts))  # no space stands before these
        return _put_together([*map(self.spaced.__getitem__, words), *first], number, bounds)


@functools.lru_cache(maxsize=None)
def piece_chunks(path: str, entries: int | None = None) -> PieceChunks:
    """The worker's table for a sentencepiece model; it stays for later tasks."""
    return PieceChunks(path, entries)


@functools.lru_cache(maxsize=None)
def word_chunks(path: str, entries: int | None = None) -> WordChunks:
    """The worker's table for a tokenizers file; it stays for later tasks."""
    return WordChunks(path, entries)
