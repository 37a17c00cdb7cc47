"""Token ids against the libraries' own, and exact round trips of packed and stored ids."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from govflow.llm import packing, piece_codec, token_files
from govflow.llm.tokens import IDS, PieceChunks, WordChunks, tokenizer_file
from tests.llm.texts import odd_texts, rows, sentence, table

PARTS = [" ", "  ", "\n", " \n", "\t", "a", "Foo", "é", "ß", "ΑΣ", ".", ",", "...", "'s", "'", "12", "\xa0", "▁", "<|endoftext|>",
         "<s>", "!", "日本", "́", "İ", "\x1c", "½", "_", "\r\n", "\x00", "😀", "　", "\x85"]


def scraps(n):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)] + [sentence(rng, 200), "one, two.\nThree"]


def test_piece_ids_equal_the_library():
    chunks = PieceChunks(tokenizer_file("piece_bpe_32k.model"))
    for text in scraps(4000):
        ids = chunks.model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(chunks.encode(text), IDS).tolist() == ids, repr(text)
        assert chunks.decode(chunks.encode(text)) == chunks.model.decode(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_equal_the_library(name, monkeypatch):
    monkeypatch.setattr("govflow.llm.tokens.CHARS_AT_ONCE", 5000)
    chunks, texts = WordChunks(tokenizer_file(name)), scraps(4000)
    for text, ids in zip(texts, chunks.encode_all(texts), strict=True):
        own = chunks.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == own == np.frombuffer(chunks.encode(text), IDS).tolist(), repr(text)


def expected(records, name):
    chunks = WordChunks(tokenizer_file(name))
    return [np.array([*np.frombuffer(chunks.encode(r[1]), IDS), 2], IDS) for r in records]


def records():
    rng = random.Random(9)
    return rows(odd_texts() + [sentence(rng, rng.randint(1, 900)) for _ in range(150)])


def test_encode_and_decode_documents(spark):
    clash = table(spark, rows(["a b", None, ""])).selectExpr("*", "1 as ids")
    out = piece_codec.decode_documents(piece_codec.encode_documents(clash)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.decoded) for r in out] == [(4, "a b"), (2, ""), (2, "")]


def test_each_id_is_packed_once(spark):
    docs = records()
    ids = dict(zip([r[0] for r in docs], expected(docs, "word_bpe_49k.json")))
    parts, sequences = defaultdict(dict), defaultdict(list)
    for p in packing.pack_documents(table(spark, docs).repartition(3)).collect():
        parts[p.doc_id][p.start] = np.frombuffer(p.ids, IDS)
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(ids[p.doc_id])
    assert all(np.array_equal(np.concatenate([x for _, x in sorted(parts[d].items())]), i) for d, i in ids.items())
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
        padding += packing.CAPACITY - end if end & (end - 1) else 0
    assert padding < 0.03 * sum(map(len, ids.values()))


def test_windows_are_nearly_equal():
    rng = random.Random(1)
    sizes = [rng.randint(1, 500) for _ in range(400)]
    dealt = packing.balanced(sizes, 16)
    assert sorted(i for window in dealt for i in window) == list(range(400))
    sums = [sum(sizes[i] for i in window) for window in dealt]
    assert max(sums) - min(sums) < 20


def test_token_files_hold_all_ids_in_order(spark, out_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 3000)
    docs = records()
    shuffled = docs[:]
    random.Random(0).shuffle(shuffled)
    token_files.write_token_files(table(spark, shuffled).repartition(4), f"{out_dir}/files")
    start = 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{out_dir}/files").collect()}
    for record, ids in zip(docs, expected(docs, "byte_bpe_50k.json")):
        assert (found[record[0]].start, found[record[0]].ids) == (start, ids.tobytes())
        start += len(ids)
    token_files.write_token_files(table(spark, []), f"{out_dir}/none")
    assert token_files.read_token_files(spark, f"{out_dir}/none").count() == 0


def test_code_lengths_fill_the_code_and_respect_the_limit():
    counts = np.array([0, *(2**i for i in range(30))])
    lengths = token_files.code_lengths(counts)
    used = lengths[lengths > 0]
    assert lengths[0] == 0 and used.max() <= token_files.LONGEST and (0.5**used).sum() == 1
