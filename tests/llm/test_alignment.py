"""Token alignment against comparing every pair of tokens of a text."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from govflow.llm import alignment
from govflow.llm.tokens import tokenizer_file
from tests.llm.texts import odd_texts, rows, sentence, table


def spans(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return [(end - size, end) for end, size in zip(ends, sizes)]


def plain_alignment(text, whole, model, letters):
    """Groups and overlapping pairs by comparing all tokens of both sides."""
    if not text:
        return [], []
    a = whole.encode(" " + text, add_special_tokens=False)
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b = model.encode(text)
    b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    a_spans, b_spans = spans([len(t) for t in a_bytes]), spans([len(t) for t in b_bytes])
    cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
    groups = []
    for start, end in zip([0, *cuts], cuts):
        sides = [",".join(str(i) for i, (s, e) in zip(ids, places) if start <= s and e <= end) for ids, places in ((a.ids, a_spans), (b, b_spans))]
        groups.append("|".join(sides))
    links = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
    return groups, links


def test_alignment_equals_comparing_all_tokens(spark):
    rng = random.Random(3)
    texts = [t for t in odd_texts() if not t or len(t) < 1000] + [
        "<|endoftext|> is plain", "▁ marks", "a  b   c ", "tabs\tand\r\nlines \n x", "日本語 und Ünïcode 🙂🙂 ok", "</s> <s>", "x\x00y", " ", "same text", "same text"]
    texts += [sentence(rng, 30) + ", The Quick-brown fox's 1234567 jumps." for _ in range(10)]
    whole = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    plain = [plain_alignment(t, whole, model, alignment.byte_letters()) for t in texts]
    held = Counter(pair for _, links in plain for pair in set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(n, highest.get(a, 0))

    found = alignment.align_documents(table(spark, rows(texts)).withColumn("pairs", F.lit("clash"))).cache()
    counted = {r.doc_id: r for r in alignment.count_links(found.withColumn("row", F.col("doc_id"))).collect()}
    assert len(counted) == len(texts)
    for row in found.collect():
        groups, links = plain[row.doc_id]
        assert row.groups == ";".join(groups), row.text
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert dict(zip(row.pairs, row.times)) == {a << 32 | b: n for (a, b), n in Counter(links).items()}
        sums = counted[row.doc_id]
        assert sums.count_sum == sum(held[pair] for pair in links)
        assert sums.n_best == sum(held[pair] == highest[pair[0]] for pair in links)
    assert plain[texts.index("<|endoftext|> is plain")][0]
    assert not plain[texts.index("▁ marks")][0]  # one tokenizer reads the marker as a space


def test_windows_beyond_a_full_table_are_aligned_alike(monkeypatch):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    texts = ["some words here", "other words there"]
    usual = list(alignment.Aligner(*files).align_all(texts))
    monkeypatch.setattr(alignment, "KNOWN_WINDOWS", 1)
    assert [r[4] for r in alignment.Aligner(*files).align_all(texts)] == [r[4] for r in usual]


def test_empty_table(spark):
    found = alignment.align_documents(table(spark, [])).withColumn("row", F.col("doc_id"))
    assert alignment.count_links(found).count() == 0
