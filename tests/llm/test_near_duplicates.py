"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from govflow.llm import near_duplicates
from tests.llm.texts import odd_texts, rows, sentence, table


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def all_pairs(records, size):
    sets = [shingles(r[1], size) for r in records]
    group = list(range(len(records)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(records, group):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    return {(r[0], len(s), least.get(g)) for r, s, g in zip(records, sets, group)}


def family(rng, n, words, edits):
    """Texts that each change a few words of one base."""
    base = sentence(rng, words).split()
    out = []
    for _ in range(n):
        copy = list(base)
        for i in rng.sample(range(words), rng.randint(0, edits)):
            copy[i] = sentence(rng, 1)
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", 4_000)  # large families then span several blocks
    rng = random.Random(5)
    texts = odd_texts() + ["same short text"] * 5 + ["a b", "A  B", "b a"]
    for n, words, edits in [(60, 120, 9), (8, 40, 5), (3, 15, 1), (20, 300, 40)]:
        texts += family(rng, n, words, edits)
    texts += [sentence(rng, 80) for _ in range(30)]
    rng.shuffle(texts)
    records = rows(texts) + [(None, texts[3], None, None, None), (7, texts[7], "en", "made-up", None)]
    out = near_duplicates.near_duplicates(table(spark, records), shingle=size).collect()
    assert len(out) == len(records)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == all_pairs(records, size)


def test_many_short_near_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40)
    rng = random.Random(7)
    texts = family(rng, 150, 30, 2) + family(rng, 150, 30, 6) + family(rng, 90, 12, 2)
    records = rows(texts)
    out = near_duplicates.near_duplicates(table(spark, records), shingle=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == all_pairs(records, 2)


def test_one_row_of_each_group_stays(spark):
    records = rows(["one two three four five six"] * 4 + [None, "", "other words here now five six"]) * 2
    kept = near_duplicates.one_per_group(near_duplicates.near_duplicates(table(spark, records)))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 4, 5, 5, 6]


def test_empty_table_and_clashing_columns(spark):
    records = rows(["a b c", "a b c"])
    clash = table(spark, records).selectExpr("*", "1 as kept", "'x' as component_id", "2 as node", "3 as row", "4 as bucket")
    out = near_duplicates.near_duplicates(clash).orderBy("doc_id").collect()
    assert [(r.component_id, r.kept, r.node) for r in out] == [(0, True, 2), (0, False, 2)]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    for size in (1, 3, 40, 3_000):
        both = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
        a, b = both[: size + size // 2], both[size // 2:]
        similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        agree = (near_duplicates.similarity_sketch(a) == near_duplicates.similarity_sketch(b)).mean()
        assert abs(agree - similarity) < 0.15


def test_texts_outside_clusters_are_not_moved(spark, monkeypatch):
    plans, confirmed = [], near_duplicates._confirmed

    def seen(texts, *settings):
        plans.append(texts._jdf.queryExecution().optimizedPlan().toString())
        return confirmed(texts, *settings)

    monkeypatch.setattr(near_duplicates, "_confirmed", seen)
    near_duplicates.near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "d e f")], "doc_id long, text string")).count()
    assert plans and all("LeftSemi" in plan for plan in plans)
