"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from govflow.llm import common, ngram_join
from tests.llm.test_near_duplicates import all_pairs, family
from tests.llm.texts import odd_texts, rows, sentence, table


@pytest.mark.parametrize("size, block", [(5, 2_000), (5, 15), (2, 15)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", block)  # large families then span several blocks
    monkeypatch.setattr(ngram_join, "SHARED_MEMBERS", 2)
    rng = random.Random(size * block)
    texts = odd_texts() + ["same short text"] * 5 + ["a b", "A  B", "b a", "one two three four five six", "one two three four five six seven"]
    for n, words, edits in [(60, 120, 4), (40, 100, 6), (8, 40, 2), (6, 15, 1), (20, 300, 12)]:
        texts += family(rng, n, words, edits)
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, rng.randint(5, 25))} {passage}" for _ in range(40)] + [sentence(rng, 80) for _ in range(20)]
    rng.shuffle(texts)
    records = rows(texts) + [(None, texts[3], None, None, None), (7, texts[7], "en", "made-up", None)]
    found = ngram_join.similarity_join(table(spark, records), shingle=size).collect()
    assert len(found) == len(records)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == all_pairs(records, size)


def test_empty_table_and_clashing_columns(spark):
    clash = table(spark, rows(["a b c", "a b c"])).selectExpr("*", "'x' as component_id", "2 as node", "3 as row", "4 as keys", "5 as at")
    found = ngram_join.similarity_join(clash).orderBy("doc_id").collect()
    assert [(r.component_id, r.node, r["at"]) for r in found] == [(0, 2, 5), (0, 2, 5)]
    assert ngram_join.similarity_join(table(spark, [])).count() == 0


def test_linked_sets_share_a_prefix_element():
    for size in range(1, 300):
        least = min(common for common in range(size + 1) if 100 * common >= 80 * size)
        assert ngram_join.prefix_length(size, 80) == size - least + 1


def test_ranked_ngrams_are_shuffled_once(spark):
    rows = spark.createDataFrame([(0, 7, 3, 1, [1, 2], [9])], "at long, row long, n long, node long, ranked array<long>, others array<long>")
    plan = ngram_join._prefixes(rows, 80)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("explode(ranked") == 1


def test_a_set_holds_the_hash_of_every_run_once(monkeypatch):
    def scramble(x):
        for _ in range(2):
            x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 % (1 << 64)
        return x ^ x >> 32

    def expected(text, size):
        words = [xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().lower().split()]
        size, found = min(size, len(words)), set()
        for i in range(len(words) - size + 1 if words else 0):
            run = words[i]
            for word in words[i + 1: i + size]:
                run = (run * 0x9E3779B97F4A7C15 + scramble(word)) % (1 << 64)
            found.add(scramble(run))
        return sorted(found)

    for text in [None, "", " \n", "one", "One  one", "a b a b a b a b a b", "É é x\u00a0y z Z", *odd_texts(), sentence(random.Random(3), 90)]:
        for size in (1, 2, 5):
            assert common.shingle_set(text, size).tolist() == expected(text, size)

    scrambled = []
    monkeypatch.setattr(common, "mixed", lambda values, mixed=common.mixed: scrambled.append(len(values)) or mixed(values))
    common.shingle_set("a b c d e f g h", 5)
    assert scrambled == [8, 4], "each word and each run is scrambled once"


def test_a_set_looks_only_at_ngrams_that_smaller_ones_hold_and_judges_each_of_these_once():
    sets = [np.arange(n, dtype=np.uint64) for n in (20, 21, 22)]
    keys, places = [s[:5].astype(np.int64) for s in sets], [np.arange(5)] * 3
    nodes = ngram_join.Nodes(sets, keys, places, 80)
    assert [len(held) for held in nodes.lists] == [0, 5, 5]
    met = np.ones(3, bool)
    assert [nodes.candidates(2, *held, met).tolist() for held in nodes.lists[2]] == [[0, 1], [], [], [], []]
    assert nodes.links(np.arange(3), np.zeros(3, int)) == [(1, 0), (2, 0)]


def test_sets_that_share_half_their_elements_are_hardly_ever_compared_in_full():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 64, 150, np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 64, 150, np.uint64)])) for _ in range(60)]
    nodes = ngram_join.Nodes(sets, [common[:1].view(np.int64)] * 60, [np.zeros(1, int)] * 60, 80)
    kept = sum(len(nodes.candidates(x, *held, np.ones(60, bool))) for x in range(60) for held in nodes.lists[x])
    assert kept < 10, "of 1,770 pairs"
    near = [sets[0], np.delete(sets[0], slice(0, 30))]
    nodes = ngram_join.Nodes(near, [common[:1].view(np.int64)] * 2, [np.zeros(1, int)] * 2, 80)
    assert nodes.links(np.arange(2), np.zeros(2, int)) == [(0, 1)]
