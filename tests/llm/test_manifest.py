"""Merkle proofs against a tree built level by level."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from govflow.llm import jobs, manifest
from tests.llm.texts import odd_texts, rows, table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its way up."""
    level, where, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for leaf, at in enumerate(where):
            run = runs[at // 8]
            proofs[leaf] += run[: at % 8] + run[at % 8 + 1:]
            where[leaf] = at // 8
        level = [sha("".join(run)) for run in runs]
    return level[0], proofs


def plain_leaf(record, lower=False):
    doc_id, text, lang, source, n_chars = record
    if lower and text is not None:
        text = text.encode().lower().decode()
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("subtree", [1, 2, 5])  # small subtrees make several rounds
def test_proofs_equal_a_plain_tree(spark, out_dir, monkeypatch, subtree):
    monkeypatch.setattr(manifest, "SUBTREE", subtree)
    monkeypatch.setattr(manifest, "LEAVES", 8 ** subtree)
    texts = odd_texts() + ["Same Text", "Same Text"] + [f"Text {i}" for i in range(600)]
    langs = ["en"] * 530 + ["de"] * 65 + ["ÿ"] * 8 + [None] * 3 + ["fr"]
    records = [(3 * i + 1, t, lang, source, n) for (i, t, _, source, n), lang in zip(rows(texts), langs)]
    records += [(5, "x", "one", None, None), (6, "x", "two", None, 1), (8, "x", "three", None, 1), (9, "x", "four", None, 1), (11, "x", "five", None, 1)]
    table(spark, records).repartition(5).write.parquet(f"{out_dir}/documents.parquet")
    wanted, trees = {}, {}
    for record in sorted(records):
        trees.setdefault(record[2], []).append(record)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    plain = {lang: plain_tree([plain_leaf(r) for r in trees[lang]]) for lang in names}
    root, tops = plain_tree([plain[lang][0] for lang in names])
    for lang, above in zip(names, tops):
        for record, proof in zip(trees[lang], plain[lang][1]):
            same = zlib.crc32(str(record[0]).encode()) % 3 or plain_leaf(record) == plain_leaf(record, True)
            wanted[record[0]] = (plain_leaf(record), plain[lang][0], root, sha("".join(proof + above)), bool(same))
    found = jobs.manifest_proofs(spark, out_dir).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == wanted
    assert len(found) == len(records)
    assert {v[-1] for v in wanted.values()} == {True, False}


def test_single_leaf_repeated_rows_and_empty_table(spark):
    leaves = spark.createDataFrame([(None, None, "d1")], "id long, lang string, leaf string")
    only = manifest.manifest(leaves, "lang", ["id"]).collect()
    assert [(r.subroot, r.root, r.path) for r in only] == [("d1", "d1", [])]
    twice = manifest.manifest(leaves.union(leaves), "lang", ["id"]).collect()
    assert [r.root for r in twice] == [sha("d1d1")] * 2
    assert manifest.manifest(leaves.where(F.lit(False)), "lang", ["id"]).count() == 0


def test_messages_arrive_in_order_of_labels():
    nodes = list(manifest.climb([str(i) for i in range(70)], 3))
    assert [(level, number) for level, number, _ in nodes] == [*((1, i) for i in range(9)), (2, 0), (2, 1), (3, 0)]
    paths = manifest.descend(nodes)
    assert paths[69][0] == ("64" "65" "66" "67" "68", "") and len(paths[69]) == 3
