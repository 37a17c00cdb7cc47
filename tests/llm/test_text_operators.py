"""Quality rules and model, passage dedup, fingerprints, licence scan, and the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from govflow.llm import fingerprints, jobs, license_scan, passage_dedup, quality_model, quality_rules
from govflow.llm.text_stats import FIELDS, count_text
from tests.conftest import data_dir
from tests.llm.texts import odd_texts, rows, sentence, table


def test_counts_of_a_text():
    counts = dict(zip(FIELDS, count_text("a b c x\na b c\n\n a b c\na b c\n#1 é")))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"]) == (15, 16, 1)
    assert (counts["n_dup_lines"], counts["n_repeat_words"]) == (1, 12)
    assert count_text(None) == count_text("") == (0,) * len(FIELDS)


def test_rules_agree_with_labels(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").withColumnRenamed("quality", "label")
    judged = jobs.rule_quality(spark, root).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.label) for r in judged]) > 0.97


def test_unreliable_objections_are_outvoted(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").withColumnRenamed("quality", "label")
    judged = jobs.rule_quality(spark, root).where("not base_failed").join(labels, "doc_id").collect()
    outvoted = [r for r in judged if r.kept and "-" in r.votes]
    assert outvoted and all(r.label == 1 for r in outvoted)
    all_must_pass = np.mean([("-" not in r.votes) == bool(r.label) for r in judged])
    assert np.mean([r.kept == bool(r.label) for r in judged]) > all_must_pass


def test_rules_overwrite_clashing_columns(spark):
    docs = table(spark, rows([sentence(random.Random(2), 80)])).selectExpr("*", "'x' as votes", "'x' as quality", "7 as kept", "8 as stats")
    judged = quality_rules.judge(quality_rules.with_stats(docs)).first()
    assert 0 <= judged.quality <= 1 and judged.kept in (True, False) and len(judged.votes) == len(quality_rules.rules())


def test_rules_on_odd_and_empty_tables(spark):
    judged = quality_rules.judge(quality_rules.with_stats(table(spark, rows(odd_texts())))).collect()
    assert len(judged) == len(odd_texts()) and not any(r.kept for r in judged)
    assert quality_rules.judge(quality_rules.with_stats(table(spark, []))).count() == 0


def test_model_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = jobs.quality_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.97


def test_model_without_labels_is_constant(spark):
    docs = table(spark, rows(odd_texts()))
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality_model.score_quality(docs, quality_model.learn_quality(docs, none)).collect()
    assert {r.score for r in scores} == {0.5}


def test_repeated_passage_stays_in_one_document(spark):
    rng = random.Random(3)
    passage = sentence(rng, 60)
    short = sentence(rng, 8)
    texts = [f"{sentence(rng, 20)} {short} {sentence(rng, 20)} {passage} {sentence(rng, 30)}" for _ in range(12)] + [sentence(rng, 90), *odd_texts()]
    records = rows(texts) + [(None, f"{sentence(rng, 9)} {passage}", None, None, None)]
    out = passage_dedup.drop_repeated_passages(table(spark, records).selectExpr("*", "1 as passages", "2 as digest")).collect()
    middle = " ".join(passage.split()[20:40])
    by_id = {r.doc_id: r for r in out}
    assert [r.doc_id for r in out if middle in (r.text or "")] == [0]
    assert all(short in by_id[i].text for i in range(12))
    for i in range(12, len(texts)):
        assert by_id[i].text == texts[i] and by_id[i].n_dropped_chars == 0
    for i in range(1, 12):
        old, cut = texts[i], ""
        for span in reversed(by_id[i].passages):
            old, cut = old[: span.start] + old[span.end:], old[span.start: span.end] + cut
        assert old == by_id[i].text and len(cut) == by_id[i].n_dropped_chars
    assert passage_dedup.drop_repeated_passages(table(spark, [])).count() == 0


def test_digests_are_shuffled_once(spark):
    digests = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [2])], "owner long, digests array<long>")
    shared = passage_dedup.in_several_documents(digests)
    assert shared._jdf.queryExecution().executedPlan().toString().count("explode(") == 1
    assert sorted((r.owner, r.digest, r.keeper) for r in shared.collect()) == [(1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_passages_just_over_the_minimum_are_cut_whole(spark):
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (25, 26, 30, 40, 51, 60) for _ in range(10)]
    first = [f"{sentence(rng, 7)} {p} {sentence(rng, 7)}" for p in passages]
    around = [(sentence(rng, 9), sentence(rng, 9)) for _ in passages]
    later = [f"{a}\n{p}\t{b}" for (a, b), p in zip(around, passages)]
    out = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(table(spark, rows(first + later))).collect()}
    assert [out[i] for i in range(len(first))] == first
    assert [out[len(first) + i] for i in range(len(later))] == [f"{a}\n\t{b}" for a, b in around]


def chunks_of(text):
    raw = text.encode()
    return passage_dedup.chunks_and_runs(raw, *passage_dedup.word_spans(raw), 25)


def test_an_insertion_moves_only_nearby_cuts():
    rng = random.Random(4)
    text = sentence(rng, 3_000)
    words = text.split()
    before = chunks_of(text)[0].tolist()
    after = chunks_of(" ".join([*words[:1_500], "inserted", *words[1_500:]]))[0].tolist()
    same = next(i for i, (a, b) in enumerate(zip(before, after)) if a != b)
    tail = next(i for i, (a, b) in enumerate(zip(before[::-1], after[::-1])) if a != b)
    assert 200 < len(before) < 750 and len(before) - same - tail <= 5


def test_equal_runs_hold_equal_whole_chunks():
    rng = random.Random(9)
    for alphabet in ("ab", "abcdefghij"):
        for _ in range(300):
            run = " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(25))
            found = []
            for _ in range(2):
                n = rng.randint(0, 30)
                around = sentence(rng, n) + rng.choice([" ", "\n", "\t\t"]), " " + sentence(rng, 30 - n)
                digests, first, after = chunks_of((run if n == 0 else around[0] + run) + around[1])
                found.append(digests[first[n]:after[n]].tolist())
            assert found[0] and found[0] == found[1]


def test_text_of_common_words_in_another_order_stays(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["yes", "no", "0"], k=400)) for _ in range(200)]
    out = passage_dedup.drop_repeated_passages(table(spark, rows(texts))).collect()
    assert {r.doc_id: r.text for r in out} == dict(enumerate(texts))


def test_likeness_estimates_weighted_jaccard(spark):
    rng = random.Random(8)
    words = sentence(rng, 400).split()
    texts = [" ".join(rng.choices(words[i * 20: i * 20 + 200], k=500)) for i in range(8)]
    prints = {r.doc_id: r.samples for r in fingerprints.fingerprints(table(spark, rows(texts + [texts[0], None, " \n"])), "doc_id").collect()}
    assert prints[0] == prints[8] and prints[9] == prints[10]
    errors = []
    for i in range(8):
        for j in range(i):
            a, b = Counter(texts[i].split()), Counter(texts[j].split())
            errors.append(np.mean(np.equal(prints[i], prints[j])) - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.05 and np.abs(errors).max() < 0.25


def test_likeness_of_texts_with_one_dominant_word(spark):
    texts = [f"{'common ' * 1000}{sentence(random.Random(i), 3)}" for i in range(12)]
    prints = [r.samples for r in fingerprints.fingerprints(table(spark, rows(texts)), "doc_id").collect()]
    assert min(np.mean(np.equal(a, b)) for a in prints for b in prints) > 0.85


def test_words_are_counted_inside_their_text(spark):
    rng = random.Random(4)
    texts = odd_texts() + ["a", "a a", "b a b  a\tb", " A a ", "é e\u0301 é", " ".join(rng.choices("abcde", k=300)), sentence(rng, 50)]
    docs = table(spark, rows(texts))
    counted = fingerprints.counted_words(docs, "doc_id").collect()
    space = " \t\n\x0b\x0c\r"
    words = {i: Counter("".join(" " if c in space else c for c in text or "").strip(" ").split(" ")) for i, text in enumerate(texts)}
    expected = spark.createDataFrame(
        [(i, word, n) for i, found in words.items() for word, n in found.items() if word or len(found) == 1], "doc_id long, w string, times int")
    expected = expected.selectExpr("doc_id", "xxhash64(w) as word", "times").collect()
    assert sorted(counted) == sorted(expected)
    plan = fingerprints.fingerprints(docs, "doc_id")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_count" not in plan, "no task holds the words of all its texts"


def test_next_text_in_descending_order_of_ids(spark):
    ids = [0, 1, 511, 512, 5000, 7]
    docs = table(spark, [(i, f"text {i}", None, None, None) for i in ids])
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    order = sorted(ids, reverse=True)
    assert found == {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1])}


def test_license_references():
    assert len(license_scan.signatures()) >= 200
    n_words, n_base, first, last, base, labels, score, _ = license_scan.scan(
        "See: MIT-License. Licensed under the GNU General Public License, version 3.")
    assert (n_words, n_base, first, last, base, labels) == (12, 2, 1, 7, "gpl,mit", "gpl,gpl-3.0,mit")
    assert score > 0.9
    assert license_scan.scan("SPDX-License-Identifier: Apache-2.0")[5] == "apache-2.0"
    assert license_scan.scan(None)[:7] == (0, 0, None, None, "", "", 0.0)


def test_pipeline_packs_what_its_stages_keep(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, root))
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_every_stage_takes_an_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), "").count() == 0


def test_stages_keep_columns_named_like_their_own(spark):
    docs = table(spark, rows([sentence(random.Random(i), 90) + "." for i in range(4)])).selectExpr(
        "*", "'x' as quality", "'y' as kept", "5 as stats", "'z' as component_id")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("quality_rules", "near_duplicates"):
            out = stage(spark, docs, "")
            assert out.dtypes == docs.dtypes
            assert all((r.quality, r.kept, r.stats, r.component_id) == ("x", "y", 5, "z") for r in out.collect())
