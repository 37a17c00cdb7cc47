"""Common lines against a plain two-pass count."""

from __future__ import annotations

import random
from collections import defaultdict

from govflow.llm.line_dedup import drop_common_lines
from tests.llm.texts import odd_texts, rows, sentence, table

ASCII_SPACE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(ASCII_SPACE))


def plain(records):
    holders = defaultdict(set)
    for doc_id, text, *_ in records:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    common = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    for doc_id, text, *_ in records:
        lines = (text or "").split("\n")
        stay = [x for x in lines if common.get(key(x), doc_id) == doc_id]
        yield doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)


def test_equals_plain_count(spark):
    rng = random.Random(2)
    pool = [sentence(rng, rng.randint(1, 9)) for _ in range(60)] + ["É" * 19, "É" * 20, "é" * 20, ""]
    dress = [str, str.upper, lambda x: f"\t {x} ", lambda x: f"\xa0{x}", lambda x: x + "\r"]
    texts = ["\n".join(rng.choice(dress)(rng.choice(pool)) for _ in range(rng.randint(0, 12))) for _ in range(150)]
    records = rows(texts + odd_texts() * 3)
    out = drop_common_lines(table(spark, records)).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out) == sorted(plain(records))


def test_rows_without_id_rank_last_and_repeated_rows_count_once(spark):
    line = "a line that many of the documents hold"
    records = [(None, line, None, None, None), (5, line, None, None, None), (5, line, None, None, None),
               (3, f"{line}\nown", None, None, None)]
    out = drop_common_lines(table(spark, records).selectExpr("*", "0 as n_dropped", "1 as key", "2 as row")).collect()
    assert sorted((r.doc_id or -1, r.text, r.n_dropped) for r in out) == [(-1, "", 1), (3, "own", 1), (5, line, 0), (5, line, 0)]


def test_empty_table(spark):
    assert drop_common_lines(table(spark, [])).count() == 0
