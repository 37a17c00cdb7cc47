"""Licence references in wrapped texts, and the keywords of each pattern."""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest

from govflow.llm import license_scan
from govflow.llm.license_rules import FAMILIES, NAMES, SENTENCES
from tests.llm.texts import odd_texts, rows, table


@pytest.mark.parametrize("label, text", [
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"),
    ("isc", " * Permission to use, copy, modify, and/or distribute this software for any\r\n * purpose with or without fee"),
    ("gpl", "# redistribute it and/or modify\n#\n#  it under the terms of the GNU General Public License"),
    ("mpl-2.0", "// subject to the Mozilla  Public\n// License, v. 2.0"),
])
def test_references_over_several_lines(label, text):
    text = f"Ünder\n\n{text}\nand more"
    *_, labels, _, references = license_scan.scan(text)
    assert label in labels.split(",")
    found = [text[r["start"]:r["end"]] for r in references if r["label"] == label]
    assert found and all(part == part.strip() and part in text for part in found)
    assert any("\n" in part for part in found)


def forms(parsed) -> list[str]:
    """Texts that a parsed pattern matches: every alternative, with and without each optional part."""
    def one(kind, value):
        kind = str(kind)
        if kind == "LITERAL":
            return [chr(value)]
        if kind == "IN":
            return ["x"] if str(value[0][0]) == "CATEGORY" else [chr(v[0] if isinstance(v, tuple) else v) for _, v in value[:2]]
        if kind == "BRANCH":
            return [form for branch in value[1] for form in forms(branch)]
        if kind == "SUBPATTERN":
            return forms(value[3])
        if kind == "MAX_REPEAT":
            return ["", *forms(value[2])] if value[0] == 0 else forms(value[2])
        raise ValueError(kind)
    return ["".join(parts) for parts in itertools.product(*[one(*item) for item in parsed])]


@pytest.mark.parametrize("label, keywords, pattern", [*[entry[:3] for entry in NAMES], *SENTENCES, *FAMILIES])
def test_every_form_of_a_reference_holds_a_keyword(label, keywords, pattern):
    for form in forms(re._parser.parse(pattern)):
        assert re.fullmatch(pattern, form)
        assert any(word in form for word in keywords.split("|")), form


@pytest.mark.parametrize("label, text", [("mit", "the Expat license"), ("mit", "X11 license"), ("psf-2.0", "PSF license"),
                                         ("libpng", "PNG reference library license")])
def test_a_mention_alone_gets_its_label(label, text):
    assert license_scan.scan(text)[5] == label


def plain_phrases(text: str) -> list[int]:
    """Starts of the fixed phrases, found by comparing words one place after the other."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    phrases = [phrase.decode().split() for phrase in license_scan.PHRASES]
    return [i for i in range(len(words)) for phrase in phrases if words[i:i + len(phrase)] == phrase]


def test_phrases_on_a_table_with_odd_rows(spark):
    rng = random.Random(1)
    parts = ["MIT", "license", "Apache", "general", "public", "\n", "é", "-", ".", "mit license", "General Public License", "(c)"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)] + odd_texts()
    docs = table(spark, rows(texts) + rows(texts[:3])).selectExpr("*", "'x' as labels", "'x' as n_base", "1 as `references`")
    found = license_scan.scan_licenses(docs).collect()
    assert len(found) == len(texts) + 3
    for r in found:
        places = plain_phrases(r.text or "")
        assert (r.n_base, r.first_word, r.last_word) == (len(places), min(places, default=None), max(places, default=None))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert license_scan.scan_licenses(table(spark, [])).count() == 0


def test_inner_references_go():
    rng = random.Random(2)
    for _ in range(500):
        found = [(a, a + rng.randint(1, 9), rng.choice("xy"), rng.randint(0, 4)) for a in (rng.randint(0, 20) for _ in range(8))]
        found = list({one[:2] + one[3:]: one for one in found}.values())
        outer = [a for a in found if not any(b is not a and b[3] <= a[3] and b[0] <= a[0] and a[1] <= b[1] for b in found)]
        assert sorted(license_scan.without_inner(found)) == sorted(outer)


def test_a_text_full_of_references_takes_linear_time():
    part = "Licensed under the Apache License 2.0 or the MIT license. "
    begun = time.process_time()
    _, n_base, *_ = license_scan.scan(part * 50_000)
    assert n_base == 100_000 and time.process_time() - begun < 30
