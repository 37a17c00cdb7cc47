"""Licence references in documents.

Several hundred signature patterns are made from the licence names.  They are ordered:
an identifier tag outranks a grant ("licensed under ..."), a grant outranks a
sentence of the licence itself, and that a plain mention.  A pattern is only
tried on a text that holds one of its keywords.  Line breaks and the comment
marks around them count as a space, for licence texts are mostly wrapped.  A detection that lies within one of
higher rank is dropped, so that a grant under version 3 is not also a mention
of the family.
"""

from __future__ import annotations

import bisect
import functools
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import with_columns
from govflow.llm.license_rules import FAMILIES, NAMES, SENTENCES

PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
#: Certainty of a detection by its rule's rank.
CERTAINTY = (0.99, 0.95, 0.9, 0.7, 0.5)

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_GRANT = r"(?:licen[sc]ed|released|distributed|available|published|provided|made available) under (?:the )?(?:terms of (?:the )?)?"
#: What stands between words other than a single space: longer white space, and line breaks with the comment marks around them.
_GAP = re.compile(r"""(?:\s+[#*/;%!|]+)?\s*\n(?:[\s#*/;%!|>]|--+|<!--|\.\\"|["'](?=\s)|(?:dnl|rem)(?=\s))*|\s{2,}|[^\S ]""")


class Rule(NamedTuple):
    label: str
    rank: int
    keywords: str
    pattern: re.Pattern


@functools.cache
def signatures() -> list[Rule]:
    """All rules in order of rank."""
    found = []
    for label, keywords, name, identifier in NAMES:
        found += [
            Rule(label, 0, "spdx-license-identifier", re.compile(rf"spdx-license-identifier: *\(?{identifier}(?![\w.-])")),
            Rule(label, 1, keywords, re.compile(rf"{_GRANT}{name}(?!\w)")),
            Rule(label, 1, "license", re.compile(rf"(?<![\w.-])license(?:\"? ?[:=] ?\"?| ?\(){identifier}(?![\w.-])")),
            Rule(label, 3, keywords, re.compile(rf"(?<![\w-]){name}(?!\w)")),
        ]
    for label, keywords, sentence in SENTENCES:
        found.append(Rule(label, 2, keywords, re.compile(sentence)))
    for label, keywords, name in FAMILIES:
        found += [Rule(label, 3, keywords, re.compile(rf"{_GRANT}{name}(?!\w)")), Rule(label, 4, keywords, re.compile(rf"(?<!\w){name}(?!\w)"))]
    return sorted(found, key=lambda rule: rule.rank)


@functools.cache
def _keywords():
    """Automaton that finds all keywords in one pass, each with its rules' numbers."""
    import ahocorasick

    rules = {}
    for i, rule in enumerate(signatures()):
        for word in rule.keywords.split("|"):
            rules.setdefault(word, []).append(i)
    automaton = ahocorasick.Automaton()
    for word, numbers in rules.items():
        automaton.add_word(word, (word, numbers))
    automaton.make_automaton()
    return automaton


def single_spaced(text: str) -> tuple[str, list[int], list[int]]:
    """The text with one space for each gap, and where its stretches start there and in the old text."""
    parts, new, old = [], [0], [0]
    for gap in _GAP.finditer(text):
        parts.append(text[old[-1]:gap.start()])
        new.append(new[-1] + len(parts[-1]) + 1)
        old.append(gap.end())
    return " ".join([*parts, text[old[-1]:]]), new, old


def detections(text: str) -> list[tuple[int, int, str, int]]:
    """``start, end, label, rank`` of each reference in a lower-case text, without those inside a stronger one.

    Of equal ranks the longer reference wins.
    """
    spaced, new, old = single_spaced(text)

    def place(at: int) -> int:
        stretch = bisect.bisect_right(new, at) - 1
        return old[stretch] + at - new[stretch]

    numbers = sorted({i for _, (_, rules) in _keywords().iter(spaced) for i in rules})
    found = [(place(m.start()), place(m.end() - 1) + 1, rule.label, rule.rank)
             for rule in map(signatures().__getitem__, numbers) for m in rule.pattern.finditer(spaced)]
    return sorted(without_inner(found))


def without_inner(found: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """References that lie in no other of the same or a higher rank; of equal ones the first.

    By start, and the longest first, all that may hold a reference come before it.
    So it is enough to know how far each rank has reached.
    """
    kept, reached = [], [-1] * len(CERTAINTY)
    for one in sorted(found, key=lambda d: (d[0], -d[1], d[3])):
        _, end, _, rank = one
        if max(reached[:rank + 1]) < end:
            kept.append(one)
        reached[rank] = max(reached[rank], end)
    return kept


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Word numbers at which a licence phrase starts, with its label."""
    joined, found = b" %s " % b" ".join(words), []
    for phrase, label in PHRASES.items():
        at, counted, number = joined.find(b" %s " % phrase), 0, 0
        while at >= 0:
            number += joined.count(b" ", counted, at)
            found.append((number, label))
            counted, at = at, joined.find(b" %s " % phrase, at + 1)
    return found


def scan(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.translate(_WORD_BYTES).split()
    places = phrase_places(words)
    found = detections(raw.lower().decode())
    doubt = 1.0
    for _, _, _, rank in found:
        doubt *= 1 - CERTAINTY[rank]
    if places:
        doubt = min(doubt, 1 - CERTAINTY[-1])
    starts, base = [at for at, _ in places], sorted({label for _, label in places})
    labels = sorted({*base, *(label for _, _, label, _ in found)})
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base), ",".join(labels),
            1 - doubt, [{"start": s, "end": e, "label": label} for s, e, label, _ in found])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add what a text says about licences.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and
    last place of the fixed phrases; ``base_labels`` of these and ``labels`` of all
    references, sorted and joined by commas; ``score``, the certainty that the
    text refers to a licence; ``references``: span and label of each.  Null and empty texts have none.
    Rows are scanned one by one, so repeated rows get equal results; input columns of
    these names give way.
    """
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "references"]
    kinds = ["long"] * 4 + ["string"] * 2 + ["double", "array<struct<start: long, end: long, label: string>>"]

    @F.pandas_udf(", ".join(map(" ".join, zip(fields, kinds))))
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(text) for text in texts], columns=fields).astype({"first_word": "Int64", "last_word": "Int64"})

    found = with_columns(documents, _found=scanned("text"))
    return with_columns(found, **{name: F.col(f"_found.{name}") for name in fields}).drop("_found")
