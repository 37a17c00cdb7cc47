"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts, start=0):
    return [(start + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]


def table(spark, records):
    return spark.createDataFrame(records, SCHEMA)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "one", "Übung\xa0macht  den\n\nMeister", "x" * 50_000, "word " * 5_000]
