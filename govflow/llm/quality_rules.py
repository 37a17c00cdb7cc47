"""Quality rules as weak supervision.

Rules look at surface counts of a text and vote "good" or "bad" or abstain.
No rule decides alone: a single objection can be outvoted.  Expectation-maximisation estimates from the votes on
all documents how often each rule votes either way on good and on bad texts;
Bayes' rule then gives each combination of votes a probability of quality.
Only the number of documents per combination reaches the driver, at most
three to the power of the number of rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import with_columns
from govflow.llm.text_stats import text_stats

MIN_WORDS = 50
MIN_PROBABILITY = 0.5


def _share(part: str, whole: str) -> Column:
    return F.col(f"stats.{part}") / F.greatest(F.col(f"stats.{whole}"), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule, when it votes bad and when it votes good; between the two it abstains.

    Each looks at a trait of its own and knows nothing of the others.  Good
    votes stand for what running prose mostly looks like, so one objection can be
    outvoted if its rule has proved unreliable.
    """
    upper = F.col("stats.n_upper") / F.greatest(F.col("stats.n_upper") + F.col("stats.n_lower"), F.lit(1))
    length = _share("word_chars", "n_words")
    symbols = _share("n_symbols", "n_words")
    outcries = _share("n_marks", "n_words")
    repeated = _share("n_repeat_words", "n_words")
    distinct = _share("n_distinct_words", "n_words")
    lines = _share("n_dup_lines", "n_lines")
    ended = _share("n_ended_lines", "n_lines")
    stops = _share("n_stops", "n_words")
    digits = _share("n_digits", "word_chars")
    return {
        "symbols": (symbols > 0.1, symbols < 0.02),
        "capitals": (upper > 0.4, upper < 0.1),
        "outcries": (outcries > 0.2, outcries < 0.02),
        "repeated_words": (repeated > 0.2, repeated < 0.05),
        "repeated_lines": (lines > 0.2, lines < 0.05),
        "word_length": ((length < 3) | (length > 10), length.between(4, 6.5)),
        "variety": (distinct < 0.2, distinct > 0.4),
        "line_ends": (ended < 0.3, ended > 0.9),
        "punctuation": ((stops < 0.01) | (stops > 0.5), stops.between(0.04, 0.25)),
        "digits": (digits > 0.2, digits < 0.02),
    }


def votes() -> Column:
    """One character per rule: ``-`` for bad, ``+`` for good, ``0`` for an abstention."""
    return F.concat(*[F.when(bad, "-").when(good, "+").otherwise("0") for bad, good in rules().values()])


def estimate(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of quality for each combination of votes, given how many documents cast it.

    Starts from "bad if any rule says so" and alternates between how often each
    rule votes bad, good or not at all on either class, and the documents' class
    probabilities.  One unit of smoothing keeps every rate above 0.
    """
    if not counts:
        return {}
    cast = np.array([["-+0".index(vote) for vote in pattern] for pattern in counts])
    weight = np.array(list(counts.values()), float)
    good = np.where((cast == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        evidence = np.zeros(len(weight))
        for sign, belief in ((1, good), (-1, 1 - good)):
            mass = weight * belief
            evidence += sign * np.log(mass.sum() + 1)
            for votes_of_rule in cast.T:
                rates = np.bincount(votes_of_rule, mass, 3) + 1
                evidence += sign * np.log(rates / rates.sum())[votes_of_rule]
        good = 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
    return dict(zip(counts, good.tolist()))


def with_stats(documents: DataFrame) -> DataFrame:
    """Add ``stats``, the surface counts of ``text``."""
    return with_columns(documents, stats=text_stats(F.col("text")))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability) and ``kept`` to rows that have ``stats``.

    ``base_failed`` marks texts of fewer than 50 words, null and empty ones
    included, and texts in which over half of the words repeat.  They are
    never kept and don't count for the rules' rates.  Repeated rows count as often
    as they occur; an empty table stays empty.  Input columns of these names give
    way.  ``counted`` is read twice, so pass a stored table.
    """
    stats = F.col("stats")
    failed = (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > 50 * stats.n_words)
    voted = with_columns(counted, votes=votes(), base_failed=failed)
    combinations = voted.groupBy("votes").agg(F.count_if(~F.col("base_failed")).alias("n"))
    counts = {row.votes: row.n for row in combinations.collect()}
    learned = counted.sparkSession.createDataFrame(list(estimate(counts).items()), "votes string, quality double")
    judged = with_columns(voted.drop("quality"), _votes=F.col("votes")).join(
        F.broadcast(learned.withColumnRenamed("votes", "_cast")), F.col("_votes") == F.col("_cast")).drop("_votes", "_cast")
    return with_columns(judged, kept=~F.col("base_failed") & (F.col("quality") >= MIN_PROBABILITY))
