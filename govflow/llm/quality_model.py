"""A quality classifier: a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one per feature and one for each of the
strongest pairs.  Boosting goes round the features again and again; each turn
fits a shallow tree to the remaining error by one feature (or pair) alone and adds
a small part of it to that table.  A score is then a few table look-ups, and
every table can be read as the effect of its feature.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import with_columns
from govflow.llm.text_stats import FIELDS, count_text, text_stats

#: The model is fitted on at most so many labelled documents, chosen by the hash of their ids.
MAX_LABELLED = 20_000
BINS = 32
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE = 0.15
SMOOTHING = 1.0


class Model(NamedTuple):
    base: float
    edges: list[np.ndarray]  # per feature the inner borders of its bins
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = [np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T)]
        total = np.full(len(features), self.base)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def features(stats: np.ndarray) -> np.ndarray:
    """Shares and lengths from the counts of ``text_stats``; texts of any length are comparable."""
    of = dict(zip(FIELDS, stats.reshape(-1, len(FIELDS)).T.astype(float)))
    words, lines = np.maximum(of["n_words"], 1), np.maximum(of["n_lines"], 1)
    letters = np.maximum(of["n_upper"] + of["n_lower"], 1)
    return np.column_stack([
        np.log1p(of["n_words"]), of["word_chars"] / words, of["n_symbols"] / words, of["n_dup_lines"] / lines,
        of["n_repeat_words"] / words, of["n_ended_lines"] / lines, of["n_distinct_words"] / words, of["n_upper"] / letters,
        of["n_digits"] / words, of["n_marks"] / words, of["n_stops"] / words, words / lines,
    ])


def _gain(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return error**2 / (weight + SMOOTHING)


def _tree(error: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step per bin of a tree that splits one feature's bins ``depth`` times over."""
    if depth and len(error) > 1:
        left, held = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(left, held) + _gain(error.sum() - left, weight.sum() - held)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(error[:cut], weight[:cut], depth - 1), _tree(error[cut:], weight[cut:], depth - 1)])
    return np.full(len(error), error.sum() / (weight.sum() + SMOOTHING))


def _quarters(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best tree that splits two features once each, and its gain."""
    def parts(grid):
        low = grid.cumsum(0).cumsum(1)
        rows, columns, corner = low[:-1, -1:], low[-1:, :-1], low[:-1, :-1]
        return np.stack([corner, rows - corner, columns - corner, low[-1, -1] - rows - columns + corner])

    errors, weights = parts(error), parts(weight)
    gain = _gain(errors, weights).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = errors[:, i, j] / (weights[:, i, j] + SMOOTHING)
    table = np.empty(error.shape)
    table[: i + 1, : j + 1], table[: i + 1, j + 1:], table[i + 1:, : j + 1], table[i + 1:, j + 1:] = steps
    return float(gain[i, j]), table


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Learn from a feature matrix and labels 0 or 1; without rows of both labels scores are constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.empty(0) for x in rows.T]
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = Model(base, edges, tables, {})
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, x, side="right") for e, x in zip(edges, rows.T)]
    total = np.full(len(rows), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, b in zip(tables, bins):
            error, weight = (np.bincount(b, s, len(table)) for s in slopes())
            step = RATE * _tree(error, weight)
            table += step
            total += step[b]

    shapes = {(i, j): (len(tables[i]), len(tables[j])) for i, j in combinations(range(len(tables)), 2)}
    cells = {p: np.ravel_multi_index((bins[p[0]], bins[p[1]]), s) for p, s in shapes.items() if min(s) > 1}

    def grid(pair):
        return _quarters(*(np.bincount(cells[pair], s, np.prod(shapes[pair])).reshape(shapes[pair]) for s in slopes()))

    for pair in sorted(cells, key=lambda p: -grid(p)[0])[:PAIRS]:
        model.pairs[pair] = np.zeros(shapes[pair])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * grid(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit the model on labelled documents outside the held-out fifth.

    Labels other than 0 and 1 are ignored; of several for one id the lowest holds.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    joined = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = joined.select("quality", text_stats(F.col("text")).alias("stats")).select("quality", "stats.*").limit(2 * max_labelled).toPandas()
    return fit(features(rows[list(FIELDS)].to_numpy()), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold``) from the text alone; null texts count as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(np.array([count_text(text) for text in texts]))))

    out = with_columns(documents, score=scored("text"))
    return with_columns(out, predicted=(F.col("score") >= threshold).cast("int"))
