"""Surface counts of a text that quality rules and the quality model share."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
          "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_marks", "n_stops")


def _found(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; words are split at ASCII white space, a null text has none."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words), len(text) - _found(raw, SPACE), _found(raw, SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), sum(line.rstrip()[-1:] in b".!?:" for line in lines), len(set(words)),
        _found(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _found(raw, b"abcdefghijklmnopqrstuvwxyz"),
        _found(raw, b"0123456789"), _found(raw, b"!?"), _found(raw, b".,;:"),
    )


def text_stats(text: Column) -> Column:
    """The counts of a text as a struct."""
    @F.pandas_udf(", ".join(f"{name} long" for name in FIELDS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(text) for text in texts], columns=list(FIELDS))

    return count(text)
