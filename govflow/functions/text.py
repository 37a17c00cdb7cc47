"""Names, stamps and small text rules used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run stamps as the distribution job writes them into file names.
SPLIT_STAMP = "yyyy_MM_dd_HH:mm:ss"
BACKUP_STAMP = "yyyy_MM_dd_HH_mm_ss"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def strip_csv_suffix(name: Column) -> Column:
    """Drop one trailing '.csv' (case-sensitive)."""
    return F.regexp_replace(name, r"\.csv$", "")


def backup_name(object_name: Column, received_at: Column) -> Column:
    """<base name without .csv>_<received_at as yyyy_MM_dd_HH_mm_ss>."""
    return F.concat(strip_csv_suffix(base_name(object_name)), F.lit("_"),
                    F.date_format(received_at, BACKUP_STAMP))


def split_stamp(ts: Column) -> Column:
    return F.date_format(ts, SPLIT_STAMP)


def first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def strip_all_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+", "")


# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def decimal_value(text: Column) -> Column:
    """The numeric value of decimal text without surrounding spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)"))


def is_sensitive_id(text: Column, sensitive_ids=(902,)) -> Column:
    """True when the text is a decimal number equal in value to a sensitive id."""
    value = decimal_value(text)
    hit = F.lit(False)
    for sid in sensitive_ids:
        hit = hit | (value == F.lit(sid).cast("decimal(38,18)"))
    return F.coalesce(hit, F.lit(False))
