"""Splitting one CSV record into cells, on the JVM.

A record is split on commas; a cell wrapped in double quotes may hold commas,
newlines and doubled quotes (one quote each).  Cells are kept verbatim:
nothing is trimmed and no text becomes null.  Records without a double quote,
by far the most, are cut at their commas.  For the others one regular expression
is run with ``regexp_extract_all``; a comma is appended first so that
every cell, the last one included, ends with a delimiter.  Group 1 holds the
inside of a properly quoted cell, group 2 an unquoted (or malformed) cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted cell is "...", where "" stands for one quote, followed by the
# delimiter; anything else up to the next comma is an unquoted cell.
CELL_PATTERN = '(?:"((?:[^"]++|"")*+)"|([^,]*+)),'


def split_record(text: Column) -> Column:
    """array<string> of the record's cells, in order."""
    padded = F.concat(text, F.lit(","))
    quoted = F.regexp_extract_all(padded, F.lit(CELL_PATTERN), 1)
    plain = F.regexp_extract_all(padded, F.lit(CELL_PATTERN), 2)
    # A quoted-empty cell and an unquoted empty cell are both ''.
    cells = F.zip_with(
        quoted, plain,
        lambda q, p: F.when(q != F.lit(""), F.replace(q, F.lit('""'), F.lit('"'))).otherwise(p),
    )
    return F.when(F.contains(text, F.lit('"')), cells).otherwise(F.split(text, ",", -1))


def count_cells(text: Column) -> Column:
    """Number of the record's cells; no cell is built for a record without a double quote."""
    commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","), F.lit("")))
    quoted = F.regexp_count(F.concat(text, F.lit(",")), F.lit(CELL_PATTERN))
    return F.when(F.contains(text, F.lit('"')), quoted).otherwise(commas + 1)
