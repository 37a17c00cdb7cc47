"""Encoding documents with a sentencepiece model and decoding them again."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govflow.llm.common import with_columns
from govflow.llm.tokens import piece_chunks, tokenizer_file


def encoded(text: Column, model: str) -> Column:
    """Ids of a text, begin and end id included, as little-endian 32-bit integers.

    Equal to the library's own encoding of the whole text.  A null text
    counts as empty.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(piece_chunks(model).encode)

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """The library's text for packed ids."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(piece_chunks(model).decode)

    return decode(ids)


def encode_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids`` (packed) and ``n_tokens`` to every row of a table with a ``text`` column.

    Rows are independent: repeated rows get equal ids, and an empty table
    stays empty.  Input columns named like the new ones give way to them.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")
    out = with_columns(documents, ids=encoded(F.col("text"), model))
    return with_columns(out, n_tokens=(F.octet_length("ids") / 4).cast("long"))


def decode_documents(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids``, to every row."""
    return with_columns(tokens, decoded=decoded(F.col("ids"), model or tokenizer_file("piece_bpe_32k.model")))
