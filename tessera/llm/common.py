"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blank characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[ \t-\r]"


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def whole_text(column: str | Column = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for rows whose id, written as text, has a CRC-32 that leaves ``fold`` modulo ``folds``.

    A missing id counts as the empty text.
    """
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def row_key(id_column: str | Column = "doc_id", text: str | Column = "text") -> list[Column]:
    """Two hashes, ``id_hash`` and ``text_hash``, that identify a row by its id and whole text.

    They also work for missing and repeated ids: rows that share both hashes hold the same id and
    text, and whatever an operator decides from texts is the same for them.
    """
    i = F.col(id_column) if isinstance(id_column, str) else id_column
    return [F.xxhash64(i.cast("string"), i.isNull()).alias("id_hash"), F.xxhash64(whole_text(text)).alias("text_hash")]


def keep_rows(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``chosen``, repeated rows only once.

    Both steps use the same keys, so the texts are shuffled once.
    """
    names = [free_name(docs, "id_hash"), free_name(docs, "text_hash")]
    keyed = docs.withColumns(dict(zip(names, row_key(id_column, text), strict=True)))
    wanted = chosen.select(*(F.col(c).alias(n) for c, n in zip(("id_hash", "text_hash"), names, strict=True)))
    return keyed.join(wanted, names, "left_semi").dropDuplicates(names).select(*docs.columns)
