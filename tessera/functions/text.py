"""Column standardisers for text fields: whitespace, e-mail, phone, tax ID, names and keys.

All functions map ``Column -> Column`` and use native Spark expressions. Only accent removal hands
values with characters outside the common Latin ranges to Python, in Arrow batches.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

# Unicode-aware whitespace at either end of a cell (tabs, line breaks, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A valid address: non-@/non-space run, @, non-@/non-space run, a dot and 2+ ASCII letters.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}$"


def trim_unicode(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; an empty result becomes NULL."""
    return F.nullif(F.regexp_replace(c, _EDGE_SPACE, ""), F.lit(""))


def normalize_email(c: Column) -> Column:
    """Trimmed, lower-cased e-mail address (NULL when blank)."""
    return F.lower(trim_unicode(c))


def email_is_valid(c: Column) -> Column:
    """NULL-safe validity flag of an already normalised address (NULL and blank are invalid)."""
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def digits_only(c: Column) -> Column:
    """The ASCII digits of a cell, in order."""
    return F.regexp_replace(c, "[^0-9]", "")


def normalize_phone(c: Column, prefix: str = "48", digits: int = 9) -> Column:
    """``+<prefix>`` and the national number, or NULL when the digits do not fit.

    One leading country prefix is removed; exactly ``digits`` digits must remain.
    """
    d = digits_only(c)
    national = F.when(d.startswith(prefix), F.substring(d, len(prefix) + 1, 1 << 30)).otherwise(d)
    return F.when(F.length(national) == digits, F.concat(F.lit("+" + prefix), national))


def normalize_tax_id(c: Column, digits: int = 10) -> Column:
    """The digits of a tax identifier when there are exactly ``digits`` of them, else NULL."""
    d = digits_only(c)
    return F.when(F.length(d) == digits, d)


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    Letters are Unicode letters, so ``bielsko-biała`` becomes ``Bielsko-Biała``.
    """
    runs = F.regexp_extract_all(trim_unicode(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.nullif(F.array_join(cased, ""), F.lit(""))


# Characters whose decomposition is done natively; every other value goes to Python.
_NATIVE_RANGES = [(0x00A0, 0x024F), (0x1E00, 0x1EFF), (0x2000, 0x206F), (0xFB00, 0xFB06)]
_BEYOND_NATIVE = "[^\\x00-\\x{9F}" + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in _NATIVE_RANGES) + "]"


def _without_marks(text: str) -> str:
    return "".join(x for x in unicodedata.normalize("NFKD", text) if not unicodedata.combining(x))


@F.pandas_udf(StringType())
def _decompose(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _without_marks(v) if isinstance(v, str) else None)


@lru_cache(maxsize=1)
def _decomposition_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Compatibility decomposition without combining marks, derived from ``unicodedata``.

    Covers Latin-1 Supplement, Latin Extended-A/B, Latin Extended Additional, general
    punctuation spaces and Latin ligatures. Single-character results feed ``translate``;
    longer ones become literal replacements.
    """
    src, dst, multi = [], [], []
    for lo, hi in _NATIVE_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = _without_marks(ch)
            if base == ch:
                continue
            if len(base) == 1:
                src.append(ch)
                dst.append(base)
            elif len(base) > 1:
                multi.append((ch, base))
    return "".join(src), "".join(dst), tuple(multi)


def strip_accents(c: Column) -> Column:
    """NFKD decomposition with combining marks removed (``ą`` to ``a``; ``ł`` has none and stays)."""
    src, dst, multi = _decomposition_tables()
    out = F.translate(c, src, dst)
    for ch, base in multi:
        out = F.replace(out, F.lit(ch), F.lit(base))
    rare = c.rlike(_BEYOND_NATIVE)
    return F.when(rare, _decompose(F.when(rare, c))).otherwise(out)


def collapse_spaces(c: Column) -> Column:
    """Whitespace runs to one space, ends trimmed."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def match_key(c: Column) -> Column:
    """Name key for record linkage.

    In order: lower-case, ``-`` to space, accents stripped, whitespace collapsed, and a final
    ``etap iii``/``etap ii``/``etap i`` rewritten to ``etap 3``/``etap 2``/``etap 1``.
    """
    k = collapse_spaces(strip_accents(F.translate(F.lower(c), "-", " ")))
    stage = F.regexp_extract(k, r"etap (iii|ii|i)$", 1)
    number = F.when(stage == "iii", "3").when(stage == "ii", "2").when(stage == "i", "1")
    return F.when(
        number.isNotNull(), F.concat(F.regexp_replace(k, r"etap (iii|ii|i)$", "etap "), number)
    ).otherwise(k)


def format_money(c: Column, suffix: str = " zł") -> Column:
    """Two decimals, a space between thousands groups, a decimal comma and a suffix."""
    return F.concat(F.translate(F.format_number(c, 2), ",.", " ,"), F.lit(suffix))


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def month_short_label(c: Column) -> Column:
    """English three-letter month name (``Jan`` .. ``Dec``)."""
    return F.date_format(c, "MMM")


def month_long_label(c: Column) -> Column:
    """Full English month name (``January`` .. ``December``)."""
    return F.date_format(c, "MMMM")
