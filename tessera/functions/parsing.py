"""Parsers for dates and money amounts written in local notations.

Every parser returns NULL instead of failing, so dirty values never abort a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import trim_unicode

# Polish month names in the genitive, as written after a day number; months 1-12 in order,
# with the spellings without diacritics for September and October.
POLISH_GENITIVE_MONTHS = {
    "stycznia": 1,
    "lutego": 2,
    "marca": 3,
    "kwietnia": 4,
    "maja": 5,
    "czerwca": 6,
    "lipca": 7,
    "sierpnia": 8,
    "wrzesnia": 9,
    "września": 9,
    "pazdziernika": 10,
    "października": 10,
    "listopada": 11,
    "grudnia": 12,
}

# Whole-cell numeric notations, tried in this order: (pattern, year group, month group, day group).
_NUMERIC_DATE_FORMATS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3),  # Y-m-d
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", 3, 2, 1),  # d.m.Y
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),  # d/m/Y
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3),  # Y/m/d
]
_SHORT_YEAR_FORMAT = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"  # d/m/yy
_SPELLED_FORMAT = r"(?U)^(\d{1,2})\s+(\S+)\s+(\d{4})"


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the parts do not name a real calendar day (years 1 to 9999)."""
    y = year.cast("int")
    text = F.format_string("%04d-%02d-%02d", y, month.cast("int"), day.cast("int"))
    return F.when(y.between(1, 9999), F.try_to_date(text, "yyyy-MM-dd"))


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def standardize_date(c: Column, months: dict[str, int] | None = None, pivot: int = 69) -> Column:
    """Read a date written in one of several notations; NULL where none gives a real date.

    Whole-cell notations: Y-m-d, d.m.Y, d/m/Y, Y/m/d and d/m/yy (two-digit years at or above
    ``pivot`` are 19xx, below it 20xx). Failing those, a leading "day month-name year" with the
    month spelled as in ``months`` (any case, anything may follow).
    """
    months = POLISH_GENITIVE_MONTHS if months is None else months
    s = trim_unicode(c)
    candidates = []
    for pattern, yi, mi, di in _NUMERIC_DATE_FORMATS:
        candidates.append(
            F.when(s.rlike(pattern), safe_date(_part(s, pattern, yi), _part(s, pattern, mi), _part(s, pattern, di)))
        )
    yy = _part(s, _SHORT_YEAR_FORMAT, 3).cast("int")
    full_year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    candidates.append(
        F.when(
            s.rlike(_SHORT_YEAR_FORMAT),
            safe_date(full_year, _part(s, _SHORT_YEAR_FORMAT, 2), _part(s, _SHORT_YEAR_FORMAT, 1)),
        )
    )
    month_map = F.create_map(*[x for k, v in months.items() for x in (F.lit(k), F.lit(v))])
    spelled_month = F.try_element_at(month_map, F.lower(_part(s, _SPELLED_FORMAT, 2)))
    candidates.append(
        F.when(
            s.rlike(_SPELLED_FORMAT) & spelled_month.isNotNull(),
            safe_date(_part(s, _SPELLED_FORMAT, 3), spelled_month, _part(s, _SPELLED_FORMAT, 1)),
        )
    )
    return F.coalesce(*candidates)


def iso_date(c: Column) -> Column:
    """A strict ``YYYY-MM-DD`` text read as a date; anything else (or an impossible day) is NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def to_money(numeric_text: Column, scale: int = 2) -> Column:
    """A plain decimal text (dot as the mark) rounded half away from zero to ``scale`` places."""
    exact = F.when(numeric_text.rlike(_NUMBER), numeric_text.try_cast("decimal(38,10)"))
    return F.round(exact, scale).try_cast(f"decimal(18,{scale})")


def standardize_amount(c: Column) -> Column:
    """Read an amount with local decimal and thousands marks and currency words.

    Lower-cases, removes ``zł`` and ``pln``, turns no-break spaces into spaces and deletes all
    spaces. When both ``,`` and ``.`` occur, dots are thousands marks; ``,`` is the decimal mark.
    ``nan``, ``inf``, ``1_000`` and words give NULL. Rounded half away from zero to 2 places.
    """
    s = F.lower(trim_unicode(c))
    s = F.regexp_replace(s, "zł|pln", "")
    s = F.replace(F.translate(s, "\u00a0", " "), F.lit(" "), F.lit(""))
    both = s.contains(",") & s.contains(".")
    s = F.when(both, F.replace(s, F.lit("."), F.lit(""))).otherwise(s)
    return to_money(F.translate(s, ",", "."))


def strict_amount(c: Column) -> Column:
    """Read a document amount: delete ``zł``, no-break and plain spaces, ``,`` as decimal point."""
    s = F.regexp_replace(F.coalesce(c, F.lit("")), "zł|[\u00a0 ]", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return to_money(F.translate(s, ",", "."))
