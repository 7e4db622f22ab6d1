"""Column standardisers on small rows of our own, including odd and dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.parsing import standardize_amount, standardize_date, strict_amount
from tessera.functions.text import (
    email_is_valid,
    format_money,
    match_key,
    normalize_email,
    normalize_phone,
    normalize_tax_id,
    title_case,
    trim_unicode,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_dates_in_every_notation(spark):
    values = [
        "2024-03-07", "7.3.2023", "07.03.2023", "7/3/2023", "2023/3/7", "5/1/68", "5/1/69",
        "7 MARCA 2023 r.", "12 października 2024", "12 pazdziernika 2024", "31.02.2024", "wczoraj", None, "  ",
        "2024-3-7", "1 lipca 2024 roku", "32 maja 2024", " 7.3.2023\t", "0000-01-01", "3 maja 0000", "29.02.2023",
    ]
    got = _apply(spark, standardize_date, values)
    want = [
        dt.date(2024, 3, 7), dt.date(2023, 3, 7), dt.date(2023, 3, 7), dt.date(2023, 3, 7), dt.date(2023, 3, 7),
        dt.date(2068, 1, 5), dt.date(1969, 1, 5), dt.date(2023, 3, 7), dt.date(2024, 10, 12), dt.date(2024, 10, 12),
        None, None, None, None, dt.date(2024, 3, 7), dt.date(2024, 7, 1), None, dt.date(2023, 3, 7), None, None, None,
    ]
    assert got == want


def test_amounts_with_local_marks(spark):
    values = ["7 050,25 PLN", "7.050,25", "1,234.50", "2,675", "", None, "nan", "inf", "1_000", "dwieście",
              "1 039,12 zł", "-12,5", "12.", ".5", "597 071 412,10 zł", "2.675"]
    got = _apply(spark, standardize_amount, values)
    want = [Decimal("7050.25"), Decimal("7050.25"), Decimal("1.23"), Decimal("2.68"), None, None, None, None, None, None,
            Decimal("1039.12"), Decimal("-12.50"), Decimal("12.00"), Decimal("0.50"), Decimal("597071412.10"), Decimal("2.68")]
    assert got == want


def test_strict_document_amounts(spark):
    got = _apply(spark, strict_amount, ["7 807,89", "2,5", "3 szt.", "0", "12 zł", None])
    assert got == [Decimal("7807.89"), Decimal("2.50"), None, Decimal("0.00"), Decimal("12.00"), None]


def test_phones(spark):
    values = ["48 700-100-200", "+48 601 234 567", "481234567", "0048700100200", "12345678", None, "(711) 766 662", "486012345678"]
    got = _apply(spark, normalize_phone, values)
    assert got == ["+48700100200", "+48601234567", None, None, None, None, "+48711766662", None]


def test_tax_ids(spark):
    got = _apply(spark, normalize_tax_id, ["012-345-67-89", "PL1234567890", "123456789", "", None, "12 345 678 90"])
    assert got == ["0123456789", "1234567890", None, None, None, "1234567890"]


def test_title_case(spark):
    got = _apply(spark, title_case, ["bielsko-biała", "KĘPA DOLNA", "o'neil", "  łódź ", None, ""])
    assert got == ["Bielsko-Biała", "Kępa Dolna", "O'Neil", "Łódź", None, None]


def test_trim_and_email(spark):
    assert _apply(spark, trim_unicode, ["  a b\t\n", "   ", None]) == ["a b", None, None]
    assert _apply(spark, normalize_email, ["  Ala@Example.COM "]) == ["ala@example.com"]
    flags = _apply(spark, lambda c: email_is_valid(F.lower(c)), ["a@b.co", "a@b.c", "a b@c.de", "ab.co", None, "A@B.CO"])
    assert flags == [True, False, False, False, False, True]


def test_money_labels(spark):
    df = spark.createDataFrame([(Decimal("30825.98"),), (Decimal("7"),), (Decimal("1234567.5"),), (Decimal("-1234.5"),)], "v decimal(18,2)")
    got = [r[0] for r in df.select(format_money(F.col("v"))).collect()]
    assert got == ["30 825,98 zł", "7,00 zł", "1 234 567,50 zł", "-1 234,50 zł"]


def test_match_key(spark):
    got = _apply(spark, match_key, ["Złote-Łąki  ETAP III", "Nowe Sady etap iv", "Ciche etap ii north", "Ąę Óś etap i"])
    assert got == ["złote łaki etap 3", "nowe sady etap iv", "ciche etap ii north", "ae os etap 1"]
