"""The cleaning job on made-up orders with known results, plus its laws over stored tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import cleaning
from tessera.sources import load

COLUMNS = "row_id long, file_name string, full_name string, email string, phone string, city string, tax_id string, order_date string, amount string"


def _register(spark, **cells):
    """The register made from one order; the person is made up for the test."""
    order = dict(row_id=1, file_name="a.csv", full_name="Anna Nowak", email="anna@example.com", phone=None, city=None, tax_id=None, order_date=None, amount=None)
    return cleaning.clean_register(spark.createDataFrame([tuple((order | cells).values())], COLUMNS)).collect()


@pytest.mark.parametrize(
    ("written", "day"),
    [
        ("2024-03-07", dt.date(2024, 3, 7)), ("7.3.2024", dt.date(2024, 3, 7)), ("07/03/2024", dt.date(2024, 3, 7)),
        ("2024/03/07", dt.date(2024, 3, 7)), ("7/3/24", dt.date(2024, 3, 7)), ("7 MARCA 2024 r.", dt.date(2024, 3, 7)),
        ("31.02.2024", None), ("wczoraj", None), (None, None),
    ],
)
def test_dates(spark, written, day):
    assert _register(spark, order_date=written)[0].order_date == day


@pytest.mark.parametrize(
    ("written", "value"),
    [("1 234,50 zł", "1234.50"), ("1.234,50", "1234.50"), ("99.9", "99.90"), ("12 PLN", "12.00"), ("nan", None), ("dużo", None)],
)
def test_amounts(spark, written, value):
    assert _register(spark, amount=written)[0].amount == (value and Decimal(value))


def test_phone_tax_id_and_city(spark):
    row = _register(spark, phone="0048 600-700-800", tax_id="PL 123-456-78-90", city=" nowy sącz ")[0]
    assert (row.tax_id, row.city) == ("1234567890", "Nowy Sącz")
    assert _register(spark, phone="+48 600 700 800")[0].phone == "+48600700800"
    assert _register(spark, phone="600 700 80", tax_id="123456789")[0].phone is None


def test_rows_without_name_or_usable_email_go(spark):
    assert _register(spark, full_name=" ") == []
    assert _register(spark, email="anna.example.com") == []
    assert _register(spark, email="an na@example.com") == []


def test_dedupe_copies_sum_to_valid_rows(spark, sf_query):
    kept = cleaning.run_dedupe_orders_keep_first(spark, sf_query)
    valid = cleaning.run_flag_junk_orders(spark, sf_query).filter("not is_junk").count()
    assert kept.agg({"copies": "sum"}).collect()[0][0] == valid


def test_result_does_not_depend_on_partitioning(spark, sf_query):
    raw = load(spark, sf_query, "order_exports")
    a = {tuple(r) for r in cleaning.clean_register(raw).collect()}
    b = {tuple(r) for r in cleaning.clean_register(raw.repartition(7, "city")).collect()}
    assert a == b


def test_odd_rows_do_not_fail(spark, odd_dir):
    rep = cleaning.run_order_cleaning_report(spark, odd_dir).collect()[0]
    assert rep.rows_in == rep.junk_removed + rep.duplicates_removed + rep.rows_out
