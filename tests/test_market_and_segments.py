"""Price index and customer segments on rows made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tessera.plans import price_index, segments

SNAPSHOTS = "entry_id long, listing_ref string, snapshot_date date, city string, price_per_m2 string"
DAYS = [date(2025, m, 1) for m in (1, 2, 3, 4)]


def test_index_follows_only_listings_priced_twice(spark):
    listed = [
        ("a", 0, " Łódź", "100"), ("a", 1, "łódź", "200"), ("a", 2, "Łódź", "bd."), ("a", 3, "Łódź", "400"),
        ("b", 0, "Łódź", "1 000,00 zł"), ("b", 1, "Łódź", "500"), ("b", 2, "Łódź", "550"), ("new", 2, "Łódź", "90000"),
        ("late", 1, "Opole", "10"), ("moved", 0, "Opole", "0"), ("moved", 1, "Łódź", "7"), ("moved", 2, "Opole", "70"), ("none", 0, "Ełk", None),
    ]
    rows = [(i, ref, DAYS[d], city, price) for i, (ref, d, city, price) in enumerate(listed)]
    rows.append((-1, "a", DAYS[0], "Opole", "5"))  # an earlier load of the same listing
    got = {(r.city, DAYS.index(r.snapshot_date)): r for r in price_index.city_price_index(spark.createDataFrame(rows, SNAPSHOTS)).collect()}
    want = {
        ("łódź", 0): (2, 550, 0, None, 100), ("łódź", 1): (3, 200, 2, 1, 100), ("łódź", 2): (2, 45275, 1, 1.1, 110), ("łódź", 3): (1, 400, 0, None, 110),
        ("opole", 1): (1, 10, 0, None, 100), ("opole", 2): (1, 70, 0, None, 100), ("opole", 3): (0, None, 0, None, 100),
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        r = got[key]
        assert (r.listings, r.median_price, r.matched, r.change, r.price_index) == tuple(v if v is None else pytest.approx(v) for v in values)


def test_index_of_an_empty_table(spark):
    assert price_index.city_price_index(spark.createDataFrame([], SNAPSHOTS)).count() == 0


def test_customers_are_scored_against_all_others(spark):
    register = "row_id long, order_date date, amount decimal(18,2), email string, phone string, tax_id string"
    orders = [(1, 0, 10, "a", None), (2, 1, 10, "a", "1"), (3, 3, 10, None, "1"), (4, None, None, "b", None), (5, 1, 30, "c", None), (6, 2, 5, "d", None), (7, 1, 99, "e", None)]
    rows = [(i, None if d is None else DAYS[d], None if x is None else Decimal(x), email, phone, None) for i, d, x, email, phone in orders]
    got = {r.cluster_id: (r.last_order, r.orders, int(r.amount), r.recency, r.frequency, r.spend) for r in segments.customer_segments(spark.createDataFrame(rows, register)).collect()}
    assert got == {
        1: (DAYS[3], 3, 30, 5, 5, 3), 4: (None, 1, 0, 1, 1, 1), 5: (DAYS[1], 1, 30, 2, 1, 3), 6: (DAYS[2], 1, 5, 4, 1, 2), 7: (DAYS[1], 1, 99, 2, 1, 5),
    }
