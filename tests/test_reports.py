"""Headline figures with hand-worked values, and the tables that the whole jobs write."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tessera.plans import invoices, reconciliation
from tessera.sources import load


@pytest.fixture(scope="module")
def sources(spark):
    """Bookings, payments and attendance made up for the test."""
    day = date(2025, 3, 10)
    bookings = [
        ("b1", day, "Judo", "A", "a@x.pl", Decimal(100), "potwierdzona"), ("b2", day, "Judo", "B", "b@x.pl", Decimal(80), "potwierdzona"),
        ("b3", day, "Art", "A", "a@x.pl", Decimal(150), "potwierdzona"), ("b4", day, "Art", "C", "c@x.pl", Decimal(70), "anulowana"),
    ]
    payments = [
        ("p1", day, Decimal(250), "PLN", "succeeded", "a@x.pl", "-"), ("p2", day, Decimal(30), "PLN", "refunded", "b@x.pl", "-"),
        ("p3", day, Decimal(60), "PLN", "succeeded", "c@x.pl", "-"),
    ]
    attendance = [(day, "Judo", "A", "a@x.pl", p) for p in ("tak", "tak", "nie")] + [(day, "Art", "A", "a@x.pl", "nie"), (day, "Gym", "Z", "z@x.pl", "tak")]
    return (
        spark.createDataFrame(bookings, "booking_id string, start_date date, course string, client string, email string, price decimal(18,2), status string"),
        spark.createDataFrame(payments, "payment_id string, paid_on date, amount decimal(18,2), currency string, status string, email string, description string"),
        spark.createDataFrame(attendance, "class_date date, course string, participant string, email string, present string"),
    )


def test_course_scorecard(sources):
    # Only a@x.pl paid: one Judo and one Art booking. Judo has two clients and 2 of 3 classes attended.
    got = [tuple(r) for r in reconciliation.course_scorecard(*sources).orderBy("rank").collect()]
    assert got == [("Art", Decimal("150.00"), 1, 0.0, 1), ("Judo", Decimal("100.00"), 2, 0.667, 2)]


def test_reconciliation_kpis(sources):
    # 250 + 60 received; two clients; 3 of 5 attended; 2 of 3 confirmed paid; to review: b2 and the payment of c@x.pl.
    assert tuple(reconciliation.reconciliation_kpis(*sources).first()) == (Decimal("310.00"), 2, 0.6, 2 / 3, Decimal("30.00"), 2)
