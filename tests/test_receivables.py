"""Booking balances and unpaid attendance on bookings made up for the test."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tessera.plans import receivables

BOOKINGS = "booking_id string, start_date date, course string, client string, email string, price decimal(18,2), status string"
PAYMENTS = "payment_id string, paid_on date, amount decimal(18,2), currency string, status string, email string, description string"
DAY = date(2025, 1, 1)


def booking(key, day, email, price, status="potwierdzona"):
    return (key, DAY + timedelta(day), "Judo", "A", email, Decimal(price), status)


def payment(key, day, email, amount, status="succeeded"):
    return (key, DAY + timedelta(day), Decimal(amount), "PLN", status, email, "")


@pytest.fixture()
def many_runs(spark):
    """Keep all partitions, so that running totals are cut in many places."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_payments_settle_the_oldest_bookings_first(spark, scratch_dir):
    bookings = [
        booking("b2", 5, "a@x.pl", 100), booking("b1", 5, "a@x.pl", 50), booking("b3", 9, "a@x.pl", 70), booking("free", 20, "a@x.pl", 0),
        booking("none", 1, None, 10), booking("gone", 1, "a@x.pl", 999, "anulowana"), booking("rich", 1, "b@x.pl", 10), booking("minus", 2, "b@x.pl", -5),
    ]
    payments = [payment("p1", 1, "a@x.pl", 50), payment("p2", 3, "a@x.pl", 110), payment("p3", 3, "a@x.pl", 500, "failed"), payment("p4", 8, "b@x.pl", 25), payment("p5", 9, "", 4), payment("p6", 9, "c@x.pl", 7)]
    result = receivables.settle_bookings(spark.createDataFrame(bookings, BOOKINGS), spark.createDataFrame(payments, PAYMENTS), output=scratch_dir)
    got = {r.booking_id: (int(r.price), int(r.paid), int(r.open), r.settled_on and (r.settled_on - DAY).days) for r in result.balances.collect()}
    assert got == {
        "b1": (50, 50, 0, 1), "b2": (100, 100, 0, 3), "b3": (70, 10, 60, None), "free": (0, 0, 0, None), "none": (10, 4, 6, None),
        "rich": (10, 10, 0, 8), "minus": (0, 0, 0, 8),
    }
    written = spark.read.parquet(f"{scratch_dir}/credit")
    assert {(r.email, int(r.credit)) for r in written.collect()} == {("b@x.pl", 15), ("c@x.pl", 7)}


def test_half_of_all_bookings_on_one_email(spark, many_runs):
    draw = random.Random(4)
    emails = ["school@x.pl"] * 10 + [f"{i}@x.pl" for i in range(10)]
    bookings = [booking(f"b{i:04}", draw.randrange(90), draw.choice(emails), draw.randrange(80)) for i in range(800)]
    payments = [payment(f"p{i}", draw.randrange(90), draw.choice(emails), draw.randrange(90)) for i in range(500)]
    want = {}
    for email in set(emails):
        received = sorted((p[1], p[2]) for p in payments if p[5] == email)
        total, due = sum(a for _, a in received), 0
        for b in sorted((b for b in bookings if b[4] == email), key=lambda b: (b[1], b[0])):
            paid, due = max(min(b[5], total - due), 0), due + b[5]
            covered = next((d for d, _ in received if sum(a for e, a in received if e <= d) >= due), None)
            want[b[0]] = (paid, covered if paid == b[5] else None)
    got = receivables.settle_bookings(spark.createDataFrame(bookings, BOOKINGS), spark.createDataFrame(payments, PAYMENTS)).balances
    assert {r.booking_id: (r.paid, r.settled_on) for r in got.collect()} == want


def test_attendance_without_a_paid_booking(spark):
    bookings = spark.createDataFrame([booking("paid", 0, "a@x.pl", 5), booking("open", 0, "b@x.pl", 5), booking("off", 0, "a@x.pl", 5, "anulowana"), booking("away", 0, "b@x.pl", 5)], BOOKINGS)
    payments = spark.createDataFrame([payment("p", 2, "a@x.pl", 5)], PAYMENTS)
    rows = [("paid", 1, "tak"), ("open", 1, "tak"), ("open", 1, None), ("open", 2, "nie"), ("off", 1, "tak"), ("away", 1, "TAK"), ("who", 3, "tak"), (None, 3, "tak")]
    classes = spark.createDataFrame([(i, b, DAY + timedelta(d), p) for i, (b, d, p) in enumerate(rows)], "signin_id long, booking_id string, class_date date, present string")
    result = receivables.unpaid_attendance(classes, bookings, payments)
    assert {(r.booking_id, r.reason, r.classes, r.attended, r.email) for r in result.bookings.collect()} == {
        ("open", "unpaid", 2, 1, "b@x.pl"), ("off", "not_confirmed", 1, 1, "a@x.pl"), ("who", "unknown_booking", 1, 1, None)
    }
    assert [r.signin_id for r in result.without_booking.collect()] == [7]
