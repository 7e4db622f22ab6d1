"""Identity clusters against union-find, and the no-show model against held-out data."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import cleaning, identity, risk
from tessera.sources import load


def _union_find_clusters(rows):
    parent = {r["row_id"]: r["row_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_holder = {}
    for r in sorted(rows, key=lambda r: r["row_id"]):
        for ident in identity.IDENTIFIERS:
            v = r[ident]
            if v is None:
                continue
            other = first_holder.setdefault((ident, v), r["row_id"])
            a, b = find(other), find(r["row_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for r in rows:
        members.setdefault(find(r["row_id"]), []).append(r)
    out = {}
    for group in members.values():
        cid = min(r["row_id"] for r in group)
        amount = sum((r["amount"] for r in group if r["amount"] is not None), Decimal("0.00"))
        for r in group:
            out[r["row_id"]] = (cid, len(group), amount)
    return out


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, size):
    from tests.conftest import data_root

    register = cleaning.clean_register(load(spark, os.path.join(data_root(), size), "order_exports")).persist()
    rows = [r.asDict() for r in register.select("row_id", "amount", *identity.IDENTIFIERS).collect()]
    want = _union_find_clusters(rows)
    got = {r.row_id: (r.cluster_id, r.cluster_rows, r.cluster_amount) for r in identity.identity_clusters(register).collect()}
    assert got == want


def test_identity_chain_on_made_up_rows(spark):
    # Rows made up for the test: 1-2 share an e-mail, 2-3 a phone, 3-4 a tax ID; 5 stands alone.
    rows = [
        (1, "a@x.pl", "+48111111111", None, Decimal("1.00")),
        (2, "a@x.pl", "+48222222222", None, Decimal("2.00")),
        (3, None, "+48222222222", "1234567890", None),
        (4, "d@x.pl", None, "1234567890", Decimal("4.00")),
        (5, "e@x.pl", "+48555555555", "5555555555", Decimal("5.00")),
    ]
    df = spark.createDataFrame(rows, "row_id long, email string, phone string, tax_id string, amount decimal(18,2)")
    got = {r.row_id: (r.cluster_id, r.cluster_rows, r.cluster_amount) for r in identity.identity_clusters(df).collect()}
    assert got == {1: (1, 4, Decimal("7.00")), 2: (1, 4, Decimal("7.00")), 3: (1, 4, Decimal("7.00")), 4: (1, 4, Decimal("7.00")),
                   5: (5, 1, Decimal("5.00"))}


def test_class_links_match_brute_force(spark, sf_query):
    bookings, attendance = load(spark, sf_query, "bookings"), load(spark, sf_query, "attendance")
    conf = [r.asDict() for r in bookings.filter(F.col("status") == risk.RULES.confirmed).collect()]
    classes = [r.asDict() for r in attendance.collect()]
    want = {}
    for b in conf:
        linked = [
            a for a in classes
            if a["course"] == b["course"] and (a["email"] or "") == (b["email"] or "") and a["email"] is not None
            and 0 <= (a["class_date"] - b["start_date"]).days < risk.WINDOW_DAYS
        ]
        if linked:
            want[b["booking_id"]] = (len(linked), sum(1 for a in linked if a["present"] != risk.RULES.present))
    got = {r.booking_id: (r.classes, r.absences) for r in risk.link_classes(bookings, attendance).collect()}
    assert got == want


def test_model_beats_base_rate_on_held_out_bookings(spark, sf_query):
    scores = risk.no_show_scores(load(spark, sf_query, "bookings"), load(spark, sf_query, "payments"), load(spark, sf_query, "attendance"))
    scores = scores.persist()
    confirmed = load(spark, sf_query, "bookings").filter(F.col("status") == risk.RULES.confirmed).count()
    assert scores.count() == confirmed
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    q = risk.holdout_quality(scores).collect()[0]
    assert q.holdout_rows > 0
    assert q.model_logloss <= q.base_rate_logloss
