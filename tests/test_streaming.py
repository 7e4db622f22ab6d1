"""Streaming jobs fed in waves, stopped and restarted, end equal to one batch run over all rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import month_start
from tessera.plans import cleaning, invoices, reconciliation, sales
from tessera.sources import load
from tessera.streaming import incremental as st


def _rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _deliver(df, folder, cond):
    df.filter(cond).write.mode("append").parquet(folder)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="tessera-stream-")


def _waves(df, key):
    h = F.abs(F.xxhash64(F.col(key))) % 3
    return [h == 0, h == 1, h == 2]


def test_sales_by_month(spark, sf_query, run_dir):
    raw = load(spark, sf_query, "shop_orders")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    for wave in _waves(raw, "order_no"):
        _deliver(raw, src, F.coalesce(wave, F.lit(True)))
        st.sales_by_month_stream(spark, src, state)
    st.sales_by_month_stream(spark, src, state)
    want = sales.valid_sales(raw).groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.sum("value").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    assert _rows(st.read_sales_by_month(spark, state)) == _rows(want)


def test_payment_revenue_in_arrival_order(spark, sf_query, run_dir):
    pays = load(spark, sf_query, "payments")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    seconds = F.col("received_at").cast("timestamp").cast("long")
    middle = pays.select(F.percentile(seconds, 0.5)).collect()[0][0]
    for cond in [seconds <= middle, seconds > middle]:
        _deliver(pays, src, cond)
        st.payment_revenue_stream(spark, src, state)
    _deliver(pays, src, seconds > middle)  # the later half delivered again: ids count once
    st.payment_revenue_stream(spark, src, state)
    want = reconciliation.revenue_and_refunds(pays)
    assert _rows(st.read_payment_revenue(spark, state)) == _rows(want)


def test_reconciliation_lists(spark, sf_query, run_dir):
    b, p = load(spark, sf_query, "bookings"), load(spark, sf_query, "payments")
    bsrc, psrc, state = f"{run_dir}/b", f"{run_dir}/p", f"{run_dir}/state"
    for bw, pw in zip(_waves(b, "booking_id"), _waves(p, "payment_id")):
        _deliver(b, bsrc, bw)
        _deliver(p, psrc, pw)
        st.reconciliation_stream(spark, bsrc, psrc, state)
    got = st.read_reconciliation(spark, state)
    want = reconciliation.review_items(b, p)
    assert _rows(got, want.columns) == _rows(want)


def test_invoice_register(spark, sf_query, run_dir):
    docs = load(spark, sf_query, "invoice_docs")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    for wave in _waves(docs, "file"):
        _deliver(docs, src, wave)
        st.invoice_register_stream(spark, src, state)
    st.invoice_register_stream(spark, src, state)
    assert _rows(st.read_invoice_register(spark, state)) == _rows(invoices.invoice_register(docs))


def test_order_register_upsert_with_repeated_file(spark, sf_query, run_dir):
    raw = load(spark, sf_query, "order_exports")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    files = sorted(r.file_name for r in raw.select("file_name").distinct().collect())
    late_first = F.col("file_name").isin(files[len(files) // 2:])
    for cond in [late_first, ~late_first, F.col("file_name") == files[-1]]:
        _deliver(raw, src, cond)
        st.order_register_upsert(spark, src, state)
    st.order_register_upsert(spark, src, state)
    got = st.read_order_register(spark, state)
    want = cleaning.clean_register(raw)
    assert _rows(got) == _rows(want, got.columns)
    assert got.count() == got.select("row_id").distinct().count()


def test_file_that_arrives_in_two_parts(spark, sf_query, run_dir):
    raw = load(spark, sf_query, "order_exports")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    for odd in (0, 1):
        _deliver(raw, src, F.col("row_id") % 2 == odd)
        st.order_register_upsert(spark, src, state)
    want = cleaning.clean_register(raw)
    got = st.read_order_register(spark, state)
    assert _rows(got) == _rows(want, got.columns)


def test_unreadable_register_stops_the_run(spark, sf_query, run_dir):
    raw = load(spark, sf_query, "order_exports").limit(50)
    state = f"{run_dir}/state"
    st.merge_order_batch(spark, raw, 0, state)
    with open(f"{state}/register/version=0/part-broken.parquet", "w") as file:
        file.write("deliberately corrupted for the test")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        st.merge_order_batch(spark, raw, 1, state)


def test_payment_with_a_mistyped_future_date(spark, sf_query, run_dir):
    pays = load(spark, sf_query, "payments")
    src, state = f"{run_dir}/src", f"{run_dir}/state"
    future = pays.limit(1).withColumns({"payment_id": F.lit("typo"), "paid_on": F.lit("2035-01-01").cast("date")})
    for part in (future, pays):
        _deliver(part, src, F.lit(True))
        st.payment_revenue_stream(spark, src, state)
    assert _rows(st.read_payment_revenue(spark, state)) == _rows(reconciliation.revenue_and_refunds(pays.unionByName(future)))
