"""Invoice extraction on made-up pages with known contents, plus its laws over stored pages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans import invoices
from tessera.sources import load

PAGE = (
    "file string, page_no int, width double, height double, text string, "
    "words array<struct<word_no:int,text:string,x0:double,x1:double,top:double,bottom:double>>, "
    "grid_rows array<struct<table_no:int,row_no:int,cells:array<string>>>"
)


def test_made_up_invoice(spark):
    # An invoice made up for the test.
    text = (
        "Faktura VAT FV/7/2024\nData wystawienia: 2024-05-06\nTermin płatności: 2024-05-20\n"
        "NIP 1111111111 NIP 2222222222\nDo zapłaty: 1 230,00 zł (netto: 1 000,00 zł)"
    )
    words = [
        (0, "Sprzedawca", 40.0, 90.0, 100.0, 110.0), (1, "Alfa", 40.0, 60.0, 120.0, 129.0), (2, "SA", 65.0, 80.0, 120.0, 129.0),
        (3, "Beta", 320.0, 350.0, 120.0, 129.0), (4, "Polna", 40.0, 70.0, 140.0, 149.0), (5, "Lp.", 40.0, 60.0, 200.0, 209.0),
    ]
    grid = [(0, 0, ["Lp.", "Nazwa", "Ilość", "Cena", "VAT", "Brutto"]), (0, 1, ["1", "Szkolenie\nonline", "2,5", "400,00", "23%", "1 230,00"]), (0, 2, ["", "Razem", "", "", "", "1 230,00"])]
    docs = spark.createDataFrame([("a.pdf", 1, 595.0, 842.0, text, words, grid)], PAGE)
    row = invoices.invoice_register(docs).collect()[0]
    assert (row.invoice_no, row.issue_date, row.due_date) == ("FV/7/2024", dt.date(2024, 5, 6), dt.date(2024, 5, 20))
    assert (row.seller, row.seller_tax_id, row.buyer, row.buyer_tax_id) == ("Alfa SA", "1111111111", "Beta", "2222222222")
    assert (row.net, row.gross) == (Decimal("1000.00"), Decimal("1230.00"))
    items = invoices.line_items(docs).collect()
    assert [(i.no, i.item, i.qty, i.unit_net, i.vat, i.gross) for i in items] == [
        (1, "Szkolenie online", Decimal("2.50"), Decimal("400.00"), "23%", Decimal("1230.00"))
    ]


def test_totals_and_line_check_agree_with_register(spark, sf_query):
    docs = load(spark, sf_query, "invoice_docs")
    reg = invoices.invoice_register(docs)
    totals = invoices.invoice_totals(docs)
    overall = totals.filter(F.col("file").isNull()).collect()[0]
    assert overall.invoices == reg.count()
    assert overall.items == invoices.line_items(docs).count()
    check = invoices.invoice_line_check(docs)
    assert check.count() == reg.count()
    assert check.filter(F.col("consistent") != (F.col("difference") == 0)).count() == 0


def test_made_up_page_without_anchor_or_totals(spark):
    # A page made up for the test: no seller anchor, no totals line, a table without the Lp. header.
    words = [(0, "Rachunek", 40.0, 90.0, 40.0, 49.0), (1, "Lp.", 40.0, 60.0, 200.0, 209.0)]
    grid = [(0, 0, ["Nr", "Nazwa"]), (0, 1, ["1", "Usługa"])]
    df = spark.createDataFrame(
        [("x.pdf", 1, 595.0, 842.0, "Rachunek 12\nNIP 123", words, grid)],
        "file string, page_no int, width double, height double, text string, "
        "words array<struct<word_no:int,text:string,x0:double,x1:double,top:double,bottom:double>>, "
        "grid_rows array<struct<table_no:int,row_no:int,cells:array<string>>>",
    )
    row = invoices.invoice_register(df).collect()[0]
    assert row.invoice_no is None and row.seller is None and row.buyer is None and row.gross is None and row.seller_tax_id is None
    assert invoices.line_items(df).count() == 0


def test_duplicate_invoice_numbers_against_counting(spark):
    # Register rows made up for the test: one seller's number in two files and at another seller, another number in two, a unique one,
    # rows without a number and a number that differs only in case.
    rows = [
        ("a.pdf", "FV/1", "2024-01-02", "111", "222", "100.00"),
        ("b.pdf", "FV/1", "2024-01-03", "111", "222", "100.00"),
        ("c.pdf", "FV/1", None, None, "333", None),
        ("d.pdf", "FV/2", "2024-02-01", "111", "444", "50.10"),
        ("e.pdf", "FV/2", "2024-02-01", "111", "444", "50.10"),
        ("f.pdf", "FV/3", "2024-03-01", "111", "555", "7.00"),
        ("g.pdf", None, "2024-03-02", "111", "555", "7.00"),
        ("h.pdf", None, "2024-03-03", "111", "555", "8.00"),
        ("i.pdf", "fv/3", "2024-03-04", "111", "555", "9.00"),
    ]
    df = spark.createDataFrame(
        rows, "file string, invoice_no string, issue_date string, seller_tax_id string, buyer_tax_id string, gross string"
    ).select(
        "file", "invoice_no", F.col("issue_date").cast("date").alias("issue_date"), "seller_tax_id", "buyer_tax_id",
        F.col("gross").cast("decimal(18,2)").alias("gross"),
    )
    got = {(r.invoice_no, r.file, r.files) for r in invoices.duplicate_invoice_numbers(df).collect()}
    assert got == {("FV/1", "a.pdf", 2), ("FV/1", "b.pdf", 2), ("FV/2", "d.pdf", 2), ("FV/2", "e.pdf", 2)}


def test_duplicate_invoice_numbers_over_stored_pages(spark, sf_query):
    register = invoices.invoice_register(load(spark, sf_query, "invoice_docs"))
    got = invoices.duplicate_invoice_numbers(register)
    numbers = register.filter(F.col("invoice_no").isNotNull()).groupBy("invoice_no", F.coalesce("seller_tax_id", F.lit(""))).count()
    want = numbers.filter("count > 1").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert got.count() == want
    assert got.filter("files < 2").count() == 0
