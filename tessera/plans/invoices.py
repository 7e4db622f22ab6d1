"""Invoice register from decoded invoice pages (text, positioned words and detected table rows).

Everything about one invoice lives in its page-1 row, so headers, parties, line items and
per-invoice checks are computed with regular expressions and higher-order array functions
inside that row: one narrow stage, no shuffle, no Python. Only the overall totals and the
per-buyer summary aggregate across invoices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import iso_date, strict_amount
from tessera.context import store_table
from tessera.sources import load, sink_report

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class InvoiceTemplate:
    """Labels of the invoice layout; the defaults describe Polish VAT invoices."""

    title: str = "Faktura VAT"
    issued: str = "Data wystawienia:"
    due: str = "Termin płatności:"
    tax_label: str = "NIP"
    due_amount: str = "Do zapłaty:"
    net_label: str = "(netto:"
    currency: str = "zł"
    seller_anchor: str = "Sprzedawca"
    table_anchor: str = "Lp"
    table_header: str = "Lp."
    band_gap: float = 2.0
    line_tolerance: float = 3.0


TEMPLATE = InvoiceTemplate()


def _quote(text: str) -> str:
    return "\\Q" + text + "\\E"


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def header_fields(text: Column, t: InvoiceTemplate = TEMPLATE) -> dict[str, Column]:
    """Invoice number, dates, the two tax IDs and gross and net from a page's text."""
    number = _nonempty(F.regexp_extract(text, _quote(t.title) + r"\s+(\S+)", 1))
    issued = iso_date(F.regexp_extract(text, _quote(t.issued) + r"\s*([0-9-]+)", 1))
    due = iso_date(F.regexp_extract(text, _quote(t.due) + r"\s*([0-9-]+)", 1))
    tax_ids = F.regexp_extract_all(text, F.lit(_quote(t.tax_label) + r"\s?([0-9]{10})"), 1)
    totals = (
        _quote(t.due_amount) + r"\s*([0-9 .,]+?)\s*" + _quote(t.currency) + r"\s*" + _quote(t.net_label)
        + r"\s*([0-9 .,]+?)\s*" + _quote(t.currency + ")")
    )
    matched = text.rlike(totals)
    return {
        "invoice_no": number,
        "issue_date": issued,
        "due_date": due,
        "seller_tax_id": F.get(tax_ids, 0),
        "buyer_tax_id": F.get(tax_ids, 1),
        "gross": F.when(matched, strict_amount(F.regexp_extract(text, totals, 1))),
        "net": F.when(matched, strict_amount(F.regexp_extract(text, totals, 2))),
    }


def _with_each(items: Column, value: Column) -> Column:
    """Pair every element of ``items`` with the same per-row ``value``: ``struct(w, v)``.

    Lambdas below read row-level values only through this pairing, so a value such as the band
    edge is computed once per row rather than once per word.
    """
    return F.zip_with(items, F.array_repeat(value, F.size(items)), lambda w, v: F.struct(w.alias("w"), v.alias("v")))


def party_names(words: Column, width: Column, height: Column, t: InvoiceTemplate = TEMPLATE) -> dict[str, Column]:
    """Seller and buyer: the first line of each half of the band under the seller anchor.

    The band starts ``band_gap`` points below the first ``Sprzedawca`` word and ends at the top
    of the first word starting with ``Lp`` (else the page bottom). Words wholly inside the band
    and inside one half of the page form that half; its first line is the words whose top lies
    within ``line_tolerance`` of the half's smallest top, ordered by x0.
    """
    anchor = F.array_min(
        F.transform(F.filter(words, lambda w: w["text"] == t.seller_anchor), lambda w: F.struct(w["word_no"].alias("n"), w["bottom"].alias("v")))
    )["v"]
    stop = F.array_min(
        F.transform(F.filter(words, lambda w: w["text"].startswith(t.table_anchor)), lambda w: F.struct(w["word_no"].alias("n"), w["top"].alias("v")))
    )["v"]
    bounds = F.struct(
        (anchor + F.lit(t.band_gap)).alias("start"), F.coalesce(stop, height).alias("end"), (width / 2).alias("half")
    )
    in_band = F.filter(
        _with_each(words, bounds), lambda e: (e["w"]["top"] >= e["v"]["start"]) & (e["w"]["bottom"] <= e["v"]["end"])
    )

    def first_line(side: Column) -> Column:
        top = F.array_min(F.transform(side, lambda w: w["top"]))
        line = F.transform(
            F.filter(_with_each(side, top), lambda e: e["w"]["top"] - e["v"] <= F.lit(t.line_tolerance)), lambda e: e["w"]
        )
        ordered = F.array_sort(F.transform(line, lambda w: F.struct(w["x0"].alias("x0"), w["word_no"].alias("n"), w["text"].alias("text"))))
        return _nonempty(F.array_join(F.transform(ordered, lambda w: w["text"]), " "))

    left = F.transform(F.filter(in_band, lambda e: e["w"]["x1"] <= e["v"]["half"]), lambda e: e["w"])
    right = F.transform(F.filter(in_band, lambda e: e["w"]["x0"] >= e["v"]["half"]), lambda e: e["w"])
    has_anchor = anchor.isNotNull()
    return {"seller": F.when(has_anchor, first_line(left)), "buyer": F.when(has_anchor, first_line(right))}


def _trim_keep(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def item_rows(grid_rows: Column, t: InvoiceTemplate = TEMPLATE) -> Column:
    """Line items of the tables whose header row starts with ``Lp.``: an array of structs."""
    item_tables = F.transform(
        F.filter(grid_rows, lambda r: (r["row_no"] == 0) & F.coalesce(F.get(r["cells"], 0).contains(t.table_header), F.lit(False))),
        lambda r: r["table_no"],
    )
    body = F.filter(
        grid_rows,
        lambda r: F.array_contains(item_tables, r["table_no"])
        & (r["row_no"] > 0)
        & F.coalesce(_trim_keep(F.get(r["cells"], 0)).rlike(r"^[0-9]+$"), F.lit(False)),
    )

    def cell(r: Column, i: int) -> Column:
        return F.get(r["cells"], i)

    return F.transform(
        body,
        lambda r: F.struct(
            r["table_no"].alias("table_no"),
            r["row_no"].alias("row_no"),
            _trim_keep(cell(r, 0)).try_cast("int").alias("no"),
            _trim_keep(F.regexp_replace(cell(r, 1), "\r\n|\r|\n", " ")).alias("item"),
            strict_amount(cell(r, 2)).alias("qty"),
            _trim_keep(cell(r, 2)).alias("qty_raw"),
            strict_amount(cell(r, 3)).alias("unit_net"),
            _trim_keep(cell(r, 4)).alias("vat"),
            strict_amount(cell(r, 5)).alias("gross"),
        ),
    )


def first_pages(docs: DataFrame) -> DataFrame:
    """Page-1 rows only; the filter reaches the Parquet scan."""
    return docs.filter(F.col("page_no") == 1)


def extracted(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    """One row per file: header fields, parties and the line-item array, from page 1.

    Repeated copies of a page collapse after extraction, where rows are small.
    """
    p = first_pages(docs)
    fields = header_fields(F.col("text"), t)
    parties = party_names(F.col("words"), F.col("width"), F.col("height"), t)
    out = p.select(
        "file",
        fields["invoice_no"].alias("invoice_no"),
        fields["issue_date"].alias("issue_date"),
        fields["due_date"].alias("due_date"),
        parties["seller"].alias("seller"),
        fields["seller_tax_id"].alias("seller_tax_id"),
        parties["buyer"].alias("buyer"),
        fields["buyer_tax_id"].alias("buyer_tax_id"),
        fields["net"].alias("net"),
        fields["gross"].alias("gross"),
        item_rows(F.col("grid_rows"), t).alias("items"),
    )
    return out.dropDuplicates(["file"])


REGISTER_COLUMNS = ["file", "invoice_no", "issue_date", "due_date", "seller", "seller_tax_id", "buyer", "buyer_tax_id", "net", "gross"]


def invoice_register(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    """One register row per file with a page 1."""
    return extracted(docs, t).select(*REGISTER_COLUMNS)


def invoice_headers(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    fields = header_fields(F.col("text"), t)
    return first_pages(docs).select(
        "file", *[fields[k].alias(k) for k in ["invoice_no", "issue_date", "due_date", "seller_tax_id", "buyer_tax_id", "gross", "net"]]
    ).dropDuplicates(["file"])


def invoice_parties(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    parties = party_names(F.col("words"), F.col("width"), F.col("height"), t)
    return first_pages(docs).select("file", parties["seller"].alias("seller"), parties["buyer"].alias("buyer")).dropDuplicates(["file"])


def line_items(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    """One row per extracted line item, tagged with the file's invoice number."""
    e = extracted(docs, t)
    return e.select("file", F.col("invoice_no").alias("invoice"), F.inline("items")).select(
        "file", "table_no", "row_no", "invoice", "no", "item", "qty", "qty_raw", "unit_net", "vat", "gross"
    )


def _items_gross(items: Column) -> Column:
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(items, zero, lambda acc, r: (acc + F.coalesce(r["gross"], zero)).cast(MONEY))


def invoice_totals(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    """Item count per invoice, plus one overall row (file NULL) with invoices, items and gross."""
    e = extracted(docs, t).select(
        "file",
        F.lit(1).cast("long").alias("invoices"),
        F.size("items").cast("long").alias("items"),
        F.coalesce(F.col("gross"), F.lit(0).cast(MONEY)).alias("gross"),
    )
    overall = e.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY).alias("gross"),
    ).select(F.lit(None).cast("string").alias("file"), "invoices", "items", "gross")
    return e.unionByName(overall)


def invoice_line_check(docs: DataFrame, t: InvoiceTemplate = TEMPLATE) -> DataFrame:
    """Header gross against the sum of the invoice's line-item gross amounts."""
    e = extracted(docs, t)
    items_gross = _items_gross(F.col("items"))
    difference = (F.col("gross") - items_gross).cast(MONEY)
    return e.select(
        "file",
        F.col("gross").alias("header_gross"),
        items_gross.alias("items_gross"),
        difference.alias("difference"),
        (difference == 0).alias("consistent"),
    )


def buyer_summary(register: DataFrame) -> DataFrame:
    """Invoices, gross and net per buyer tax ID (NULL its own group), first and last issue date."""
    return register.groupBy("buyer_tax_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(MONEY).alias("gross"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("net"),
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
    )


def duplicate_invoice_numbers(register: DataFrame) -> DataFrame:
    """Register rows whose seller and invoice number occur in more than one file, with that count.

    Booking one invoice twice shows up as one number of one seller in two files; two sellers may
    use the same number. Rows without a number are not compared; missing tax IDs count as one
    seller. The counts are stored before they are joined back, so that adaptive execution can
    split a number shared by very many files.
    """
    seller = F.coalesce("seller_tax_id", F.lit("")).alias("seller_key")
    numbered = register.filter(F.col("invoice_no").isNotNull()).select("*", seller)
    shared = store_table(numbered.groupBy("invoice_no", "seller_key").agg(F.count(F.lit(1)).alias("files")).filter(F.col("files") > 1))
    return numbered.join(shared, ["invoice_no", "seller_key"]).select(
        "invoice_no", "file", "issue_date", "seller_tax_id", "buyer_tax_id", "gross", "files"
    )


@dataclass(frozen=True)
class InvoiceReport:
    invoices: DataFrame
    line_items: DataFrame
    totals: DataFrame


def invoice_report(docs: DataFrame, output: str | None = None, t: InvoiceTemplate = TEMPLATE) -> InvoiceReport:
    """The whole invoice job; with ``output`` the three tables are written (replacing)."""
    report = InvoiceReport(invoice_register(docs, t), line_items(docs, t), invoice_totals(docs, t))
    if output:
        sink_report(report.__dict__, output)
    return report


# ---- jobs over a data folder: (spark, root) -> DataFrame -------------------------------------


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "invoice_docs")


def run_invoice_register(spark: SparkSession, root: str) -> DataFrame:
    return invoice_register(_docs(spark, root))


def run_invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    return invoice_headers(_docs(spark, root))


def run_invoice_parties(spark: SparkSession, root: str) -> DataFrame:
    return invoice_parties(_docs(spark, root))


def run_invoice_line_items(spark: SparkSession, root: str) -> DataFrame:
    return line_items(_docs(spark, root))


def run_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return invoice_totals(_docs(spark, root))


def run_invoice_line_check(spark: SparkSession, root: str) -> DataFrame:
    return invoice_line_check(_docs(spark, root))


def run_invoice_buyer_summary(spark: SparkSession, root: str) -> DataFrame:
    return buyer_summary(invoice_register(_docs(spark, root)))


def run_duplicate_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers found in more than one file, one row per file."""
    return duplicate_invoice_numbers(invoice_register(_docs(spark, root)))
