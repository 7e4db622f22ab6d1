"""Monthly management overview across the shop, course payments, invoices and quotes.

Each source is first reduced to one row per month; the small monthly tables are stacked and
summed, so no source is joined to another at row level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import month_start
from tessera.plans.invoices import invoice_register
from tessera.plans.quoting import price_lines, quote_totals
from tessera.plans.reconciliation import revenue_and_refunds
from tessera.plans.sales import valid_sales
from tessera.sources import load

MEASURES = ["shop_revenue", "course_revenue", "refunds", "invoice_gross", "quoted_net"]
MONEY = "decimal(18,2)"


def _monthly(df: DataFrame, **measures) -> DataFrame:
    cols = [F.col("month")]
    for m in MEASURES:
        cols.append((measures[m] if m in measures else F.lit(None)).cast(MONEY).alias(m))
    return df.select(*cols)


def monthly_overview(shop: DataFrame, payments: DataFrame, invoices: DataFrame, quotes: DataFrame, quote_book: DataFrame) -> DataFrame:
    """One row per month in which any source has a row; absent values are 0."""
    shop_m = valid_sales(shop).groupBy(month_start(F.col("order_date")).alias("month")).agg(F.sum("value").alias("v"))
    pay_m = revenue_and_refunds(payments, all_months=True)
    inv_m = (
        invoices.filter(F.col("issue_date").isNotNull())
        .groupBy(month_start(F.col("issue_date")).alias("month"))
        .agg(F.sum(F.coalesce(F.col("gross"), F.lit(0))).alias("v"))
    )
    quote_m = (
        quote_book.join(quotes.select("quote_id", "quote_date"), "quote_id")
        .groupBy(month_start(F.col("quote_date")).alias("month"))
        .agg(F.sum("net").alias("v"))
    )
    stacked = (
        _monthly(shop_m, shop_revenue=F.col("v"))
        .unionByName(_monthly(pay_m, course_revenue=F.col("revenue"), refunds=F.col("refunds")))
        .unionByName(_monthly(inv_m, invoice_gross=F.col("v")))
        .unionByName(_monthly(quote_m, quoted_net=F.col("v")))
    )
    return stacked.groupBy("month").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in MEASURES])


def run_monthly_business_overview(spark: SparkSession, root: str) -> DataFrame:
    quotes = load(spark, root, "quotes")
    book = quote_totals(price_lines(load(spark, root, "quote_lines"), load(spark, root, "catalogue")), quotes)
    return monthly_overview(
        load(spark, root, "shop_orders"),
        load(spark, root, "payments"),
        invoice_register(load(spark, root, "invoice_docs")),
        quotes,
        book,
    )
