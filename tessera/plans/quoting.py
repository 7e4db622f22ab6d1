"""Contract quoting: quote lines priced from the catalogue into totals, VAT, margins and views.

The catalogue lookup reduces the catalogue to one row per lower-cased product name (the lowest
``listed_pos``) and joins it to the lines once; Spark picks a broadcast join only when the
reduced catalogue is under the broadcast size threshold, and a shuffle join otherwise. Line
amounts are aggregated per quote before they meet the quote headers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.functions.text import month_start
from tessera.operators.ranking import keep_first
from tessera.sources import load, sink_report

DEFAULT_TERM = 24
DEFAULT_VAT = "0.23"
VALID_DAYS = 30
TERMS = (12, 24, 36, 48)
MONEY = "decimal(18,2)"


def _term() -> Column:
    return F.coalesce(F.col("term_months"), F.lit(DEFAULT_TERM))


def _rate() -> Column:
    return F.coalesce(F.col("vat_rate"), F.lit(DEFAULT_VAT).cast("decimal(7,6)"))


def catalogue_index(catalogue: DataFrame) -> DataFrame:
    """One catalogue row per lower-cased product name: the one listed first."""
    keyed = catalogue.select(
        F.lower(F.col("product")).alias("_pkey"), "listed_pos", "sku", "category", "billing", "unit_price", "unit_cost"
    )
    return keep_first(keyed, ["_pkey"], "listed_pos")


def catalogue_lookup(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each line with its catalogue match; unknown or blank products keep the line with empty text.

    The index is stored first, so that adaptive execution can split the lines of a very popular product.
    """
    index = store_table(catalogue_index(catalogue)).withColumn("_known", F.lit(True))
    joined = lines.withColumn("_pkey", F.lower(F.col("product"))).join(index, "_pkey", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        *lines.columns,
        known.alias("known"),
        F.coalesce(F.col("sku"), F.lit("")).alias("sku"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.coalesce(F.col("billing"), F.lit("")).alias("billing"),
        F.coalesce(F.col("unit_price"), F.lit(0).cast(MONEY)).cast(MONEY).alias("unit_price"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
    )


def unknown_products(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines naming a product absent from the catalogue (case-insensitive); blanks are allowed."""
    names = catalogue.select(F.lower(F.col("product")).alias("_pkey")).distinct()
    named = lines.filter(F.col("product").isNotNull() & (F.col("product") != "")).withColumn("_pkey", F.lower(F.col("product")))
    return named.join(names, "_pkey", "left_anti").select("quote_id", "line_no", "product")


def price_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines with discounted net amount in the one-off or the monthly column."""
    looked = catalogue_lookup(lines, catalogue)
    discount = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(7,6)"))
    amount = F.round(F.col("quantity") * F.col("unit_price") * (F.lit(1) - discount), 2).cast(MONEY)
    billing = F.lower(F.col("billing"))
    zero = F.lit(0).cast(MONEY)
    return looked.select(
        "quote_id",
        "line_no",
        "product",
        "known",
        "billing",
        "quantity",
        "unit_price",
        "unit_cost",
        discount.alias("discount"),
        F.when(billing == "one-off", amount).otherwise(zero).alias("one_off"),
        F.when(billing == "monthly", amount).otherwise(zero).alias("monthly"),
        (F.col("unit_price") * (F.lit(1) - discount)).cast("decimal(28,8)").alias("unit_price_discounted"),
    )


def _line_value_and_cost(priced: DataFrame, quotes: DataFrame) -> DataFrame:
    """Priced lines with their quote's term, cost over that term and contract value."""
    terms = quotes.select("quote_id", _term().alias("term"))
    joined = priced.join(terms, "quote_id", "left").withColumn("term", F.coalesce(F.col("term"), F.lit(DEFAULT_TERM)))
    unit_cost = F.coalesce(F.col("unit_cost"), F.lit(0).cast(MONEY))
    base = F.col("quantity") * unit_cost
    cost = F.when(F.lower(F.col("billing")) == "monthly", base * F.col("term")).otherwise(base).cast(MONEY)
    value = (F.col("one_off") + F.col("monthly") * F.col("term")).cast(MONEY)
    return joined.withColumns({"cost": cost, "value": value})


def line_margins(priced: DataFrame, quotes: DataFrame) -> DataFrame:
    """Line cost over the quote's term, contract value and margin share."""
    value = F.col("value")
    return _line_value_and_cost(priced, quotes).select(
        "quote_id",
        "line_no",
        "cost",
        "value",
        F.when(value != 0, (value - F.col("cost")).cast("double") / value.cast("double")).alias("margin_share"),
    )


def catalogue_coverage(priced: DataFrame, quotes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue product (lower-cased name): quote lines, quotes, quantity, contract value and cost.

    Products never quoted stay in the list with zero counts and ``quoted`` false. Lines are
    summed per (product, quote) and then per product, both partial aggregates, so the distinct
    quote count needs no per-product set and a popular product never gathers in one task.
    """
    lines = _line_value_and_cost(priced, quotes).filter(F.col("known")).withColumn("product_key", F.lower(F.col("product")))
    per_quote = lines.groupBy("product_key", "quote_id").agg(
        F.count(F.lit(1)).alias("quote_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.sum("cost").alias("cost"),
    )
    per_product = per_quote.groupBy("product_key").agg(
        F.sum("quote_lines").alias("quote_lines"),
        F.count("quote_id").alias("quotes"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.sum("cost").alias("cost"),
    )
    index = catalogue_index(catalogue).withColumnRenamed("_pkey", "product_key")
    joined = index.join(per_product, "product_key", "left")
    return joined.select(
        "product_key",
        "sku",
        "category",
        "billing",
        F.coalesce(F.col("quote_lines"), F.lit(0)).cast("long").alias("quote_lines"),
        F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.col("value"), F.lit(0)).cast(MONEY).alias("value"),
        F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY).alias("cost"),
        F.col("quote_lines").isNotNull().alias("quoted"),
    )


def quote_totals(priced: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per quote, lines or not: term, upfront, monthly, net, VAT, gross, cost, margin and share.

    Lines are summed per quote (one row per quote) before they meet the headers.
    """
    sums = (
        _line_value_and_cost(priced, quotes)
        .groupBy("quote_id")
        .agg(F.sum("one_off").alias("upfront"), F.sum("monthly").alias("monthly"), F.sum("cost").alias("cost"))
    )
    q = quotes.select("quote_id", _term().alias("term"), _rate().alias("rate")).join(sums, "quote_id", "left")
    zero = F.lit(0).cast(MONEY)
    q = q.select(
        "quote_id",
        F.col("term").cast("int").alias("term"),
        "rate",
        F.coalesce(F.col("upfront"), zero).cast(MONEY).alias("upfront"),
        F.coalesce(F.col("monthly"), zero).cast(MONEY).alias("monthly"),
        F.coalesce(F.col("cost"), zero).cast(MONEY).alias("cost"),
    )
    q = q.withColumn("net", (F.col("upfront") + F.col("monthly") * F.col("term")).cast(MONEY))
    q = q.withColumn("vat", F.round(F.col("net") * F.col("rate"), 2).cast(MONEY))
    q = q.withColumn("gross", (F.col("net") + F.col("vat")).cast(MONEY))
    q = q.withColumn("margin", (F.col("net") - F.col("cost")).cast(MONEY))
    share = F.coalesce(F.try_divide(F.col("margin").cast("double"), F.nullif(F.col("net"), F.lit(0)).cast("double")), F.lit(0.0))
    return q.select("quote_id", "term", "upfront", "monthly", "net", "vat", "gross", "cost", "margin", share.alias("margin_share"), "rate")


def term_comparison(totals: DataFrame, terms: tuple[int, ...] = TERMS) -> DataFrame:
    """Each quote priced over every term of ``terms``, with the selected term marked."""
    t = totals.select(
        "quote_id", F.col("term").alias("selected_term"), "upfront", "monthly", "rate",
        F.explode(F.array(*[F.lit(x) for x in terms])).alias("term"),
    )
    recurring = (F.col("monthly") * F.col("term")).cast(MONEY)
    net = (F.col("upfront") + recurring).cast(MONEY)
    vat = F.round(net * F.col("rate"), 2).cast(MONEY)
    return t.select(
        "quote_id",
        F.col("term").cast("int").alias("term"),
        "upfront",
        recurring.alias("recurring"),
        net.alias("net"),
        vat.alias("vat"),
        (net + vat).cast(MONEY).alias("gross"),
        (net.cast("double") / F.col("term")).alias("financed_monthly"),
        (F.col("term") == F.col("selected_term")).alias("selected"),
    )


def quote_validity(quotes: DataFrame, days: int = VALID_DAYS) -> DataFrame:
    """Quote headers with the last day the quote stays valid."""
    return quotes.select(
        "quote_id", "customer", "city", "contact", "seller", "quote_date", F.date_add("quote_date", days).alias("valid_until")
    )


def customer_view(priced: DataFrame) -> DataFrame:
    """Customer-facing lines: discounted unit price and one-month net; no cost or margin."""
    return priced.select(
        "quote_id",
        "line_no",
        "product",
        "billing",
        "quantity",
        "unit_price_discounted",
        (F.col("one_off") + F.col("monthly")).cast(MONEY).alias("net"),
    )


def seller_funnel(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quotes, net, gross and margin per seller and quote month."""
    joined = totals.join(quotes.select("quote_id", "seller", "quote_date"), "quote_id")
    agg = joined.groupBy("seller", month_start(F.col("quote_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("net").alias("net"), F.sum("gross").alias("gross"), F.sum("margin").alias("margin")
    )
    return agg.select(
        "seller",
        "month",
        "quotes",
        F.col("net").cast(MONEY).alias("net"),
        F.col("gross").cast(MONEY).alias("gross"),
        F.col("margin").cast(MONEY).alias("margin"),
        F.coalesce(F.try_divide(F.col("margin").cast("double"), F.nullif(F.col("net"), F.lit(0)).cast("double")), F.lit(0.0)).alias(
            "margin_share"
        ),
    )


@dataclass(frozen=True)
class QuoteBook:
    lines: DataFrame
    summary: DataFrame
    term_comparison: DataFrame
    customer_view: DataFrame
    unknown_products: DataFrame


def quote_book(quotes: DataFrame, lines: DataFrame, catalogue: DataFrame, output: str | None = None) -> QuoteBook:
    """The whole quoting job; with ``output`` all tables are written (replacing)."""
    priced = price_lines(lines, catalogue)
    totals = quote_totals(priced, quotes)
    book = QuoteBook(
        lines=priced.join(line_margins(priced, quotes), ["quote_id", "line_no"]),
        summary=totals.drop("rate"),
        term_comparison=term_comparison(totals),
        customer_view=customer_view(priced),
        unknown_products=unknown_products(lines, catalogue),
    )
    if output:
        sink_report(book.__dict__, output)
    return book


# ---- jobs over a data folder: (spark, root) -> DataFrame -------------------------------------


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load(spark, root, "quotes"), load(spark, root, "quote_lines"), load(spark, root, "catalogue")


def run_quote_book(spark: SparkSession, root: str) -> DataFrame:
    q, lines, cat = _inputs(spark, root)
    return quote_totals(price_lines(lines, cat), q).drop("rate")


def run_quote_catalogue_lookup(spark: SparkSession, root: str) -> DataFrame:
    _, lines, cat = _inputs(spark, root)
    return catalogue_lookup(lines, cat).select("quote_id", "line_no", "known", "sku", "category", "billing", "unit_price", "unit_cost")


def run_unknown_quote_products(spark: SparkSession, root: str) -> DataFrame:
    _, lines, cat = _inputs(spark, root)
    return unknown_products(lines, cat)


def run_priced_quote_lines(spark: SparkSession, root: str) -> DataFrame:
    _, lines, cat = _inputs(spark, root)
    return price_lines(lines, cat).select("quote_id", "line_no", "billing", "quantity", "unit_price", "discount", "one_off", "monthly")


def run_quote_line_margins(spark: SparkSession, root: str) -> DataFrame:
    q, lines, cat = _inputs(spark, root)
    return line_margins(price_lines(lines, cat), q)


def run_quote_term_comparison(spark: SparkSession, root: str) -> DataFrame:
    q, lines, cat = _inputs(spark, root)
    return term_comparison(quote_totals(price_lines(lines, cat), q))


def run_quote_validity(spark: SparkSession, root: str) -> DataFrame:
    return quote_validity(load(spark, root, "quotes"))


def run_customer_quote_view(spark: SparkSession, root: str) -> DataFrame:
    _, lines, cat = _inputs(spark, root)
    return customer_view(price_lines(lines, cat))


def run_seller_quote_funnel(spark: SparkSession, root: str) -> DataFrame:
    q, lines, cat = _inputs(spark, root)
    return seller_funnel(quote_totals(price_lines(lines, cat), q), q)



def run_quote_catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue product: how often and for how much it is quoted, never-quoted products included."""
    q, lines, cat = _inputs(spark, root)
    return catalogue_coverage(price_lines(lines, cat), q, cat)

# Reference SQL (DuckDB dialect) stating what the queries return.

_PRICED_CTE = """
idx AS (SELECT lower(product) AS pkey, arg_min(sku, listed_pos) AS sku, arg_min(category, listed_pos) AS category,
               arg_min(billing, listed_pos) AS billing, arg_min(unit_price, listed_pos) AS unit_price,
               arg_min(unit_cost, listed_pos) AS unit_cost
        FROM catalogue GROUP BY 1),
lk AS (SELECT l.*, i.pkey IS NOT NULL AS known, coalesce(i.sku, '') AS sku, coalesce(i.category, '') AS category,
              coalesce(i.billing, '') AS billing, coalesce(i.unit_price, 0)::DECIMAL(18,2) AS unit_price,
              i.unit_cost::DECIMAL(18,2) AS unit_cost, coalesce(l.discount, 0)::DECIMAL(7,6) AS disc
       FROM quote_lines l LEFT JOIN idx i ON lower(l.product) = i.pkey),
pr AS (SELECT *, round(quantity * unit_price * (1 - disc), 2)::DECIMAL(18,2) AS amount FROM lk),
priced AS (SELECT *, CASE WHEN lower(billing) = 'one-off' THEN amount ELSE 0 END::DECIMAL(18,2) AS one_off,
                     CASE WHEN lower(billing) = 'monthly' THEN amount ELSE 0 END::DECIMAL(18,2) AS monthly FROM pr),
lm AS (SELECT p.*, coalesce(q.term_months, 24) AS term,
              (CASE WHEN lower(p.billing) = 'monthly' THEN p.quantity * coalesce(p.unit_cost, 0) * coalesce(q.term_months, 24)
                    ELSE p.quantity * coalesce(p.unit_cost, 0) END)::DECIMAL(18,2) AS cost,
              (p.one_off + p.monthly * coalesce(q.term_months, 24))::DECIMAL(18,2) AS value
       FROM priced p LEFT JOIN quotes q USING (quote_id))
"""

QUOTE_CATALOGUE_LOOKUP_SQL = f"""
WITH {_PRICED_CTE}
SELECT quote_id, line_no, known, sku, category, billing, unit_price, unit_cost FROM lk
"""

UNKNOWN_QUOTE_PRODUCTS_SQL = """
SELECT quote_id, line_no, product FROM quote_lines
WHERE product IS NOT NULL AND product <> ''
  AND lower(product) NOT IN (SELECT lower(product) FROM catalogue)
"""

PRICED_QUOTE_LINES_SQL = f"""
WITH {_PRICED_CTE}
SELECT quote_id, line_no, billing, quantity, unit_price, disc AS discount, one_off, monthly FROM priced
"""

QUOTE_LINE_MARGINS_SQL = f"""
WITH {_PRICED_CTE}
SELECT quote_id, line_no, cost, value,
       CASE WHEN value <> 0 THEN (value - cost)::DOUBLE / value::DOUBLE END AS margin_share
FROM lm
"""

QUOTE_BOOK_SQL = f"""
WITH {_PRICED_CTE},
s AS (SELECT quote_id, sum(one_off) AS upfront, sum(monthly) AS monthly, sum(cost) AS cost FROM lm GROUP BY 1),
t AS (SELECT q.quote_id, coalesce(q.term_months, 24)::INT AS term, coalesce(q.vat_rate, 0.23)::DECIMAL(7,6) AS rate,
             coalesce(s.upfront, 0)::DECIMAL(18,2) AS upfront, coalesce(s.monthly, 0)::DECIMAL(18,2) AS monthly,
             coalesce(s.cost, 0)::DECIMAL(18,2) AS cost
      FROM quotes q LEFT JOIN s USING (quote_id)),
n AS (SELECT *, (upfront + monthly * term)::DECIMAL(18,2) AS net FROM t),
v AS (SELECT *, round(net * rate, 2)::DECIMAL(18,2) AS vat FROM n)
SELECT quote_id, term, upfront, monthly, net, vat, (net + vat)::DECIMAL(18,2) AS gross, cost,
       (net - cost)::DECIMAL(18,2) AS margin,
       CASE WHEN net = 0 THEN 0 ELSE (net - cost)::DOUBLE / net::DOUBLE END AS margin_share
FROM v
"""

QUOTE_TERM_COMPARISON_SQL = f"""
WITH b AS ({QUOTE_BOOK_SQL}), r AS (SELECT quote_id, coalesce(vat_rate, 0.23)::DECIMAL(7,6) AS rate FROM quotes),
x AS (SELECT b.quote_id, tt AS term, b.term AS selected_term, b.upfront, (b.monthly * tt)::DECIMAL(18,2) AS recurring, r.rate
      FROM b JOIN r USING (quote_id), (SELECT unnest([12, 24, 36, 48]) AS tt))
SELECT quote_id, term::INT AS term, upfront, recurring, (upfront + recurring)::DECIMAL(18,2) AS net,
       round((upfront + recurring) * rate, 2)::DECIMAL(18,2) AS vat,
       ((upfront + recurring) + round((upfront + recurring) * rate, 2))::DECIMAL(18,2) AS gross,
       (upfront + recurring)::DOUBLE / term AS financed_monthly, term = selected_term AS selected
FROM x
"""

QUOTE_VALIDITY_SQL = """
SELECT quote_id, customer, city, contact, seller, quote_date, (quote_date + 30)::DATE AS valid_until FROM quotes
"""

CUSTOMER_QUOTE_VIEW_SQL = f"""
WITH {_PRICED_CTE}
SELECT quote_id, line_no, product, billing, quantity, (unit_price * (1 - disc))::DECIMAL(28,8) AS unit_price_discounted,
       (one_off + monthly)::DECIMAL(18,2) AS net
FROM priced
"""

SELLER_QUOTE_FUNNEL_SQL = f"""
WITH b AS ({QUOTE_BOOK_SQL})
SELECT q.seller, date_trunc('month', q.quote_date)::DATE AS month, count(*)::BIGINT AS quotes,
       sum(b.net)::DECIMAL(18,2) AS net, sum(b.gross)::DECIMAL(18,2) AS gross, sum(b.margin)::DECIMAL(18,2) AS margin,
       CASE WHEN sum(b.net) = 0 THEN 0 ELSE sum(b.margin)::DOUBLE / sum(b.net)::DOUBLE END AS margin_share
FROM b JOIN quotes q USING (quote_id) GROUP BY 1, 2
"""

QUOTE_CATALOGUE_COVERAGE_SQL = f"""
WITH {_PRICED_CTE},
per AS (SELECT lower(product) AS pkey, count(*) AS quote_lines, count(DISTINCT quote_id) AS quotes,
               sum(quantity) AS quantity, sum(value) AS value, sum(cost) AS cost
        FROM lm WHERE known GROUP BY 1)
SELECT i.pkey AS product_key, i.sku, i.category, i.billing,
       coalesce(p.quote_lines, 0)::BIGINT AS quote_lines, coalesce(p.quotes, 0)::BIGINT AS quotes,
       coalesce(p.quantity, 0)::BIGINT AS quantity, coalesce(p.value, 0)::DECIMAL(18,2) AS value,
       coalesce(p.cost, 0)::DECIMAL(18,2) AS cost, p.quote_lines IS NOT NULL AS quoted
FROM idx i LEFT JOIN per p USING (pkey)
"""
