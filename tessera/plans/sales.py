"""Sales dashboard over the order-line export: validation, KPIs and revenue breakdowns.

The export arrives as text. ``validate_sales_rows`` types it and sends failing rows to a
quarantine instead of aborting. All breakdowns come from one grouping-sets aggregation, so the
export is scanned once for category, month and channel totals; every later step (top groups,
KPI row, shares) works on that small aggregated table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import iso_date
from tessera.functions.text import month_long_label, month_short_label, month_start
from tessera.operators.ranking import top_k_per_group
from tessera.sources import load, sink_report

_QUANTITY = r"^[0-9]+\z"
_MONEY = r"^[0-9]+(\.[0-9]{1,2})?\z"
SALES_COLUMNS = ["order_no", "order_date", "category", "channel", "product", "quantity", "unit_price", "value"]


def _checks() -> tuple[Column, Column, Column, Column, Column]:
    """Typed order date, the three format checks and the first failing column."""
    date = iso_date(F.col("order_date"))
    qty_ok = F.coalesce(F.col("quantity").rlike(_QUANTITY), F.lit(False))
    price_ok = F.coalesce(F.col("unit_price").rlike(_MONEY), F.lit(False))
    value_ok = F.coalesce(F.col("value").rlike(_MONEY), F.lit(False))
    error = (
        F.when(date.isNull(), "order_date")
        .when(~qty_ok, "quantity")
        .when(~price_ok, "unit_price")
        .when(~value_ok, "value")
    )
    return date, qty_ok, price_ok, value_ok, error


def validate_sales_rows(raw: DataFrame) -> DataFrame:
    """Type every export row; ``error`` names the first failing column, NULL for a valid row.

    order_date must be exactly ``YYYY-MM-DD`` naming a real day, quantity ASCII digits, and
    unit_price and value digits with an optional dot and one or two decimals. Each typed column
    is NULL where its text is not valid.
    """
    date, qty_ok, price_ok, value_ok, error = _checks()
    return raw.select(
        "order_no",
        date.alias("order_date"),
        "category",
        "channel",
        "product",
        F.when(qty_ok, F.col("quantity").try_cast("int")).alias("quantity"),
        F.when(price_ok, F.col("unit_price").try_cast("decimal(18,2)")).alias("unit_price"),
        F.when(value_ok, F.col("value").try_cast("decimal(18,2)")).alias("value"),
        error.alias("error"),
    )


def valid_sales(raw: DataFrame) -> DataFrame:
    """Rows that pass validation, typed."""
    return validate_sales_rows(raw).filter(F.col("error").isNull()).drop("error")


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, as written, with the first failing column."""
    error = _checks()[4]
    return raw.select(*SALES_COLUMNS, error.alias("error")).filter(F.col("error").isNotNull())


def _month_key(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def revenue_by_dimension(valid: DataFrame) -> DataFrame:
    """Revenue and line count by category, by month (``YYYY-MM``) and by channel in one pass."""
    keyed = valid.select("category", "channel", _month_key(F.col("order_date")).alias("month"), "value")
    grouped = keyed.groupingSets([["category"], ["month"], ["channel"]], "category", "month", "channel").agg(
        F.sum("value").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits follow (category, month, channel): the grouped column is the 0 bit.
    dimension = F.when(F.col("_gid") == 3, "category").when(F.col("_gid") == 5, "month").otherwise("channel")
    key = F.when(F.col("_gid") == 3, F.col("category")).when(F.col("_gid") == 5, F.col("month")).otherwise(F.col("channel"))
    return grouped.select(
        dimension.alias("dimension"),
        key.alias("key"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        "lines",
    )


def top_by_dimension(by_dimension: DataFrame) -> DataFrame:
    """Per dimension, the key with the highest revenue; ties to the smallest key."""
    best = by_dimension.groupBy("dimension").agg(
        F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("key").alias("key"), F.col("revenue").alias("revenue"))).alias("b")
    )
    return best.select("dimension", F.col("b.key").alias("key"), F.col("b.revenue").alias("revenue"))


def sales_kpis(valid: DataFrame) -> DataFrame:
    """One KPI row: revenue, orders (lines), average, best category, month and channel, share."""
    dims = revenue_by_dimension(valid)

    def best_of(name: str) -> Column:
        return F.min(F.when(F.col("dimension") == name, F.struct((-F.col("revenue")).alias("neg"), F.col("key").alias("key"), F.col("revenue").alias("revenue"))))

    row = dims.agg(
        F.sum(F.when(F.col("dimension") == "category", F.col("revenue"))).alias("rev"),
        F.sum(F.when(F.col("dimension") == "category", F.col("lines"))).alias("n"),
        best_of("category").alias("cat"),
        best_of("month").alias("mon"),
        best_of("channel").alias("chan"),
    )
    revenue = F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(18,2)")
    orders = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return row.select(
        revenue.alias("revenue"),
        orders.alias("orders"),
        F.coalesce(F.round(F.try_divide(F.col("rev"), F.col("n")), 2), F.lit(0)).cast("decimal(18,2)").alias("avg_order"),
        F.col("cat.key").alias("top_category"),
        F.try_to_date(F.concat(F.col("mon.key"), F.lit("-01")), "yyyy-MM-dd").alias("best_month"),
        F.col("chan.key").alias("top_channel"),
        F.when(revenue != 0, F.col("chan.revenue").cast("double") / revenue.cast("double")).alias("top_channel_share"),
    )


def monthly_revenue_calendar(valid: DataFrame) -> DataFrame:
    """Every month from the first to the last sale, zero where nothing was sold."""
    monthly = valid.groupBy(month_start(F.col("order_date")).alias("month")).agg(F.sum("value").alias("revenue"))
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(monthly, "month", "left").select(
        "month",
        F.concat(month_short_label(F.col("month")), F.lit(" "), F.year("month").cast("string")).alias("label"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def revenue_share(valid: DataFrame, dim: str = "category") -> DataFrame:
    """Each group's revenue, its share of the total and its rank (ties by key, code-point order).

    The total is a one-row aggregate broadcast to the per-group table, which avoids a
    ``sum() over ()`` window over all groups in one task; only the ranking window runs over
    the per-group table, one row per category.
    """
    per = valid.groupBy(dim).agg(F.sum("value").alias("revenue"))
    total = per.agg(F.sum("revenue").alias("_total"))
    ranked = per.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col(dim).asc_nulls_first()))
    )
    return ranked.select(
        dim,
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def month_buckets(raw: DataFrame) -> DataFrame:
    """Each distinct valid order-date text with its month number, month start and month names."""
    dates = raw.select("order_date").distinct().withColumn("_d", iso_date(F.col("order_date"))).filter(F.col("_d").isNotNull())
    return dates.select(
        "order_date",
        F.month("_d").alias("month_no"),
        month_start(F.col("_d")).alias("month"),
        month_short_label(F.col("_d")).alias("short_label"),
        month_long_label(F.col("_d")).alias("long_label"),
    )


def product_top_k(valid: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` products with the highest revenue (ties by product code).

    Lines are first summed per (month, product) with a map-side combine, so the hot product is
    one pre-aggregated row per month and partition before the shuffle.
    """
    per = valid.groupBy(month_start(F.col("order_date")).alias("month"), "product").agg(
        F.sum("value").alias("revenue"), F.sum("quantity").alias("units")
    )
    top = top_k_per_group(per, ["month"], [F.col("revenue").desc(), F.col("product").asc_nulls_first()], k)
    return top.select(
        "month",
        F.col("rank").cast("int").alias("rank"),
        "product",
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.col("units").cast("long").alias("units"),
    )


def orders_per_month_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact valid line count and a HyperLogLog++ estimate of distinct order numbers."""
    return valid.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("order_no", rsd).alias("distinct_orders")
    )


@dataclass(frozen=True)
class SalesDashboard:
    kpi: DataFrame
    by_month: DataFrame
    by_category: DataFrame
    data: DataFrame
    quarantine: DataFrame


def sales_dashboard(raw: DataFrame, output: str | None = None) -> SalesDashboard:
    """The whole dashboard job; with ``output`` the tables are written (replacing)."""
    valid = valid_sales(raw)
    board = SalesDashboard(
        kpi=sales_kpis(valid),
        by_month=monthly_revenue_calendar(valid),
        by_category=revenue_share(valid, "category"),
        data=valid,
        quarantine=quarantined_sales(raw),
    )
    if output:
        sink_report(board.__dict__, output)
    return board


# ---- jobs over a data folder: (spark, root) -> DataFrame -------------------------------------


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_sales(load(spark, root, "shop_orders"))


def run_sales_dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales_kpis(_valid(spark, root))


def run_validate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return validate_sales_rows(load(spark, root, "shop_orders"))


def run_revenue_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_dimension(_valid(spark, root))


def run_monthly_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_calendar(_valid(spark, root))


def run_revenue_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue_share(_valid(spark, root), "category")


def run_top_sales_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return top_by_dimension(revenue_by_dimension(_valid(spark, root)))


def run_sales_month_buckets(spark: SparkSession, root: str) -> DataFrame:
    return month_buckets(load(spark, root, "shop_orders"))


def run_product_revenue_top_k(spark: SparkSession, root: str) -> DataFrame:
    return product_top_k(_valid(spark, root), 10)


def run_orders_per_month_approx(spark: SparkSession, root: str) -> DataFrame:
    return orders_per_month_approx(_valid(spark, root))


# Reference SQL (DuckDB dialect) stating what the queries return.

VALID_SALES_SQL = """
SELECT order_no, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date, category, channel, product,
       quantity::INT AS quantity, unit_price::DECIMAL(18,2) AS unit_price, value::DECIMAL(18,2) AS value
FROM shop_orders
WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(quantity, '[0-9]+')
  AND regexp_full_match(unit_price, '[0-9]+(\\.[0-9]{1,2})?')
  AND regexp_full_match(value, '[0-9]+(\\.[0-9]{1,2})?')
"""

REVENUE_BY_DIMENSION_SQL = f"""
WITH v AS ({VALID_SALES_SQL})
SELECT 'category' AS dimension, category AS key, sum(value)::DECIMAL(18,2) AS revenue, count(*)::BIGINT AS lines FROM v GROUP BY category
UNION ALL
SELECT 'month', strftime(order_date, '%Y-%m'), sum(value)::DECIMAL(18,2), count(*)::BIGINT FROM v GROUP BY 2
UNION ALL
SELECT 'channel', channel, sum(value)::DECIMAL(18,2), count(*)::BIGINT FROM v GROUP BY channel
"""

TOP_SALES_DIMENSIONS_SQL = f"""
SELECT dimension, arg_min(key, (-revenue, key)) AS key, max(revenue) AS revenue
FROM ({REVENUE_BY_DIMENSION_SQL}) GROUP BY dimension
"""

REVENUE_SHARE_BY_CATEGORY_SQL = f"""
WITH v AS ({VALID_SALES_SQL}), c AS (SELECT category, sum(value) AS revenue FROM v GROUP BY category)
SELECT category, revenue::DECIMAL(18,2) AS revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS share,
       (row_number() OVER (ORDER BY revenue DESC, category ASC NULLS FIRST))::INT AS rank
FROM c
"""

MONTHLY_REVENUE_CALENDAR_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
m AS (SELECT date_trunc('month', order_date)::DATE AS month, sum(value) AS revenue FROM v GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m HAVING count(*) > 0)
SELECT cal.month, strftime(cal.month, '%b %Y') AS label, coalesce(m.revenue, 0)::DECIMAL(18,2) AS revenue
FROM cal LEFT JOIN m USING (month)
"""

SALES_MONTH_BUCKETS_SQL = """
SELECT DISTINCT order_date, month(d)::INT AS month_no, date_trunc('month', d)::DATE AS month,
       strftime(d, '%b') AS short_label, strftime(d, '%B') AS long_label
FROM (SELECT order_date, try_strptime(order_date, '%Y-%m-%d')::DATE AS d FROM shop_orders
      WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
WHERE d IS NOT NULL
"""

PRODUCT_REVENUE_TOP_K_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
p AS (SELECT date_trunc('month', order_date)::DATE AS month, product, sum(value) AS revenue, sum(quantity) AS units
      FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product ASC NULLS FIRST) AS rank FROM p)
SELECT month, rank::INT AS rank, product, revenue::DECIMAL(18,2) AS revenue, units::BIGINT AS units FROM r WHERE rank <= 10
"""

SALES_DASHBOARD_KPIS_SQL = f"""
WITH v AS ({VALID_SALES_SQL}), d AS ({REVENUE_BY_DIMENSION_SQL}),
t AS (SELECT coalesce(sum(value), 0)::DECIMAL(18,2) AS revenue, count(*)::BIGINT AS orders FROM v)
SELECT t.revenue, t.orders,
       CASE WHEN t.orders = 0 THEN 0 ELSE round(t.revenue / t.orders, 2) END::DECIMAL(18,2) AS avg_order,
       (SELECT arg_min(key, (-revenue, key)) FROM d WHERE dimension = 'category') AS top_category,
       (SELECT strptime(arg_min(key, (-revenue, key)) || '-01', '%Y-%m-%d')::DATE FROM d WHERE dimension = 'month') AS best_month,
       (SELECT arg_min(key, (-revenue, key)) FROM d WHERE dimension = 'channel') AS top_channel,
       CASE WHEN t.revenue <> 0 THEN (SELECT max(revenue) FROM d WHERE dimension = 'channel')::DOUBLE / t.revenue::DOUBLE END
         AS top_channel_share
FROM t
"""
