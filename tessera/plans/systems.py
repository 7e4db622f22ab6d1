"""One sales dashboard for several business systems, each with column names of its own.

A mapping says which column of a system holds the date, the value, and possibly a category and a
channel. Everything after it works on one layout, so a further system needs a mapping and no code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import job_state_dir, store_table
from tessera.functions.text import month_start
from tessera.plans.reconciliation import RULES
from tessera.plans.sales import quarantined_sales, valid_sales
from tessera.sources import load, sink_report


@dataclass(frozen=True)
class SalesColumns:
    """Where a system keeps its sales fields. Without ``category`` or ``channel`` it has none."""

    date: str
    value: str
    category: str | None = None
    channel: str | None = None


#: Mappings of the shop export, course bookings and bank payments.
SYSTEMS = {
    "shop": SalesColumns("order_date", "value", "category", "channel"),
    "courses": SalesColumns("start_date", "price", "course"),
    "bank": SalesColumns("paid_on", "amount", "description", "currency"),
}


@dataclass(frozen=True)
class SystemDashboard:
    kpi: DataFrame
    by_month: DataFrame
    by_category: DataFrame


def to_sales_layout(rows: DataFrame, columns: SalesColumns, system: str) -> DataFrame:
    """``(system, month, category, channel, value)``; a mapped but missing text counts as empty."""
    label = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")) if c else F.lit(None).cast("string")
    return rows.select(
        F.lit(system).alias("system"), month_start(F.col(columns.date)).alias("month"), label(columns.category).alias("category"),
        label(columns.channel).alias("channel"), F.col(columns.value).cast("decimal(18,2)").alias("value"),
    )


def system_dashboard(tables: Mapping[str, DataFrame], systems: Mapping[str, SalesColumns] = SYSTEMS) -> SystemDashboard:
    """KPI row, months and categories of every system in ``systems``, from its rows in ``tables``."""
    spark = next(iter(tables.values())).sparkSession
    rows = None
    for name, columns in systems.items():
        own = to_sales_layout(tables[name], columns, name)
        rows = own if rows is None else rows.unionByName(own)
    # One row per combination of labels; every table below is a sum over it.
    cube = store_table(rows.groupBy("system", "month", "category", "channel").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows")))

    def by(column: str) -> DataFrame:
        return cube.groupBy("system", column).agg(F.sum("value").cast("decimal(18,2)").alias("revenue"), F.sum("rows").alias("rows"))

    def best(column: str) -> DataFrame:
        top: Column = F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col("revenue")).alias("less"), F.col(column).alias("key")))).alias(column)
        return by(column).groupBy("system").agg(top)

    totals = cube.groupBy("system").agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    kpi = spark.createDataFrame([(s,) for s in systems], "system string").join(totals, "system", "left")
    for column in ("category", "month", "channel"):
        kpi = kpi.join(best(column), "system", "left")
    revenue = F.coalesce("value", F.lit(0)).cast("decimal(18,2)")
    kpi = kpi.select(
        "system", revenue.alias("revenue"), F.coalesce("rows", F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.round(F.try_divide("value", "rows"), 2), F.lit(0)).cast("decimal(18,2)").alias("avg_order"),
        F.col("category.key").alias("top_category"), F.col("month.key").alias("best_month"), F.col("channel.key").alias("top_channel"),
        F.when(revenue != 0, -F.col("channel.less").cast("double") / revenue.cast("double")).alias("top_channel_share"),
    )
    return SystemDashboard(kpi, by("month"), by("category"))


def run_mapped_sales_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row per system. Months, categories and the shop rows set aside are written beside it."""
    shop = load(spark, root, "shop_orders")
    tables = {
        "shop": valid_sales(shop),
        "courses": load(spark, root, "bookings").filter(F.col("status") == RULES.confirmed),
        "bank": load(spark, root, "payments").filter(F.col("status") == RULES.succeeded),
    }
    output = job_state_dir(spark, "reports/mapped_sales", root)
    sink_report({**system_dashboard(tables).__dict__, "quarantine": quarantined_sales(shop)}, output)
    return spark.read.parquet(f"{output}/kpi")
