"""Revenue forecast per category, tested on the last known months.

The year's pattern is much the same for all categories and far less noisy in their sum, so it is
learned there: one factor per calendar month. Each category then needs a single number, its level
without that pattern, for which recent months weigh more. The export is read once, into one row per
category and month; the rest works on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.functions.text import month_start
from tessera.plans.sales import valid_sales
from tessera.sources import load

HORIZON = 3
#: Weight of a month relative to the one after it, in a category's level.
FADE = 0.9


def revenue_forecast(valid: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per category, ``horizon`` test months with actual and forecast revenue and as many future ones.

    Test forecasts are learned from the months before them, future ones from all months. A calendar
    month that the history lacks gets the factor 1, and a category without any history 0.
    """
    monthly = store_table(
        valid.groupBy(F.coalesce("category", F.lit("")).alias("category"), month_start(F.col("order_date")).alias("month")).agg(F.sum("value").alias("revenue"))
    )
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("last is not null")
    starts = F.inline(F.array(F.struct(F.lit("test").alias("kind"), F.add_months("last", 1 - horizon).alias("start")), F.struct(F.lit("future").alias("kind"), F.add_months("last", 1).alias("start"))))
    runs = span.select("first", starts)

    past = runs.filter("first < start").select("kind", "start", F.explode(F.sequence("first", F.add_months("start", -1), F.expr("interval 1 month"))).alias("month"))
    total = monthly.groupBy("month").agg(F.sum("revenue").cast("double").alias("total"))
    past = past.join(total, "month", "left").withColumn("calendar_month", F.month("month"))
    factors = past.groupBy("kind", "calendar_month").agg(F.avg(F.coalesce("total", F.lit(0.0))).alias("usual"))
    usual = factors.groupBy("kind").agg(F.avg("usual").alias("mean"))
    factors = store_table(factors.join(usual, "kind").select("kind", "calendar_month", F.try_divide("usual", "mean").alias("factor")))

    weight = F.pow(F.lit(FADE), F.months_between("start", "month"))
    past = store_table(past.join(factors, ["kind", "calendar_month"]).filter("factor > 0").select("kind", "month", "factor", weight.alias("weight")))
    weights = past.groupBy("kind").agg(F.sum("weight").alias("weights"))
    levels = monthly.join(past, "month").groupBy("kind", "category").agg(F.sum(F.col("weight") * F.col("revenue").cast("double") / F.col("factor")).alias("sum"))
    levels = levels.join(weights, "kind").select("kind", "category", (F.col("sum") / F.col("weights")).alias("level"))

    ahead = runs.select("kind", F.explode(F.sequence("start", F.add_months("start", horizon - 1), F.expr("interval 1 month"))).alias("month"))
    rows = monthly.select("category").distinct().crossJoin(F.broadcast(ahead)).withColumn("calendar_month", F.month("month"))
    rows = rows.join(levels, ["kind", "category"], "left").join(factors, ["kind", "calendar_month"], "left").join(monthly, ["category", "month"], "left")
    forecast = F.greatest(F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return rows.select(
        "category", "month", "kind",
        F.when(F.col("kind") == "test", F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("actual"),
        forecast.cast("decimal(18,2)").alias("forecast"),
    )


def run_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return revenue_forecast(valid_sales(load(spark, root, "shop_orders")))
