"""Market-basket analysis: products that are ordered together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.plans.sales import valid_sales
from tessera.sources import load

#: Products of one basket that meet the rest of it in one task.
BASKET_PART = 1000


def bought_together(valid: DataFrame) -> DataFrame:
    """One row per pair of products that share an order, with support, confidences and lift.

    A basket is the set of products under one order number; repeated lines count once. A very large
    basket has many pairs, so its products are dealt to parts, and each part meets the whole basket
    in a task of its own.
    """
    items = valid.filter(F.col("product") != "").select("order_no", "product").distinct()
    sizes = store_table(items.groupBy("order_no").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts")))
    items = store_table(items.join(sizes, "order_no"))
    one = items.select("order_no", F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), F.col("parts")).cast("int").alias("part"))
    other = items.select("order_no", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.filter("order_no is not null").join(other, ["order_no", "part"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    single = store_table(items.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n")))
    counts = pairs.join(single.toDF("product_a", "a"), "product_a").join(single.toDF("product_b", "b"), "product_b")
    both = F.col("orders").cast("double")
    return counts.crossJoin(F.broadcast(sizes.agg(F.count(F.lit(1)).alias("all")))).select(
        "product_a", "product_b", "orders",
        (both / F.col("all")).alias("support"),
        (both / F.col("a")).alias("confidence_ab"),
        (both / F.col("b")).alias("confidence_ba"),
        (both * F.col("all") / (F.col("a") * F.col("b"))).alias("lift"),
    )


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(valid_sales(load(spark, root, "shop_orders")))
