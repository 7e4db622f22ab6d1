"""Customer segments by recency, frequency and spend, to choose whom to write to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.operators.running import running
from tessera.plans.cleaning import clean_register
from tessera.plans.identity import identity_clusters
from tessera.sources import load

LEVELS = 5


def score_customers(customers: DataFrame, measures: dict[str, str], levels: int = LEVELS) -> DataFrame:
    """Add a score from 1 to ``levels`` for each measure: ``measures`` maps its name to a numeric column.

    A score tells what share of all customers has a strictly smaller value, so equal values score
    equally; a missing value is the smallest. Customers are counted per distinct value. From these
    counts come the lowest values of each score, a handful of numbers, and every customer is scored
    against them without a join.
    """
    customers = store_table(customers)
    total = customers.count()
    known = [F.struct(F.lit(m).alias("measure"), F.col(c).cast("decimal(38,2)").alias("value")) for m, c in measures.items()]
    counts = customers.select(F.explode(F.array(*known)).alias("m")).groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    placed = running(counts, ["measure"], [F.col("value").asc_nulls_first()], "n", "upto")
    score = F.floor(levels * (F.col("upto") - F.col("n")) / F.lit(max(total, 1)))
    starts = placed.filter("value is not null").groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).collect()

    def scored(measure: str) -> Column:
        reached = [F.when(F.col(measures[measure]) >= F.lit(r.value), F.lit(1 + r.score).cast("long")) for r in starts if r.measure == measure]
        return F.greatest(F.lit(1).cast("long"), F.lit(1).cast("long"), *reached).cast("int").alias(measure)

    return customers.select("*", *[scored(m) for m in measures])


def customer_segments(register: DataFrame) -> DataFrame:
    """Orders, amount and last order of every customer of a clean order register, with three scores.

    A customer is a cluster of orders that share an e-mail, phone or tax ID, directly or in a chain.
    """
    register = store_table(register)
    rows = register.select("row_id", "order_date", "amount").join(identity_clusters(register).select("row_id", "cluster_id"), "row_id")
    customers = rows.groupBy("cluster_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )
    scored = score_customers(customers.withColumn("_day", F.unix_date("last_order")), {"recency": "_day", "frequency": "orders", "spend": "amount"})
    return scored.drop("_day")


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer of the order exports, scored against all others."""
    return customer_segments(clean_register(load(spark, root, "order_exports")))
