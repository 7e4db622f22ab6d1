"""Customer identity clusters: cleaned order rows that share an e-mail, phone or tax ID,
directly or through a chain, belong to one customer.

Each identifier value is attached to the smallest row id carrying it (an aggregation with
map-side combine, so a shared identifier on millions of rows stays cheap), which turns the
rows into a graph with at most three edges per row. Connected components of that graph are the
clusters; no identifier is hashed, so unrelated customers can never be merged by a collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.operators.components import connected_components
from tessera.plans.cleaning import clean_register, dedupe_keep_first, valid_orders
from tessera.sources import load

IDENTIFIERS = ("email", "phone", "tax_id")


def identity_clusters(register: DataFrame, identifiers: tuple[str, ...] = IDENTIFIERS) -> DataFrame:
    """``row_id, cluster_id, cluster_rows, cluster_amount`` for every register row."""
    rows = register.select("row_id", "amount", *identifiers)
    edges = None
    for ident in identifiers:
        present = rows.filter(F.col(ident).isNotNull()).select("row_id", F.col(ident).alias("value"))
        anchor = store_table(present.groupBy("value").agg(F.min("row_id").alias("anchor")))
        e = present.join(anchor, "value").filter(F.col("row_id") != F.col("anchor")).select(
            F.col("row_id").alias("src"), F.col("anchor").alias("dst")
        )
        edges = e if edges is None else edges.unionByName(e)
    comps = connected_components(edges)
    labelled = rows.join(comps.withColumnRenamed("node", "row_id"), "row_id", "left").select(
        "row_id", "amount", F.coalesce(F.col("component"), F.col("row_id")).alias("cluster_id")
    )
    labelled = store_table(labelled)
    sizes = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_rows"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("cluster_amount")
    )
    sizes = store_table(sizes)
    return labelled.join(sizes, "cluster_id").select("row_id", "cluster_id", "cluster_rows", "cluster_amount")


def run_customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity_clusters(clean_register(load(spark, root, "order_exports")))


def customer_master(register: DataFrame) -> DataFrame:
    """One up-to-date record per customer: each field's latest known value over all their orders.

    A field comes from the latest order that has it (orders without a date are the oldest, ties go
    to the higher ``row_id``), so one customer's fields may come from different orders. Every field
    is a maximum over (date, row, value), so a customer with very many orders is combined in parts.
    """
    register = store_table(register)
    rows = register.join(identity_clusters(register).select("row_id", "cluster_id"), "row_id")
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("order_date", "row_id", F.col(c).alias("value"))))
    fields = ["full_name", "email", "phone", "city", "tax_id"]
    customers = rows.groupBy("cluster_id").agg(
        *[latest(c).alias(c) for c in fields], F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
    )
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount")
    return customers.select("cluster_id", *[F.col(f"{c}.value").alias(c) for c in fields], "orders", amount, "first_order", "last_order")


def run_customer_master(spark: SparkSession, root: str) -> DataFrame:
    return customer_master(dedupe_keep_first(valid_orders(load(spark, root, "order_exports"))))
