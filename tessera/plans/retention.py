"""Retention of course clients: how many of those who first booked in a month book again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import month_start
from tessera.plans.reconciliation import RULES, StatusRules, confirmed_bookings
from tessera.sources import load


def client_retention(bookings: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """One row per cohort and month from the cohort's own on, months without a returning client too.

    Clients are e-mails, a missing one counting as empty. Each client shrinks to the set of months
    with a booking, so a school account with very many bookings is as light as any other.
    """
    client = F.coalesce(F.col("email"), F.lit(""))
    months = confirmed_bookings(bookings, rules).groupBy(client.alias("client")).agg(F.collect_set(month_start(F.col("start_date"))).alias("months"))
    seen = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = seen.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.filter("cohort = month").select("cohort", F.col("active").alias("cohort_clients"))
    last = active.agg(F.max("month").alias("last"))
    grid = cohorts.crossJoin(F.broadcast(last)).withColumn("month", F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))))
    active_or_none = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_clients", active_or_none.alias("active"), (active_or_none / F.col("cohort_clients")).alias("retention")
    )


def run_client_retention(spark: SparkSession, root: str) -> DataFrame:
    return client_retention(load(spark, root, "bookings"))
