"""What clients still owe: confirmed bookings settled from their payments, oldest first, and
classes attended without a paid booking.

Both sides become running totals per e-mail. A booking is covered once the payments add up to the
price of all bookings up to it, so no booking needs to know which payment it took. One e-mail may
hold a large share of all bookings (a school booking for its pupils); its running totals are
spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.context import job_state_dir, store_table
from tessera.operators.running import running
from tessera.plans.reconciliation import RULES, StatusRules, confirmed_bookings, paid_bookings
from tessera.sources import load, sink_report

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Receivables:
    balances: DataFrame
    credit: DataFrame


def _not_negative(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast(MONEY)


def settle_bookings(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES, output: str | None = None) -> Receivables:
    """``balances``: price, paid and open amount of every confirmed booking, and the day on which it
    was settled. ``credit``: what each e-mail paid beyond all its bookings.

    Bookings and payments belong together by exact e-mail, a missing one counting as empty. Month
    and currency are ignored, and negative amounts count as 0. With ``output`` both tables are
    written (replacing).
    """
    key = F.coalesce(F.col("email"), F.lit("")).alias("_ek")
    due = confirmed_bookings(bookings, rules).select(key, "booking_id", "email", "start_date", _not_negative("price").alias("price"))
    due = running(due, ["_ek"], [F.col("start_date").asc(), F.col("booking_id").asc()], "price", "_due")
    # At most one row per e-mail and day, so a plain window holds one client's days at a time.
    days = payments.filter(F.col("status") == rules.succeeded).select(key, "paid_on", _not_negative("amount").alias("amount"))
    days = days.groupBy("_ek", "paid_on").agg(F.sum("amount").alias("amount"))
    days = store_table(days.withColumn("_received", F.sum("amount").over(Window.partitionBy("_ek").orderBy("paid_on"))))
    received = store_table(days.groupBy("_ek").agg(F.max("_received").alias("_all")))

    # Read from the highest total down, the earliest payment day so far is the first that covers a booking.
    events = due.select("*", F.lit(None).cast("date").alias("paid_on"), F.col("_due").cast("decimal(38,2)").alias("_level")).unionByName(
        days.select("_ek", "paid_on", F.col("_received").cast("decimal(38,2)").alias("_level")), allowMissingColumns=True
    )
    order = [F.col("_level").desc(), F.col("booking_id").asc_nulls_first(), F.col("paid_on").asc()]
    covered = running(events, ["_ek"], order, "paid_on", "_covered_on", "min").filter("booking_id is not null")

    left = F.coalesce("_all", F.lit(0)) - (F.col("_due") - F.col("price"))
    paid = F.least("price", F.greatest(left, F.lit(0))).cast(MONEY)
    balances = store_table(covered).join(received, "_ek", "left").withColumn("paid", paid)
    balances = balances.select(
        "booking_id", "email", "start_date", "price", "paid", (F.col("price") - F.col("paid")).cast(MONEY).alias("open"),
        F.when(F.col("paid") == F.col("price"), F.col("_covered_on")).alias("settled_on"),
    )
    owed = due.groupBy("_ek").agg(F.sum("price").alias("_owed"))
    spare = (F.col("_all") - F.coalesce("_owed", F.lit(0))).cast(MONEY)
    credit = received.join(owed, "_ek", "left").select(F.col("_ek").alias("email"), spare.alias("credit")).filter("credit > 0")
    result = Receivables(balances, credit)
    if output:
        sink_report(result.__dict__, output)
    return result


@dataclass(frozen=True)
class UnpaidAttendance:
    bookings: DataFrame
    without_booking: DataFrame


def unpaid_attendance(classes: DataFrame, bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES, output: str | None = None) -> UnpaidAttendance:
    """``bookings``: booking numbers under which someone attends classes without having paid.
    ``without_booking``: class rows that name no booking, set aside for review.

    The reason is that the booking is unknown, not confirmed or unpaid. A class entered twice counts
    once. With ``output`` both tables are written (replacing).
    """
    named = classes.filter("booking_id is not null")
    attended = F.max(F.coalesce(F.col("present") == rules.present, F.lit(False)))
    once = named.groupBy("booking_id", "class_date").agg(attended.alias("attended"))
    per_booking = once.groupBy("booking_id").agg(F.count(F.lit(1)).alias("classes"), F.count_if("attended").alias("attended")).filter("attended > 0")
    open_ids = per_booking.join(paid_bookings(bookings, payments, rules).select("booking_id"), "booking_id", "left_anti")
    reason = F.when(F.col("status").isNull(), "unknown_booking").when(F.col("status") != rules.confirmed, "not_confirmed").otherwise("unpaid")
    found = open_ids.join(bookings, "booking_id", "left").select("booking_id", reason.alias("reason"), "classes", "attended", "start_date", "course", "client", "email", "price")
    result = UnpaidAttendance(found, classes.filter("booking_id is null"))
    if output:
        sink_report(result.__dict__, output)
    return result


def run_unpaid_class_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attended but unpaid bookings; class rows without a booking number are written beside them."""
    output = job_state_dir(spark, "reports/unpaid_attendance", root)
    unpaid_attendance(*(load(spark, root, t) for t in ("class_register", "bookings", "payments")), output=output)
    return spark.read.parquet(f"{output}/bookings")


def run_booking_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance of every confirmed booking; unused credit per e-mail is written beside it."""
    output = job_state_dir(spark, "reports/booking_balances", root)
    settle_bookings(load(spark, root, "bookings"), load(spark, root, "payments"), output=output)
    return spark.read.parquet(f"{output}/balances")
