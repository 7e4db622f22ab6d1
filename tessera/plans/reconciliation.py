"""Three-source reconciliation of course bookings, payments and the attendance register.

Bookings and payments meet on (e-mail, month): a confirmed booking is paid when a succeeded
payment exists under its key. The key joins are semi and anti joins, so a payment covering
many bookings never multiplies rows. Per-source aggregates are computed first and only the
small aggregated tables are joined on course.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import month_start
from tessera.sources import load, sink_report


@dataclass(frozen=True)
class StatusRules:
    """Status values that carry meaning; compared exactly, case-sensitive."""

    confirmed: str = "potwierdzona"
    succeeded: str = "succeeded"
    refunded: str = "refunded"
    present: str = "tak"


RULES = StatusRules()


def _email_key(c: Column) -> Column:
    """E-mail as a join key: exact text, NULL compared as the empty text."""
    return F.coalesce(c, F.lit(""))


def confirmed_bookings(bookings: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Bookings whose status equals the confirmed value exactly."""
    return bookings.filter(F.col("status") == rules.confirmed)


def booking_keys(bookings: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Confirmed bookings with their (e-mail, month) key columns."""
    return confirmed_bookings(bookings, rules).withColumns(
        {"_ek": _email_key(F.col("email")), "_mk": month_start(F.col("start_date"))}
    )


def payment_keys(payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Succeeded payments with their (e-mail, month) key columns."""
    return payments.filter(F.col("status") == rules.succeeded).withColumns(
        {"_ek": _email_key(F.col("email")), "_mk": month_start(F.col("paid_on"))}
    )


def paid_bookings(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Confirmed bookings with a succeeded payment under their key, with that key's payment count.

    Payments are counted per key before the join, so the join is one-to-one per booking.
    """
    per_key = payment_keys(payments, rules).groupBy("_ek", "_mk").agg(F.count(F.lit(1)).alias("payments"))
    return booking_keys(bookings, rules).join(per_key, ["_ek", "_mk"], "inner").select(
        "booking_id", "start_date", "course", "email", "price", "payments"
    )


def unpaid_bookings(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Confirmed bookings with no succeeded payment under their key."""
    keys = payment_keys(payments, rules).select("_ek", "_mk")
    return booking_keys(bookings, rules).join(keys, ["_ek", "_mk"], "left_anti").select(
        "booking_id", "start_date", "course", "client", "email", "price"
    )


def orphan_payments(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Succeeded payments with no confirmed booking under their key."""
    keys = booking_keys(bookings, rules).select("_ek", "_mk")
    return payment_keys(payments, rules).join(keys, ["_ek", "_mk"], "left_anti").select(
        "payment_id", "paid_on", "amount", "email", "description"
    )


def review_items(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Unpaid bookings and orphan payments stacked as one list of items to review."""
    unpaid = unpaid_bookings(bookings, payments, rules).select(
        F.lit("unpaid_booking").alias("kind"),
        F.col("booking_id").alias("id"),
        F.col("start_date").alias("day"),
        "email",
        F.col("course").alias("detail"),
        F.col("price").alias("amount"),
        "client",
    )
    orphans = orphan_payments(bookings, payments, rules).select(
        F.lit("orphan_payment").alias("kind"),
        F.col("payment_id").alias("id"),
        F.col("paid_on").alias("day"),
        "email",
        F.col("description").alias("detail"),
        "amount",
        F.lit(None).cast("string").alias("client"),
    )
    return unpaid.unionByName(orphans)


def payment_amount_check(bookings: DataFrame, payments: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Per (e-mail, month): confirmed booking prices against succeeded payment amounts.

    The paid/unpaid lists only say whether a payment exists under a key; this says whether it
    covers the bookings. Both sides are summed per key before the full outer join (partial
    aggregation runs map-side, so a hot key is one row before the shuffle), and each key gets
    one verdict: ``paid`` (totals equal), ``part_paid``, ``over_paid``, ``unpaid`` (no payment)
    or ``no_booking`` (payments only). ``mixed_currency`` flags keys paid in several currencies,
    whose amount total is then not one currency.
    """
    booked = (
        booking_keys(bookings, rules)
        .groupBy("_ek", "_mk")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("price").alias("_due"))
    )
    paid = (
        payment_keys(payments, rules)
        .groupBy("_ek", "_mk")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("_paid"),
            (F.min("currency") != F.max("currency")).alias("mixed_currency"),
        )
    )
    joined = booked.join(paid, ["_ek", "_mk"], "full_outer")
    due = F.coalesce(F.col("_due"), F.lit(0)).cast("decimal(18,2)")
    received = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(18,2)")
    return joined.select(
        F.col("_ek").alias("email"),
        F.col("_mk").alias("month"),
        F.coalesce(F.col("bookings"), F.lit(0)).alias("bookings"),
        due.alias("due"),
        F.coalesce(F.col("payments"), F.lit(0)).alias("payments"),
        received.alias("paid"),
        (received - due).cast("decimal(18,2)").alias("difference"),
        F.when(F.col("payments").isNull(), "unpaid")
        .when(F.col("bookings").isNull(), "no_booking")
        .when(received == due, "paid")
        .when(received < due, "part_paid")
        .otherwise("over_paid")
        .alias("verdict"),
        F.coalesce(F.col("mixed_currency"), F.lit(False)).alias("mixed_currency"),
    )


def revenue_and_refunds(payments: DataFrame, rules: StatusRules = RULES, all_months: bool = False) -> DataFrame:
    """Per month: sum of succeeded and of refunded amounts.

    Only months with a succeeded payment are listed unless ``all_months`` is set, which also
    keeps refund-only months.
    """
    status = F.col("status")
    agg = (
        payments.filter(status.isin(rules.succeeded, rules.refunded))
        .groupBy(month_start(F.col("paid_on")).alias("month"))
        .agg(
            F.sum(F.when(status == rules.succeeded, F.col("amount"))).alias("revenue"),
            F.sum(F.when(status == rules.refunded, F.col("amount"))).alias("refunds"),
            F.count_if(status == rules.succeeded).alias("_succeeded"),
        )
    )
    if not all_months:
        agg = agg.filter(F.col("_succeeded") > 0)
    return agg.select(
        "month",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.col("refunds"), F.lit(0)).cast("decimal(18,2)").alias("refunds"),
    )


def active_clients(bookings: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Distinct client e-mails on confirmed bookings per course, plus the overall row (course NULL).

    The overall row comes from a plain aggregate, so it exists (with 0) on empty input.
    Distinct e-mails are first reduced per (course, e-mail), which bounds the shuffle by
    distinct pairs, not by bookings.
    """
    pairs = confirmed_bookings(bookings, rules).select("course", _email_key(F.col("email")).alias("_ek")).distinct()
    per_course = pairs.groupBy("course").agg(F.count(F.lit(1)).alias("clients"))
    overall = pairs.agg(F.count_distinct("_ek").alias("clients")).select(
        F.lit(None).cast("string").alias("course"), "clients"
    )
    return per_course.unionByName(overall)


def attendance_rates(attendance: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Present rows over all rows per course, plus the pooled overall row (course NULL)."""
    present = F.count_if(F.col("present") == rules.present)

    def shape(df: DataFrame) -> DataFrame:
        return df.withColumn("rate", F.coalesce(F.try_divide(F.col("present").cast("double"), F.col("total")), F.lit(0.0)))

    per_course = attendance.groupBy("course").agg(present.alias("present"), F.count(F.lit(1)).alias("total"))
    overall = attendance.agg(present.alias("present"), F.count(F.lit(1)).alias("total")).select(
        F.lit(None).cast("string").alias("course"), "present", "total"
    )
    return shape(per_course.unionByName(overall)).select("course", "present", "total", "rate")


def attendance_trend(attendance: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Attendance rate per course and class month."""
    return (
        attendance.groupBy("course", month_start(F.col("class_date")).alias("month"))
        .agg(F.count_if(F.col("present") == rules.present).alias("present"), F.count(F.lit(1)).alias("total"))
        .withColumn("rate", F.col("present").cast("double") / F.col("total"))
    )


def course_scorecard(bookings: DataFrame, payments: DataFrame, attendance: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """Per course with paid bookings: paid booking revenue, clients and attendance, ranked.

    Each source is aggregated to one row per course before the joins, so the joins and the
    final ranking work on a table the size of the course list.
    """
    revenue = paid_bookings(bookings, payments, rules).groupBy("course").agg(F.sum("price").alias("revenue"))
    clients = active_clients(bookings, rules).filter(F.col("course").isNotNull())
    rates = attendance_rates(attendance, rules).filter(F.col("course").isNotNull()).select("course", "rate")
    joined = revenue.join(clients, "course", "left").join(rates, "course", "left")
    from pyspark.sql import Window

    ranked = joined.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("course").asc()))
    )
    return ranked.select(
        "course",
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients"),
        F.coalesce(F.round(F.col("rate").cast("decimal(20,10)"), 3).cast("double"), F.lit(0.0)).alias("attendance"),
        F.col("rank").cast("int").alias("rank"),
    )


def reconciliation_kpis(bookings: DataFrame, payments: DataFrame, attendance: DataFrame, rules: StatusRules = RULES) -> DataFrame:
    """One row of headline figures: revenue, clients, attendance, paid share, refunds, to review."""
    status = F.col("status")
    money = payments.agg(
        F.coalesce(F.sum(F.when(status == rules.succeeded, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(status == rules.refunded, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("refunds"),
    )
    clients = active_clients(bookings, rules).filter(F.col("course").isNull()).select(F.col("clients").alias("active_clients"))
    rate = attendance_rates(attendance, rules).filter(F.col("course").isNull()).select(F.col("rate").alias("attendance"))
    paid = paid_bookings(bookings, payments, rules).agg(F.count_distinct("booking_id").alias("_paid"))
    confirmed = confirmed_bookings(bookings, rules).agg(F.count(F.lit(1)).alias("_confirmed"))
    review = review_items(bookings, payments, rules).agg(F.count(F.lit(1)).alias("to_review"))
    one = money.crossJoin(clients).crossJoin(rate).crossJoin(paid).crossJoin(confirmed).crossJoin(review)
    return one.select(
        "revenue",
        "active_clients",
        "attendance",
        F.coalesce(F.try_divide(F.col("_paid").cast("double"), F.col("_confirmed")), F.lit(0.0)).alias("paid_share"),
        "refunds",
        "to_review",
    )


def unified_ledger(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """All payments then all bookings, any status, in one table with amount-and-status text."""

    def amount_status(amount: Column, status: Column) -> Column:
        return F.concat(amount.cast("decimal(18,2)").cast("string"), F.lit(" ("), status, F.lit(")"))

    pays = payments.select(
        F.lit("payments").alias("source"),
        F.col("payment_id").alias("id"),
        F.col("paid_on").alias("day"),
        "email",
        F.col("description").alias("detail"),
        amount_status(F.col("amount"), F.col("status")).alias("amount_status"),
    )
    books = bookings.select(
        F.lit("bookings").alias("source"),
        F.col("booking_id").alias("id"),
        F.col("start_date").alias("day"),
        "email",
        F.col("course").alias("detail"),
        amount_status(F.col("price"), F.col("status")).alias("amount_status"),
    )
    return pays.unionByName(books)


@dataclass(frozen=True)
class ReconciliationReport:
    kpi: DataFrame
    by_month: DataFrame
    by_course: DataFrame
    reconciliation: DataFrame
    data: DataFrame


def reconciliation_report(
    bookings: DataFrame, payments: DataFrame, attendance: DataFrame, output: str | None = None, rules: StatusRules = RULES
) -> ReconciliationReport:
    """The whole three-source job; with ``output`` the five tables are written (replacing)."""
    report = ReconciliationReport(
        kpi=reconciliation_kpis(bookings, payments, attendance, rules),
        by_month=revenue_and_refunds(payments, rules),
        by_course=course_scorecard(bookings, payments, attendance, rules),
        reconciliation=review_items(bookings, payments, rules),
        data=unified_ledger(payments, bookings),
    )
    if output:
        sink_report(report.__dict__, output)
    return report


# ---- jobs over a data folder: (spark, root) -> DataFrame -------------------------------------


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load(spark, root, "bookings"), load(spark, root, "payments"), load(spark, root, "attendance")


def run_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    """Items to review: unpaid bookings and orphan payments."""
    b, p, _ = _sources(spark, root)
    return review_items(b, p)


def run_paid_bookings(spark: SparkSession, root: str) -> DataFrame:
    b, p, _ = _sources(spark, root)
    return paid_bookings(b, p)


def run_unpaid_bookings(spark: SparkSession, root: str) -> DataFrame:
    b, p, _ = _sources(spark, root)
    return unpaid_bookings(b, p)


def run_orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    b, p, _ = _sources(spark, root)
    return orphan_payments(b, p)


def run_confirmed_bookings(spark: SparkSession, root: str) -> DataFrame:
    return confirmed_bookings(load(spark, root, "bookings"))


def run_monthly_revenue_and_refunds(spark: SparkSession, root: str) -> DataFrame:
    return revenue_and_refunds(load(spark, root, "payments"))


def run_active_clients(spark: SparkSession, root: str) -> DataFrame:
    return active_clients(load(spark, root, "bookings"))


def run_active_clients_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per course: exact confirmed booking count and a HyperLogLog++ estimate of distinct e-mails."""
    confirmed = confirmed_bookings(load(spark, root, "bookings"))
    return confirmed.groupBy("course").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct(_email_key(F.col("email")), rsd).alias("clients"),
    )


def run_attendance_rates(spark: SparkSession, root: str) -> DataFrame:
    return attendance_rates(load(spark, root, "attendance"))


def run_monthly_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    return attendance_trend(load(spark, root, "attendance"))


def run_course_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return course_scorecard(*_sources(spark, root))


def run_reconciliation_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation_kpis(*_sources(spark, root))


def run_unified_ledger(spark: SparkSession, root: str) -> DataFrame:
    b, p, _ = _sources(spark, root)
    return unified_ledger(p, b)


def run_payment_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Per (e-mail, month) key: what confirmed bookings cost against what succeeded payments paid."""
    b, p, _ = _sources(spark, root)
    return payment_amount_check(b, p)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the queries return.

UNPAID_BOOKINGS_SQL = """
SELECT b.booking_id, b.start_date, b.course, b.client, b.email, b.price
FROM bookings b
WHERE b.status = 'potwierdzona'
  AND NOT EXISTS (
    SELECT 1 FROM payments p
    WHERE p.status = 'succeeded'
      AND coalesce(p.email, '') = coalesce(b.email, '')
      AND date_trunc('month', p.paid_on) = date_trunc('month', b.start_date))
"""

PAID_BOOKINGS_SQL = """
SELECT b.booking_id, b.start_date, b.course, b.email, b.price, count(*)::BIGINT AS payments
FROM bookings b JOIN payments p
  ON coalesce(p.email, '') = coalesce(b.email, '')
 AND date_trunc('month', p.paid_on) = date_trunc('month', b.start_date)
WHERE b.status = 'potwierdzona' AND p.status = 'succeeded'
GROUP BY ALL
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.payment_id, p.paid_on, p.amount, p.email, p.description
FROM payments p
WHERE p.status = 'succeeded'
  AND NOT EXISTS (
    SELECT 1 FROM bookings b
    WHERE b.status = 'potwierdzona'
      AND coalesce(p.email, '') = coalesce(b.email, '')
      AND date_trunc('month', p.paid_on) = date_trunc('month', b.start_date))
"""

CONFIRMED_BOOKINGS_SQL = "SELECT * FROM bookings WHERE status = 'potwierdzona'"

MONTHLY_REVENUE_AND_REFUNDS_SQL = """
SELECT date_trunc('month', paid_on)::DATE AS month,
       coalesce(sum(amount) FILTER (WHERE status = 'succeeded'), 0)::DECIMAL(18,2) AS revenue,
       coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0)::DECIMAL(18,2) AS refunds
FROM payments
GROUP BY 1
HAVING count(*) FILTER (WHERE status = 'succeeded') > 0
"""

ACTIVE_CLIENTS_SQL = """
SELECT course, count(DISTINCT coalesce(email, ''))::BIGINT AS clients
FROM bookings WHERE status = 'potwierdzona' GROUP BY course
UNION ALL
SELECT NULL, count(DISTINCT coalesce(email, ''))::BIGINT FROM bookings WHERE status = 'potwierdzona'
"""

ATTENDANCE_RATES_SQL = """
SELECT course, count(*) FILTER (WHERE present = 'tak')::BIGINT AS present, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE present = 'tak'))::DOUBLE / count(*) AS rate
FROM attendance GROUP BY course
UNION ALL
SELECT NULL, count(*) FILTER (WHERE present = 'tak')::BIGINT, count(*)::BIGINT,
       coalesce((count(*) FILTER (WHERE present = 'tak'))::DOUBLE / nullif(count(*), 0), 0)
FROM attendance
"""

MONTHLY_ATTENDANCE_TREND_SQL = """
SELECT course, date_trunc('month', class_date)::DATE AS month,
       count(*) FILTER (WHERE present = 'tak')::BIGINT AS present, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE present = 'tak'))::DOUBLE / count(*) AS rate
FROM attendance GROUP BY ALL
"""

REVIEW_ITEMS_SQL = f"""
SELECT 'unpaid_booking' AS kind, booking_id AS id, start_date AS day, email, course AS detail,
       price AS amount, client
FROM ({UNPAID_BOOKINGS_SQL})
UNION ALL
SELECT 'orphan_payment', payment_id, paid_on, email, description, amount, NULL
FROM ({ORPHAN_PAYMENTS_SQL})
"""

UNIFIED_LEDGER_SQL = """
SELECT 'payments' AS source, payment_id AS id, paid_on AS day, email, description AS detail,
       printf('%.2f', amount) || ' (' || status || ')' AS amount_status
FROM payments
UNION ALL
SELECT 'bookings', booking_id, start_date, email, course, printf('%.2f', price) || ' (' || status || ')'
FROM bookings
"""

PAYMENT_AMOUNT_CHECK_SQL = """
WITH booked AS (
  SELECT coalesce(email, '') AS email, date_trunc('month', start_date)::DATE AS month,
         count(*) AS bookings, sum(price) AS due
  FROM bookings WHERE status = 'potwierdzona' GROUP BY 1, 2),
paid AS (
  SELECT coalesce(email, '') AS email, date_trunc('month', paid_on)::DATE AS month,
         count(*) AS payments, sum(amount) AS paid, min(currency) <> max(currency) AS mixed_currency
  FROM payments WHERE status = 'succeeded' GROUP BY 1, 2)
SELECT coalesce(b.email, p.email) AS email, coalesce(b.month, p.month) AS month,
       coalesce(b.bookings, 0)::BIGINT AS bookings,
       coalesce(b.due, 0)::DECIMAL(18,2) AS due,
       coalesce(p.payments, 0)::BIGINT AS payments,
       coalesce(p.paid, 0)::DECIMAL(18,2) AS paid,
       (coalesce(p.paid, 0) - coalesce(b.due, 0))::DECIMAL(18,2) AS difference,
       CASE WHEN p.payments IS NULL THEN 'unpaid'
            WHEN b.bookings IS NULL THEN 'no_booking'
            WHEN p.paid = b.due THEN 'paid'
            WHEN p.paid < b.due THEN 'part_paid'
            ELSE 'over_paid' END AS verdict,
       coalesce(p.mixed_currency, false) AS mixed_currency
FROM booked b FULL OUTER JOIN paid p ON b.email = p.email AND b.month = p.month
"""
