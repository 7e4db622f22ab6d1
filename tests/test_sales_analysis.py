"""Baskets, forecast, mapped dashboards, retention and customer master on rows made up for the test."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import baskets, forecast, identity, retention, sales, systems
from tessera.sources import load
from tests.conftest import data_root


@pytest.mark.parametrize("part", [1000, 7])
def test_pairs_of_products_with_one_very_large_basket(spark, monkeypatch, part):
    monkeypatch.setattr(baskets, "BASKET_PART", part)
    rows = [("big", f"p{i:02}") for i in range(60)] + [("small", "p00"), ("small", "p01"), ("small", "p01"), ("one", "p00"), ("one", None), ("one", "")]
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(spark.createDataFrame(rows, "order_no string, product string")).collect()}
    assert len(got) == 60 * 59 // 2
    r = got["p00", "p01"]
    assert (r.orders, r.support, r.confidence_ab, r.confidence_ba, r.lift) == (2, 2 / 3, 2 / 3, 1.0, 1.0)
    assert got["p01", "p02"].confidence_ab == 0.5


SALES = "order_date date, category string, value decimal(18,2)"


def test_forecast_follows_level_and_season(spark):
    months = [(2023 + m // 12, m % 12 + 1) for m in range(24)]
    rows = [(date(y, m, 5), c, Decimal(n * (3 if m == 12 else 1))) for y, m in months for c, n in (("a", 100), (None, 10))]
    got = {(r.category, r.kind, r.month.month): (r.actual, r.forecast) for r in forecast.revenue_forecast(spark.createDataFrame(rows, SALES)).collect()}
    assert len(got) == 2 * 6
    assert got["a", "test", 12] == (300, 300) and got["", "test", 10] == (10, 10) and got["a", "future", 1] == (None, 100)
    changed = [(d, c, v * 9 if (d.year, d.month) >= (2024, 10) else v) for d, c, v in rows]
    again = {(r.category, r.kind, r.month.month): r.forecast for r in forecast.revenue_forecast(spark.createDataFrame(changed, SALES)).collect()}
    assert all(again[k] == f for k, (_, f) in got.items() if k[1] == "test")
    assert forecast.revenue_forecast(spark.createDataFrame([], SALES)).count() == 0


def test_forecast_beats_the_mean_of_earlier_months(spark):
    valid = sales.valid_sales(load(spark, os.path.join(data_root(), "sf0.1"), "shop_orders")).cache()
    test = forecast.revenue_forecast(valid).filter("kind = 'test'").groupBy("month").agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast")).collect()
    before = valid.filter(F.col("order_date") < min(r.month for r in test)).groupBy(F.date_trunc("month", "order_date")).agg(F.sum("value").alias("v"))
    mean = before.agg(F.avg("v")).first()[0]
    assert len(test) == 3
    assert sum(abs(r.actual - r.forecast) for r in test) < Decimal("0.5") * sum(abs(r.actual - mean) for r in test)


def test_dashboards_of_differently_named_tables(spark):
    rows = [(date(2025, 1, 3), "b", "x", Decimal(5)), (date(2025, 2, 3), "a", None, Decimal(5)), (date(2025, 2, 4), None, "x", Decimal(1))]
    table = spark.createDataFrame(rows, "day date, kind string, way string, sum decimal(18,2)")
    full = systems.SalesColumns("day", "sum", "kind", "way")
    maps = {"full": full, "short": systems.SalesColumns("day", "sum"), "empty": full}
    board = systems.system_dashboard({"full": table, "short": table, "empty": table.limit(0)}, maps)
    kpi = {r.system: tuple(r)[1:] for r in board.kpi.collect()}
    assert kpi == {
        "full": (Decimal("11.00"), 3, Decimal("3.67"), "a", date(2025, 2, 1), "x", 6 / 11),
        "short": (Decimal("11.00"), 3, Decimal("3.67"), None, date(2025, 2, 1), None, None),
        "empty": (Decimal("0.00"), 0, Decimal("0.00"), None, None, None, None),
    }
    renamed = systems.system_dashboard({"full": table.withColumnRenamed("kind", "Gruppe")}, {"full": systems.SalesColumns("day", "sum", "Gruppe", "way")})
    assert tuple(renamed.kpi.first())[1:] == kpi["full"]
    assert {(r.category, r.revenue) for r in board.by_category.filter("system = 'full'").collect()} == {("", 1), ("a", 5), ("b", 5)}


def test_retention_lists_months_without_a_returning_client(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("a", 3), (None, 2), ("", 4), ("c", 4)]
    table = spark.createDataFrame([(e, date(2025, m, 9), "potwierdzona") for e, m in rows] + [("d", date(2025, 6, 1), "anulowana")], "email string, start_date date, status string")
    got = {(r.cohort.month, r.month.month): (r.cohort_clients, r.active, r.retention) for r in retention.client_retention(table).collect()}
    assert got == {
        (1, 1): (2, 2, 1.0), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5), (1, 4): (2, 0, 0.0), (2, 2): (1, 1, 1.0), (2, 3): (1, 0, 0.0), (2, 4): (1, 1, 1.0), (4, 4): (1, 1, 1.0)
    }


def test_customer_fields_come_from_different_orders(spark):
    rows = [
        (1, "Old Name", "a@x.pl", "+48600700800", "Old", "1112223334", date(2025, 1, 1), Decimal(5)),
        (2, "New Name", "a@x.pl", None, None, None, date(2025, 3, 1), None),
        (3, "Undated", "b@x.pl", "+48600700800", "Lost", None, None, Decimal(2)),
        (4, "Other", "c@x.pl", None, None, None, None, None),
    ]
    schema = "row_id long, full_name string, email string, phone string, city string, tax_id string, order_date date, amount decimal(18,2)"
    got = {r.cluster_id: tuple(r)[1:] for r in identity.customer_master(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        1: ("New Name", "a@x.pl", "+48600700800", "Old", "1112223334", 3, Decimal("7.00"), date(2025, 1, 1), date(2025, 3, 1)),
        4: ("Other", "c@x.pl", None, None, None, 1, Decimal("0.00"), None, None),
    }
