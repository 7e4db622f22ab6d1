"""Reading and writing files, values that end in a line break, and long chains of linked rows."""

from __future__ import annotations

from tessera.operators.components import connected_components
from tessera.plans import sales


def test_line_break_after_a_number_is_an_error(spark):
    row = ("1", "2024-01-02", "c", "w", "p", "5\n", "2.50", "12.50")
    checked = sales.validate_sales_rows(spark.createDataFrame([row], ", ".join(f"{c} string" for c in sales.SALES_COLUMNS)))
    assert checked.first().error == "quantity"


def test_components_follow_a_chain_of_any_length(spark):
    chain = spark.range(600).selectExpr("id as src", "id + 1 as dst")
    assert connected_components(chain).filter("component != 0").count() == 0
