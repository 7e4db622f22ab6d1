"""Joins of tables that grow with the register never send one of them whole to every machine.

The records are made up for the test. They are stored and few, so Spark would broadcast them if it
were free to.
"""

from __future__ import annotations

import pytest

from tessera.context import store_table
from tessera.plans import enrichment

RECORD = "record_id long, source string, ref_id string, developer string, name string, city string, district string, units string, status string, completion string, price_per_m2 string"


@pytest.fixture()
def records(spark):
    rows = [(i, "internal" if i < 6 else "external", f"R{i}", "D", f"Park {'Zielony' if i % 3 else 'Zielona'}", "X", "d", str(i % 4), "s", "q", "1") for i in range(12)]
    return store_table(spark.createDataFrame(rows, RECORD))


@pytest.fixture()
def links(spark):
    pairs = [(0, 6, 1.0, "exact"), (1, 7, 1.0, "exact")]
    return store_table(spark.createDataFrame(pairs, "internal_id long, external_id long, score double, method string"))


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_enriched_register(records):
    assert broadcasts(enrichment.enrich_register(records).register) == 0
