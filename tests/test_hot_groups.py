"""Operators over groups when one of them holds half of all rows: right positions, and a join that Spark can split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import dense_position


@pytest.fixture()
def eager_splits(spark):
    """Let adaptive execution split already at sizes of a test."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def hot(spark):
    return spark.range(0, 60_000, 1, 12).select("id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997).cast("int").alias("g"), F.xxhash64("id").alias("o"))


def test_positions_in_a_hot_group(spark, eager_splits):
    placed = dense_position(hot(spark), ["g"], "o", "rank")
    rows = placed.collect()
    assert "isSkewJoin=true" in placed._jdf.queryExecution().toString() or "skew=true" in placed._jdf.queryExecution().toString()
    order = {}
    for r in sorted(rows, key=lambda r: (r.g, r.o)):
        order[r.g] = order.get(r.g, 0) + 1
        assert r["rank"] == order[r.g]
