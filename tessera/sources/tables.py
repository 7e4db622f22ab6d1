"""Access to the stored input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps the column types, so filters and projections reach the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
