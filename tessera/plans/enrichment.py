"""Internal register completed from the market: gaps filled from linked records, new developments added."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import job_state_dir, store_table
from tessera.plans.verification import INTERNAL, link_records, match_keys, records_to_add
from tessera.sources import load, sink_report

FILLED = ["units", "status", "completion", "price_per_m2"]
OWN = ["ref_id", "developer", "name", "city", "district"]


@dataclass(frozen=True)
class EnrichedRegister:
    register: DataFrame
    change_log: DataFrame


def _given(c: str | Column) -> Column:
    """The value, or NULL if it is nothing but white space."""
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.rlike(r"(?U)\S"), value)


def enrich_register(records: DataFrame, output: str | None = None) -> EnrichedRegister:
    """``register``: every internal record with its gaps filled, then developments that it lacked.
    ``change_log``: each value that was filled in, with the external record and how it was matched.

    A value that is there is never changed. An external record without a partner is added unless an
    internal record has the same name and city; of several alike, the first is added. With ``output``
    both tables are written as new ones (replacing earlier output).
    """
    keys = store_table(match_keys(records))
    links = store_table(link_records(keys))
    market = records.select(F.col("record_id").alias("external_id"), *[_given(c).alias("_" + c) for c in FILLED])
    partner = links.join(market.hint("merge"), "external_id").withColumnRenamed("internal_id", "record_id")
    internal = records.filter(F.col("source") == INTERNAL).join(partner.hint("merge"), "record_id", "left")
    taken = {c: _given(c).isNull() & F.col("_" + c).isNotNull() for c in FILLED}
    count = sum((t.cast("long") for t in taken.values()), F.lit(0).cast("long"))
    new = [F.when(t, F.struct(F.lit(c).alias("field"), F.col("_" + c).alias("value"))) for c, t in taken.items()]
    internal = store_table(
        internal.select("record_id", count.alias("filled"), *OWN, *[F.when(t, F.col("_" + c)).otherwise(F.col(c)).alias(c) for c, t in taken.items()], "external_id", "method", F.array_compact(F.array(*new)).alias("new"))
    )
    kept = internal.withColumn("change", F.when(F.col("filled") > 0, "filled").otherwise("kept"))

    place = ["name_key", "block"]
    ours = keys.filter(F.col("source") == INTERNAL).select(*place).distinct()
    free = records_to_add(records, links).select("record_id").join(keys.hint("merge"), "record_id").join(ours.hint("merge"), place, "left_anti")
    first = free.groupBy(*place).agg(F.min("record_id").alias("record_id")).select("record_id")
    nothing = F.lit(None).cast("string")
    added = records.join(first.hint("merge"), "record_id", "left_semi").withColumns({"change": F.lit("added"), "filled": F.lit(0).cast("long"), "ref_id": nothing, "developer": nothing})
    columns = ["record_id", "change", "filled", *OWN, *FILLED]
    log = internal.select("record_id", F.inline("new"), "external_id", "method")
    result = EnrichedRegister(kept.select(*columns).unionByName(added.select(*columns)), log)
    if output:
        sink_report(result.__dict__, output)
    return result


def run_enriched_register(spark: SparkSession, root: str) -> DataFrame:
    """The enriched register; the log of filled values is written beside it."""
    output = job_state_dir(spark, "reports/enriched_register", root)
    enrich_register(load(spark, root, "register_records"), output)
    return spark.read.parquet(f"{output}/register")
