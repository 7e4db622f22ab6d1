"""History of the development register: successive snapshots joined into dated periods.

A listing has at most one row per snapshot after the first step, so its whole history is a short
list, and a window per listing never holds more rows than there are snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.context import job_state_dir, store_table
from tessera.functions.text import match_key
from tessera.plans.verification import COMPARED_FIELDS
from tessera.sources import load, sink_report

LISTING_COLUMNS = ["name", "city", "district", "units", "status", "completion", "price_per_m2"]


@dataclass(frozen=True)
class RegisterHistory:
    periods: DataFrame
    changes: DataFrame


def register_history(snapshots: DataFrame, output: str | None = None) -> RegisterHistory:
    """``periods``: the dated states of every listing. ``changes``: per snapshot and field, how many
    listings changed since the snapshot before.

    A period goes on as long as each next snapshot lists the same values. If a snapshot lists a
    listing more than once, the row loaded last counts. Districts are compared by match key, other
    fields as written; two missing values are equal. With ``output`` both tables are written
    (replacing).
    """
    row = F.max(F.struct("entry_id", *LISTING_COLUMNS)).alias("row")
    listed = snapshots.groupBy("listing_ref", "snapshot_date").agg(row)
    # One row per delivery date, however large the deliveries are.
    dates = Window.orderBy("snapshot_date")
    calendar = snapshots.select("snapshot_date").distinct().select("snapshot_date", F.row_number().over(dates).alias("no"), F.lead("snapshot_date").over(dates).alias("next_date"))
    own = Window.partitionBy("listing_ref").orderBy("snapshot_date")
    listed = listed.join(calendar, "snapshot_date").select("listing_ref", "snapshot_date", "no", "next_date", "row.*")
    compared = {label: match_key(F.col(c)) if keyed else F.col(c) for c, label, keyed in COMPARED_FIELDS}
    listed = listed.withColumn("_values", F.struct(*[v.alias(label) for label, v in compared.items()]))
    follows = F.col("no") == F.lag("no").over(own) + 1
    changed = [F.when(~F.col(f"_values.`{label}`").eqNullSafe(F.col(f"_before.`{label}`")), F.lit(label)) for label in compared]
    listed = listed.withColumns({"_before": F.lag("_values").over(own), "_follows": follows})
    listed = listed.withColumn("_changed", F.when(F.col("_follows"), F.array_compact(F.array(*changed))))
    change = F.when(F.col("_follows").isNull(), "new").when(~F.col("_follows"), "returned").when(F.size("_changed") > 0, "changed")
    listed = store_table(listed.withColumn("change", change).withColumn("period", F.count("change").over(own)).drop("_values", "_before"))

    first = F.min_by(F.struct("change", *LISTING_COLUMNS), "no").alias("first")
    periods = listed.groupBy("listing_ref", "period").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "no").alias("valid_to"), F.count(F.lit(1)).alias("snapshots"), first
    )
    periods = periods.select("listing_ref", "valid_from", "valid_to", "first.change", "snapshots", *[f"first.{c}" for c in LISTING_COLUMNS])
    fields = F.explode(F.array(*[F.lit(label) for label in compared])).alias("field")
    changes = calendar.filter("no > 1").select("snapshot_date", fields).join(
        listed.select("snapshot_date", F.explode("_changed").alias("field")).groupBy("snapshot_date", "field").agg(F.count(F.lit(1)).alias("listings")), ["snapshot_date", "field"], "left"
    )
    result = RegisterHistory(periods, changes.select("snapshot_date", "field", F.coalesce("listings", F.lit(0).cast("long")).alias("listings")))
    if output:
        sink_report(result.__dict__, output)
    return result


def run_register_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated periods of every listing; the counts of changed fields are written beside them."""
    output = job_state_dir(spark, "reports/register_history", root)
    register_history(load(spark, root, "register_snapshots"), output)
    return spark.read.parquet(f"{output}/periods")
