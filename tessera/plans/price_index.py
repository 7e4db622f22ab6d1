"""Price index of each city's developments from successive register snapshots.

Average prices jump when expensive developments appear or cheap ones sell out. The index follows
only listings that have a price in two successive snapshots, so it shows what prices do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.functions.parsing import standardize_amount
from tessera.functions.text import trim_unicode
from tessera.operators.running import running
from tessera.sources import load


def exact_median(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """``group`` columns and ``median``, the mean of the middle two values.

    Equal values are counted first, and the counts are summed in order by tasks that share a large
    group, so no task holds all values of one.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = store_table(running(counts, group, [F.col(value).asc()], "_n", "_upto"))
    sizes = placed.groupBy(*group).agg(F.sum("_n").alias("_size"))
    same = [F.col(f"p.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group]
    both = placed.alias("p").join(store_table(sizes).alias("s"), same)
    holds = lambda place: (place > F.col("_upto") - F.col("_n")) & (place <= F.col("_upto"))
    low, high = (F.floor((F.col("_size") + k) / 2) for k in (1, 2))
    middle = [F.max(F.when(holds(place), F.col(value))).cast("double") for place in (low, high)]
    return both.groupBy(*[F.col(f"p.{g}").alias(g) for g in group]).agg(((middle[0] + middle[1]) / 2).alias("median"))


def city_price_index(snapshots: DataFrame) -> DataFrame:
    """Per city and snapshot: priced listings, their median price, and the price index.

    ``change`` is the geometric mean of new to old price over the ``matched`` listings, those that
    the snapshot before also priced in this city. The index starts at 100 with a city's first price
    and moves by ``change``; without matched listings it stays. A city has a row for every later
    snapshot, even if it lists nothing there. If a snapshot has a listing more than once, the row
    loaded last counts; prices that cannot be read or aren't above 0 count as missing.
    """
    # One date per delivery of the register.
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    calendar = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    latest = F.max_by(F.struct("city", "price_per_m2"), "entry_id").alias("row")
    listed = snapshots.groupBy("listing_ref", "snapshot_date").agg(latest).select(
        "listing_ref", F.array_position(calendar, F.col("snapshot_date")).alias("no"), F.lower(trim_unicode(F.col("row.city"))).alias("city"),
        standardize_amount(F.col("row.price_per_m2").cast("string")).alias("price"),
    )
    own = Window.partitionBy("listing_ref").orderBy("no")
    before = F.lag(F.struct("no", "city", "price")).over(own)
    priced = listed.filter("price > 0").withColumn("_before", before)
    follows = (F.col("_before.no") == F.col("no") - 1) & F.col("_before.city").eqNullSafe(F.col("city"))
    step = F.when(follows, F.ln(F.col("price").cast("double") / F.col("_before.price").cast("double")))
    priced = store_table(priced.select("city", "no", "price", step.alias("step")))

    found = priced.groupBy("city", "no").agg(F.count(F.lit(1)).alias("listings"), F.count("step").alias("matched"), F.avg("step").alias("step"))
    medians = exact_median(priced, ["city", "no"], "price").select("city", "no", F.col("median").alias("median_price"))
    empty = found.groupBy("city").agg(F.min("no").alias("_first")).select("city", F.explode(F.sequence("_first", F.lit(len(dates)).cast("long"))).alias("no"))
    # Stacked instead of joined: each city and snapshot has at most one row of each kind.
    rows = empty.unionByName(found, allowMissingColumns=True).unionByName(medians, allowMissingColumns=True).groupBy("city", "no").agg(
        F.coalesce(F.max("listings"), F.lit(0).cast("long")).alias("listings"), F.max("median_price").alias("median_price"),
        F.coalesce(F.max("matched"), F.lit(0).cast("long")).alias("matched"), F.max("step").alias("step"),
    )
    so_far = F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("city").orderBy("no"))
    day = F.get(calendar, (F.col("no") - 1).cast("int")).alias("snapshot_date")
    return rows.select("city", day, "listings", "median_price", "matched", F.exp("step").alias("change"), (100 * F.exp(so_far)).alias("price_index"))


def run_market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Like-for-like price index per city over all register snapshots."""
    return city_price_index(load(spark, root, "register_snapshots"))
