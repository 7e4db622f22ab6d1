"""Order-sensitive operators that stay distributed: keep-first, global position and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import ensure_checkpoint_dir, store_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def keep_first(df: DataFrame, keys: Sequence[str], order: str, count_as: str | None = None) -> DataFrame:
    """Keep the row with the lowest ``order`` value in each group of ``keys`` (NULL equals NULL).

    Implemented as a ``min`` over a struct led by the order column, so the work is combined map
    side before the shuffle and a hot key never gathers its rows into one task. ``count_as``
    adds the group size.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in others if c != order])
    aggs = [F.min(packed).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("__first.__o").alias(order)]
    cols += [F.col(f"__first.{c}").alias(c) for c in others if c != order]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row under ``order``, which must be a total order.

    A plain ``row_number() over (order by ...)`` moves every row into one task. Instead the
    rows are range-partitioned and sorted within partitions, then checkpointed so that every
    later use sees the same partition boundaries. Each row's index inside its partition comes
    from ``monotonically_increasing_id``; partition offsets come from a per-partition count
    (one row per partition, broadcast).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).withColumn("__mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__mid"), _LOCAL_BITS)).checkpoint()
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__part"), _LOCAL_BITS)
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + local + 1)
        .drop("__mid", "__part", "__off")
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order`` with their 1-based rank.

    ``row_number`` filtered by ``<= k`` is planned with a per-partition group limit before the
    shuffle, so at most ``k`` rows per group and partition travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def argmax_per_group(df: DataFrame, group: Sequence[str], value: str, tie: str, keep: Sequence[str]) -> DataFrame:
    """One row per group: the row with the highest ``value``, ties to the smallest ``tie``.

    A ``min`` over a struct led by the negated value, combined map side, so no group is sorted
    and a hot group never lands in one task.
    """
    fields = [F.col(c) for c in keep if c != tie]
    best = F.min(F.struct((-F.col(value)).alias("__neg"), F.col(tie).alias("__tie"), *fields)).alias("__best")
    out = df.groupBy(*group).agg(best)
    cols = [F.col(f"__best.{c}").alias(c) if c != tie else F.col("__best.__tie").alias(tie) for c in keep]
    return out.select(*group, *cols)


def dense_position(df: DataFrame, group: Sequence[str], order: str, name: str = "rank") -> DataFrame:
    """1-based position of each row within its group under ``order`` (unique within a group).

    Built on :func:`global_position` over (group, order), minus the group's first position, so
    a group holding a large share of all rows is still spread over many tasks. NULL group keys
    form their own group. The first positions are stored before they are joined: adaptive execution
    splits a join on a hot key only if neither side is an aggregation on that key. The join is a
    merge join, since there can be as many groups as rows (see :func:`tessera.context.store_table`).
    """
    ordering = [F.col(g).asc_nulls_first() for g in group] + [F.col(order).asc()]
    positioned = global_position(df, ordering, "__gp")
    first = positioned.groupBy(*group).agg(F.min("__gp").alias("__first"))
    first = store_table(first.select(*[F.col(g).alias("__k_" + g) for g in group], "__first"))
    cond = [F.col(g).eqNullSafe(F.col("__k_" + g)) for g in group]
    joined = positioned.join(first.hint("merge"), cond)
    return joined.withColumn(name, F.col("__gp") - F.col("__first") + 1).drop("__gp", "__first", *["__k_" + g for g in group])
