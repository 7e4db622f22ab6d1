"""Connected components of an undirected graph given as an edge table, by contraction.

In every round each node points to its smallest neighbour, if that is smaller than itself. These
pointers form trees; following them (each step doubles the distance) brings every node to the
root of its tree. Edges are then rewritten between roots, and edges inside one tree disappear.
At least half of the nodes that still have edges merge away per round, so each round handles less
than the one before, and a chain of any length ends after a few.

The smallest neighbour is an aggregation with map-side combine, so a node with a huge degree (a
shared e-mail, a hot key) never gathers its edges in one task. Each round's tables are stored in
the shared folder: a lost executor costs one round at most, and joins read plain tables, which
adaptive execution can split when one node holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import store_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node named in ``edges``; component = smallest node id.

    Node ids must be orderable and non-NULL (``long`` is best). There is no round limit: the loop
    runs until no edge is left between different components.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    active = store_table(_both_ways(pairs))
    rounds = []
    while not active.isEmpty():
        nearest = active.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to"))
        moved = _to_roots(store_table(nearest))
        rounds.append(moved)
        at_a, at_b = (moved.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        contracted = active.filter("a < b").join(at_a, "a").join(at_b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        active = store_table(_both_ways(contracted))
    labels = nodes.withColumn("component", F.col("node"))
    for moved in rounds:
        step = moved.select(F.col("from").alias("component"), "to")
        labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return labels


def _to_roots(pointers: DataFrame) -> DataFrame:
    """``(from, to)`` with every pointer followed to the end of its path."""
    while True:
        further = pointers.select(F.col("from").alias("to"), F.col("to").alias("end"))
        ahead = store_table(pointers.join(further, "to").select("from", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")))
        pointers = ahead.drop("moved")
        if ahead.filter("moved").isEmpty():
            return pointers


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each edge between two different nodes once per direction."""
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.filter("a != b").select(ends.alias("e")).select("e.*").distinct()
