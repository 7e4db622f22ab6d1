"""Near duplicates by SimHash fingerprints and vantage points.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have it, so
similar texts differ in few bits. Texts link at a small Hamming distance and chains of links form
groups.

Pairs are found among distinct fingerprints only; exact copies share one. A vantage point divides
fingerprints by their distance from it. By the triangle inequality, two fingerprints within
``distance`` of each other differ by at most that much in their distance from any point. So only
those just inside a boundary need a copy on the outside to meet every partner. The first few
vantage points deal the fingerprints to shards; within a shard further ones divide them until
small blocks are left, which are compared in full. Each shard returns a chain through each of its
groups, not all pairs, and the chains are joined into connected components.

Edge cases: a missing text counts as empty. A text without words has fingerprint zero and links
like any other; one with fewer words than a shingle hashes all its words together. Rows with
missing ids take part; a group without any id has none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import keep_rows, row_key, whole_text
from tessera.operators.components import connected_components
from tessera.sources import load

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
#: Distinct fingerprints that a shard should hold of its own, and a block that is compared in full.
SHARD_PRINTS, BLOCK = 20_000, 1_500


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its lower-cased word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(r), SEED) for r in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per row its id, ``id_hash``, ``text_hash`` and ``print`` (the 64 bits as a signed number)."""
    rows = docs.select(F.col(id_column).alias("id"), *row_key(id_column, text), whole_text(text).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(3)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], ["id", "id_hash", "text_hash", "print"])

    return rows.mapInArrow(prints, f"id {rows.schema[0].dataType.simpleString()}, id_hash bigint, text_hash bigint, print bigint")


def vantage_points(n: int) -> list[int]:
    """``n`` fixed pseudo-random 64-bit words, as signed numbers."""
    return np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, n).tolist()


def deal_to_shards(prints: DataFrame, distance: int, shard_prints: int) -> DataFrame:
    """Distinct fingerprints with every ``shard`` in which they can have a partner.

    Each vantage point halves the shards at the median distance. Fingerprints inside the boundary
    by less than ``distance`` also go outside.
    """
    apart = lambda v: F.bit_count(F.col("print").bitwiseXOR(F.lit(v)))
    count = prints.count()
    points = vantage_points(max(0, int(np.ceil(np.log2(max(1, count) / shard_prints)))))
    dealt = prints.withColumn("shard", F.lit(0).cast("long"))
    if not points:
        return dealt
    middle = prints.agg(*(F.percentile_approx(apart(v), 0.5) for v in points)).first()
    for v, m in zip(points, middle, strict=True):
        sides = F.when(apart(v) > m, F.array(F.lit(1))).when(apart(v) > m - distance, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        dealt = dealt.withColumn("side", F.explode(sides)).select("print", (F.col("shard") * 2 + F.col("side")).alias("shard"))
    return dealt


def link(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct fingerprints the index of its group's representative."""
    root = np.arange(len(prints))
    rng = np.random.default_rng(SEED)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def compare(block: np.ndarray) -> None:
        values, rows = prints[block], max(1, (1 << 22) // len(block))
        for at in range(0, len(block), rows):
            close = np.bitwise_count(values[at : at + rows, None] ^ values[None, :]) <= distance
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                own = find(block[at + i])
                for j in np.unique(root[block[close[i]]]):
                    if (other := find(j)) != own:
                        own, other = min(own, other), max(own, other)
                        root[other] = own

    todo = [np.arange(len(prints))]
    while todo:
        block = todo.pop()
        if len(block) <= BLOCK:
            compare(block)
            continue
        away = np.bitwise_count(prints[block] ^ prints[rng.choice(block)]).astype(np.int64)
        middle = np.median(away)
        inside, outside = block[away <= middle], block[away > middle - distance]
        if max(len(inside), len(outside)) > 0.95 * len(block):
            compare(block)
        else:
            todo += [inside, outside]
    return np.array([find(i) for i in range(len(root))])


def groups_of_prints(prints: DataFrame, distance: int = MAX_DISTANCE, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """``(print, group)`` for the fingerprints that have a partner within ``distance``."""
    distinct = store_table(prints.select("print").distinct())

    def chains(part: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(part["print"].to_numpy())
        roots = link(values.view(np.uint64), distance)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"src": values[linked], "dst": values[roots[linked]]})

    edges = deal_to_shards(distinct, distance, shard_prints).groupBy("shard").applyInPandas(chains, "src bigint, dst bigint")
    return connected_components(store_table(edges.distinct())).select(F.col("node").alias("print"), F.col("component").alias("group"))


def find_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprints`` plus ``first``, the first row of each row's group: the one with the
    smallest id (``first.id``), and one without id only if the group has no other.

    The table of groups is stored before the last join, so that adaptive execution can split a
    fingerprint which a large share of the rows has.
    """
    prints = store_table(fingerprints(docs, id_column, text, shingle))
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "id_hash", "text_hash")
    by_print = prints.groupBy("print").agg(F.min(row).alias("first"))
    grouped = by_print.join(groups_of_prints(prints, distance), "print", "left").withColumn("group", F.coalesce("group", "print"))
    grouped = store_table(grouped)
    firsts = store_table(grouped.groupBy("group").agg(F.min("first").alias("first")))
    by_print = store_table(grouped.select("print", "group").join(firsts, "group").select("print", "first"))
    return prints.join(by_print, "print")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies."""
    found = find_near_copies(docs, id_column, text, shingle, distance)
    first = found.filter("id_hash = first.id_hash and text_hash = first.text_hash")
    return keep_rows(docs, first.select("id_hash", "text_hash"), id_column, text)


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies for every document of the corpus."""
    found = find_near_copies(load(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))
