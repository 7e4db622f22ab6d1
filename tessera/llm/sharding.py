"""Shards of bounded size by extendible hashing.

Every document has a 64-bit hash. The directory starts with as many prefix bits as the corpus
needs at least, and only buckets over the byte limit split on another bit, until each fits. Sizes
come from a histogram a few bits finer than the directory, so most corpora need one pass over a
narrow table of hashes and sizes; only buckets that are still too large there are counted again,
with more bits.

Edge cases: a missing text counts as empty. A document larger than the limit gets a shard of its
own. Rows that repeat id and text share their hash, which no further bit can split; such a bucket
overflows into pages that each fit the limit. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import free_name, whole_text
from tessera.sources import load

#: Bits by which the histogram is finer than the directory it serves.
FINER_BITS = 6
#: Number of groups in which the pages of an overflowing bucket are filled side by side.
PAGE_GROUPS = 32


def _prefix(bits: Column, depth: int) -> Column:
    """The first ``depth`` bits of a hash as a number."""
    return F.shiftrightunsigned(bits, 64 - depth) if depth else F.lit(0).cast("long")


def _hash(id_column: str, text: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("string"), whole_text(text))


def build_directory(sizes: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Directory for a table of ``hash`` and ``bytes``: per pass its prefix length and a table of
    ``prefix`` and ``depth``, the number of bits after which the bucket of that prefix fits.

    Prefixes that no number of bits makes fit come with depth 64 in the last pass.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = min(40, max(0, math.floor(math.log2(max(1, total / limit)))))
    passes, left = [], sizes
    while True:
        last = min(64, first + FINER_BITS)
        counts = left.groupBy(_prefix(F.col("hash"), last).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
        depth = F.lit(None).cast("int")
        for d in range(last, first - 1, -1):
            bucket = Window.partitionBy(F.shiftrightunsigned("prefix", last - d))
            depth = F.when((F.sum("bytes").over(bucket) <= limit) | (F.sum("n").over(bucket) == 1), d).otherwise(depth)
        found = store_table(counts.withColumn("depth", depth).select("prefix", "depth"))
        full = found.filter("depth is null")
        if last == 64:
            passes.append((last, found.fillna(64, ["depth"])))
            return passes
        passes.append((last, found.filter("depth is not null")))
        if full.isEmpty():
            return passes
        left = left.withColumn("prefix", _prefix(F.col("hash"), last)).join(full.select("prefix"), "prefix", "left_semi").select("hash", "bytes")
        first = last


def assign_shards(docs: DataFrame, limit: int, id_column: str = "doc_id", text: str = "text", shard: str = "shard") -> DataFrame:
    """``docs`` with a column ``shard``: the hash bits shared by its documents, and for pages of an
    overflowing bucket their number.

    The texts of a shard have at most ``limit`` bytes together, unless it holds a single document.
    """
    size = F.octet_length(whole_text(text)).cast("long")
    passes = build_directory(store_table(docs.select(_hash(id_column, text).alias("hash"), size.alias("bytes"))), limit)
    key, depth = free_name(docs, "_hash"), free_name(docs, "_depth")
    placed = docs.withColumns({key: _hash(id_column, text), depth: F.lit(None).cast("int")})
    prefix = free_name(placed, "_prefix")
    for bits, found in passes:
        entry = found.select(F.col("prefix").alias(prefix), F.col("depth").alias("_found"))
        placed = placed.withColumn(prefix, _prefix(F.col(key), bits)).join(entry, prefix, "left").withColumn(depth, F.coalesce(depth, "_found")).drop("_found", prefix)
    label = F.substring(F.lpad(F.bin(key), 64, "0"), F.lit(1), F.col(depth))
    if passes[-1][0] < 64:
        return placed.withColumn(shard, label).select(*docs.columns, shard)
    group = free_name(placed, "_group")
    numbered = placed.filter(F.col(depth) == 64).withColumn(group, F.pmod(F.monotonically_increasing_id(), F.lit(PAGE_GROUPS)))
    place = F.row_number().over(Window.partitionBy(key, group).orderBy(key)) - 1
    page = F.floor(place / F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(size, F.lit(1)))))
    pages = numbered.withColumn(shard, F.concat_ws("-", label, group, page)).select(*docs.columns, shard)
    return placed.filter(F.col(depth) < 64).withColumn(shard, label).select(*docs.columns, shard).unionByName(pages)


def write_shards(docs: DataFrame, path: str, limit: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Write each shard as one folder of Parquet files under ``path``."""
    shard = free_name(docs, "shard")
    assigned = assign_shards(docs, limit, id_column, text, shard)
    assigned.repartition(shard).write.partitionBy(shard).parquet(path)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Shard of at most 8 MiB of text for every document, with the size of its text."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return assign_shards(docs, 8 << 20).select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "shard")
