"""Near duplicates by MinHash: texts that share most of their word shingles.

1. Each text becomes a set of word shingles. Under many universal hash functions, the chance that
   two sets have the same minimum is their similarity. The minima are grouped into bands, and texts
   that agree on a whole band meet in a bucket.
2. Texts with equal sets stand for each other, so copies meet once. In each bucket every set is
   compared with the first one: a look at the signatures (one byte per minimum), then the full sets.
3. Links form groups, found by alternating large-star and small-star steps.
4. A set that isn't like the first of its bucket may still be like another. Buckets that hold sets
   of different groups are therefore compared in full, in blocks of bounded size. A block reports
   one chain of links per group, never all pairs. Most buckets hold one group by then.

With 32 bands of 4 minima, a pair at a similarity of 0.85 is missed once in 10^10. No bucket is cut or
skipped. Every reported link is confirmed on the full sets, compared by the 64-bit hashes of their
shingles.

Edge cases: a text with fewer words than a shingle has one shingle, all its words. Missing and
empty texts have none and are linked with nothing. Missing and repeated ids are allowed; a group's
``first`` id is missing only if all its ids are. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import row_key, whole_text
from tessera.sources import load

SHINGLE_WORDS, PERCENT = 5, 85
BANDS, ROWS = 32, 4
#: Signatures that agree on fewer minima are not compared in full: nine standard deviations below
#: what a pair at the least similarity has.
LEAST_AGREEING = 72
#: Sets, and shingles in them, that half a block holds.
BLOCK_SETS, BLOCK_SHINGLES = 500, 1 << 20
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(7).integers(0, 2**63, (2, BANDS * ROWS), np.uint64)


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text, ASCII letters in lower case."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        joined = (joined ^ hashes[k : k + len(joined)]) * _WORD_STEP
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of a set under each universal hash function a * x + b."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    factors, offsets = _HASHES[0] | np.uint64(1), _HASHES[1]
    for at in range(0, len(hashes), 512):
        least = np.minimum(least, (factors[:, None] * hashes[None, at : at + 512] + offsets[:, None]).min(axis=1))
    return least


def signatures(docs: DataFrame, id_column: str, text: str, size: int) -> DataFrame:
    """Per row its id and hashes, ``n_shingles``, a digest of its set, its bands and its signature."""
    rows = docs.select(F.col(id_column).alias("id"), *row_key(id_column, text), whole_text(text).alias("text"))
    band = np.arange(BANDS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, signs = [], [], [], []
            for value in batch.column(3):
                own = shingles(value.as_py(), size)
                least = minima(own)
                counts.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                bands.append([xxhash.xxh64_intdigest(part.tobytes(), int(b)) - 2**63 for b, part in zip(band, least.reshape(BANDS, ROWS), strict=True)])
                signs.append((least >> np.uint64(56) ^ least >> np.uint64(20)).astype(np.uint8).tobytes())
            new = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signs, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *new], ["id", "id_hash", "text_hash", "n_shingles", "digest", "bands", "signature"])

    return rows.mapInArrow(sign, f"id {rows.schema[0].dataType.simpleString()}, id_hash bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary")


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of an edge table ``(a, b)``, by alternating large-star and small-star.

    Large-star hangs a node's larger neighbours on its smallest one, small-star its smaller ones and
    itself. Edges only ever move to smaller nodes, until each node hangs on the least of its component.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    edges = store_table(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        around = both(edges)
        least = store_table(around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
        edges = store_table(around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = store_table(edges.groupBy("a").agg(F.min("b").alias("least")))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        edges = store_table(moved.unionByName(least.withColumnRenamed("least", "b")).distinct())
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _alike(shared: Column | np.ndarray, one: Column | np.ndarray, other: Column | np.ndarray, percent: int):
    """Whether the shared part is at least ``percent`` of two sets taken together."""
    return 100 * shared >= percent * (one + other - shared)


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a block the index of its group's representative, by all their similarities."""
    sizes = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], column[times[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        shared += (has @ has.T).astype(np.int64)
    linked = _alike(shared, sizes[:, None], sizes[None, :], percent)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            root[i], new = i, np.array([i])
            while len(new):
                new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
                root[new] = i
    return root


def _sets(docs: DataFrame, wanted: DataFrame, id_column: str, text: str, size: int) -> DataFrame:
    """``(node, shingles)`` for the wanted rows ``(node, id_hash, text_hash)``, from their texts."""
    rows = docs.select(*row_key(id_column, text), whole_text(text).alias("text")).join(wanted, ["id_hash", "text_hash"]).select("node", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    return rows.dropDuplicates(["node"]).mapInArrow(read, "node bigint, shingles array<bigint>")


def _links_to_first(meetings: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between each set and the first one of its buckets."""
    pairs = meetings.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    signs = nodes.select("node", "signature")
    signed = pairs.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("sign_a", "sign_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(axis=1) >= LEAST_AGREEING))

    close = store_table(signed.mapInArrow(agree, "a bigint, b bigint"))
    full = close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return full.filter(_alike(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _links_in_blocks(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all groups of alike sets within each of the given buckets.

    A large bucket is divided into parts, and each two of them make a block, so all pairs are compared.
    """
    sized = meetings.join(sets.select("node", F.size("shingles").alias("n")), "node")
    parts = sized.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = meetings.join(store_table(parts), "bucket").withColumn("own", own)
    dealt = dealt.select("bucket", "node", F.col("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("bucket", "node", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def chain(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy()
        roots = link_block([np.asarray(s, np.int64) for s in block["shingles"]], percent)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    return dealt.join(sets, "node").groupBy("bucket", "one", "two").applyInPandas(chain, "a bigint, b bigint")


def find_alike(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row its ``id``, ``id_hash``, ``text_hash``, ``n_shingles`` and ``first``, the id of the
    first row of its group (``first.id``): the smallest one."""
    rows = store_table(signatures(docs, id_column, text, size).withColumn("node", F.monotonically_increasing_id()))
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "id_hash", "text_hash")
    stands = F.min(F.struct("node", "id_hash", "text_hash", "bands", "signature")).alias("own")
    nodes = rows.filter("n_shingles > 0").groupBy("digest").agg(stands, F.min(row).alias("first"))
    nodes = store_table(nodes.select("digest", "own.*", "first"))

    in_bands = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = store_table(in_bands.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    meetings = store_table(in_bands.join(buckets, "bucket"))
    wanted = nodes.join(meetings.select("node").distinct(), "node", "left_semi").select("node", "id_hash", "text_hash")
    sets = store_table(_sets(docs, wanted, id_column, text, size))

    links = store_table(_links_to_first(meetings, nodes, sets, percent))
    groups = star_components(links)
    labelled = meetings.filter("n > 2").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    # Buckets of several bands that hold the same sets are compared once.
    content = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"))
    mixed = labelled.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), content.alias("content"))
    mixed = store_table(mixed.filter("low != high").groupBy("content").agg(F.min("bucket").alias("bucket")).select("bucket"))
    more = _links_in_blocks(meetings.join(mixed, "bucket").select("bucket", "node"), sets, percent)
    groups = star_components(links.unionByName(more))

    grouped = store_table(nodes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"), "first"))
    firsts = store_table(grouped.groupBy("group").agg(F.min("first").alias("first")))
    by_set = store_table(grouped.select("digest", "group").join(firsts, "group").select("digest", "first"))
    own = F.when(F.col("n_shingles") == 0, row).otherwise(F.col("first"))
    return rows.join(by_set, "digest", "left").select("id", "id_hash", "text_hash", "n_shingles", own.alias("first"))


def run_alike_texts(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and group of near duplicates for every document of the corpus."""
    found = find_alike(load(spark, root, "documents"))
    first = F.col("first.id")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", first.alias("component_id"), F.col("id").eqNullSafe(first).alias("kept"))
