"""Collocations: phrases whose words follow each other far more often than chance would have it.

Phrases are counted size by size. A phrase can only be frequent if the shorter ones inside it are,
so each further pass over the texts counts only what is built from frequent phrases. Tasks know
those from a bitmap of fixed size. It may let a rare phrase through, which is then counted and
dropped, but never hides a frequent one.

The counts then become a stream sorted by first words, in which every phrase comes after its own
beginnings. One pass over it, with the beginnings still open kept on a stack, finds the counts of
all first parts. Sorted from the last word backwards, the same pass finds the counts of all last
parts. In both orders the phrase one word shorter is at hand too; if it is no more frequent, it
only ever occurs inside the longer one and is dropped. The streams are dealt out by range and
sorted on disk where needed, so a very common first word is spread over many tasks.

Edge cases: a missing text counts as empty, a missing language as ``und``. Repeated rows count each
time. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import whole_text
from tessera.operators.ranking import top_k_per_group
from tessera.sources import load

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: Bits of the bitmap of frequent phrases (16 MB), and bytes of text that a task counts at a time.
BITS, BLOCK_BYTES = 1 << 27, 1 << 23
#: A phrase's words end at these characters.
BREAKS = "[.,;:!?\n-\r]"
#: Sizes counted in each pass over the texts.
PASSES = ((1,), (2,), tuple(range(3, MAX_WORDS + 1)))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``BLOCK_BYTES`` of text; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
        run = ends // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(ends)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _words(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a block in order, with the number of the piece and of the row each stands in."""
    texts = pc.ascii_lower(block.column("text"))
    pieces = pc.split_pattern_regex(texts, BREAKS)
    row = pc.list_parent_indices(pieces).to_numpy()
    split = pc.ascii_split_whitespace(pc.list_flatten(pieces))
    piece, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    full = pc.not_equal(words, "")
    piece = piece[full.to_numpy(zero_copy_only=False)]
    return words.filter(full), piece, row[piece]


def _hashes(values: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(v, 42) for v in values.to_pylist()], np.uint64)


def _mix(mark: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of phrases that go on with one more word."""
    mark = (mark ^ word) * _STEP
    return mark ^ mark >> np.uint64(32)


def _place(mark: np.ndarray) -> np.ndarray:
    return (mark & np.uint64(BITS - 1)).astype(np.int64)


def count_block(block: pa.RecordBatch, sizes: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` for the phrases of a block that can be frequent.

    ``frequent`` is the bitmap of the frequent phrases one word shorter than the first of ``sizes``.
    """
    words, piece, row = _words(block)
    if not len(words):
        return
    coded = words.dictionary_encode()
    langs = block.column("lang").dictionary_encode()
    ids, lang = coded.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[row]
    hashes = _hashes(coded.dictionary)[ids]
    code, mark = lang * len(coded.dictionary) + ids, _hashes(langs.dictionary)[lang]
    at, shorter, codes = np.arange(len(ids)), sizes[0] - 1, len(langs.dictionary) * len(coded.dictionary)
    run = np.ones(len(ids), bool)
    for size in range(1, sizes[-1] + 1):
        # ``at`` holds the places where a phrase of this size can start; ``code`` tells phrases apart.
        if size > 1:
            going = at + size - 1 < len(ids)
            at, code, mark = at[going], code[going], mark[going]
            end = at + size - 1
            going = piece[end] == piece[at]
            if size > shorter > 0:
                going &= run[at] & run[end - shorter + 1]
            at, code, mark, end = at[going], code[going], mark[going], end[going]
            if codes * len(coded.dictionary) >= 1 << 63:
                code, codes = np.unique(code, return_inverse=True)[1], len(code)
            code, codes = code * len(coded.dictionary) + ids[end], codes * len(coded.dictionary)
        mark = _mix(mark, hashes[at + size - 1])
        if size == shorter:
            run, place = np.zeros(len(ids), bool), _place(mark)
            run[at] = frequent[place >> 3] >> (place & 7) & 1
        if size in sizes and len(at):
            _, first, n = np.unique(code, return_index=True, return_counts=True)
            parts = [words.take(pa.array(at[first] + k)) for k in range(size)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type)) if size > 1 else parts[0]
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at[first]])), phrase, pa.array(n)], ["lang", "phrase", "n"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the place of each of the phrases, all of one size, set.

    What reaches the driver has at most ``BITS`` bits.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, words = _hashes(batch.column("lang")), pc.split_pattern(batch.column("phrase"), " ")
            for k in range(len(words[0]) if len(words) else 0):
                mark = _mix(mark, _hashes(pc.list_element(words, k)))
            yield pa.RecordBatch.from_arrays([pa.array(_place(mark))], ["mark"])

    marks = phrases.select("lang", "phrase").mapInArrow(places, "mark bigint")
    words = marks.select(F.shiftright("mark", 5).alias("word"), F.expr("shiftleft(1L, cast(mark & 31 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found, bitmap = words.toArrow(), np.zeros(BITS // 32, "<u4")
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().astype("<u4")
    return bitmap.view(np.uint8)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``(lang, phrase, size, n)`` of one to five words, and all words per language."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), whole_text(text).alias("text"))
    frequent, totals, bitmap = [], None, None
    for sizes in PASSES:
        known = spark.sparkContext.broadcast(bitmap)

        def count(batches: Iterator[pa.RecordBatch], sizes=sizes, known=known) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                yield from count_block(block, sizes, known.value)

        counted = rows.mapInArrow(count, "lang string, phrase string, n bigint")
        counted = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if totals is None:
            counted = store_table(counted)
            totals = store_table(counted.groupBy("lang").agg(F.sum("n").alias("n")))
        found = store_table(counted.filter(F.col("n") >= min_count))
        frequent.append(found)
        if sizes != PASSES[-1]:
            bitmap = _bitmap(found)
    phrases = frequent[0].unionByName(frequent[1]).unionByName(frequent[2])
    return phrases.withColumn("size", F.size(F.split("phrase", " "))), totals


def with_beginnings(phrases: DataFrame, path: Column, name: str) -> DataFrame:
    """``phrases`` with ``name``: the counts ``n`` of every shorter beginning of ``path``, by length.

    Rows are sorted by language and path and dealt out by range. A task's first rows may have
    beginnings that lie in earlier ranges. They all begin the last row before the task's own, so
    they are looked up for these rows alone, one per range, and handed to the tasks.
    """
    part = F.spark_partition_id()
    ordered = phrases.withColumn("_path", path).repartitionByRange("lang", "_path").sortWithinPartitions("lang", "_path")
    ordered = store_table(ordered.withColumn("_range", part))
    lasts = ordered.groupBy("_range").agg(F.max(F.struct("lang", F.col("_path").alias("path"))).alias("last"))
    heads = lasts.select("_range", "last.lang", F.explode(F.transform(F.sequence(F.lit(1), F.size("last.path")), lambda k: F.slice("last.path", 1, k))).alias("_path"))
    open_at_end: dict[int, tuple[str, dict[tuple[str, ...], int]]] = {}
    for r in heads.hint("merge").join(ordered.drop("_range"), ["lang", "_path"]).select("_range", "lang", "_path", "n").collect():
        open_at_end.setdefault(r["_range"], (r["lang"], {}))[1][tuple(r["_path"])] = r["n"]
    before, last = {}, (None, {})
    for r in sorted(open_at_end):
        before[r], last = last, open_at_end[r]
    columns = [c for c in ordered.columns if c not in ("_path", "_range")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = lang = None
        stack: dict[tuple[str, ...], int] = {}
        for batch in batches:
            found = []
            for r, own, steps, n in zip(*(batch.column(c).to_pylist() for c in ("_range", "lang", "_path", "n")), strict=True):
                if r != now:
                    now, (lang, stack) = r, before[r]
                if own != lang:
                    lang, stack = own, {}
                begun = [tuple(steps[:k]) for k in range(1, len(steps))]
                stack = {b: stack[b] for b in begun}
                found.append(list(stack.values()))
                stack[tuple(steps)] = n
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, pa.list_(pa.int64()))], [*columns, name])

    whole = ordered.repartition("_range").sortWithinPartitions("_range", "lang", "_path")
    return whole.mapInArrow(walk, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema if f.name in columns), f"{name} array<bigint>"]))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """Per language the ``top`` phrases of two to five words, by how firmly their words belong together.

    For a phrase found ``a`` times and cut in two parts found ``l`` and ``r`` times among ``n``
    words, the score is 1000 * a * n / (l * r), rounded down; the weakest cut counts, and of equal
    ones the first. Ties between phrases go to the more frequent, then by the phrase itself.
    """
    phrases, totals = count_phrases(docs, min_count, text, lang)
    words = F.split("phrase", " ")
    both = with_beginnings(with_beginnings(phrases, words, "first_parts"), F.reverse(words), "last_parts")
    both = store_table(both)
    # The last entry of each list is the phrase without its last or its first word.
    inner = both.filter("size > 2").select("lang", "n", words.alias("w"), F.element_at("first_parts", -1).alias("begin"), F.element_at("last_parts", -1).alias("end"))
    part = lambda start: F.array_join(F.slice("w", start, F.size("w") - 1), " ").alias("phrase")
    covered = inner.filter("n >= begin").select("lang", part(1)).unionByName(inner.filter("n >= end").select("lang", part(2)))
    left = both.filter("size > 1").hint("merge").join(covered.hint("merge"), ["lang", "phrase"], "left_anti")
    exact = "cast(cast(1000 * n as decimal(19,0)) * cast(total as decimal(18,0)) div (cast({l} as decimal(18,0)) * cast({r} as decimal(18,0))) as bigint)"
    l, r = "first_parts[k - 1]", "last_parts[size - k - 1]"
    cuts = F.expr(f"transform(sequence(1, size - 1), k -> struct({exact.format(l=l, r=r)} as score, k as k, {l} as l, {r} as r))")
    scored = left.join(totals.withColumnRenamed("n", "total"), "lang")
    scored = scored.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    best = top_k_per_group(scored, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return collocations(load(spark, root, "documents"))
