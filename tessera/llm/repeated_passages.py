"""Removal of passages that occur more than once in a corpus, to the byte.

A passage repeats if ``length`` of its bytes in a row also start at another place, in the same text
or another one. Equal groups of a depth-limited radix sort of all suffixes are exactly these
places, but suffixes are as many as bytes. So each pass sorts by a digit that whole runs of
neighbouring suffixes share, and only runs that are still tied go on:

1. The first digit of a suffix is the smallest hash of the shorter substrings in its first
   ``length`` bytes. It depends on these bytes alone, and runs of some seventy neighbours have it in
   common. Runs whose digit occurs once are settled: nothing in them repeats.
2. The second digit is the whole text that a run spans. Runs that share it repeat completely.
3. What is left are runs at the edge of a repeated passage. Their text is fetched, one copy of each,
   and their suffixes are compared one by one, together with those of the runs they tied with.

Every count adds up within the tasks before it is shuffled. Ties are compared in bounded groups;
where more runs share a digit than a group may have, their suffixes are counted as rows.

Edge cases: a missing text counts as empty; texts shorter than ``length`` bytes have nothing to
remove. Rows that repeat id and text are copies of each other like any others. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tessera.context import store_table
from tessera.llm.common import free_name, row_key, whole_text
from tessera.sources import load

LENGTH = 200
#: Bytes of the substrings whose smallest hash is the first digit.
PART = 64
#: Suffixes that are hashed at once, and runs that are compared in one group at most.
SEGMENT, GROUP_RUNS = 1 << 20, 2_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    powers = np.full(SEGMENT + LENGTH + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substring of a text, from running sums of its bytes times powers."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[text] * _UP[: len(text)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each place."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * _DOWN[: len(self.sums) - size])


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def runs(text: np.ndarray) -> np.ndarray:
    """Runs of suffixes that share the place of their smallest hash: a row each for where they
    start and end, that hash, and the hash of all text they span."""
    found = []
    for at in range(0, len(text) - LENGTH + 1, SEGMENT):
        part = text[at : at + SEGMENT + LENGTH - 1]
        hashes = Hashes(part)
        short = hashes.all_of(PART)
        low = np.uint64((1 << 24) - 1)
        place = _smallest(short & ~low | np.arange(len(short), dtype=np.uint64), LENGTH - PART + 1) & low
        start = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        end = np.append(start[1:], len(place))
        spanned = hashes.between(start, end - 1 + LENGTH) + (end - start).astype(np.uint64)
        found.append(np.stack([(start + at).astype(np.uint64), (end + at).astype(np.uint64), short[place[start].astype(np.int64)], spanned]))
    return np.concatenate(found, axis=1) if found else np.empty((4, 0), np.uint64)


def _all_runs(texts: DataFrame) -> DataFrame:
    names = ["id_hash", "text_hash", "start", "end", "digit", "spanned"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = [runs(np.frombuffer(t.as_buffer() or b"", np.uint8)) for t in part.column(2)]
                row = pa.array(np.repeat(np.arange(len(own)), [x.shape[1] for x in own]))
                start, end, digit, spanned = np.concatenate(own, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), *map(pa.array, (start, end, digit, spanned))], names)

    return texts.mapInArrow(find, ", ".join(f"{n} bigint" for n in names))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_hash``, ``text_hash`` (see ``row_key``), ``start`` and ``end`` of repeated passages, in
    bytes. Spans of a text may overlap."""
    row = ["id_hash", "text_hash"]
    texts = docs.select(*row_key(id_column, text), whole_text(text).cast("binary").alias("text"))
    every = _all_runs(texts)
    tied = store_table(every.groupBy("digit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digit"))
    tied = store_table(every.join(tied, "digit"))

    spans = tied.groupBy("digit", "spanned").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*row, "start", "end")).alias("one"))
    spans = store_table(spans)
    whole = tied.join(spans.filter("n > 1").select("digit", "spanned"), ["digit", "spanned"], "left_semi")
    whole = whole.select(*row, "start", (F.col("end") - 1 + LENGTH).alias("end"))

    edges = spans.groupBy("digit").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("runs")).filter("least = 1 and runs > 1")
    open_runs = spans.join(edges, "digit").select("one.*", "digit", "runs", (F.col("n") == 1).alias("open"))
    by_text = open_runs.groupBy(*row).agg(F.collect_list(F.struct("start", "end", "digit", "runs", "open")).alias("own"))
    cut = F.transform("own", lambda r: F.struct(r["start"], r["digit"], r["runs"], r["open"], F.substring("text", (r["start"] + 1).cast("int"), (r["end"] - r["start"] - 1 + LENGTH).cast("int")).alias("text")))
    pieces = texts.join(by_text, row).select(*row, F.explode(cut).alias("r")).select(*row, "r.*").toDF(*row, "start", "digit", "runs", "open", "text")
    pieces = store_table(pieces)
    few = pieces.filter(F.col("runs") <= GROUP_RUNS).repartition("digit").sortWithinPartitions("digit").drop("runs")
    return whole.unionByName(_compare_groups(few)).unionByName(_compare_rows(pieces.filter(F.col("runs") > GROUP_RUNS)))


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every suffix of the runs in ``batch``: row, place in the text, and a hash of its first
    ``LENGTH`` bytes and the run's digit."""
    digits, starts = (batch.column(c).to_numpy().astype(np.int64) for c in ("digit", "start"))
    rows, places, hashes = [], [], []
    for i, text in enumerate(batch.column("text")):
        own = Hashes(np.frombuffer(text.as_buffer(), np.uint8)).all_of(LENGTH)
        rows.append(np.full(len(own), i))
        places.append(starts[i] + np.arange(len(own)))
        hashes.append(_mixed(own ^ digits[i].view(np.uint64)))
    return np.concatenate(rows), np.concatenate(places), np.concatenate(hashes)


def _compare_groups(pieces: DataFrame) -> DataFrame:
    """Repeated spans of the open runs, where all runs with one digit come one after another."""
    names = ["id_hash", "text_hash", "start", "end"]

    def repeated(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, hashes = _suffixes(part)
        _, group, times = np.unique(hashes, return_inverse=True, return_counts=True)
        hit = (times[group] > 1) & part.column("open").to_numpy(zero_copy_only=False)[rows]
        rows, places = rows[hit], places[hit]
        new = (np.diff(rows, prepend=-1) != 0) | (np.diff(places, prepend=-2) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(rows))[: len(first)] - 1
        row = pa.array(rows[first])
        return pa.RecordBatch.from_arrays([part.column("id_hash").take(row), part.column("text_hash").take(row), pa.array(places[first]), pa.array(places[last] + LENGTH)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            digits = batch.column("digit").to_numpy()
            whole = int(np.searchsorted(digits, digits[-1]))
            if whole or (held and held[-1].column("digit")[-1].as_py() != digits[0]):
                yield repeated(_joined([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield repeated(_joined(held))

    return pieces.mapInArrow(compare, ", ".join(f"{n} bigint" for n in names))


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _compare_rows(pieces: DataFrame) -> DataFrame:
    """The same for digits with any number of runs: one row per suffix, counted by its hash."""
    names = ["id_hash", "text_hash", "start", "open", "hash"]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows, places, hashes = _suffixes(part)
                row = pa.array(rows)
                yield pa.RecordBatch.from_arrays([part.column("id_hash").take(row), part.column("text_hash").take(row), pa.array(places), part.column("open").take(row), pa.array(hashes.view(np.int64))], names)

    suffixes = pieces.mapInArrow(explode, "id_hash bigint, text_hash bigint, start bigint, open boolean, hash bigint")
    repeated = suffixes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    return suffixes.filter("open").join(repeated, "hash", "left_semi").select("id_hash", "text_hash", "start", (F.col("start") + LENGTH).alias("end"))


def merge(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist(), strict=True))


Result = Callable[[bytes, bytes, list[tuple[int, int]]], tuple]


def remove_repeats(docs: DataFrame, fields: str = "text string, n_removed bigint", result: Result | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with what ``result`` makes of each text, instead of the text.

    By default that is the rest of the text (characters cut in half are dropped) and the number of
    removed bytes. ``fields`` names and types the new columns; ``result`` gets the bytes of a text,
    what is left of them, and the removed spans.
    """
    result = result or (lambda whole, kept, _: (kept.decode("utf-8", "ignore"), len(whole) - len(kept)))
    names = [free_name(docs, "id_hash"), free_name(docs, "text_hash")]
    spans_name = free_name(docs, "spans")
    spans = repeated_spans(docs, id_column, text).toDF(*names, "start", "end")
    spans = spans.groupBy(*names).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_name))
    others = [c for c in docs.columns if c != text]
    added = StructType.fromDDL(fields)
    keyed = docs.withColumns(dict(zip(names, row_key(id_column, text), strict=True)) | {text: whole_text(text).cast("binary")})
    joined = keyed.join(spans, names, "left").select(*others, text, F.col(f"{spans_name}.start").alias("_starts"), F.col(f"{spans_name}.end").alias("_ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole, starts, ends in zip(*(batch.column(i) for i in range(len(others), len(others) + 3)), strict=True):
                whole = whole.as_py()
                spans = merge(starts.values.to_numpy(), ends.values.to_numpy()) if starts.is_valid else []
                edges = [0, *(x for span in spans for x in span), len(whole)]
                kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append(result(whole, kept, spans))
            new = [pa.array([r[i] for r in rows], to_arrow_type(f.dataType)) for i, f in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *new], [*others, *added.names])

    return joined.mapInArrow(cut, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text), fields]))


def removal_digest(whole: bytes, kept: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, str]:
    return len(whole), len(whole) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that occur elsewhere."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", removal_digest)
