"""Packing of tokenised documents into sequences of bounded length, by a grouping genetic algorithm.

Documents are tokenised where they lie and cut only if they are longer than a sequence. From then
on only lengths matter. Pieces are dealt by hash into groups of bounded size. Each group is first
packed best-fit in order of falling length. Where that takes as many sequences as the total length
needs at least, it cannot be improved. The other groups evolve on several islands side by side:
crossover puts well-filled sequences of one parent whole into the other, removes the pieces that
are then there twice, and best-fits those that lost their place. Between epochs, each island's
best packing moves on to the next island.

Edge cases: a missing text counts as empty and makes a piece of its end token alone. Missing and
repeated ids are allowed: each row is packed for itself. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.context import store_table
from tessera.llm.common import whole_text
from tessera.sources import load

CAPACITY = 4096
END = 1
#: Pieces that one group has on average.
GROUP_PIECES = 20_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 3, 12, 6
#: How the tokenizer divides a word.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: In words without the characters of ``MIXED``, parts are letters and the marks between them.
MARKS = re.compile(r"[^\w\s]+")
MIXED = r"['_\d\x1c-\x1f\x{85}\x{a0}\x{b2}\x{b3}\x{b9}\x{bc}-\x{be}]"
NOT_LATIN = r"[^\x00-\x{12f}]"
#: Bytes of text that are encoded together.
TOGETHER = 16 << 20


class WordEncoder:
    """Ids of texts from a tokenizer that lowers case, drops blanks and marks the ends of words.

    Nothing merges across blanks, so each distinct word of a batch is encoded once. The
    tokenizer's merges run on a list of words in which every part is followed by a space, which
    stands for the end mark. Words with characters outside the Latin blocks, for which lower case
    and composed forms have special rules, go through the tokenizer itself, which is slower.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None

    def __reduce__(self):
        return WordEncoder, (self.definition,)

    def load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = True
        printable = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        as_bytes = lambda token: bytes(letters[c] for c in token.removesuffix("</w>")) + b" " * token.endswith("</w>")
        ranks = {as_bytes(token): i for token, i in json.loads(self.definition)["model"]["vocab"].items()}
        self.merges = tiktoken.Encoding("words", pat_str="[^ \n]+[ \n]", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(len(ranks), bool)
        self.closes[[i for token, i in ranks.items() if token.endswith(b" ")]] = True

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words one after another, and where each word's ids begin and end."""
        odd = pc.match_substring_regex(words, NOT_LATIN).to_numpy(zero_copy_only=False)
        mixed = pc.match_substring_regex(words, MIXED).to_numpy(zero_copy_only=False) & ~odd
        plain = ~mixed & ~odd
        pick = lambda mask: words.filter(pa.array(mask)).to_pylist()
        lines = [MARKS.sub(r" \g<0> ", "\n".join(pick(plain)).lower())] if plain.any() else []
        lines += [" ".join(WORD_PARTS.findall(w.lower())) for w in pick(mixed)]
        text = " \n".join(["\n".join(lines).replace("\n", " \n"), ""])
        data = np.frombuffer(text.encode(), np.uint8)
        blank = (data == 32) | (data == 10)
        part_ends = np.flatnonzero(blank[1:] & ~blank[:-1])
        parts = np.searchsorted(part_ends, np.flatnonzero(data == 10))
        ids = np.array(self.merges.encode_to_numpy(text.replace("\n", " "), disallowed_special=()), "<u4")
        ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)[parts]
        bounds = np.zeros((2, len(words)), np.int64)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(mixed)])
        bounds[:, order] = np.append(0, ends[:-1])[: len(order)], ends[: len(order)]
        if odd.any():
            found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(pick(odd), add_special_tokens=False)]
            after = len(ids) + np.cumsum([len(x) for x in found])
            bounds[:, odd] = after - [len(x) for x in found], after
            ids = np.concatenate([ids, *found])
        return ids, bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids end."""
        if self.tokenizer is None:
            self.load()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, (start, end) = self.encode_words(words.dictionary)
        own = words.indices.to_numpy()
        lengths = (end - start)[own]
        after = np.append(0, np.cumsum(lengths))
        at = np.repeat(start[own] - after[:-1], lengths) + np.arange(after[-1])
        return ids[at], after[np.cumsum(pc.list_value_length(split).to_numpy())]


def cut_into_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    encoder = WordEncoder(definition)
    rows = docs.select(F.col(id_column), whole_text(text).alias("_text"))
    names = [id_column, "piece", "start", "length", "ids_crc32"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            steps = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=-1)).tolist() if batch.num_rows else []
            for first, last in zip(steps, [*steps[1:], batch.num_rows], strict=True):
                part = batch.slice(first, last - first)
                ids, ends = encoder.encode(part.column(1))
                row, piece, start, length, crc = [], [], [], [], []
                for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(END))
                    for k, at in enumerate(range(0, len(own), capacity)):
                        data = own[at : at + capacity]
                        for column, v in zip((row, piece, start, length, crc), (i, k, at, len(data), zlib.crc32(data)), strict=True):
                            column.append(v)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))], names)

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(pieces, f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, items: list[int], bins: list[list[int]], free: list[int], capacity: int) -> None:
    """Put each item into the fullest bin that has room for it, or into a new one."""
    open_bins = sorted((f, b) for b, f in enumerate(free) if f)
    for i in items:
        need = int(lengths[i])
        at = bisect_left(open_bins, (need, -1))
        if at < len(open_bins):
            room, b = open_bins.pop(at)
        else:
            room, b = capacity, len(bins)
            bins.append([])
            free.append(capacity)
        bins[b].append(i)
        free[b] = room - need
        if free[b]:
            insort(open_bins, (free[b], b))


def falling(lengths: np.ndarray, items: np.ndarray) -> list[int]:
    return items[np.argsort(-lengths[items], kind="stable")].tolist()


def cross(lengths: np.ndarray, first: list[list[int]], second: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """A child of two packings: the second, with some of the first's best-filled bins whole."""
    fill = np.array([lengths[b].sum() for b in first])
    best = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    taken = rng.choice(best, max(1, len(best) // 2), replace=False)
    bins = [first[b] for b in taken]
    inside = np.zeros(len(lengths), bool)
    inside[[i for b in bins for i in b]] = True
    whole = [b for b in second if not inside[b].any()]
    bins = [list(b) for b in bins + whole]
    placed = np.zeros(len(lengths), bool)
    placed[[i for b in bins for i in b]] = True
    free = [capacity - int(lengths[b].sum()) for b in bins]
    best_fit(lengths, falling(lengths, np.flatnonzero(~placed)), bins, free, capacity)
    return bins


def worth(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first; then fuller full bins, which leave the free space in one place."""
    return -len(bins), float(np.mean([(lengths[b].sum() / capacity) ** 2 for b in bins]))


def evolve(lengths: np.ndarray, population: list[list[list[int]]], capacity: int, seed: list[int]) -> list[list[int]]:
    """The best packing after some generations, starting from those given."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    while len(population) < POPULATION:
        bins: list[list[int]] = []
        noisy = np.argsort(-lengths * rng.uniform(0.7, 1.3, len(lengths)), kind="stable")
        best_fit(lengths, noisy.tolist(), bins, [], capacity)
        population.append(bins)
    for _ in range(GENERATIONS):
        population.sort(key=lambda b: worth(lengths, b, capacity), reverse=True)
        if len(population[0]) == least:
            break
        a, b = rng.choice(min(4, len(population)), 2, replace=False)
        population[-1] = cross(lengths, population[a], population[b], capacity, rng)
    return max(population, key=lambda b: worth(lengths, b, capacity))


def _as_bins(numbers: pd.Series) -> list[list[int]]:
    order = np.argsort(numbers.to_numpy(), kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers.to_numpy()[order])) + 1)]


def _with_bins(part: pd.DataFrame, bins: list[list[int]], capacity: int, full: float = 0.0) -> pd.DataFrame:
    """``part`` with each piece's bin, the number of bins above the least possible, and whether
    the piece is in the emptiest bin or in one filled to less than the share ``full``."""
    lengths, numbers = part["length"].to_numpy(), np.empty(len(part), np.int64)
    for b, items in enumerate(bins):
        numbers[items] = b
    fill = np.array([lengths[b].sum() for b in bins])
    loose = fill < full * capacity
    loose[fill.argmin()] = True
    return part.assign(_bin=numbers, _extra=len(bins) - -(-int(lengths.sum()) // capacity), _loose=loose[numbers])


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, level: int = 0) -> DataFrame:
    """``pieces`` (with a column ``length`` of at most ``capacity``) plus ``sequence_id`` and ``offset``.

    The emptiest sequences of each group are opened again, and their pieces are packed together
    with those of the other groups, at the next ``level``; so the groups leave one part-filled
    sequence in all, not one each. Every group with more sequences than its total length needs evolves.
    """
    names = pieces.columns
    count = pieces.count()
    groups = max(1, count // group_pieces)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    full = 0.0 if level else 0.98

    def first_packing(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(names, ignore_index=True)
        lengths, bins = part["length"].to_numpy(), []
        best_fit(lengths, falling(lengths, np.arange(len(part))), bins, [], capacity)
        part["_item"], part["_island"] = np.arange(len(part)), 0
        return _with_bins(part, bins, capacity, full)

    packed = store_table(dealt.groupBy("_group").applyInPandas(first_packing, f"{schema}, _item bigint, _island int, _bin bigint, _extra bigint, _loose boolean"))
    open_groups = packed.filter("_extra > 0")
    if not open_groups.isEmpty():
        packed = packed.filter("_extra <= 0").unionByName(_evolve_groups(open_groups, capacity, full))

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_bin", "_item"], ignore_index=True)
        before = part["length"].cumsum() - part["length"]
        part["offset"] = before - before.groupby(part["_bin"]).transform("first")
        part["sequence_id"] = (level << 56) + part["_group"] * (1 << 24) + part["_bin"]
        return part[[*names, "sequence_id", "offset"]]

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done = packed if groups == 1 else packed.filter("not _loose")
    placed = done.groupBy("_group").applyInPandas(place, f"{out}, sequence_id bigint, offset bigint")
    if groups == 1:
        return placed
    return placed.unionByName(pack(store_table(packed.filter("_loose").select(names)), capacity, group_pieces, level + 1))


def _evolve_groups(packed: DataFrame, capacity: int, full: float = 0.0) -> DataFrame:
    """Evolve the packings of groups on islands; per group the best one comes back."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in packed.schema)
    start = packed.withColumn("_island", F.explode(F.array(*(F.lit(i) for i in range(ISLANDS)))))
    current = start.withColumn("_from", F.col("_island"))

    def live(part: pd.DataFrame) -> pd.DataFrame:
        settlers = [p.sort_values("_item", ignore_index=True) for _, p in part.groupby("_from")]
        own, lengths = settlers[0].copy(), settlers[0]["length"].to_numpy()
        found = [_as_bins(p["_bin"]) for p in settlers]
        seed = [int(own["_group"][0]), int(own["_island"][0]), len(found), len(found[0])]
        return _with_bins(own.drop(columns="_from"), evolve(lengths, found, capacity, seed), capacity, full)

    for epoch in range(EPOCHS):
        current = store_table(current.groupBy("_group", "_island").applyInPandas(live, schema))
        if epoch < EPOCHS - 1:
            moved = current.withColumn("_from", F.col("_island")).withColumn("_island", (F.col("_island") + 1) % ISLANDS)
            current = current.withColumn("_from", F.col("_island")).unionByName(moved)
    best = current.groupBy("_group").agg(F.min(F.struct("_extra", "_island")).alias("b")).select("_group", F.col("b._island").alias("_island"))
    return current.join(best, ["_group", "_island"]).select(packed.columns)


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from the tokenizer folder (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, definition: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every piece of every document: its sequence and the offset there."""
    return pack(store_table(cut_into_pieces(docs, definition or read_definition(), CAPACITY, id_column, text)))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 4096 tokens from all documents of the corpus."""
    return pack_documents(load(spark, root, "documents"))
