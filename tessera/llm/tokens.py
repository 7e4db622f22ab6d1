"""Byte-level BPE: encoding of whole texts to token ids, and decoding back to their bytes.

Merges never cross the pieces that the split pattern cuts a text into, so a text may be encoded
piece by piece. Texts of ordinary length are encoded where they lie. Longer ones are cut into
overlapping chunks that are split and encoded in parallel. A chunk that starts in the middle of a
piece soon falls into step with its predecessor; from the first boundary on which both agree, the
later chunk takes over. If they never agree within the overlap (one piece may be longer than
that), the text is split anew from the last sure boundary.

Edge cases: a missing text counts as empty, and an empty text has no ids. Rows with missing or
repeated ids are encoded one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tessera.llm.common import free_name, whole_text
from tessera.sources import load

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points per chunk, and by how many a chunk reaches into the next.
CHUNK, OVERLAP = 1 << 16, 1 << 10


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


class Codec:
    """Encoder and decoder for the content of a rank file; rebuilt once per Python worker."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    def encode(self, text: str) -> list[int]:
        return _codec(self.ranks).encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return _codec(self.ranks).decode_bytes(ids)


def split_chunk(text: str, start: int, last: bool) -> list[tuple[int, int]]:
    """Pieces (from, to) of a chunk that begins at ``start``, as positions in the whole text.

    A piece that reaches the end of the chunk may go on behind it, and one that stops just before
    depends on the character there; only the last chunk keeps such pieces.
    """
    spans = [m.span() for m in regex.finditer(SPLIT_PATTERN, text)]
    return [(start + a, start + b) for a, b in spans if last or b < len(text)]


def stitch(chunks: list[tuple[int, str, list[tuple[int, int]]]]) -> list[tuple[int, int]]:
    """Pieces of the whole text from those of its chunks (start, text, pieces), in order."""
    done: list[tuple[int, int]] = list(chunks[0][2])
    tail_start, tail = chunks[0][0], chunks[0][1]
    for k, (start, text, spans) in enumerate(chunks[1:], 1):
        known = {a: i for i, (a, _) in enumerate(done) if a >= start} | ({done[-1][1]: len(done)} if done else {tail_start: 0})
        meet = next((i for i, (a, _) in enumerate(spans) if a in known), None)
        if meet is None:
            sure = done[-1][1] if done else tail_start
            tail, tail_start = tail[sure - tail_start :] + text[tail_start + len(tail) - start :], sure
            done += split_chunk(tail, sure, k == len(chunks) - 1)
        else:
            del done[known[spans[meet][0]] :]
            done += spans[meet:]
            tail_start, tail = start, text
    return done


def encode_texts(docs: DataFrame, ranks: bytes, fields: str = "ids array<int>", result: Callable[[list[int], Codec], tuple] | None = None, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus what ``result`` makes of each text's ids.

    By default that is the list of ids. ``fields`` names and types the new columns; ``result`` gets
    the ids and the codec and returns their values. It runs where the ids are, so a caller who
    needs a digest or a count doesn't move the ids themselves.
    """
    result = result or (lambda ids, _: (ids,))
    codec = Codec(ranks)
    others = [c for c in docs.columns if c != text]
    added = StructType.fromDDL(fields).names
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text), fields])
    arrow_types = [to_arrow_type(f.dataType) for f in StructType.fromDDL(fields)]
    body = docs.withColumn(text, whole_text(text))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [result(codec.encode(t.as_py()), codec) for t in batch.column(text)]
            new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(arrow_types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new], [*others, *added])

    short = body.filter(F.char_length(text) <= CHUNK + OVERLAP).mapInArrow(whole, schema)

    row, start = free_name(docs, "_row"), free_name(docs, "_start")
    long = body.filter(F.char_length(text) > CHUNK + OVERLAP).withColumn(row, F.monotonically_increasing_id())
    chunks = long.withColumn(start, F.explode(F.sequence(F.lit(0), F.char_length(text) - 1, F.lit(CHUNK))))
    total = free_name(docs, "_total")
    chunks = chunks.withColumn(total, F.char_length(text)).withColumn(text, F.substring(text, F.col(start) + 1, F.lit(CHUNK + OVERLAP)))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            spans = [split_chunk(t, s, s + len(t) >= n) for t, s, n in zip(part[text], part[start], part[total], strict=True)]
            ids = [[codec.encode(t[a - s : b - s]) for a, b in own] for t, s, own in zip(part[text], part[start], spans, strict=True)]
            part["_spans"] = [np.array(x, np.int64).tobytes() for x in spans]
            part["_counts"] = [np.array([len(y) for y in x], np.int32).tobytes() for x in ids]
            part["_ids"] = [np.array([z for y in x for z in y], np.int32).tobytes() for x in ids]
            yield part

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(start)
        spans = [list(map(tuple, np.frombuffer(x, np.int64).reshape(-1, 2).tolist())) for x in part["_spans"]]
        encoded: dict[tuple[int, int], list[int]] = {}
        for own, counts, ids in zip(spans, part["_counts"], part["_ids"], strict=True):
            ends = np.cumsum(np.frombuffer(counts, np.int32))
            encoded.update(zip(own, (x.tolist() for x in np.split(np.frombuffer(ids, np.int32), ends[:-1])), strict=True) if own else ())
        texts, starts = list(part[text]), list(part[start])
        whole_spans = stitch(list(zip(starts, texts, spans, strict=True)))
        if missing := [x for x in whole_spans if x not in encoded]:
            body = "".join(t[:CHUNK] for t in texts[:-1]) + texts[-1]
            encoded.update((x, codec.encode(body[x[0] : x[1]])) for x in missing)
        values = result([i for x in whole_spans for i in encoded[x]], codec)
        return part.iloc[:1][others].assign(**{n: [v] for n, v in zip(added, values, strict=True)})

    between = f"{schema_of(chunks)}, _spans binary, _counts binary, _ids binary"
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, row, start).mapInPandas(pieces, between)
    return short.unionByName(spread.groupBy(row).applyInPandas(joined, schema))


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def id_digests(ids: list[int], codec: Codec) -> tuple[int, str, str]:
    """Number of ids, SHA-256 of the ids as decimals joined by commas, and of the decoded bytes."""
    sha = lambda b: hashlib.sha256(b).hexdigest()
    return len(ids), sha(",".join(map(str, ids)).encode()), sha(codec.decode(ids))


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """Content of a rank file in the tokenizer folder (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    return encode_texts(docs, read_ranks(), "n_tokens bigint, ids_sha256 string, decoded_sha256 string", id_digests)
