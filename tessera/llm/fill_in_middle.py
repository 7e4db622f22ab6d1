"""Fill-in-the-middle training texts: a span is cut out of a document and moved to its end.

A text is a sequence of units, each a run of ASCII letters or any other single character. Two
ranks, drawn from a digest of the document's id, divide the units into prefix, middle and suffix.
The ranks count units while the text is cut at code points, so the units lie in a skip list whose
links carry both widths: going down its express lanes by the units passed gives the code points
passed, whatever the length of the text.

The same id always gives the same cuts, so a lost task changes nothing. Most texts take the form
``psm`` (prefix, suffix, middle), some ``spm`` (suffix first), and some stay ``plain``, as do empty
texts and those that contain one of the markers; so the original can always be put together again.

Edge cases: a missing text counts as empty. A missing id counts as the empty text, so such rows share
their draws. Repeated rows are transformed alike. An empty table gives an empty result. New columns
replace no existing one: a name that the table already has raises an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import free_name, whole_text
from tessera.sources import load

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
ADDED = "form string, n_units bigint, prefix_chars bigint, middle_chars bigint, transformed string"


@dataclass(frozen=True)
class Rates:
    """Percentages of texts that stay plain, and of the others that put the suffix first."""

    plain: int = 10
    suffix_first: int = 20
    seed: int = 1


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a run of ASCII letters, or one other character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = ((points | 32) >= 97) & ((points | 32) <= 122)
    starts = np.flatnonzero(~(letter & np.concatenate([[False], letter[:-1]])))
    return np.diff(starts, append=len(points))


class SkipList:
    """A fixed sequence with widths, searched by rank.

    Every node stands in the lowest lane; each lane above holds about a quarter of the nodes of
    the one below. A link carries how many nodes and how many code points it passes.
    """

    def __init__(self, widths: np.ndarray, seed: int = 0):
        self.size = len(widths)
        heights = np.random.default_rng(seed).geometric(0.75, self.size)
        ends = np.concatenate([[0], np.cumsum(widths)])
        nodes, self.lanes = np.arange(self.size), []
        while len(nodes):
            # The head stands before the first node, so a lane's first link may pass several nodes.
            stops = np.concatenate([[0], nodes + 1])
            down = stops if not self.lanes else np.searchsorted(below, stops)
            self.lanes.append((np.diff(stops), np.diff(ends[stops]), down))
            below, nodes = stops, nodes[heights[nodes] > len(self.lanes)]

    def points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` nodes."""
        at = passed = points = 0
        for level in range(len(self.lanes) - 1, -1, -1):
            units, widths, down = self.lanes[level]
            while at < len(units) and passed + units[at] <= rank:
                passed, points, at = passed + int(units[at]), points + int(widths[at]), at + 1
            at = int(down[at]) if level else at
        return points


def rearrange(text: str, key: str, rates: Rates) -> tuple[str, int, int | None, int | None, str]:
    """Form, units, code points of prefix and middle, and the new text."""
    widths = unit_widths(text)
    digest = hashlib.sha256(f"{rates.seed}:{key}".encode()).digest()
    one, two, form, order = (int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))
    if not text or form % 100 >= 100 - rates.plain or any(m in text for m in MARKERS):
        return "plain", len(widths), None, None, text
    units = SkipList(widths, one)
    a, b = (units.points_before(rank) for rank in sorted((one % (len(widths) + 1), two % (len(widths) + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < rates.suffix_first:
        return "spm", len(widths), a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", len(widths), a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text: str = "text", rates: Rates = Rates()) -> DataFrame:
    """``docs`` with ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``transformed``.

    ``text`` keeps the original. The two widths are NULL for plain texts.
    """
    added = [part.split()[0] for part in ADDED.split(", ")]
    if clash := {c.lower() for c in docs.columns} & set(added):
        raise ValueError(f"the table already has {sorted(clash)}")
    kept, key, body = docs.columns, free_name(docs, "_key"), free_name(docs, "_body")
    rows = docs.withColumns({key: F.coalesce(F.col(id_column).cast("string"), F.lit("")), body: whole_text(text)})
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), ADDED])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [rearrange(t.as_py(), k.as_py(), rates) for t, k in zip(batch.column(body), batch.column(key), strict=True)]
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            new = [pa.array([row[i] for row in done], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *added])

    return rows.mapInArrow(transform, schema)


def restored(transformed: str | Column = "transformed", form: str | Column = "form") -> Column:
    """The original text, from a transformed one and its form."""
    value, form = (F.col(c) if isinstance(c, str) else c for c in (transformed, form))
    parts = F.split(value, "|".join(MARKERS))
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*(F.get(parts, i) for i in places)) for name, places in order.items()}
    return F.when(form == "plain", value).when(form == "psm", whole["psm"]).when(form == "spm", whole["spm"])


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus: form and cuts, and digests of the new and of the restored text."""
    done = fill_in_middle(load(spark, root, "documents").select("doc_id", "text"))
    digest = lambda c: F.sha2(c, 256)
    return done.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("transformed")).alias("output_sha256"),
        digest(restored()).alias("restored_sha256"),
    )
