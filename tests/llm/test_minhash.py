"""Near duplicates by MinHash against a comparison of all pairs of texts."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import minhash
from tests.llm.texts import odd_documents


def all_pairs(rows, size=5, percent=85):
    """``(id, set size, smallest id of the group)`` of every row, as a multiset."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group, strict=True) if g == h and r[0] is not None), default=None) for g in group}
    return collections.Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group, strict=True))


def found(docs, **options):
    return collections.Counter((r.id, r.n_shingles, r["first"].id) for r in minhash.find_alike(docs, **options).collect())


def test_groups_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert found(docs) == all_pairs([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("block", [500, 3])
def test_links_that_bypass_the_first_text_of_a_bucket(spark, monkeypatch, block):
    # Two families made up for the test share a long passage, so they meet in buckets, but only the
    # members of one family are alike.
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    rng = np.random.default_rng(1)
    draw = lambda n: list(rng.choice([f"w{i}" for i in range(5000)], n))
    shared, rows = draw(300), []
    for _ in range(4):
        own = draw(100)
        for cut in range(6):
            rows.append((len(rows), " ".join(shared + own[:cut * 9] + own[cut * 9 + 4 :])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = all_pairs(rows)
    assert len({first for _, _, first in want}) == 4
    assert found(docs) == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    star = spark.range(1001, 1400).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    got = {r.node: r.component for r in minhash.star_components(chain.unionByName(star)).collect()}
    assert got == {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1400)}


def test_empty_table(spark):
    assert minhash.find_alike(odd_documents(spark).limit(0)).count() == 0
