"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from tessera.llm import phrases
from tests.llm.texts import odd_documents


def counted(rows, least, top):
    """``(lang, rank, phrase, a, l, r, n, score)``, from the definition."""
    times, words = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            times.update((lang or "und", tuple(own[i : i + k])) for k in range(1, 6) for i in range(len(own) - k + 1))
    candidates = {key: a for key, a in times.items() if a >= least and len(key[1]) > 1}
    inside = {(g, w[i:j]) for (g, w), a in candidates.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and a >= times[g, w[i:j]]}
    ranked = collections.defaultdict(list)
    for (g, w), a in candidates.items():
        if (g, w) not in inside:
            score, k = min((1000 * a * words[g] // (times[g, w[:k]] * times[g, w[k:]]), k) for k in range(1, len(w)))
            ranked[g].append((-score, -a, " ".join(w), times[g, w[:k]], times[g, w[k:]], words[g]))
    return sorted((g, i + 1, p, -a, l, r, n, -s) for g, own in ranked.items() for i, (s, a, p, l, r, n) in enumerate(sorted(own)[:top]))


@pytest.fixture()
def many_ranges(spark):
    """Keep all partitions, so that the sorted streams are cut in many places."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("block", [1 << 25, 2000])
def test_collocations_of_odd_documents(spark, many_ranges, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    docs = odd_documents(spark)
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count=3, top=50).collect())
    assert got == counted([(r.lang, r.text) for r in docs.collect()], 3, 50)


def test_repeated_words_and_a_phrase_that_only_stands_inside_another(spark):
    rng = np.random.default_rng(0)
    texts = ["la la la la, new york city hall; new york\tcity hall! " + " ".join(rng.choice(list("abcd"), 30)) for _ in range(20)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    got = {r.phrase: r for r in phrases.collocations(docs, min_count=20).collect()}
    assert "new york city hall" in got and "new york" not in got and "york city hall" not in got
    assert (got["la la"].a, got["la la"].l) == (60, 80)
    assert sorted(tuple(r) for r in got.values()) == counted([("en", t) for t in texts], 20, 2000)


def test_empty_table(spark):
    assert phrases.collocations(odd_documents(spark).limit(0)).count() == 0
