"""Weighing of quality rules on votes made up for the test, and the base counts against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import quality_rules
from tests.llm.texts import odd_documents


def test_a_noisy_rule_is_outvoted(spark):
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.9

    def detector(found):
        """Votes "bad" on its share of the bad documents, else "good" or not at all."""
        return np.where(~good & (rng.random(5000) < found), 0, np.where(rng.random(5000) < 0.9, 1, None))

    noisy = np.where(rng.random(5000) < 0.2, 0, 1)
    rows = [(bool(g), *(None if v is None else int(v) for v in votes)) for g, *votes in zip(good, detector(0.9), detector(0.8), detector(0.7), noisy, strict=True)]
    ballots = spark.createDataFrame(rows, "good boolean, a int, b int, c int, noisy int")
    names = ballots.columns[1:]
    model = quality_rules.fit_rules(ballots.select(*names), names)
    assert model.on_good["noisy"][0] == pytest.approx(0.2, abs=0.03)
    assert model.on_good["a"][0] < 0.02 and model.on_bad["a"][0] > 0.8
    judged = ballots.withColumn("kept", model.probability({n: F.col(n) for n in names}) >= 0.5)
    assert judged.filter("good and noisy = 0 and not kept").count() == 0
    assert judged.filter("good = kept").count() > 0.98 * len(rows)


def test_counts_against_plain_python(spark):
    docs = odd_documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
