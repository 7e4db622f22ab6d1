"""Made-up document tables for the tests of the corpus operators."""

from __future__ import annotations

import numpy as np

DOCS = "doc_id long, text string, lang string, source string, kept string, size int"


def odd_documents(spark):
    """Copies, near copies, empty, missing and very long texts, missing ids, a repeated row, and
    columns named like ones that the operators use themselves."""
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(4000)]
    base = list(rng.choice(words, 200))
    near = lambda cuts: " ".join(w for i, w in enumerate(base) if i not in cuts)
    texts = [" ".join(base), near([3]), near([3, 60]), near([3, 60, 120]), near([3, 60, 120, 180]), near(range(20, 60))]
    texts += [" ".join(base).upper(), "one two", "ONE\ttwo\n", "", None, " \t\n", "same same same. " * 300, "Ł" + "😀 é" * 9, " ".join(rng.choice(words, 30_000))]
    texts += [" ".join(rng.choice(words[:40], 60)) for _ in range(30)]
    rows = [(i, t, (None, "en", "de")[i % 3], "s", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, texts[1], None, None, None, None), (None, texts[20], None, None, None, None)], DOCS)
