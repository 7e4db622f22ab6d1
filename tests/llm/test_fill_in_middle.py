"""Fill-in-the-middle texts: cuts against plain slicing of the units, and the way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle as fim
from tests.llm.texts import odd_documents


def test_skip_list_finds_every_rank():
    widths = np.random.default_rng(0).integers(1, 9, 700)
    units = fim.SkipList(widths, seed=3)
    assert len(units.lanes) > 2
    assert [units.points_before(r) for r in range(701)] == [int(widths[:r].sum()) for r in range(701)]
    assert fim.SkipList(widths[:0]).points_before(0) == 0


def test_texts_are_cut_at_the_drawn_units_and_come_back(spark):
    docs = odd_documents(spark).withColumn("text", F.when(F.col("doc_id") == 20, "a <S> b").otherwise(F.col("text")))
    rows = fim.fill_in_middle(docs).withColumn("back", fim.restored()).collect()
    assert len(rows) == docs.count()
    forms = set()
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        draws = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, form, order = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        plain = not text or "<S>" in text or form % 100 >= 90
        want = text if plain else f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.n_units, r.transformed, r.back) == (len(units), want, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_empty_table_and_taken_column_name(spark):
    docs = odd_documents(spark)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="form"):
        fim.fill_in_middle(docs.withColumn("Form", F.lit(1)))
