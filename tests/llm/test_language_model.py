"""Scoring with a shared table of weights, on texts made up for the test."""

from __future__ import annotations

import re

import numpy as np
from pyspark import SparkContext, SparkFiles

from tessera.context import store_table
from tessera.llm import language_model


def test_the_table_of_weights_is_not_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b a"), (3, None)], "doc_id long, text string")
    counts = store_table(language_model.count_words(docs))
    vocabulary = language_model.build_vocabulary(counts)
    sent, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(value) or broadcast(self, value))

    def scores(weights):
        return {r.doc_id: r.score for r in language_model.score_texts(docs, counts, vocabulary, weights).collect()}

    weights = np.zeros((language_model.LEAST_ROWS, language_model.CLASSES), np.float32)
    plain = scores(weights)
    weights[:, 0] = 1.0
    assert all(abs(plain[i] - score) > 1e-6 for i, score in scores(weights).items())
    assert len(sent) == 2 and all(isinstance(value, language_model.Vocabulary) for value in sent)


def test_the_shared_table_takes_half_the_disk_and_keeps_the_weights(spark):
    weights = np.random.default_rng(1).normal(0, 2, (4096, language_model.CLASSES)).astype(np.float32)
    name, unit = language_model.share_table(spark, weights)
    stored = np.load(SparkFiles.get(name))
    assert stored.nbytes * 2 == weights.nbytes
    assert np.abs(stored * unit - weights).max() <= np.abs(weights).max() / 65_000
    assert not np.load(SparkFiles.get(language_model.share_table(spark, np.zeros_like(weights))[0])).any()


class _Counted(np.ndarray):
    """A table that counts how many rows are taken from it at once, call by call."""

    taken: list[int] = []

    def take(self, rows, axis=None, **options):
        self.taken.append(np.size(rows))
        return np.asarray(self).take(rows, axis=axis, **options)


def test_a_gradient_step_reads_the_table_once_and_adds_up_repeated_rows():
    rng = np.random.default_rng(3)
    start = rng.normal(0, 1, (64, language_model.CLASSES)).astype(np.float32)
    features, outcomes = rng.integers(0, 64, (3, 40)), rng.integers(0, language_model.CLASSES, 40)
    features[:, :12] = 5
    _Counted.taken.clear()
    learner = language_model.Learner(start.copy().view(_Counted))
    learner.learn(features, np.zeros((40, language_model.CLASSES), np.float32), outcomes)
    assert _Counted.taken == [features.size]

    chances = np.exp(start[features].sum(axis=0, dtype=np.float64))
    error = np.eye(language_model.CLASSES)[outcomes] - chances / chances.sum(axis=1, keepdims=True)
    for row in range(64):
        expected, steps = start[row].astype(np.float64), 1e-3
        for own in features:
            slope = error[own == row].sum(axis=0)
            steps += (slope**2).mean()
            expected = expected + 0.5 * slope / np.sqrt(steps)
        np.testing.assert_allclose(np.asarray(learner.weights)[row], expected, atol=1e-4)
        assert learner.seen[row] == (features == row).sum()


def test_rare_words_are_counted_within_their_text(spark):
    docs = spark.createDataFrame([(1, "a b a c"), (2, "d d d b"), (3, None)], "doc_id long, text string")
    counts = store_table(language_model.count_words(docs.filter("doc_id = 1")))
    vocabulary = language_model.build_vocabulary(counts, known=1)
    weights = np.zeros((language_model.LEAST_ROWS, language_model.CLASSES), np.float32)
    got = language_model.score_texts(docs, counts, vocabulary, weights)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in got.collect()} == {1: (5, 5), 2: (5, 2), 3: (1, 1)}
    # Only the words themselves and the rows are shuffled, not each pair of them.
    assert not re.search(r"hashpartitioning\(_row#\w+, word#", got._jdf.queryExecution().toString())
