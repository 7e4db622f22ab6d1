"""Log probability of texts under a maximum-entropy language model.

Words are counted over all training texts. In the order of their spelling they are divided into
classes of similar weight, so that a class holds words that begin alike. The probability of a word
is that of its class in its context, times that of the word within its class in the same context.
A class has too many words for one sum, so the word is found in two steps: first a group of words
of similar frequency, then the word in it. Each step is a softmax over hashed features of the
context: the word before, the one before that (a skip feature) and the two together. Without
features a step gives the shares by count, and the weights say how a context departs from them.
Words too rare to have weights are one group of their class and share its probability by count.

Tasks train the weights side by side by stochastic gradient steps over all training texts, and
their weights are averaged, feature by feature.

Tasks know the counts of a bounded number of frequent words. The other words of a text are few and
get their counts by a join, so the list of all words is never sent to the tasks.

Edge cases: a missing text counts as empty; every text has an end token, so an empty one has one.
A word without a training count has the probability of an unseen word. Rows with missing or
repeated ids are scored one by one. An empty table gives an empty result; without training texts
every word is unseen.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import store_table
from tessera.llm.common import in_fold, whole_text
from tessera.sources import load

#: Words known by number.
KNOWN_WORDS = 200_000
#: Distinct training words for each row of the feature table at most, and the least number of rows.
WORDS_PER_ROW, LEAST_ROWS = 8, 1 << 14
#: Outcomes of each step: classes, groups of a class (the last one for rare words), words of a group.
CLASSES = 64
#: Tasks that train side by side at most, tokens that each has for a row of the table at least, and
#: tokens per gradient step.
LEARNERS, TOKENS_PER_ROW, BATCH = 512, 24, 512
#: Rows of the feature table that are averaged together; all learners' copies of them fit in 70 MB.
AVERAGED_ROWS = 1024
#: Bytes of text that are divided into words together.
TOGETHER = 4 << 20
#: Log share of an outcome that a step does not have.
NEVER = -1e4


def portions(batches: Iterator[pa.RecordBatch], size: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text (the last column)."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy()) // size
            starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
            starts[0] = 0
            for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(a, b - a)


def tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased words of all texts one after another, with an empty one as end token after each
    text; and the number of tokens of each text."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # A blank at the end leaves an empty word behind it; an empty text is one already.
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), ""))
    return words.flatten().dictionary_encode(), pc.list_value_length(words).to_numpy().astype(np.int64)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts; tasks add up their own texts before anything is shuffled."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, 8 * TOGETHER):
            words, _ = tokens(part.column(0))
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n, pa.int64())], ["word", "n"])

    return docs.select(whole_text(text)).mapInArrow(counts, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def beginnings(words: pa.Array) -> np.ndarray:
    """The first eight bytes of each word as a number that sorts like the words."""
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_buffer().to_pybytes() + bytes(8), np.uint8)
    first = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8")[:, 0].astype(np.uint64)
    beyond = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    return np.where(lengths > 0, first >> beyond << beyond, 0).astype(np.uint64)


@dataclass
class Vocabulary:
    """Frequent words (most frequent first) with their counts, totals of all training words, where
    each class begins in the order of spelling, and the steps to a word.

    Step 0 chooses the class, step ``1 + class`` the group, and ``1 + CLASSES + class * CLASSES +
    group`` the word. ``priors`` holds the log share by count of each outcome of each step,
    ``places`` the place of each frequent word in its class, and ``rare_log`` the log10 of the
    smoothed count of each class's rare words.
    """

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    bounds: np.ndarray
    places: np.ndarray
    priors: np.ndarray
    rare_log: np.ndarray

    def paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its number (from 0 on; -1 outside the frequent ones), and its steps and their
        outcomes, one row for each kind of step. A step of -1 is not taken."""
        numbers = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)
        own = np.searchsorted(self.bounds, beginnings(words), side="right")
        place = np.where(numbers < 0, CLASSES * CLASSES, np.append(self.places, 0)[numbers])
        group = np.minimum(place // CLASSES, CLASSES - 1)
        last = np.where(group < CLASSES - 1, 1 + CLASSES + own * CLASSES + group, -1)
        return numbers, np.stack([np.zeros_like(own), 1 + own, last]), np.stack([own, group, place % CLASSES])


def size_log(total: np.ndarray | float, distinct: np.ndarray | float) -> np.ndarray:
    """log10 of a smoothed total: half a count more for each word and for one unseen word."""
    return np.log10(total + 0.5 * (distinct + 1))


def build_vocabulary(counts: DataFrame, known: int = KNOWN_WORDS) -> Vocabulary:
    """The most frequent words, and classes that divide their occurrences evenly."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Stored first: a collected top list would send one list per task to the driver.
    top = store_table(counts.orderBy(F.desc("n"), "word").limit(known)).orderBy(F.desc("n"), "word").toPandas()
    words, n = pa.array(top["word"], pa.string()), top["n"].to_numpy(np.int64)
    first = beginnings(words)
    order = np.argsort(first, kind="stable")
    weight = np.cumsum(n[order])
    marks = np.searchsorted(weight, weight[-1] * np.arange(1, CLASSES) / CLASSES) if len(n) else []
    bounds = np.unique(first[order][marks])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = np.searchsorted(bounds, beginnings(batch.column(0)), side="right")
                n, v = np.bincount(own, batch.column(1).to_numpy(), CLASSES), np.bincount(own, minlength=CLASSES)
                yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(n, pa.float64()), pa.array(v, pa.float64())], ["class", "n", "v"])

    found = counts.select("word", "n").mapInArrow(sizes, "class int, n double, v double").groupBy("class").agg(F.sum("n"), F.sum("v"))
    mass = np.where(np.arange(CLASSES) <= len(bounds), 0.5, 0.0)
    for k, n_k, v_k in found.collect():
        mass[k] += n_k + 0.5 * v_k
    own = np.searchsorted(bounds, first, side="right")
    places = pd.Series(own).groupby(own).cumcount().to_numpy(np.int64)
    leaf = places < CLASSES * (CLASSES - 1)
    in_group = np.bincount((own * CLASSES**2 + places)[leaf], n[leaf] + 0.5, CLASSES**3).reshape(CLASSES, CLASSES, CLASSES)
    groups = in_group.sum(axis=2)
    groups[:, -1] = mass - groups.sum(axis=1)
    weights = np.concatenate([mass[None], groups, in_group.reshape(-1, CLASSES)])
    shares = weights / np.maximum(weights.sum(axis=1, keepdims=True), 0.5)
    priors = np.where(weights > 0, np.log(np.maximum(shares, 1e-30)), NEVER).astype(np.float32)
    return Vocabulary(words, n, total, distinct, bounds, places, priors, np.log10(np.maximum(groups[:, -1], 0.5)))


def contexts(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the context of each token, one row per kind; ``words`` are the tokens' own hashes."""
    m, starts = np.uint64(0x9E3779B97F4A7C15), np.cumsum(lengths) - lengths
    before, skipped = np.roll(words, 1), np.roll(words, 2)
    before[starts] = skipped[starts] = 1
    skipped[starts[lengths > 1] + 1] = 1
    a, b = before * m, (skipped ^ np.uint64(0x5BD1E995)) * m
    both = np.stack([a, b, (a ^ (skipped >> np.uint64(7))) * np.uint64(0xBF58476D1CE4E5B9)])
    return both ^ (both >> np.uint64(31))


def feature_rows(context: np.ndarray, steps: np.ndarray, features: int) -> np.ndarray:
    """Rows of the feature table, whose size is a power of two, for each context at its step."""
    m = np.uint64(0x9E3779B97F4A7C15)
    x = context ^ (steps.astype(np.uint64) << np.uint64(20))
    x *= m
    x ^= x >> np.uint64(29)
    x *= m
    x >>= np.uint64(32)
    x &= np.uint64(features - 1)
    return x.view(np.int64)


def softmax(weights: np.ndarray, rows: np.ndarray, priors: np.ndarray, outcomes: np.ndarray, unit: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the outcome of each step, the chances of all outcomes, and their total by
    which they are still to be divided, from the step's features and its log shares by count.
    ``weights`` are multiples of ``unit``."""
    scores = weights.take(rows[0], axis=0).astype(np.float32, copy=False)
    for own in rows[1:]:
        scores += weights.take(own, axis=0)
    if unit != 1:
        scores *= np.float32(unit)
    return chances_of(scores, priors, outcomes)


def chances_of(scores: np.ndarray, priors: np.ndarray, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``softmax`` returns, from the summed weights of each step; ``scores`` is overwritten."""
    scores += priors
    ones = np.ones(CLASSES, np.float32)
    with np.errstate(over="ignore", invalid="ignore"):
        chances = np.exp(scores)
        total = chances @ ones
    if not (total.min(initial=1) > 1e-30 and total.max(initial=1) < 1e30):
        scores -= scores.max(axis=1, keepdims=True)
        chances = np.exp(scores)
        total = chances @ ones
    return scores[np.arange(len(outcomes)), outcomes] - np.log(total), chances, total


def repeated(rows: np.ndarray) -> np.ndarray:
    """Places of the values that occur more than once, in ascending order of value and place."""
    # Sorting values with their places in the low bits is faster than sorting places by value.
    bits = len(rows).bit_length()
    both = np.sort(rows << bits | np.arange(len(rows)))
    value = both >> bits
    same = np.zeros(len(rows) + 1, bool)
    np.equal(value[1:], value[:-1], out=same[1:-1])
    return both[same[1:] | same[:-1]] & ((1 << bits) - 1)


class Learner:
    """Weights of one task, trained by gradient steps that shrink as a feature is seen more."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.seen = np.zeros(len(weights), np.float32)
        self.steps = np.full(len(weights), 1e-3, np.float32)

    def learn(self, features: np.ndarray, priors: np.ndarray, outcomes: np.ndarray) -> None:
        flat, n = features.ravel(), len(outcomes)
        weights = self.weights.take(flat, axis=0).reshape(*features.shape, CLASSES)
        scores = weights[0] + weights[1]
        for own in weights[2:]:
            scores += own
        _, error, total = chances_of(scores, priors, outcomes)
        error *= (-1 / total)[:, None]
        error[np.arange(n), outcomes] += 1
        # Most rows of the table occur once in a batch and change by the error of their token.
        places = repeated(flat)
        starts = np.flatnonzero(np.diff(flat[places] * len(features) + places // n, prepend=-1))
        several, kind = flat[places[starts]], places[starts] // n
        before = self.weights[several], self.steps[several]
        steps = self.steps.take(features) + np.einsum("ij,ij->i", error, error) / CLASSES
        self.steps[flat] = steps.ravel()
        for rows, own, rate in zip(features, weights, 0.5 / np.sqrt(steps), strict=True):
            slope = error * rate[:, None]
            slope += own
            self.weights[rows] = slope
        # The others start again from their old values and change by the sum of their errors, one kind of feature after another.
        if len(places):
            self.weights[several], self.steps[several] = before
            # Adding pairs of numbers as complex ones takes half the time.
            sums = np.add.reduceat(error.take(places % n, axis=0).view(np.complex64), starts, axis=0).view(np.float32)
            for k in range(len(features)):
                rows, slope = several[kind == k], sums[kind == k]
                steps = self.steps[rows] + np.einsum("ij,ij->i", slope, slope) / CLASSES
                self.steps[rows] = steps
                self.weights[rows] += slope * (0.5 / np.sqrt(steps))[:, None]
        np.add.at(self.seen, flat, np.float32(1))


def walk(texts: pa.Array, known: Vocabulary, features: int) -> tuple:
    """The tokens of all texts, their number per text, ``known.paths`` of the distinct words, and a
    generator of (first token, tokens, feature rows, priors, outcomes) over the steps to all tokens."""
    words, lengths = tokens(texts)
    index = words.indices.to_numpy()
    paths = _, steps, outcomes = known.paths(words.dictionary)
    context = contexts(word_hashes(words.dictionary)[index], lengths)

    def parts() -> Iterator[tuple]:
        for at in range(0, len(index), BATCH):
            own = index[at : at + BATCH]
            taken = steps[:, own]
            kind, token = np.nonzero(taken >= 0)
            step = taken[kind, token]
            rows = feature_rows(context[:, at : at + BATCH].take(token, axis=1), step, features)
            yield at, token, rows, known.priors.take(step, axis=0), outcomes[kind, own[token]]

    return words, lengths, paths, parts()


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each whole word, for the contexts it is part of."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def table_rows(distinct: int) -> int:
    """Rows of the feature table, a power of two that follows the number of distinct training words."""
    return max(LEAST_ROWS, 1 << (-(-distinct // WORDS_PER_ROW) - 1).bit_length())


def train_weights(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 1, text: str = "text") -> np.ndarray:
    """Weights from gradient steps over all texts of ``docs``.

    Each learner returns its weights in blocks of features, and blocks are averaged in parallel,
    each feature weighted by how often a learner saw it. The table grows with the vocabulary, and
    every learner returns one; so there are only as many learners as have enough text to fill it,
    and what is averaged stays in proportion to the corpus. Every task holds the whole table: 256
    bytes for each of its rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    features = table_rows(vocabulary.distinct)
    learners = min(LEARNERS, max(1, vocabulary.total // (TOKENS_PER_ROW * features)))
    weights = np.zeros((features, CLASSES), np.float32)
    rows = docs.select(whole_text(text))
    size = AVERAGED_ROWS
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights) if turn else None

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            known, learner = shared.value, Learner(start.value.copy() if start else np.zeros((features, CLASSES), np.float32))
            for part in portions(batches):
                for _, _, *step in walk(part.column(0), known, features)[-1]:
                    learner.learn(*step)
            if learner.seen.any():
                for b in range(0, features, size):
                    data = [pa.array([x[b : b + size].astype(kind).tobytes()], pa.binary()) for x, kind in ((learner.weights, np.float16), (learner.seen, np.float32))]
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *data], ["block", "weights", "seen"])

        def average(part: pd.DataFrame) -> pd.DataFrame:
            total, seen = 0, 0
            for w, n in zip(part["weights"], part["seen"], strict=True):
                n = np.frombuffer(n, np.float32)
                total, seen = total + np.frombuffer(w, np.float16).reshape(-1, CLASSES) * n[:, None], seen + n
            return pd.DataFrame({"block": part["block"][:1], "weights": [(total / np.maximum(seen, 1)[:, None]).astype(np.float32).tobytes()]})

        found = rows.coalesce(learners).mapInArrow(learn, "block int, weights binary, seen binary")
        for block, data in found.groupBy("block").applyInPandas(average, "block int, weights binary").toLocalIterator():
            weights[block : block + size] = np.frombuffer(data, np.float32).reshape(-1, CLASSES)
    return weights


def share_table(spark: SparkSession, table: np.ndarray) -> tuple[str, float]:
    """Send a table to every machine as a file, and return the file's name and the unit of its numbers.

    The file holds 16-bit multiples of the unit, since Spark keeps up to two copies of it for each
    executor. No weight changes by more than a 65,534th of the largest one. Tasks map the file, so those of one machine share one copy. A broadcast would be held by the
    executor and once more by each of its Python processes. Spark deletes the file with the session.
    """
    name = f"{uuid.uuid4().hex}.npy"
    unit = float(max(table.max(), -table.min())) / 32767 or 1.0
    np.save(SparkFiles.get(name), np.rint(table / np.float32(unit)).astype(np.int16))
    spark.sparkContext.addFile(SparkFiles.get(name))
    return name, unit


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, ``n_tokens``, ``n_known`` (words with a training count), ``base_score`` (by
    word counts alone) and ``score`` (by the model), both as log10 of the text's probability."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    table_file, unit = share_table(docs.sparkSession, weights)
    rows = docs.select(id_column, whole_text(text).alias("_text"))
    names = [id_column, "n_tokens", "n_known", "base_score", "score", "others"]

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value, np.asarray(np.load(SparkFiles.get(table_file), mmap_mode="r"))
        base, rare_log = size_log(known.total, known.distinct), known.rare_log
        for part in portions(batches):
            words, lengths, (numbers, (_, own, last), _), steps = walk(part.column(1), known, len(table))
            index, chance = words.indices.to_numpy(), np.zeros(lengths.sum())
            for at, token, features, priors, outcomes in steps:
                found, _, _ = softmax(table, features, priors, outcomes, unit)
                chance[at : at + BATCH] += np.bincount(token, found, min(BATCH, len(chance) - at))
            count_log = np.where(numbers >= 0, np.log10(np.append(known.counts, 0)[numbers] + 0.5), 0.0)
            by_count = np.where(last < 0, count_log - rare_log[own - 1], 0.0)
            starts = np.cumsum(lengths) - lengths
            sums = lambda x, index=index, starts=starts: np.add.reduceat(x[index], starts)
            other = np.flatnonzero(numbers[index] < 0)
            # Each text's other words once, with their number: text in the high bits, word in the low ones.
            other, times = np.unique(np.repeat(np.arange(len(lengths)), lengths)[other] << 32 | index[other], return_counts=True)
            ends = np.searchsorted(other, np.arange(len(lengths) + 1) << 32)
            other = [words.dictionary.take(pa.array(other & 0xFFFFFFFF)), pa.array(times, pa.int64())]
            columns = [
                pa.array(lengths),
                pa.array(sums((numbers >= 0).astype(np.int64))),
                pa.array(sums(count_log - base)),
                pa.array(np.add.reduceat(chance, starts) / math.log(10) + sums(by_count)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(other, ["word", "times"])),
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    schema = f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_tokens bigint, n_known bigint, base_score double, score double, others array<struct<word: string, times: bigint>>"
    partial = store_table(rows.mapInArrow(known_part, schema).withColumn("_row", F.monotonically_increasing_id()))
    others = partial.select("_row", F.inline("others"))
    n = F.coalesce("n", F.lit(0))
    rest = others.join(counts, "word", "left").groupBy("_row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"), F.sum(F.col("times") * F.log10(n + 0.5)).alias("more")
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return partial.join(rest, "_row", "left").select(id_column, "n_tokens", plus("n_known", "more_known"), plus("base_score", "more"), plus("score", "more"))


def run_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of the ids is held out from training."""
    docs, held_out = load(spark, root, "documents"), in_fold("doc_id", 5, 1)
    training = docs.filter(~held_out)
    counts = store_table(count_words(training))
    vocabulary = build_vocabulary(counts)
    scores = score_texts(docs, counts, vocabulary, train_weights(training, vocabulary))
    train_tokens = F.lit(vocabulary.total).cast("long").alias("train_tokens")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
