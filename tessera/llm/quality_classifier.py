"""Quality of whole texts from their bytes, by a convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over the bytes
of each chunk, and the strongest response of each filter in a chunk counts (max-pooling). The mean
and the maximum of these over all chunks enter one logistic unit, which gives the probability.

The network learns from a bounded sample of labelled texts; scoring runs where the texts lie and
covers every one of them in full.

Edge cases: a missing text counts as empty, and an empty text is one chunk of padding, so it gets
a score too. Without labels every score is one half. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import in_fold, whole_text
from tessera.sources import load

#: Labelled texts from which the network learns at most.
SAMPLE_TEXTS = 2_000
WIDTH, FILTERS, STEP = 6, 16, 250
#: Chunks that are worked on at once.
TOGETHER = 128


@dataclass
class ByteNetwork:
    """``filters[j, b]``: what byte ``b`` at place ``j`` of a window adds to each filter."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def respond(self, chunks: np.ndarray) -> np.ndarray:
        """Responses of the filters at each place of each chunk."""
        out = self.filters[0][chunks[:, :STEP]]
        for j in range(1, WIDTH):
            out += self.filters[j][chunks[:, j : j + STEP]]
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        chunks, starts = cut(texts)
        peaks = np.concatenate([self.respond(chunks[i : i + TOGETHER]).max(axis=1) for i in range(0, len(chunks), TOGETHER)])
        return sigmoid(self.combine(np.maximum(peaks, 0), starts) @ self.weights + self.bias[0])

    @staticmethod
    def combine(peaks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(peaks)))[:, None]
        return np.concatenate([np.add.reduceat(peaks, starts) / counts, np.maximum.reduceat(peaks, starts)], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts, each reaching into the next by a window, and each text's first chunk.

    Windows start at ``STEP`` places of a chunk; the last chunk of a text is padded with zeros.
    """
    counts = [max(1, -(-len(t) // STEP)) for t in texts]
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    flat = np.frombuffer(b"".join(t.ljust(n * STEP, b"\0") for t, n in zip(texts, counts, strict=True)), np.uint8).reshape(-1, STEP)
    ahead = np.concatenate([flat[1:, : WIDTH - 1], np.zeros((1, WIDTH - 1), np.uint8)])
    ahead[np.append(starts[1:], len(flat)) - 1] = 0
    return np.concatenate([flat, ahead], axis=1), starts


def train(texts: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to the log loss with Adam; only the winning window of a chunk learns.

    Every text is seen six times, and more often if that makes fewer than ``steps`` steps.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))
    if not texts:
        return net
    net.weights += rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
    parameters = [net.filters, net.weights, net.bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(max(6, -(-steps * batch // len(texts)))):
        order = rng.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            chunks, starts = cut([texts[i] for i in rows])
            raw, at = [], []
            for i in range(0, len(chunks), TOGETHER):
                out = net.respond(chunks[i : i + TOGETHER])
                at.append(out.argmax(axis=1))
                raw.append(np.take_along_axis(out, at[-1][:, None], axis=1)[:, 0])
            raw, at = np.concatenate(raw), np.concatenate(at)
            peaks = np.maximum(raw, 0)
            inputs = net.combine(peaks, starts)
            error = (sigmoid(inputs @ net.weights + net.bias[0]) - labels[rows]) / len(rows)
            counts = np.diff(np.append(starts, len(peaks)))
            owner = np.repeat(np.arange(len(rows)), counts)
            back = error[:, None] * net.weights
            slope = back[owner, :FILTERS] / counts[owner, None] + back[owner, FILTERS:] * (peaks == inputs[owner, FILTERS:])
            slope *= raw > 0
            filters = np.zeros_like(net.filters)
            chunk, channel = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
            for j in range(WIDTH):
                np.add.at(filters[j], (chunks[chunk, at + j], channel), slope)
            step += 1
            for p, g, m, v in zip(parameters, (filters, inputs.T @ error, np.array([error.sum()])), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text", sample: int = SAMPLE_TEXTS) -> ByteNetwork:
    """Network fitted to at most ``sample`` labelled texts, chosen by the hash of their ids."""
    chosen = labels.filter(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, label).orderBy(F.xxhash64(id_column), label).limit(sample)
    rows = docs.select(id_column, whole_text(text).cast("binary").alias("_text")).join(F.broadcast(chosen), id_column).limit(sample)
    rows = rows.orderBy(F.xxhash64(id_column)).select("_text", label)
    found = list(rows.toLocalIterator())
    return train([bytes(t) for t, _ in found], np.array([float(y) for _, y in found], np.float32))


def score_texts(docs: DataFrame, net: ByteNetwork, id_column: str = "doc_id", text: str = "text", score: str = "score") -> DataFrame:
    """Id and probability of good quality of every row."""
    rows = docs.select(id_column, whole_text(text).cast("binary").alias("_text"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [net.score(batch.column(1).slice(i, 64).to_pylist()) for i in range(0, batch.num_rows, 64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.empty(0), *found]), pa.float64())], [id_column, score])

    return rows.mapInArrow(scores, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, `{score}` double")


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs, held_out = load(spark, root, "documents"), in_fold("doc_id", 3, 1)
    net = fit_classifier(docs, load(spark, root, "labels").filter(~held_out))
    return score_texts(docs, net).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
