"""Quality of texts from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's own vector is the sum of the
random vectors of its neighbours over the whole corpus, so words used alike are
alike. A document is the mean and the spread of its words' vectors. A two-layer
network learns the labels from that; its probabilities are calibrated by a
temperature fitted on documents held back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.dense import softmax, sum_arrays, temperature
from intakeflow.llm.textbytes import BLOCK, Texts
from intakeflow.session import cut_lineage

BUCKETS, SIZE, FILLED = 1 << 14, 32, 4


def index_vectors(seed: int = 5) -> np.ndarray:
    """The random vector of each word bucket: a few entries of 1 or -1."""
    rng = np.random.default_rng(seed)
    out = np.zeros((BUCKETS, SIZE), np.float32)
    out[np.arange(BUCKETS)[:, None], rng.random((BUCKETS, SIZE)).argsort(axis=1)[:, :FILLED]] = rng.choice(
        [-1.0, 1.0], (BUCKETS, FILLED))
    return out


def _buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of whole texts: first row, word bucket of every word, and the bounds of the texts."""
    for at, texts in Texts.of(column).blocks(BLOCK):
        words = texts.runs()
        yield at, (words.hashes() >> np.uint64(50)).astype(np.int64), words.bounds


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, from the neighbours (two on each side) in every text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        index, total = index_vectors(), np.zeros((SIZE, BUCKETS))
        for batch in batches:
            for _, buckets, bounds in _buckets(batch["text"]):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for lo in range(0, len(buckets), BLOCK >> 2):
                    own, of = buckets[lo: lo + (BLOCK >> 2)], text[lo: lo + (BLOCK >> 2)]
                    near = np.zeros((len(own), SIZE), np.float32)
                    for step in (1, 2):
                        same = (of[step:] == of[:-step])[:, None]
                        near[step:] += index[own[:-step]] * same
                        near[:-step] += index[own[step:]] * same
                    for k in range(SIZE):
                        total[k] += np.bincount(own, near[:, k], BUCKETS)
        return total.T

    summed = sum_arrays(docs.select("text"), collect, BUCKETS * SIZE).reshape(BUCKETS, SIZE)
    unit = summed / np.maximum(np.linalg.norm(summed, axis=1, keepdims=True), 1e-9)
    return (unit - unit.mean(axis=0)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Per document: the mean and the standard deviation of its words' vectors; zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.hstack([shared.value, shared.value ** 2])
        for batch in batches:
            pooled = np.zeros((batch.num_rows, 2 * SIZE))
            for at, buckets, bounds in _buckets(batch["text"]):
                for lo in range(0, len(buckets), BLOCK >> 2):
                    values = table[buckets[lo: lo + (BLOCK >> 2)]]
                    cuts = np.clip(bounds - lo, 0, len(values))
                    full = np.flatnonzero(np.diff(cuts))
                    pooled[at + full] += np.add.reduceat(values, cuts[full], axis=0)
                n = np.maximum(np.diff(bounds), 1)[:, None]
                pooled[at: at + len(n)] /= n
            mean = pooled[:, :SIZE]
            pooled[:, SIZE:] = np.sqrt(np.maximum(pooled[:, SIZE:] - mean ** 2, 0))
            yield pa.record_batch({"id": batch["id"], "pooled": pa.array(list(pooled.astype(np.float32)), pa.list_(pa.float32()))})

    return docs.mapInArrow(run, "id long, pooled array<float>")


@dataclass
class Network:
    """Two layers over standardised inputs; `heat` divides the logits."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    heat: float = 1.0

    @staticmethod
    def _one(x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.ones((len(x), 1))])

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self._one((x - self.centre) / self.scale) @ self.first)
        return self._one(hidden) @ self.second / self.heat

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 3) -> "Network":
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        back, used = order[: len(x) // 5], order[len(x) // 5:]
        net = cls(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, rng.normal(0, 0.1, (x.shape[1] + 1, hidden)),
                  rng.normal(0, 0.1, (hidden + 1, 2)))
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)]
        step = 0
        for _ in range(epochs):
            rng.shuffle(used)
            for at in range(0, len(used), 128):
                rows = used[at: at + 128]
                ones = cls._one((x[rows] - net.centre) / net.scale)
                inner = np.tanh(ones @ net.first)
                wrong = softmax(cls._one(inner) @ net.second)
                wrong[np.arange(len(rows)), labels[rows]] -= 1
                wrong /= len(rows)
                slopes = (ones.T @ ((wrong @ net.second[:-1].T) * (1 - inner ** 2)), cls._one(inner).T @ wrong)
                step += 1
                for weights, slope, m in zip((net.first, net.second), slopes, moments):
                    slope = slope + 1e-4 * weights
                    m[0] += 0.1 * (slope - m[0])
                    m[1] += 0.01 * (slope ** 2 - m[1])
                    weights -= 0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        net.heat = temperature(net.logits(x[back]), labels[back])
        return net


def quality_scores(docs: DataFrame, labels: DataFrame, teaches: Column, key: str = "doc_id", text: str = "text",
                   label: str = "quality", most: int = 40_000) -> DataFrame:
    """Probability that a text has label 1: one row per document with `id` and `score`.

    `labels` has the key and a 0/1 label; only documents for which `teaches` (over
    the column `id`) holds are learned from, at most `most` of them, chosen by a hash
    of the id. The word vectors come from all texts. Null and empty texts get the
    score of a document without words. Without labels of both kinds every score is
    the share of label 1 (0.5 without any).
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    pooled = cut_lineage(document_vectors(texts, word_vectors(texts)))
    known = labels.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    taught = pooled.join(known, "id").where(teaches).orderBy(F.xxhash64("id")).limit(most).toPandas().sort_values("id")
    marks = taught["label"].to_numpy(int)
    if len(set(marks)) < 2:
        return pooled.select("id", F.lit(float(marks.mean()) if len(marks) else 0.5).alias("score"))
    network = Network.fit(np.array(taught["pooled"].tolist(), float), marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["pooled"].to_pylist(), float).reshape(batch.num_rows, -1)
            if len(x):
                yield pa.record_batch({"id": batch["id"], "score": pa.array(softmax(network.logits(x))[:, 1])})

    return pooled.mapInArrow(run, "id long, score double")
